"""Scheduled daily job: load one day, then register the lake to make the data available to reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.functions.clock import parse_day
from tripmart.plans.loading import load_day
from tripmart.plans.registration import TableSummary, register, resolve_table_schema

# Default number of days between the loaded date and the run date.
DEFAULT_LAG_DAYS = 200


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: the loaded date, rows loaded, rows dropped by the cap, and the final table summary."""

    date: dt.date
    rows_loaded: int
    rows_dropped: int
    table: TableSummary


def lagged_day(run_date: dt.date | str, lag_days: int = DEFAULT_LAG_DAYS) -> dt.date:
    """Return the date to load, `lag_days` before `run_date`."""
    if type(lag_days) is not int or lag_days < 0:
        raise ValueError(
            f"the lag must be a whole number of zero or more days, not {lag_days!r}"
        )
    return parse_day(run_date) - dt.timedelta(days=lag_days)


def run_daily(
    trips: DataFrame,
    root: str,
    table: str,
    run_date: dt.date | str,
    lag_days: int = DEFAULT_LAG_DAYS,
    row_cap: int | None = None,
) -> DailyRun:
    """Load the day `lag_days` before `run_date`, then validate and register the lake.

    A failed step raises. Registration runs only after a successful load, even an empty one. Both steps are
    idempotent, so a scheduler can safely retry a run that failed at any point.
    """
    spark = trips.sparkSession
    schema = resolve_table_schema(spark, table)
    result = load_day(trips, root, lagged_day(run_date, lag_days), row_cap)
    return DailyRun(
        result.date,
        result.rows_loaded,
        result.rows_dropped,
        register(spark, table, root, schema),
    )
