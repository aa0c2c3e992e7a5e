"""Per-day row caps on trips.

A cap keeps the earliest trips. Ties are broken by trip id and then by the remaining columns, so the result is
deterministic.

Caps can be any size because a full day is never sorted. Per-minute trip counts, which read only the start times,
identify the cutoff minute for each cap. Earlier trips are selected with a filter, and only the trips in the
cutoff minute are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import epoch_minute, minute_start
from tripmart.functions.rows import ascending
from tripmart.operators.copies import count_copies, expand_copies
from tripmart.operators.running import preceding_rows_window, sum_before
from tripmart.session import create_small_dataframe
from tripmart.sources.scratch import materialize

# Default cap for load requests and row cap reports. Direct loads are uncapped unless given a cap.
DEFAULT_ROW_CAP = 1000

MAX_TIES_PER_TASK = 100_000
_MAX_BIGINT = 2**63 - 1


def validate_row_cap(row_cap: int | None) -> None:
    """Refuse anything but a whole number of zero or more, or None for no cap."""
    if row_cap is not None and (
        type(row_cap) is not int or not 0 <= row_cap <= _MAX_BIGINT
    ):
        raise ValueError(
            f"the row cap must be a whole number of zero or more, not {row_cap!r}"
        )


def cap_per_day(trips: DataFrame, row_cap: int | None) -> DataFrame:
    """Return the earliest `row_cap` trips for each `date`. Every trip must have a start time."""
    validate_row_cap(row_cap)
    if row_cap is None:
        return trips
    return _take_within_cap(
        trips, minute_counts(trips).withColumn("row_cap", F.lit(row_cap)), labels=[]
    )


def take_earliest(
    trips: DataFrame, requests: DataFrame, minutes: DataFrame | None = None
) -> DataFrame:
    """Return the earliest `row_cap` trips on each request's `date`, labelled with the request's other columns.

    Pass precomputed `minute_counts` as `minutes` to avoid recomputing them.
    """
    minutes = minute_counts(trips) if minutes is None else minutes
    return _take_within_cap(
        trips,
        minutes.join(requests, "date"),
        labels=requests.drop("date", "row_cap").columns,
    )


def measure_cap(
    trips: DataFrame, row_cap: int, *measures: Column
) -> tuple[DataFrame, DataFrame]:
    """Return per-minute rows of `date` and the aggregate `measures`, for all trips and for trips within the cap.

    One scan aggregates every minute. A second covers only the minutes that fall partly within the cap.
    """
    validate_row_cap(row_cap)
    minutes = materialize(minute_counts(trips, *measures)).withColumn(
        "row_cap", F.lit(row_cap)
    )
    is_within_cap = F.col("_earlier") + F.col("_ties") <= F.col("row_cap")
    _, capped_at_cutoff = _split_at_cutoff(
        trips, minutes.filter(~is_within_cap), labels=[]
    )
    partials = capped_at_cutoff.groupBy("date").agg(*measures)
    return minutes.select(partials.columns), minutes.filter(is_within_cap).select(
        partials.columns
    ).union(partials)


def minute_counts(trips: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate trips per minute into a count (`_ties`) and any additional `measures`.

    `_earlier` counts the day's preceding trips and `_is_last` flags its last minute with trips. There are at most
    1,440 rows per day.
    """
    by_minute = trips.groupBy("date", epoch_minute("start_time").alias("_minute"))
    counts = by_minute.agg(F.count("*").alias("_ties"), *measures)
    preceding_count = F.zeroifnull(
        F.sum("_ties").over(preceding_rows_window(["date"], ["_minute"]))
    )
    is_last = (
        F.lead("_minute").over(Window.partitionBy("date").orderBy("_minute")).isNull()
    )
    return counts.withColumns({"_earlier": preceding_count, "_is_last": is_last})


def day_counts(minutes: DataFrame) -> DataFrame:
    """Roll up `minute_counts` to a trip `count` per `date`."""
    return minutes.groupBy("date").agg(F.sum("_ties").alias("count"))


def _take_within_cap(
    trips: DataFrame, minutes: DataFrame, labels: Sequence[str]
) -> DataFrame:
    before_cutoff, capped_at_cutoff = _split_at_cutoff(trips, minutes, labels)
    return before_cutoff.union(capped_at_cutoff)


def _split_at_cutoff(
    trips: DataFrame, minutes: DataFrame, labels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the trips before each cap's cutoff minute, and the trips in that minute that fit within the cap."""
    remaining = F.col("row_cap") - F.col("_earlier")
    is_cutoff = (remaining > 0) & ((remaining <= F.col("_ties")) | F.col("_is_last"))
    cutoffs_df = minutes.filter(is_cutoff).select(
        "date", *labels, "_minute", "_ties", remaining.alias("_room")
    )
    # Safe to collect and broadcast: one row per requested day, regardless of trip count.
    cutoffs = cutoffs_df.collect()
    lookup = create_small_dataframe(
        trips.sparkSession, (row.asDict() for row in cutoffs), cutoffs_df.schema
    )
    # A literal upper bound allows predicate pushdown, so the source can skip data after the last cutoff.
    upper_bound = minute_start(
        F.lit(max((row["_minute"] + 1 for row in cutoffs), default=0))
    )
    requested = trips.filter(F.col("start_time") < upper_bound).join(
        F.broadcast(lookup), "date"
    )

    columns = [*trips.columns, *labels]
    minute = epoch_minute("start_time")
    at_cutoff = requested.filter(minute == F.col("_minute")).select(*columns, "_room")
    fill_cap = (
        _fill_cap_in_slices
        if any(row["_ties"] > MAX_TIES_PER_TASK for row in cutoffs)
        else _fill_cap_with_window
    )
    capped_at_cutoff = fill_cap(at_cutoff, ["date", *labels], _cap_order(trips.columns))
    return requested.filter(minute < F.col("_minute")).select(
        columns
    ), capped_at_cutoff.select(columns)


def _fill_cap_with_window(
    trips: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return trips.withColumn("_place", row_number).filter(
        F.col("_place") <= F.col("_room")
    )


def _fill_cap_in_slices(
    trips: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    ranked = sum_before(count_copies(trips), keys, order, F.col("copies"), "_ahead")
    return expand_copies(
        ranked.withColumn("copies", F.least("copies", F.col("_room") - F.col("_ahead")))
    )


def _cap_order(columns: Sequence[str]) -> list[Column]:
    leading = [column for column in ("start_time", "trip_id") if column in columns]
    return ascending(*leading, *(column for column in columns if column not in leading))
