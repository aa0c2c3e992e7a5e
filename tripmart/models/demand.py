"""Station demand forecasting and anomaly detection using a seasonal baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    HOURS_PER_DAY,
    day_start,
    is_weekend,
    parse_day,
    utc_day,
)
from tripmart.models.rhythm import (
    DECIMALS,
    compare_with_baseline,
    count_hourly_starts,
    fit_seasonal_baseline,
)
from tripmart.schema import STATION
from tripmart.sources.scratch import materialize

FORECAST_DAYS = 7
# Forecasts use the full history with exponential decay: a day's weight halves over this many days.
HALF_LIFE_DAYS = 90

ANOMALY_THRESHOLD = 4.0
# Normal day-to-day variation (due to weather, for example) as a fraction of the mean.
DAY_TO_DAY_SPREAD = 0.15
# A longer period of inactivity is reported as a closure instead of an outage.
CLOSED_AFTER_DAYS = 14
DAYS_PER_WEEK = 7
_MIN_EXPECTED_STARTS = 0.01


def forecast_station_demand(
    trips: DataFrame,
    first_day: dt.date | str,
    horizon_days: int = FORECAST_DAYS,
    half_life_days: float | None = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return hourly `forecast_starts` for each known station from `first_day`, trained only on earlier trips.

    `actual_starts` counts any trips already in `trips` for those hours, for use in evaluating the forecast.
    """
    start_date = F.lit(parse_day(first_day))
    starts = count_hourly_starts(trips)
    history = starts.filter(F.col("date") < start_date)
    baseline = fit_seasonal_baseline(history, half_life_days, all_still_open=True)
    forecast_ranges = (
        history.select(STATION)
        .distinct()
        .withColumns(
            {"first": start_date, "last": F.date_add(start_date, horizon_days - 1)}
        )
    )
    return compare_with_baseline(forecast_ranges, starts, baseline).withColumnRenamed(
        "expected_starts", "forecast_starts"
    )


def detect_demand_anomalies(
    trips: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    closed_after_days: int = CLOSED_AFTER_DAYS,
) -> DataFrame:
    """Return periods whose trip starts deviate significantly from the seasonal baseline, including those with none.

    One hour at a low-volume station is weak evidence, so daily and network-wide totals are also scored. A row covers
    1 or 24 `hours` from `hour_start`, and its `scope` is 'station' or 'network'. `score` is the distance from the
    baseline in standard deviations. `kind` is 'surge' (e.g. a festival or a duplicate load), 'outage' (zero starts)
    or 'drop' (e.g. an incomplete load).

    Each station is scored from its first active day to the network's last, so ongoing outages are also detected. A
    gap longer than `closed_after_days` is scored as one period: a single 'closed' row covers all of its `hours`.
    """
    starts = count_hourly_starts(trips)
    baseline = materialize(fit_seasonal_baseline(starts))
    active_days = _active_days(starts)
    is_closure = F.col("silent_days") > closed_after_days
    end_date = F.when(is_closure, F.col("first")).otherwise(
        F.date_add("first", "silent_days")
    )
    in_service = _roll_up_starts(
        compare_with_baseline(
            active_days.withColumn("last", end_date), starts, baseline
        )
    )
    actual = F.col("actual_starts")
    score = F.col("score")
    kind = (
        F.when(F.col("closed"), "closed")
        .when(score > 0, "surge")
        .when(actual == 0, "outage")
        .otherwise("drop")
    )
    return (
        in_service.unionByName(
            _expected_starts_in_gaps(active_days.filter(is_closure), baseline),
            allowMissingColumns=True,
        )
        .withColumn(
            "score",
            _deviance_residual(
                actual, F.greatest("expected_starts", F.lit(_MIN_EXPECTED_STARTS))
            ),
        )
        .filter(F.abs(score) >= threshold)
        .withColumn("kind", kind)
        .drop("closed")
    )


def _active_days(starts: DataFrame) -> DataFrame:
    """Return each station's active days (`first`) and the number of inactive days after each (`silent_days`)."""
    exclusive_end_date = F.date_from_unix_date(
        F.lit(starts.agg(F.unix_date(F.max("date")) + 1).first()[0])
    )
    next_active_date = F.coalesce(
        F.lead("date").over(Window.partitionBy(STATION).orderBy("date")),
        exclusive_end_date,
    )
    gap_days = (F.datediff(next_active_date, "date") - 1).alias("silent_days")
    return (
        starts.select(STATION, "date")
        .distinct()
        .select(STATION, F.col("date").alias("first"), gap_days)
    )


def _expected_starts_in_gaps(active_days: DataFrame, baseline: DataFrame) -> DataFrame:
    """Sum the expected starts over the inactivity gap that follows each of `active_days`."""
    # Explode only the gap's first week, and weight each day by how often its weekday occurs in the gap.
    weekdays = active_days.withColumn(
        "step",
        F.explode(F.sequence(F.lit(1), F.least("silent_days", F.lit(DAYS_PER_WEEK)))),
    )
    occurrences = F.floor((F.col("silent_days") - F.col("step")) / DAYS_PER_WEEK) + 1
    daily_baseline = baseline.groupBy(STATION, "weekend").agg(
        F.sum("expected").alias("expected")
    )
    return (
        weekdays.withColumn("weekend", is_weekend(F.date_add("first", "step")))
        .join(daily_baseline, [STATION, "weekend"])
        .groupBy(
            STATION,
            day_start(F.date_add("first", 1)).alias("hour_start"),
            (F.col("silent_days") * HOURS_PER_DAY).alias("hours"),
        )
        .agg(
            F.round(F.sum(F.col("expected") * occurrences), DECIMALS).alias(
                "expected_starts"
            )
        )
        .withColumns(
            {
                "scope": F.lit("station"),
                "actual_starts": F.lit(0),
                "closed": F.lit(True),
            }
        )
    )


def _roll_up_starts(hourly_starts: DataFrame) -> DataFrame:
    """Aggregate actual and expected starts by hour and by day, at both station and network level."""
    scopes = {"station": F.col(STATION), "network": F.lit(None).cast("bigint")}
    periods = {1: F.col("hour_start"), HOURS_PER_DAY: day_start(utc_day("hour_start"))}
    keys = ("scope", STATION, "hour_start", "hours")
    grouping_sets = [
        F.struct(
            *(
                value.alias(key)
                for key, value in zip(
                    keys, (F.lit(scope), station, period_start, F.lit(period_hours))
                )
            )
        )
        for scope, station in scopes.items()
        for period_hours, period_start in periods.items()
    ]
    grouped = hourly_starts.select(
        F.inline(F.array(*grouping_sets)), "actual_starts", "expected_starts"
    ).groupBy(*keys)
    # Round so that the floating-point sum is deterministic regardless of aggregation order.
    expected = F.round(F.sum("expected_starts"), DECIMALS)
    return grouped.agg(
        F.sum("actual_starts").alias("actual_starts"), expected.alias("expected_starts")
    )


def _deviance_residual(actual: Column, expected: Column) -> Column:
    """Return the negative binomial deviance residual. Unlike a z-score, it remains valid for counts near 0."""
    inverse_dispersion = 1 / DAY_TO_DAY_SPREAD**2
    log_ratio_term = F.when(actual > 0, actual * F.log(actual / expected)).otherwise(
        0.0
    )
    deviance = 2 * (
        log_ratio_term
        - (actual + inverse_dispersion)
        * F.log((actual + inverse_dispersion) / (expected + inverse_dispersion))
    )
    return F.signum(actual - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
