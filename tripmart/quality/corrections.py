"""Preview the effect of the update feed on the trips before merging it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import hour_start, utc_day
from tripmart.functions.rows import row_hash
from tripmart.plans.merging import get_latest_versions


def preview_merge(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the trips a merge would upsert and the rows they would replace, by the new version's date and `effect`.

    The effect is the first that applies: 'inserted' for a new trip, 'other_day' or 'other_hour' if an existing row
    is in a different day or hour, 'corrected' if one differs in any other way, and otherwise 'unchanged'. Rows are
    compared by hash and aggregated per trip before the join, so only narrow rows are shuffled.
    """

    def prepare_for_comparison(df: DataFrame) -> DataFrame:
        valid_rows = df.dropna(subset=["trip_id", "start_time"])
        return valid_rows.withColumns(
            {"hour": hour_start("start_time"), "digest": row_hash(*trips.columns)}
        )

    latest_updates = get_latest_versions(
        prepare_for_comparison(updates).select("trip_id", "update_id", "hour", "digest")
    )
    min_aggregates = [F.min(name).alias(f"min_{name}") for name in ("hour", "digest")]
    max_aggregates = [F.max(name).alias(f"max_{name}") for name in ("hour", "digest")]
    existing_trips = (
        prepare_for_comparison(trips)
        .groupBy("trip_id")
        .agg(F.count("*").alias("rows"), *min_aggregates, *max_aggregates)
    )

    def differs(name: str, transform: Callable[[str], Column] = F.col) -> Column:
        return (transform(f"min_{name}") != transform(name)) | (
            transform(f"max_{name}") != transform(name)
        )

    effect = (
        F.when(F.isnull("rows"), "inserted")
        .when(differs("hour", utc_day), "other_day")
        .when(differs("hour"), "other_hour")
        .when(differs("digest"), "corrected")
        .otherwise("unchanged")
    )
    return (
        latest_updates.join(existing_trips, "trip_id", "left")
        .groupBy(utc_day("hour").alias("date"), effect.alias("effect"))
        .agg(
            F.count("*").alias("trip_count"),
            F.zeroifnull(F.sum("rows")).alias("replaced_rows"),
        )
    )
