"""Reconcile a lake with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_day


def reconcile(trips: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Count the lake's missing rows (row limits, interrupted loads) and surplus rows (reruns) per day.

    Rows are matched on date and trip ID. Both sides are unioned and aggregated instead of joined, so duplicate
    IDs are pre-aggregated before the shuffle and null IDs need no special handling.
    """

    def select_tagged_keys(rows: DataFrame, in_source: bool) -> DataFrame:
        valid_rows = rows.filter(F.isnotnull("start_time"))
        return valid_rows.select(
            utc_day("start_time").alias("date"),
            "trip_id",
            F.lit(in_source).alias("in_source"),
        )

    count_diff = F.col("source_rows") - F.col("stored_rows")
    return (
        select_tagged_keys(trips, True)
        .union(select_tagged_keys(lake_rows, False))
        .groupBy("date", "trip_id")
        .agg(
            F.count_if("in_source").alias("source_rows"),
            F.count_if(~F.col("in_source")).alias("stored_rows"),
        )
        .groupBy("date")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
        .withColumn("in_sync", F.col("missing_rows") + F.col("surplus_rows") == 0)
    )
