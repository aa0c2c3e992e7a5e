"""Deduplicate trips so that row counts and distinct id counts agree across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.rows import sort_key_struct
from tripmart.operators.copies import count_copies
from tripmart.operators.skew import transform_with_skew_handling


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep the earliest row per trip id, breaking ties on the other columns. Rows with a null id are dropped.

    `row_count` is the number of rows for the id and `version_count` the number of distinct rows. More than one
    version indicates a conflict rather than an exact duplicate. Rows are shuffled once, except for skewed ids,
    which need a two-stage aggregation.
    """
    return transform_with_skew_handling(
        trips.filter(F.isnotnull("trip_id")),
        ["trip_id"],
        _earliest_by_sorting,
        _earliest_by_aggregation,
    )


def _earliest_by_sorting(trips: DataFrame) -> DataFrame:
    # Sort descending so the row to keep comes last, where the running counts equal the trip's totals.
    descending_window = Window.partitionBy("trip_id").orderBy(
        *map(F.desc_nulls_first, _dedup_sort_columns(trips))
    )
    running_counts = {"row_count": F.row_number(), "version_count": F.dense_rank()}
    ranked = trips.select(
        "*",
        *(
            count.over(descending_window).cast("bigint").alias(name)
            for name, count in running_counts.items()
        ),
        F.lead("trip_id").over(descending_window).isNull().alias("_is_last"),
    )
    return ranked.filter("_is_last").drop("_is_last")


def _earliest_by_aggregation(trips: DataFrame) -> DataFrame:
    earliest_per_trip = (
        count_copies(trips)
        .groupBy("trip_id")
        .agg(
            F.min(sort_key_struct(*_dedup_sort_columns(trips))).alias("earliest"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
        )
    )
    return earliest_per_trip.select("*", "earliest.*").select(
        *trips.columns, "row_count", "version_count"
    )


def _dedup_sort_columns(trips: DataFrame) -> list[str]:
    return ["start_time", *trips.drop("trip_id", "start_time").columns]
