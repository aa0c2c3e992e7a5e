"""Remove duplicates caused by appending the same day more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.object_names import extract_write_id
from tripmart.operators.copies import count_copies, expand_copies
from tripmart.operators.skew import lookup_join, transform_with_skew_handling
from tripmart.schema import PARTITION_COLUMNS
from tripmart.sources import storage
from tripmart.sources.lake import Lake, require_disjoint_paths, with_partition_columns
from tripmart.sources.scratch import materialize

# Files that are unlisted or have no write ID are treated as a single additional write.
UNKNOWN_WRITE = {"_write": ""}


def drop_rerun_duplicates(
    objects: DataFrame, object_rows: DataFrame, root: str, quarantine_root: str
) -> DataFrame:
    """Write a new lake without rerun duplicates, preserving duplicates that exist in the source.

    Duplicates within one write can only come from the source, so each row keeps its maximum count from any single
    write. Hours with only one write are copied unchanged. Retained rows without a start time are written to
    `quarantine_root`. Returns write_count, rows_before and rows_after (read back from storage) per date and hour.
    """
    spark = object_rows.sparkSession
    require_disjoint_paths(spark, root, quarantine_root)
    rows = with_partition_columns(object_rows)
    write_ids = materialize(
        objects.select(
            "object_id", extract_write_id(F.col("object_name")).alias("_write")
        )
    )
    hourly_stats = materialize(_count_writes_per_hour(rows, write_ids))

    single_write_hours = hourly_stats.filter(F.col("write_count") == 1).select(
        *PARTITION_COLUMNS
    )
    single_write_rows = lookup_join(
        rows, single_write_hours, PARTITION_COLUMNS, "semi"
    ).drop("object_id")
    candidate_rows = lookup_join(rows, single_write_hours, PARTITION_COLUMNS, "anti")
    rows_with_write_id = (
        lookup_join(candidate_rows, write_ids, ["object_id"], "left")
        .drop("object_id")
        .fillna(UNKNOWN_WRITE)
    )

    lake = Lake(spark, root)
    has_start_time = F.isnotnull("start_time")
    dedup_columns = object_rows.drop("object_id").columns
    deduplicated_rows = (
        mark_rerun_duplicates(rows_with_write_id.filter(has_start_time), dedup_columns)
        .filter("_kept")
        .drop("_kept")
    )
    lake.create(single_write_rows.unionByName(deduplicated_rows))
    null_start_rows = (
        _mark_with_preaggregation(
            rows_with_write_id.filter(~has_start_time), dedup_columns
        )
        .filter("_kept")
        .drop("_kept", *PARTITION_COLUMNS)
    )
    storage.write_parquet(null_start_rows, quarantine_root)

    quarantined_rows = with_partition_columns(
        storage.read_parquet(spark, quarantine_root, null_start_rows.schema)
    )
    written_rows = (
        lake.read()
        .select(*PARTITION_COLUMNS)
        .union(quarantined_rows.select(*PARTITION_COLUMNS))
    )
    return (
        hourly_stats.unionByName(
            written_rows.withColumn("rows_after", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("write_count", "rows_before", "rows_after")
            )
        )
    )


def mark_rerun_duplicates(rows: DataFrame, dedup_columns: Sequence[str]) -> DataFrame:
    """Replace `_write` with a `_kept` flag, true for the write with the most rows in each `dedup_columns` group.

    Ties go to the write whose rows have more non-null values in the remaining columns.
    """

    def mark_without_preaggregation(df: DataFrame) -> DataFrame:
        return _mark_preferred_write(
            df.withColumn("copies", F.lit(1)), dedup_columns
        ).drop("copies")

    return transform_with_skew_handling(
        rows,
        ["start_time"],
        mark_without_preaggregation,
        lambda df: _mark_with_preaggregation(df, dedup_columns),
    )


def _count_writes_per_hour(rows: DataFrame, write_ids: DataFrame) -> DataFrame:
    file_row_counts = rows.groupBy("object_id", *PARTITION_COLUMNS).count()
    return (
        file_row_counts.join(write_ids, "object_id", "left")
        .fillna(UNKNOWN_WRITE)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count_distinct("_write").alias("write_count"),
            F.sum("count").alias("rows_before"),
        )
    )


def _mark_with_preaggregation(
    rows: DataFrame, dedup_columns: Sequence[str]
) -> DataFrame:
    return expand_copies(_mark_preferred_write(count_copies(rows), dedup_columns))


def _mark_preferred_write(rows: DataFrame, dedup_columns: Sequence[str]) -> DataFrame:
    dedup_window = Window.partitionBy(*dedup_columns).orderBy("_write")
    write_window = dedup_window.rangeBetween(Window.currentRow, Window.currentRow)
    non_null_count = sum(
        (F.isnotnull(name).cast("int") for name in rows.drop(*dedup_columns).columns),
        F.lit(0),
    )
    priority = F.struct(
        F.sum("copies").over(write_window),
        F.max(non_null_count).over(write_window),
        "_write",
    )
    max_priority = F.max("_claim").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        rows.withColumn("_claim", priority)
        .withColumn("_kept", F.col("_claim") == max_priority)
        .drop("_write", "_claim")
    )
