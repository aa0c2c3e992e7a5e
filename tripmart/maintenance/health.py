"""Daily lake health metrics, computed from the bucket listing without reading any files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.object_names import (
    LAKE_PREFIX,
    extract_date,
    is_data_file,
    is_hidden,
    extract_partition,
    extract_write_id,
)

# A partition with multiple files is a compaction candidate if their average size is below this threshold.
SMALL_FILE_BYTES = 8 * 2**20


def lake_health_by_day(objects: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    """Return Parquet `files`, `size_bytes` and health metrics per date partition, ignoring hidden objects.

    `empty_files` are failed uploads and `misplaced_files` are outside any hour partition; both block registration.
    `stray_objects` lack a Parquet file name. `rewritten_hours` have files from multiple writes and may contain rerun
    duplicates. `fragmented_hours` are compaction candidates. Objects outside any date partition have a null date.
    """
    name = F.col("object_name")
    size = F.col("size_bytes")
    is_parquet = is_data_file(name, prefix)
    in_partition = F.isnotnull("hour")
    visible_objects = objects.filter(
        name.startswith(prefix) & ~is_hidden(F.substr(name, F.lit(len(prefix) + 1)))
    )
    hourly_stats = visible_objects.groupBy(
        extract_date(name, prefix).alias("date"),
        extract_partition(name, prefix)["hour"].alias("hour"),
    ).agg(
        F.count_if(is_parquet).alias("files"),
        F.sum(F.when(is_parquet, size).otherwise(0)).alias("size_bytes"),
        F.count_if(is_parquet & (size == 0)).alias("empty_files"),
        F.count_if(~is_parquet).alias("stray_objects"),
        F.count_distinct(
            F.when(is_parquet, F.coalesce(extract_write_id(name), F.lit("")))
        ).alias("writes"),
    )
    file_count = F.col("files")
    return hourly_stats.groupBy("date").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("files", "size_bytes", "empty_files", "stray_objects")
        ),
        F.sum(F.when(in_partition, 0).otherwise(file_count)).alias("misplaced_files"),
        F.count_if(in_partition & (F.col("writes") > 1)).alias("rewritten_hours"),
        F.count_if(
            in_partition & (file_count > 1) & (size < file_count * SMALL_FILE_BYTES)
        ).alias("fragmented_hours"),
    )
