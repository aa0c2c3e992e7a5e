"""End-to-end lake repair in a single job, with row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.object_names import (
    LAKE_PREFIX,
    is_data_file,
    is_hidden,
    extract_write_id,
)
from tripmart.maintenance.drift import (
    converted,
    quarantine_layouts,
    with_conversion_status,
)
from tripmart.maintenance.reruns import UNKNOWN_WRITE, mark_rerun_duplicates
from tripmart.maintenance.verification import RowMismatchError
from tripmart.operators.skew import lookup_join
from tripmart.plans.registration import keeping_table
from tripmart.schema import (
    DECLARED_FIELDS,
    PARTITION_COLUMNS,
    select_declared_columns_first,
)
from tripmart.sources import storage
from tripmart.sources.lake import Lake, require_disjoint_paths, with_partition_columns
from tripmart.sources.layouts import read_schema_groups
from tripmart.sources.listing import list_objects, log_object_names
from tripmart.sources.scratch import materialize

# Relative to the quarantine root. Ignored when reading the quarantined rows.
SKIPPED_FILES_FOLDER = "_skipped_files/listing"

_ROW_OUTCOME_COLUMNS = (
    "skipped_rows",
    "quarantined_rows",
    "dropped_rows",
    "table_rows",
)


def repair_lake(
    spark: SparkSession,
    source_root: str,
    root: str,
    quarantine_root: str,
    table: str | None = None,
) -> DataFrame:
    """Run `repair_and_register` on the lake at `source_root` without modifying it, and log the skipped files."""
    for output_root in (root, quarantine_root):
        require_disjoint_paths(spark, source_root, output_root)
    objects = materialize(
        list_objects(spark, source_root).filter(~is_hidden(F.col("object_name")))
    )
    report = repair_and_register(
        objects,
        read_schema_groups(spark, source_root),
        root,
        quarantine_root,
        table,
        prefix="",
    )
    log_object_names(read_skipped_files(spark, quarantine_root), "Skipped")
    return report


def repair_and_register(
    objects: DataFrame,
    schema_groups: Sequence[DataFrame],
    root: str,
    quarantine_root: str,
    table: str | None = None,
    prefix: str = LAKE_PREFIX,
) -> DataFrame:
    """Write a repaired lake to `root` from a listing and its files' rows, and register it as `table` if given.

    Empty, unlisted and non-data files are skipped; see `read_skipped_files`. Rows that can't be converted to the
    declared schema are quarantined unchanged. Rerun duplicates, matched on the declared columns, are dropped.
    The remaining rows are partitioned by start time, and any extra columns are preserved.

    Returns hourly `rows_before` and counts by outcome: skipped_rows, quarantined_rows, dropped_rows and table_rows.
    The table is registered only if these reconcile, using counts read back from the quarantine and the new lake.
    """
    spark = objects.sparkSession
    lake = Lake(objects.sparkSession, root)
    require_disjoint_paths(spark, root, quarantine_root)
    with keeping_table(spark, table, root):
        files = _classify_files(objects, schema_groups, prefix)
        valid_files = files.filter(F.isnull("reason")).select("object_id", "_write")
        validated_groups = [
            with_conversion_status(
                lookup_join(rows, valid_files, ["object_id"], "left")
            )
            for rows in schema_groups
        ]
        rows = with_partition_columns(
            _union_by_name([*map(converted, validated_groups)])
        )
        in_valid_file = F.isnotnull("_write")
        dedup_columns = [field.name for field in DECLARED_FIELDS]
        valid_rows = select_declared_columns_first(
            rows.filter(in_valid_file & (F.col("status") == "ok")).drop(
                "object_id", "status"
            )
        )
        marked_rows = materialize(mark_rerun_duplicates(valid_rows, dedup_columns))
        lake.create(marked_rows.filter("_kept").drop("_kept"))

        quarantined_groups = quarantine_layouts(
            [group.filter(in_valid_file).drop("_write") for group in validated_groups],
            quarantine_root,
        )
        skipped_files = files.filter(F.isnotnull("reason")).drop("_write")
        storage.write_parquet(
            skipped_files, storage.join(quarantine_root, SKIPPED_FILES_FOLDER)
        )
        return _build_repair_report(
            root,
            rows_before=rows,
            skipped_rows=rows.filter(~in_valid_file),
            quarantined_rows=with_partition_columns(
                _union_by_name([*map(converted, quarantined_groups)])
            ),
            dropped_rows=marked_rows.filter(~F.col("_kept")),
            table_rows=lake.read(),
        )


def read_skipped_files(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Return the files a repair skipped: object_id, object_name and reason ('unlisted', 'no_data_file' or 'empty')."""
    location = storage.join(quarantine_root, SKIPPED_FILES_FOLDER)
    return storage.read_parquet(
        spark, location, "object_id bigint, object_name string, reason string"
    )


def _classify_files(
    objects: DataFrame, schema_groups: Sequence[DataFrame], prefix: str
) -> DataFrame:
    name = F.col("object_name")
    skip_reason = (
        F.when(name.isNull(), "unlisted")
        .when(~is_data_file(name, prefix), "no_data_file")
        .when(F.col("size_bytes") <= 0, "empty")
    )
    files = objects.join(
        _union_by_name([rows.select("object_id") for rows in schema_groups]).distinct(),
        "object_id",
        "full",
    )
    classified_files = files.select(
        "object_id",
        name,
        skip_reason.alias("reason"),
        extract_write_id(name).alias("_write"),
    )
    return materialize(classified_files.fillna(UNKNOWN_WRITE))


def _build_repair_report(root: str, **rows_by_metric: DataFrame) -> DataFrame:
    tagged_rows = _union_by_name(
        [
            rows.select(*PARTITION_COLUMNS, F.lit(name).alias("tag"))
            for name, rows in rows_by_metric.items()
        ]
    )
    counts = (F.count_if(F.col("tag") == name).alias(name) for name in rows_by_metric)
    report = materialize(tagged_rows.groupBy(*PARTITION_COLUMNS).agg(*counts))
    if mismatch := report.filter(
        F.col("rows_before") != sum(map(F.col, _ROW_OUTCOME_COLUMNS))
    ).first():
        raise RowMismatchError(
            f"the repair into {root} doesn't account for every row: {mismatch.asDict()}"
        )
    return report


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
