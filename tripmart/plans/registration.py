"""Validate a lake and publish it as an external table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.schema import DECLARED_SCHEMA
from tripmart.session import limit_listing_parallelism
from tripmart.sources.catalog import (
    TableName,
    define_table,
    choose_partition_source,
    plan_table_action,
    read_registered_table,
    get_registered_schema,
)
from tripmart.sources.footers import write_footer_cache, scan_footers
from tripmart.sources.lake import summarize_partitions
from tripmart.sources.scratch import materialize
from tripmart.sources.validation import InvalidLakeError, validate_footers

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSummary:
    """The result of a registration: the action ('create' or 'update'), the table's name parts, and its size.

    The `*_checked` counts cover only the files that this call opened. `partitions_from` is 'catalog', 'folders' or
    'stream log'; see `choose_partition_source`.
    """

    action: str
    project: str
    dataset_id: str
    table_id: str
    num_rows: int
    num_bytes: int
    num_files: int
    num_partitions: int
    files_checked: int
    rows_checked: int
    partitions_checked: int
    stray_files: int
    partitions_from: str


def register(
    spark: SparkSession,
    table: str,
    root: str,
    schema: StructType = DECLARED_SCHEMA,
    dry_run: bool = False,
    remember: bool = True,
    bad_files_output: str | None = None,
) -> TableSummary:
    """Validate the lake at `root`, then create or update the external table over it.

    An update adds new files and partitions, drops deleted ones, and applies any change of schema or location.
    A lake that doesn't exist yet produces an empty table. A dry run validates and reports what the table would
    contain, but changes nothing. If validation fails, the catalog is left unchanged.

    With `remember`, file footers are cached in the lake, so only new and changed files are opened and the totals
    stay exact. Without it (e.g. for a read-only lake), every file is opened and no cache is written.
    """
    name = TableName.resolve(spark, table)
    action = plan_table_action(spark, name)
    footers = scan_footers(spark, root, only_new=remember)
    if remember and not dry_run:
        footers = write_footer_cache(footers, root)
    validation = validate_footers(footers, root, schema, bad_files_output)
    if not validation.may_register:
        raise InvalidLakeError(validation)

    partition_source = choose_partition_source(
        spark, root, has_stray_files=validation.stray_file_count > 0
    )
    if partition_source == "folders" and validation.stray_file_count:
        logger.warning(
            "Queries on %s list the whole lake while it has %d stray files",
            name,
            validation.stray_file_count,
        )
    if not dry_run:
        define_table(
            spark,
            name,
            root,
            schema,
            validation.partitions if partition_source == "catalog" else None,
        )
    logger.info(
        "%s %s %s with %d rows",
        "Would" if dry_run else "Did",
        action,
        name,
        validation.num_rows,
    )
    return TableSummary(
        action,
        name.catalog,
        name.database,
        name.table,
        num_rows=validation.num_rows,
        num_bytes=validation.num_bytes,
        num_files=validation.num_files,
        num_partitions=len(validation.partitions),
        files_checked=validation.files_checked,
        rows_checked=validation.rows_checked,
        partitions_checked=validation.partitions_checked,
        stray_files=validation.stray_file_count,
        partitions_from=partition_source,
    )


def resolve_table_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's schema, or the declared schema for a new table. Raise if the name can't be registered."""
    name = TableName.resolve(spark, table)
    return (
        get_registered_schema(spark, name)
        if plan_table_action(spark, name) == "update"
        else DECLARED_SCHEMA
    )


@contextmanager
def keeping_table(spark: SparkSession, table: str | None, root: str) -> Iterator[None]:
    """Check that `table` can be registered before a lake write, and register it afterwards. No-op if it is None."""
    schema = None if table is None else resolve_table_schema(spark, table)
    yield
    if table is not None:
        register(spark, table, root, schema)


def summarize_registered_table(spark: SparkSession, table: str) -> DataFrame:
    """Return hourly row counts, distinct trips and mean duration, materialized so later writes don't affect them."""
    mean_duration = F.avg("duration_minutes").alias("average_duration_minutes")
    with limit_listing_parallelism(spark):
        return materialize(
            summarize_partitions(read_registered_table(spark, table), mean_duration)
        )
