"""Catalog operations for a lake's external table. The table doesn't own its data, so no files are modified."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.schema import PARTITION_COLUMNS
from tripmart.session import session_settings
from tripmart.sources import storage
from tripmart.sources.lake import DATA_FILE_GLOB, Lake
from tripmart.sources.scratch import new_scratch_name

PARTITIONS_PER_STATEMENT = 1000

_MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"


class NotExternalError(ValueError):
    """Raised when a name refers to a view, or to a managed table whose data would be deleted on drop."""


@dataclass(frozen=True)
class TableName:
    """A fully qualified, three-part table name."""

    catalog: str
    database: str
    table: str

    @classmethod
    def resolve(cls, spark: SparkSession, name: str) -> TableName:
        """Qualify `[[catalog.]database.]table` using the session's current catalog and database."""
        if not re.fullmatch(r"[\w-]+(\.[\w-]+){0,2}", name, re.ASCII):
            raise ValueError(
                f"not a table name of the form [[catalog.]database.]table: {name!r}"
            )
        parts = name.split(".")
        current_namespace = [
            spark.catalog.currentCatalog(),
            spark.catalog.currentDatabase(),
        ]
        return cls(*current_namespace[: 3 - len(parts)], *parts)

    def __str__(self) -> str:
        return f"`{self.catalog}`.`{self.database}`.`{self.table}`"


@dataclass(frozen=True)
class _TableDefinition:
    """Metadata that, when changed, requires recreating the table rather than refreshing it."""

    provider: str
    location: str
    columns: tuple[tuple[str, str], ...]
    partition_columns: tuple[str, ...]
    tracks_partitions: bool


def plan_table_action(spark: SparkSession, name: TableName) -> str:
    """Return 'create' if the table doesn't exist, else 'update'. Raise `NotExternalError` if it isn't external."""
    if not spark.catalog.tableExists(str(name)):
        return "create"
    table_type = _describe_table(spark, name)["type"]
    if table_type != "EXTERNAL":
        raise NotExternalError(
            f"refusing to replace {name}, which is of type {table_type}"
        )
    return "update"


def choose_partition_source(
    spark: SparkSession, root: str, has_stray_files: bool
) -> str:
    """Choose the source for the table's partition discovery: 'catalog', 'folders' or 'stream log'.

    The catalog is preferred because partitions are pruned before listing. However, Spark ignores `pathGlobFilter`
    on such tables, so a lake with non-data files falls back to listing all directories and reading only `*.parquet`.
    """
    if Lake(spark, root).is_streamed():
        return "stream log"
    return (
        "catalog"
        if spark.conf.get(_MANAGE_PARTITIONS_CONF) == "true" and not has_stray_files
        else "folders"
    )


def define_table(
    spark: SparkSession,
    name: TableName,
    root: str,
    schema: StructType,
    partitions: Collection[str] | None,
) -> None:
    """Create or update the external table.

    The catalog tracks `partitions` unless it is None. An update adds and drops only the partitions that differ.
    """
    location = storage.qualify_path(spark, root)
    wanted = _TableDefinition(
        "parquet",
        location,
        _column_types(schema),
        PARTITION_COLUMNS,
        partitions is not None,
    )
    if plan_table_action(spark, name) == "create":
        _create_table(spark, name, schema, wanted, partitions)
    elif _get_table_definition(spark, name) == wanted:
        _sync_partitions(spark, name, partitions)
    else:
        # ALTER TABLE would leave existing partitions pointing at the old location. Create a staging table first,
        # so the existing table is preserved if the catalog rejects the new definition.
        staging_table = replace(name, table=new_scratch_name("successor"))
        _create_table(spark, staging_table, schema, wanted, partitions)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO `{name.database}`.`{name.table}`"
        )
    spark.catalog.refreshTable(str(name))


def read_registered_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table registered in the catalog."""
    return spark.table(str(TableName.resolve(spark, table)))


def read_days_directly(
    spark: SparkSession, table: str, days: Collection[dt.date]
) -> DataFrame | None:
    """Read `days` directly from their partition directories to avoid listing the whole lake.

    Return None unless `table` is an external lake table whose partitions aren't tracked by the catalog.
    """
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        return None
    definition = _get_table_definition(spark, table)
    if definition.tracks_partitions or (
        definition.provider,
        definition.partition_columns,
    ) != ("parquet", PARTITION_COLUMNS):
        return None
    return Lake(spark, definition.location).read(
        get_registered_schema(spark, table), days
    )


def get_registered_schema(spark: SparkSession, name: TableName | str) -> StructType:
    """Return a table's schema from the catalog without listing any directories."""
    return StructType.fromDDL(
        ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in _get_table_definition(spark, name).columns
        )
    )


def _describe_table(spark: SparkSession, name: TableName | str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _column_types(schema: StructType) -> tuple[tuple[str, str], ...]:
    return tuple((field.name, field.dataType.simpleString()) for field in schema)


def _get_table_definition(
    spark: SparkSession, name: TableName | str
) -> _TableDefinition:
    metadata = _describe_table(spark, name)
    column_rows = spark.sql(f"DESCRIBE TABLE {name}").take(len(metadata["columns"]))
    return _TableDefinition(
        provider=metadata.get("provider", "").lower(),
        location=metadata["location"],
        columns=tuple((column.col_name, column.data_type) for column in column_rows),
        partition_columns=tuple(metadata.get("partition_columns", ())),
        tracks_partitions=metadata.get("partition_provider") == "Catalog",
    )


def _create_table(
    spark: SparkSession,
    name: TableName,
    schema: StructType,
    wanted: _TableDefinition,
    partitions: Collection[str] | None,
) -> None:
    """Create the table and register its partitions, dropping the table on failure."""
    # Spark discards the declared schema of a table created over a streaming sink's log, but keeps it on SET LOCATION.
    is_streamed = Lake(spark, wanted.location).is_streamed()
    initial_location = (
        storage.join(wanted.location, new_scratch_name("_nowhere"))
        if is_streamed
        else wanted.location
    )
    with session_settings(
        spark, {_MANAGE_PARTITIONS_CONF: str(wanted.tracks_partitions).lower()}
    ):
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (pathGlobFilter '{DATA_FILE_GLOB}') "
            f"PARTITIONED BY ({', '.join(wanted.partition_columns)}) LOCATION {_quote_sql_string(initial_location)}"
        )
    try:
        if is_streamed:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(wanted.location)}"
            )
        _sync_partitions(spark, name, partitions)
    except BaseException:
        spark.sql(f"DROP TABLE {name}")
        raise


def _sync_partitions(
    spark: SparkSession, name: TableName, partitions: Collection[str] | None
) -> None:
    if partitions is None:
        return
    existing = {folder for (folder,) in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for action, separator, folders in (
        ("DROP", ", ", existing - {*partitions}),
        ("ADD", " ", {*partitions} - existing),
    ):
        clauses = [_partition_clause(folder) for folder in sorted(folders)]
        for offset in range(0, len(clauses), PARTITIONS_PER_STATEMENT):
            batch_sql = separator.join(
                clauses[offset : offset + PARTITIONS_PER_STATEMENT]
            )
            spark.sql(f"ALTER TABLE {name} {action} {batch_sql}")


def _partition_clause(folder: str) -> str:
    partition_spec = (part.split("=", 1) for part in folder.split("/"))
    return f"PARTITION ({', '.join(f'`{column}` = {_quote_sql_string(value)}' for column, value in partition_spec)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
