"""The data lake: Parquet files partitioned as `date=YYYY-MM-DD/hour=HH` by the trip's UTC start time.

Executors write directly to the lake, and old files are deleted only by Spark's overwrite. Plain Parquet has no
transactions, so a lake must have a single writer at a time. In-place rewrites go through a journal inside the
lake, since those rows have no other copy, and every write first replays any journal left by an interrupted rewrite.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import parse_day, zero_pad_hour, utc_day, utc_hour
from tripmart.functions.object_names import DATA_SUFFIX
from tripmart.schema import (
    DECLARED_FIELDS,
    DECLARED_SCHEMA,
    PARTITION_COLUMNS,
    PARTITION_FIELDS,
)
from tripmart.session import (
    to_struct_type,
    limit_listing_parallelism,
    session_settings,
    create_small_dataframe,
)
from tripmart.sources import storage
from tripmart.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

DATA_FILE_GLOB = f"*{DATA_SUFFIX}"
JOURNAL_FOLDER = "_rewrites"
# Holds a marker file named YYYY-MM for each archived month.
ARCHIVED_FOLDER = "_archived"
# The streaming file sink's log of committed files. When it exists, Spark reads only the files it lists.
STREAM_LOG_FOLDER = "_spark_metadata"

# Limit the size of journal files, since the task that publishes one has to sort its rows.
ROWS_PER_JOURNAL_FILE = 500_000
# If a rewrite would average fewer rows per file than this, compacting the files is worth a shuffle.
MIN_ROWS_PER_FILE = 10_000

_ROWS = "rows"
_READY = "ready"
_PUBLISHED = "published"
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "4g"}

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Marker files that a successful write leaves next to its data.
_SUCCESS_MARKERS = ("_SUCCESS", "._SUCCESS.crc")


def with_partition_columns(trips: DataFrame) -> DataFrame:
    """Add `date` and zero-padded `hour` columns derived from the trip's start time, keeping all rows and columns."""
    return trips.withColumns(
        {"date": utc_day("start_time"), "hour": zero_pad_hour(utc_hour("start_time"))}
    )


def to_lake_rows(trips: DataFrame) -> DataFrame:
    """Drop trips with a null start time and add the partition columns."""
    return with_partition_columns(trips.filter(F.isnotnull("start_time")))


def collect_distinct_dates(df: DataFrame) -> list[dt.date | None]:
    """Return the distinct `date` values, sorted with null last. Dates are low-cardinality, so safe to collect."""
    return sorted((row.date for row in df.select("date").distinct().collect()), key=str)


def month_of_date() -> Column:
    """Return the month of `date` as YYYY-MM."""
    return F.substring_index(F.col("date").cast("string"), "-", 2)


def date_in(days: Collection[dt.date | None]) -> Column:
    """Return a null-safe predicate for whether `date` is in `days`."""
    return F.when(F.isnull("date"), None in days).otherwise(
        F.col("date").isin([day for day in days if day])
    )


def summarize_partitions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, distinct trip count and any `extra_aggs` for each date and hour partition."""
    return df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        *extra_aggs,
    )


def require_disjoint_paths(spark: SparkSession, root: str, other_path: str) -> None:
    """Raise ValueError if either path contains the other, since readers would mix up the two tables."""
    root_prefix, other_prefix = (
        storage.qualify_path(spark, path).rstrip("/") + "/"
        for path in (root, other_path)
    )
    if root_prefix.startswith(other_prefix) or other_prefix.startswith(root_prefix):
        raise ValueError(f"{other_path} must lie outside the lake at {root}")


def day_folder(day: dt.date | None) -> str:
    """Return the partition directory name for `day`."""
    return f"date={day.isoformat() if day else _NULL_PARTITION_VALUE}"


@dataclass(frozen=True)
class Lake:
    """A partitioned Parquet table at `root`, on any file system that Spark can access.

    DataFrames to be written must already have the `partition_by` columns (see `to_lake_rows`). Methods that take
    days require `date` to be a partition column. A partition is identified by its relative path, such as
    "date=2024-01-05/hour=07".
    """

    spark: SparkSession
    root: str
    partition_by: tuple[str, ...] = PARTITION_COLUMNS

    @classmethod
    def by_day(cls, spark: SparkSession, root: str) -> Lake:
        """Return a table partitioned by date only, for summaries and other data with low daily volume."""
        return cls(spark, root, ("date",))

    def is_empty(self) -> bool:
        """Return True if no data has been published yet, ignoring temporary directories of incomplete writes."""
        return all(
            name.startswith(("_", "."))
            for name in storage.list_folder(self.spark, self.root)
        )

    def is_streamed(self) -> bool:
        """Return True if the lake is a streaming sink, whose metadata log determines which files are read."""
        return storage.exists(self.spark, storage.join(self.root, STREAM_LOG_FOLDER))

    def days(self) -> list[dt.date]:
        """Return the valid dates that have a partition directory, in order."""
        days = []
        for name in storage.list_folder(self.spark, self.root):
            with suppress(ValueError):
                days.append(parse_day(name.partition("date=")[2]))
        return days

    def archived_months(self) -> list[str]:
        """Return the archived months as YYYY-MM. Reloading them would create duplicates in the archive."""
        names = storage.list_folder(
            self.spark, storage.join(self.root, ARCHIVED_FOLDER)
        )
        return [name for name in names if not name.startswith(".")]

    def mark_archived(self, months: Iterable[str]) -> None:
        """Write the marker files that add `months` to `archived_months`."""
        for month in set(months).difference(self.archived_months()):
            storage.write_text(
                self.spark, storage.join(self.root, ARCHIVED_FOLDER, month)
            )

    def is_open(self) -> Column:
        """Return a predicate matching rows whose `date` is not in an archived month."""
        months = self.archived_months()
        return ~month_of_date().isin(months) if months else F.lit(True)

    def read(
        self,
        schema: StructType | str = DECLARED_SCHEMA,
        days: Iterable[dt.date | None] | None = None,
        hours: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read with an explicit schema: extra columns are ignored and missing ones are null.

        Only files ending in `.parquet` are read. Partitions outside `days` are not listed, and those outside
        `hours` are not scanned. A lake that was never written returns an empty DataFrame.
        """
        df = self._read(None if days is None else map(day_folder, days), schema)
        return (
            df
            if hours is None
            else df.filter(F.col("hour").isin([f"{hour:02d}" for hour in hours]))
        )

    def read_inferred(self, days: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Read with the merged schema of all files: declared columns first, then the others sorted by name.

        Schema merging runs as a Spark job and fails on conflicting types; `validate_lake` reports the conflicts.
        If there are no files to infer a schema from, the result has the declared columns.
        """
        return self._read(None if days is None else map(day_folder, days), None)

    def read_partitions(
        self, partitions: Collection[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given partitions, inferring the schema if `schema` is None. Other days are not listed."""
        depth = len(self._day_columns)
        df = self._read(
            {"/".join(partition.split("/")[:depth]) for partition in partitions}, schema
        )
        are_whole_days = all(partition.count("/") < depth for partition in partitions)
        return df if are_whole_days else df.filter(self.lies_in(partitions))

    def partition_name(self) -> Column:
        """Return a column with each row's partition path."""
        return _partition_path(self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition paths of `df`. Partition keys are low-cardinality, so safe to collect."""
        partition_values = df.select(*self.partition_by).distinct()
        return sorted(
            name for (name,) in partition_values.select(self.partition_name()).collect()
        )

    def lies_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in `partitions`. Filtering a read with it enables partition pruning."""
        return self.partition_name().isin(list(partitions))

    def create(self, df: DataFrame) -> None:
        """Write a new lake. Raise FileExistsError if the root already contains data."""
        if not self.is_empty():
            raise FileExistsError(self.root)
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. This is not idempotent: repeating a batch duplicates its rows."""
        self.prepare_for_writing()
        _write_partitioned(df, self.root, self.partition_by, "append")

    def replace_day(self, df: DataFrame, day: dt.date) -> None:
        """Overwrite `day` with `df`, whose rows must all belong to that day. Other days are unaffected."""
        self.prepare_for_writing()
        if self._existing([day_folder(day)]):
            self.replace_days(df, [day])
        else:
            self._replace_folder(df, day_folder(day))

    def replace_days(
        self, df: DataFrame, days: Collection[dt.date | None] = ()
    ) -> None:
        """Overwrite every day present in `df`, and truncate any of `days` for which it has no rows.

        A single dynamic partition overwrite handles any number of days, but leaves stale hour partitions that
        have no new rows. The few days with stale hours are therefore staged and then overwritten in full. In both
        cases no old file is deleted until `df` is fully computed, so a source failure causes no data loss.
        """
        self.prepare_for_writing()
        if self.is_empty():
            self.append(df)
            return
        new_hours = self._hours_by_day(df) if days or self._hour_columns else {}
        stale_days = self._days_with_leftovers(new_hours, days)
        if not stale_days:
            self._overwrite(df)
            return
        day_path = _partition_path(self._day_columns)
        with scratch_scope(self.spark):
            staged_df = materialize(
                df.withColumn("_day", day_path).filter(F.col("_day").isin(stale_days)),
                ("_day",),
            )
            if new_hours.keys() - stale_days:
                self._overwrite(df.filter(~day_path.isin(stale_days)))
            for folder in stale_days:
                self._replace_folder(
                    staged_df.filter(F.col("_day") == folder).drop("_day"), folder
                )

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite `partitions` with `df`, truncating those with no new rows. Other partitions are unaffected.

        `df` must come from outside the lake, so that an interrupted job can safely be rerun.
        """
        self.prepare_for_writing()
        self._replace(df, partitions, self._overwrite)

    def rewrite_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Like `replace_partitions`, but for a `df` read from this lake after `prepare_for_writing`.

        Rows are written to the journal first and published from there, so an interruption at any point loses no
        data. Rows that are already clustered by partition in large groups are published without a shuffle.
        """
        with storage.own_folder(
            self.spark, storage.join(self.root, JOURNAL_FOLDER)
        ) as journal_dir:
            storage.write_parquet(
                df,
                storage.join(journal_dir, _ROWS),
                maxRecordsPerFile=str(ROWS_PER_JOURNAL_FILE),
            )
            storage.write_text(
                self.spark,
                storage.join(journal_dir, _READY),
                json.dumps(sorted(partitions)),
            )
            self._publish(journal_dir)

    def clear_days(self, days: Iterable[dt.date]) -> None:
        """Truncate the partitions of the given days."""
        self.prepare_for_writing()
        for folder in self._existing(map(day_folder, days)):
            self._clear(folder)

    def prepare_for_writing(self) -> None:
        """Recover any interrupted rewrite. Replaying its journal after a newer write would undo that write."""
        if self.is_streamed():
            raise ValueError(
                f"the lake at {self.root} belongs to a stream, whose readers would miss other writes"
            )
        journal_root = storage.join(self.root, JOURNAL_FOLDER)
        for name in storage.list_folder(self.spark, journal_root):
            journal_dir = storage.join(journal_root, name)
            if storage.exists(self.spark, storage.join(journal_dir, _READY)):
                logger.warning(
                    "Finishing the interrupted rewrite in %s, which may be deleted afterwards",
                    journal_dir,
                )
                self._publish(journal_dir)

    @property
    def _day_columns(self) -> tuple[str, ...]:
        columns = self.partition_by
        return columns[: columns.index("date") + 1] if "date" in columns else columns

    @property
    def _hour_columns(self) -> tuple[str, ...]:
        return self.partition_by[len(self._day_columns) :]

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.option("pathGlobFilter", DATA_FILE_GLOB)
        return (
            reader.option("basePath", self.root)
            if storage.exists(self.spark, self.root)
            else reader
        )

    def _read(
        self, folders: Iterable[str] | None, schema: StructType | str | None
    ) -> DataFrame:
        if folders is None:
            paths = [self.root] if storage.exists(self.spark, self.root) else []
        elif self.is_streamed():
            # Read from the root, since a day's directory may also contain files from uncommitted batches.
            return self._read(None, schema).filter(
                _partition_path(self._day_columns).isin(list(folders))
            )
        else:
            paths = [
                storage.join(self.root, folder) for folder in self._existing(folders)
            ]
        if schema is not None and not paths:
            return create_small_dataframe(self.spark, [], schema)
        with limit_listing_parallelism(self.spark):
            if schema is None:
                return self._infer(paths)
            return _with_padded_hour(
                self._reader().schema(schema).parquet(*paths)
            ).select(to_struct_type(schema).names)

    def _infer(self, paths: list[str]) -> DataFrame:
        try:
            df = self._reader().option("mergeSchema", "true").parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            types = {field.name: field.dataType for field in PARTITION_FIELDS}
            null_partition_cols = {
                name: F.lit(None).cast(types.get(name, "void"))
                for name in self.partition_by
            }
            return create_small_dataframe(
                self.spark, [], StructType(DECLARED_FIELDS)
            ).withColumns(null_partition_cols)
        declared_cols = [
            field.name for field in DECLARED_FIELDS if field.name in df.columns
        ]
        extra_cols = sorted(set(df.columns) - {*declared_cols, *self.partition_by})
        partition_cols = [
            F.col(name).cast("date") if name == "date" else name
            for name in self.partition_by
        ]
        return _with_padded_hour(df).select(
            *declared_cols, *extra_cols, *partition_cols
        )

    def _existing(self, folders: Iterable[str]) -> list[str]:
        """Return the subset of `folders` that exist, listing each parent directory only once."""
        names_by_parent = defaultdict(set)
        for folder in folders:
            parent, slash, name = folder.rpartition("/")
            names_by_parent[parent + slash].add(name)
        return sorted(
            parent + name
            for parent, names in names_by_parent.items()
            for name in names.intersection(
                storage.list_folder(self.spark, storage.join(self.root, parent))
            )
        )

    def _publish(self, journal_dir: str) -> None:
        ready_marker = storage.join(journal_dir, _READY)
        df = self.spark.read.parquet(storage.join(journal_dir, _ROWS))
        self._replace(
            df,
            json.loads(storage.read_text(self.spark, ready_marker)),
            self._overwrite_from_journal,
        )
        storage.move(self.spark, ready_marker, storage.join(journal_dir, _PUBLISHED))

    def _replace(
        self,
        df: DataFrame,
        partitions: Collection[str],
        overwrite: Callable[[DataFrame], None],
    ) -> None:
        non_empty_partitions = self.partitions_of(df)
        if non_empty_partitions:
            overwrite(df)
        # Also clear unpadded directories, since readers treat hour=7 as part of hour=07.
        unpadded_partitions = (
            re.sub(r"/hour=0(\d)$", r"/hour=\1", partition) for partition in partitions
        )
        for folder in self._existing(
            {*partitions, *unpadded_partitions}.difference(non_empty_partitions)
        ):
            self._clear(folder)

    def _clear(self, folder: str) -> None:
        """Truncate a partition by overwriting it with no rows. The write is partitioned, so it creates no file."""
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        empty_df = self.spark.range(0).withColumn("part", F.col("id"))
        storage.write_parquet(
            empty_df, storage.join(self.root, folder), "overwrite", ("part",), **options
        )

    def _overwrite(self, df: DataFrame) -> None:
        _write_partitioned(
            df,
            self.root,
            self.partition_by,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def _overwrite_from_journal(self, df: DataFrame) -> None:
        """Split each journal file by partition without a shuffle, or rebalance if that would create small files."""
        rows_per_output_file = df.groupBy(
            df.metadataColumn("_metadata").file_name, *self.partition_by
        ).count()
        if rows_per_output_file.agg(F.avg("count")).first()[0] < MIN_ROWS_PER_FILE:
            self._overwrite(df)
            return
        with session_settings(self.spark, _ONE_FILE_PER_TASK):
            storage.write_parquet(
                df,
                self.root,
                "overwrite",
                self.partition_by,
                partitionOverwriteMode="dynamic",
            )

    def _replace_folder(self, df: DataFrame, folder: str) -> None:
        output_df = df.drop(*self._day_columns)
        location = storage.join(self.root, folder)
        _write_partitioned(
            output_df,
            location,
            self._hour_columns,
            "overwrite",
            partitionOverwriteMode="static",
        )

    def _hours_by_day(self, df: DataFrame) -> dict[str, set[str]]:
        """Map each day directory that `df` would be written to, to its hour directories."""
        partitions = df.select(*self.partition_by).distinct()
        new_hours = defaultdict(set)
        for day, hour in partitions.select(
            _partition_path(self._day_columns), _partition_path(self._hour_columns)
        ).collect():
            new_hours[day].add(hour)
        return new_hours

    def _days_with_leftovers(
        self, new_hours: dict[str, set[str]], days: Iterable[dt.date | None]
    ) -> list[str]:
        """Return the day directories that would still contain stale data after a dynamic overwrite of `new_hours`."""
        days_to_clear = {day_folder(day) for day in days} - new_hours.keys()
        candidate_days = (
            days_to_clear | new_hours.keys() if self._hour_columns else days_to_clear
        )

        def has_stale_data(folder: str) -> bool:
            existing_entries = storage.list_folder(
                self.spark, storage.join(self.root, folder)
            )
            return not {*existing_entries} <= {
                *new_hours.get(folder, ()),
                *_SUCCESS_MARKERS,
            }

        return sorted(filter(has_stale_data, candidate_days))


def _write_partitioned(
    df: DataFrame,
    location: str,
    partition_by: tuple[str, ...],
    mode: str,
    **options: str,
) -> None:
    # Rebalancing writes one file for a typical partition and splits a skewed partition across multiple tasks.
    storage.write_parquet(
        df.hint("rebalance", *partition_by), location, mode, partition_by, **options
    )


def _partition_path(columns: tuple[str, ...]) -> Column:
    segments = [
        F.concat(
            F.lit(f"{c}="),
            F.coalesce(F.col(c).cast("string"), F.lit(_NULL_PARTITION_VALUE)),
        )
        for c in columns
    ]
    return F.concat_ws("/", *segments)


def _with_padded_hour(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("hour", zero_pad_hour(F.col("hour")))
        if "hour" in df.columns
        else df
    )
