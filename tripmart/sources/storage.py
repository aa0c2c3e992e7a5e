"""Directory-level operations on any file system that Spark can access. This module does not process trip data."""

from __future__ import annotations

import io
import re
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import to_struct_type, session_defaults, create_small_dataframe

# Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Partitioned writes have per-directory overhead, so keep even small batches spread across tasks.
PARTITIONED_WRITE_DEFAULTS = WRITE_DEFAULTS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b"
}

# Parquet drops a column's statistics, including its null count, if its min or max string is very long.
_TRUNCATE_STATISTICS_OPTIONS = {"parquet.statistics.truncate.length": "64"}
# On a mounted disk, Hadoop would write a `.crc` file for every data file. Parquet pages already have checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Maps Arrow S3 options to the corresponding Hadoop S3A config key suffixes.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
# If any of these is set, the access keys alone may be able to list files but not read them.
_S3_UNSUPPORTED_SETTINGS = (
    "assumed.role.arn",
    "encryption.algorithm",
    "server-side-encryption-algorithm",
)


def join(root: str, *names: str) -> str:
    """Append path segments to the path or URI `root`."""
    return "/".join([root.rstrip("/"), *names])


def glob_escaped_path(root: str, name: str) -> str:
    """Join `name` to `root`, escaping its glob characters so that Spark readers treat it literally."""
    return join(root, re.sub(r"([\\*?\[\]{}])", r"\\\1", name))


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so that equivalent paths compare equal."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def arrow_location(spark: SparkSession, folder: str) -> tuple[FileSystem, str] | None:
    """Return an Arrow file system and path for reading `folder` in Python tasks, or None if Arrow can't access it."""
    uri = re.sub(r"^s3[an]:", "s3:", _resolve_mount_target(spark, folder))
    uri = re.sub(r"^file:(//(?=/))?", "", uri)
    for connect in (partial(_s3_filesystem_from_conf, spark), FileSystem.from_uri):
        with suppress(pa.ArrowException, OSError, ImportError):
            if fs_and_path := connect(uri):
                file_system, path = fs_and_path
                file_system.get_file_info(FileSelector(path))
                return file_system, path
    return None


def _resolve_mount_target(spark: SparkSession, folder: str) -> str:
    """Resolve a ViewFS directory to its target URI. One with nested mounts has no single target and keeps its URI."""
    uri = qualify_path(spark, folder)
    if not uri.startswith("viewfs:") or not exists(spark, folder):
        return uri
    file_system, path = _get_fs_and_path(spark, folder)
    mounts = (
        file_system.makeQualified(mount.getMountedOnPath()).toString()
        for mount in file_system.getMountPoints()
    )
    return (
        uri
        if any(mount.startswith(join(uri, "")) for mount in mounts)
        else file_system.resolvePath(path).toString()
    )


def _s3_filesystem_from_conf(
    spark: SparkSession, uri: str
) -> tuple[FileSystem, str] | None:
    """Return an S3 file system and path based on the Hadoop config, or None if it has no usable keys for `uri`."""
    if not uri.startswith("s3://"):
        return None
    path = uri.removeprefix("s3://").rstrip("/")
    conf = spark._jsc.hadoopConfiguration()

    def get_setting(name: str) -> str | None:
        return (
            conf.get(f"fs.s3a.bucket.{path.split('/')[0]}.{name}")
            or conf.get(f"fs.s3a.{name}")
            or None
        )

    options = {option: get_setting(name) for option, name in _S3_OPTIONS.items()}
    if not (options["access_key"] and options["secret_key"]) or any(
        map(get_setting, _S3_UNSUPPORTED_SETTINGS)
    ):
        return None
    if not (options["region"] or options["endpoint_override"]):
        options["region"] = pa.fs.resolve_s3_region(path.split("/")[0])
    scheme = "http" if get_setting("connection.ssl.enabled") == "false" else "https"
    return pa.fs.S3FileSystem(scheme=scheme, **options), path


class RemoteFile(io.RawIOBase):
    """A seekable reader that uses Hadoop range reads for files that Arrow can't open. Works only on the driver."""

    def __init__(self, spark: SparkSession, location: str, size: int) -> None:
        self._stream = None
        self._size = size
        self._position = 0
        with _as_os_error():
            file_system, path = _get_fs_and_path(spark, location)
            self._stream = file_system.open(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: bytearray) -> int:
        with _as_os_error():
            self._stream.seek(self._position)
            content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        if self._stream is not None and not self.closed:
            self._stream.close()
        super().close()


@contextmanager
def _as_os_error() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.toString()) from error


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a small text or marker file. The file must not already exist."""
    folder, name = location.rsplit("/", 1)
    temp_path = join(folder, f".{name}.draft")
    file_system, path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a text file written by `write_text`."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory under `parent`, and delete it if the block succeeds.

    This is the library's only explicit delete. On failure the directory is kept for debugging, or so that
    the next run can complete the operation recorded in it.
    """
    folder = join(parent, f"run-{uuid.uuid4().hex}")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    yield folder
    file_system.delete(path, True)


def write_parquet(
    rows: DataFrame,
    location: str,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
    **options: str,
) -> None:
    """Write Parquet with the library's standard write settings."""
    spark = rows.sparkSession
    # A unique attempt ID isolates the staging directory, so task output left by a killed job is not committed too.
    attempt_conf = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
    writer = (
        rows.write.mode(mode)
        .partitionBy(*partition_by)
        .options(**writer_options(spark), **attempt_conf, **options)
    )
    with session_defaults(
        spark, PARTITIONED_WRITE_DEFAULTS if partition_by else WRITE_DEFAULTS
    ):
        writer.parquet(location)


def writer_options(spark: SparkSession) -> dict[str, str]:
    """Return options shared by batch and streaming writers, without overriding the cluster's `fs.file.impl`."""
    return _TRUNCATE_STATISTICS_OPTIONS | (
        {}
        if spark._jsc.hadoopConfiguration().get("fs.file.impl")
        else _NO_CHECKSUM_OPTIONS
    )


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read only the columns in `schema`. Return an empty DataFrame if `location` does not exist."""
    if not exists(spark, location):
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(location).select(to_struct_type(schema).names)
    )
