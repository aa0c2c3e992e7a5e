"""Column expressions for parsing and building object paths in the data lake."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.clock import zero_pad_hour, utc_day, utc_hour

LAKE_PREFIX = "trips/"
DATA_SUFFIX = ".parquet"

_DAY_FOLDER = "date=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/"
_HOUR_FOLDER = "hour=([01]?[0-9]|2[0-3])/"
_WRITE_ID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def is_data_file(name: Column, prefix: str = LAKE_PREFIX) -> Column:
    """Check whether the object is a Parquet file at any depth under `prefix`."""
    return name.startswith(prefix) & name.endswith(DATA_SUFFIX)


def is_hidden(name: Column) -> Column:
    """Check whether Spark's readers skip the object because a path segment starts with `_` or a dot."""
    return name.rlike(r"(\A|/)[_.]")


def extract_date(name: Column, prefix: str = LAKE_PREFIX) -> Column:
    """Extract the partition date from an object name, or null if it is missing or invalid."""
    return F.regexp_extract(name, rf"\A{re.escape(prefix)}{_DAY_FOLDER}", 1).try_cast(
        "date"
    )


def extract_partition(name: Column, prefix: str = LAKE_PREFIX) -> dict[str, Column]:
    """Extract the `date` and two-digit `hour`. Both are null unless the object is directly in an hour partition."""
    partition_pattern = rf"\A{re.escape(prefix)}{_DAY_FOLDER}{_HOUR_FOLDER}[^/]+\z"
    date = F.regexp_extract(name, partition_pattern, 1).try_cast("date")
    hour = F.when(
        date.isNotNull(), zero_pad_hour(F.regexp_extract(name, partition_pattern, 2))
    )
    return {"date": date, "hour": hour}


def parent_folder(name: Column) -> Column:
    """Return the object name up to its last slash, or an empty string if it has none."""
    return F.left(name, F.length(name) - F.length(F.substring_index(name, "/", -1)) - 1)


def build_partition_path(start_time: Column, prefix: str = LAKE_PREFIX) -> Column:
    """Build the partition path for a trip's start time, or null if the start time is null."""
    day = utc_day(start_time).cast("string")
    hour = zero_pad_hour(utc_hour(start_time))
    return F.concat(F.lit(f"{prefix}date="), day, F.lit("/hour="), hour)


def extract_write_id(name: Column) -> Column:
    """Extract the UUID that Spark puts in every file name of a write job, or null if there is none."""
    return F.regexp_substr(name, F.lit(_WRITE_ID))
