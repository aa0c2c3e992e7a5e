"""Expressions for parsing and normalizing loosely typed trip columns. None of them raises on invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_EXACT_DOUBLE = float(2**53)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Avoids `$`, which would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_station_id(station_id: Column) -> Column:
    """Parse a station id as a bigint. Return null for non-numeric text, whitespace-padded ids and forms like '12.0'."""
    return F.when(
        is_full_match(station_id, "[0-9]{1,18}"), station_id.try_cast("bigint")
    )


def normalize_plan_name(subscriber_type: Column | str) -> Column:
    """Trim and lowercase the subscription plan name, returning null if it is blank."""
    return F.nullif(F.lower(F.trim(subscriber_type)), F.lit(""))


def to_exact_bigint(value: Column) -> Column:
    """Cast a floating-point value to bigint if it is an exact integer; otherwise return null."""
    return F.when(
        (F.abs(value) <= LARGEST_EXACT_DOUBLE) & (value == F.rint(value)),
        value.try_cast("bigint"),
    )


def is_invalid_integer(value: Column) -> Column:
    """Check whether a floating-point value is neither missing (null or NaN) nor an exact integer."""
    return value.isNotNull() & ~F.isnan(value) & to_exact_bigint(value).isNull()
