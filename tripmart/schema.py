"""The declared schema of the trip table, and the schemas of related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripmart.functions.cleaning import to_exact_bigint
from tripmart.functions.clock import parse_utc_timestamp


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The table's declared trip columns. end_station_id is a string because it isn't always numeric.
DECLARED_FIELDS = _build_fields(
    trip_id=StringType(),
    subscriber_type=StringType(),
    bikeid=StringType(),
    start_time=TimestampType(),
    start_station_id=LongType(),
    start_station_name=StringType(),
    end_time=TimestampType(),
    end_station_id=StringType(),
    end_station_name=StringType(),
    duration_minutes=LongType(),
)
PARTITION_FIELDS = _build_fields(date=DateType(), hour=StringType())
PARTITION_COLUMNS = tuple(field.name for field in PARTITION_FIELDS)

# Reports and models attribute each trip to its start station and treat routes as directed.
STATION = "start_station_id"
ROUTE = (STATION, "end_station_id")

# Schema of the registered table.
DECLARED_SCHEMA = StructType(DECLARED_FIELDS + PARTITION_FIELDS)

# Schemas of the source data and of a lake loaded from it.
TRIP_SCHEMA = StructType(DECLARED_FIELDS + _build_fields(bike_type=StringType()))
STORED_SCHEMA = StructType(TRIP_SCHEMA.fields + PARTITION_FIELDS)

# Change feed of late-arriving and corrected trips. A higher update_id is newer.
FEED_FIELDS = _build_fields(update_id=LongType(), received_at=TimestampType())
UPDATE_SCHEMA = StructType(FEED_FIELDS + TRIP_SCHEMA.fields)

# Schemas of a bucket listing and of its files, which drifted because they were loaded without a declared schema.
LISTING_SCHEMA = StructType(
    _build_fields(
        object_id=LongType(),
        object_name=StringType(),
        size_bytes=LongType(),
        uploaded_at=TimestampType(),
    )
)
DRIFTED_SCHEMA = StructType(
    _build_fields(
        object_id=LongType(),
        trip_id=StringType(),
        subscriber_type=StringType(),
        bike_id=StringType(),
        start_time=TimestampType(),
        start_station_id=DoubleType(),
        start_station_name=StringType(),
        end_time=TimestampType(),
        end_station_id=StringType(),
        end_station_name=StringType(),
        duration_minutes=DoubleType(),
    )
)

# Daily load requests, with their settings stored as raw user input.
RUN_SCHEMA = StructType(
    _build_fields(
        run_id=LongType(),
        execution_date=TimestampType(),
        run_type=StringType(),
        bucket_name=StringType(),
        days_ago=StringType(),
        row_limit=StringType(),
    )
)


def conform(trips: DataFrame) -> DataFrame:
    """Cast declared columns to their declared types and pass all other columns through.

    A value that can't be cast losslessly fails the job. Timestamps without a time zone are treated as UTC.
    """
    source_types = {field.name: field.dataType for field in trips.schema}
    casts = {
        field.name: _cast_to_declared_type(field, source_types[field.name])
        for field in DECLARED_FIELDS
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return trips.withColumns(casts) if casts else trips


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column:
    value = F.col(field.name)
    converted = value.try_cast(field.dataType)
    is_present = value.isNotNull()
    if field.dataType == TimestampType() and not isinstance(source_type, NumericType):
        converted = parse_utc_timestamp(value.cast("string"))
    elif field.dataType == LongType() and isinstance(
        source_type, (FloatType, DoubleType)
    ):
        converted = to_exact_bigint(value)
        is_present = is_present & ~F.isnan(value)
    elif field.dataType == LongType() and isinstance(source_type, DecimalType):
        converted = F.when(converted == value, converted)
    error_message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(
        is_present & converted.isNull(), F.raise_error(error_message)
    ).otherwise(converted)


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, filling those missing from `df` with nulls."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (
                F.col(f.name)
                if f.name in existing_cols
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ]
    )


def select_declared_columns_first(df: DataFrame) -> DataFrame:
    """Select all declared trip columns, filling missing ones with nulls, followed by the other columns of `df`."""
    declared = StructType(DECLARED_FIELDS)
    return project(
        df,
        StructType(
            [
                *declared,
                *(field for field in df.schema if field.name not in declared.names),
            ]
        ),
    )
