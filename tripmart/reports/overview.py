"""All nine standard reports in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import utc_day, utc_hour, utc_month
from tripmart.operators.ranking import top_n, top_per_group
from tripmart.reports.periods import duration_totals, hourly_totals, mean_duration
from tripmart.reports.standard import TOP_STATIONS
from tripmart.schema import ROUTE, project
from tripmart.sources.scratch import materialize

_OVERVIEW_SCHEMA = "report_no int, date date, hour bigint, start_station_id bigint, end_station_id string, value double"


def all_reports(trips: DataFrame) -> DataFrame:
    """Return all nine reports for trips with a start time, as `report_no`, grouping columns and `value`.

    Running them separately would scan the trips nine times. Instead, two scans pre-aggregate by hour and by
    route, and every report is derived from one of those aggregates.
    """
    trips_with_start = trips.filter(F.isnotnull("start_time"))
    totals_by_hour = materialize(hourly_totals(trips_with_start)).withColumn(
        "date", utc_day("hour_start")
    )
    totals_by_route = materialize(
        trips_with_start.groupBy(*ROUTE).agg(
            F.count("*").alias("row_count"), *duration_totals()
        )
    )

    def aggregate(
        totals: DataFrame, keys: list[Column | str], value: Column
    ) -> DataFrame:
        return totals.groupBy(*keys).agg(value.cast("double").alias("value"))

    value_desc = F.desc_nulls_last("value")
    daily_trips = aggregate(totals_by_hour, ["date"], F.sum("day_trips"))
    hourly_trips = aggregate(
        totals_by_hour,
        ["date", utc_hour("hour_start").alias("hour")],
        F.sum("hour_trips"),
    )
    station_starts = aggregate(
        totals_by_route, ["start_station_id"], F.sum("row_count")
    )
    reports = {
        1: daily_trips,
        2: aggregate(totals_by_hour, ["date"], mean_duration()),
        3: top_n(station_starts, value_desc, ["start_station_id"], TOP_STATIONS),
        4: aggregate(totals_by_hour, ["date"], F.avg("row_count")),
        5: top_n(
            aggregate(totals_by_route, [*ROUTE], F.sum("row_count")), value_desc, ROUTE
        ),
        6: aggregate(
            totals_by_hour,
            [utc_month("hour_start").alias("date")],
            F.sum("month_trips"),
        ),
        7: top_n(
            aggregate(totals_by_route, ["end_station_id"], mean_duration()),
            value_desc,
            ["end_station_id"],
        ),
        8: top_per_group(hourly_trips, ["date"], [value_desc, F.asc("hour")], 1),
        9: top_n(daily_trips, F.asc("value"), ["date"]),
    }
    schema = StructType.fromDDL(_OVERVIEW_SCHEMA)
    numbered_reports = (
        project(report.withColumn("report_no", F.lit(report_no)), schema)
        for report_no, report in reports.items()
    )
    return reduce(DataFrame.union, numbered_reports)
