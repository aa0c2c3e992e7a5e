"""CLI command handlers. Each returns a DataFrame, a summary dict to print as JSON, or None."""

from __future__ import annotations

import datetime as dt
from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import days_between
from tripmart.maintenance import (
    archiving,
    compaction,
    drift,
    health,
    placement,
    reconciling,
    repairing,
    reruns,
    syncing,
)
from tripmart.models import demand, profiles
from tripmart.models.duration import DurationModel
from tripmart.models.subscribers import PlanModel
from tripmart.network import components, districts, pagerank, paths
from tripmart.plans import daily, loading, merging, refreshing, registration, runs
from tripmart.quality import corrections, duplicates, profiling, quarantine
from tripmart.reports import (
    estimates,
    fleet,
    overview,
    periods,
    riders,
    routes,
    standard,
    stations,
)
from tripmart.schema import RUN_SCHEMA, TRIP_SCHEMA, UPDATE_SCHEMA, conform
from tripmart.sources import layouts, listing
from tripmart.sources.lake import Lake
from tripmart.sources.tables import read_source
from tripmart.sources.validation import InvalidLakeError, validate_lake
from tripmart.streaming import hourly, ingest, live_reports
from tripmart.streaming.runtime import read_landing_stream

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        overview.all_reports,
        standard.daily_trip_count,
        standard.daily_avg_duration,
        standard.top_start_stations,
        standard.daily_avg_hourly_trips,
        standard.most_common_route,
        standard.monthly_trip_count,
        standard.longest_avg_duration_station,
        standard.busiest_hour_per_day,
        standard.quietest_day,
        standard.busiest_day,
        standard.avg_trips_by_hour_of_day,
        standard.busiest_hour_of_day,
        standard.route_counts,
        periods.trip_calendar_rollup,
        periods.daily_trend,
        stations.top_stations_per_day,
        stations.station_scorecard,
        stations.station_name_history,
        stations.station_hourly_flow,
        stations.station_stock_needs,
        routes.route_duration_percentiles,
        routes.duration_outliers,
        riders.subscriber_usage,
        fleet.bike_relocations,
        fleet.bike_usage,
        fleet.peak_concurrent_trips,
        estimates.approx_duration_quantiles,
        estimates.approx_frequent_routes,
        estimates.sample_trips_per_day,
        profiling.profile_columns,
        profiling.cap_effect_by_day,
        profiling.late_arrival_profile,
        duplicates.deduplicate_trips,
        pagerank.station_rank,
        components.station_networks,
        paths.ride_time_from_hub,
        districts.station_communities,
        demand.detect_demand_anomalies,
        profiles.cluster_station_profiles,
    )
}

MODELS = {"duration": DurationModel, "plan": PlanModel}

# Maps each streaming job name to its start function and input schema.
STREAMS = {
    "lake": (ingest.start_lake_load, TRIP_SCHEMA),
    "update-log": (ingest.start_update_log, UPDATE_SCHEMA),
    "flooded-update-log": (
        partial(ingest.start_update_log, expect_floods=True),
        UPDATE_SCHEMA,
    ),
    "daily-reports": (live_reports.start_daily_reports, TRIP_SCHEMA),
    "top-routes": (live_reports.start_top_routes, TRIP_SCHEMA),
    "bikes": (live_reports.start_bike_tracking, TRIP_SCHEMA),
    "hourly-starts": (hourly.start_hourly_starts, TRIP_SCHEMA),
}


def extract(spark: SparkSession, args: Namespace) -> dict:
    """Load one day of source data into the lake."""
    return asdict(
        loading.load_day(
            _read_trips(spark, args),
            args.lake_root,
            args.day,
            args.row_cap,
            args.mode,
            args.table,
        )
    )


def run_daily(spark: SparkSession, args: Namespace) -> dict:
    """Load trips for the run date minus the lag, then register the lake."""
    trips = _read_trips(spark, args)
    return asdict(
        daily.run_daily(
            trips,
            args.lake_root,
            args.table,
            args.run_date,
            args.lag_days,
            args.row_cap,
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the lake from the source, optionally quarantining invalid trips."""
    trips = _filter_requested_days(_read_trips(spark, args), args)
    if args.quarantine_root:
        with registration.keeping_table(spark, args.table, args.lake_root):
            quarantine.load_with_quarantine(trips, args.lake_root, args.quarantine_root)
    else:
        loading.backfill(trips, args.lake_root, args.table)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the source days that are missing from the lake."""
    Lake(spark, args.lake_root).prepare_for_writing()
    objects = listing.list_objects(spark, args.lake_root)
    return loading.load_missing_days(
        _read_trips(spark, args), objects, args.lake_root, prefix="", table=args.table
    )


def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync the lake with the source: overwrite hourly partitions that differ and clear those not in the source."""
    return syncing.sync_lake(_read_trips(spark, args), args.lake_root, args.table)


def replay_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay a table of load requests, with one lake per bucket."""
    requests = read_source(spark, args.runs, schema=RUN_SCHEMA)
    return runs.replay_runs(requests, _read_trips(spark, args), args.buckets_root)


def preview_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the trips that a merge would insert, move or update, without modifying the lake."""
    return corrections.preview_merge(
        Lake(spark, args.lake_root).read(TRIP_SCHEMA), _read_updates(spark, args)
    )


def merge(spark: SparkSession, args: Namespace) -> dict:
    """Upsert late and corrected trips into the lake."""
    rewritten = merging.merge_updates(
        _read_updates(spark, args), args.lake_root, args.set_aside_root, args.table
    )
    return {"partitions_rewritten": rewritten}


def refresh_reports(spark: SparkSession, args: Namespace) -> dict:
    """Recompute the stored daily reports for new or changed days."""
    return {
        "days_redone": refreshing.refresh_reports(
            _read_trips(spark, args), _read_updates(spark, args), args.target_root
        )
    }


def validate(spark: SparkSession, args: Namespace) -> dict:
    """Validate lake files against the declared schema. Fail on invalid files and list them in the output."""
    decode_mode = "everything" if args.deep else "uncounted"
    validation = validate_lake(
        spark, args.lake_root, decode=decode_mode, bad_files_output=args.output
    )
    if not validation.may_register:
        raise InvalidLakeError(validation)
    return asdict(validation) | {"partitions": len(validation.partitions)}


def register(spark: SparkSession, args: Namespace) -> dict:
    """Validate the lake's new files, then create or update the external table. The output lists invalid files."""
    options = {
        "dry_run": args.dry_run,
        "remember": not args.open_all,
        "bad_files_output": args.output,
    }
    return asdict(registration.register(spark, args.table, args.lake_root, **options))


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lake's Parquet files with their sizes and partitions."""
    return listing.build_file_inventory(
        listing.list_objects(spark, args.lake_root), prefix=""
    )


def check_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which days in the lake have failed uploads, unexpected files, reruns or small files."""
    return health.lake_health_by_day(
        listing.list_objects(spark, args.lake_root), prefix=""
    )


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the lake against the source by day."""
    lake_df = read_source(spark, args.lake_root, "lake", days=_get_requested_days(args))
    return reconciling.reconcile(
        _filter_requested_days(_read_trips(spark, args), args),
        _filter_requested_days(lake_df, args),
    )


def archive(spark: SparkSession, args: Namespace) -> dict:
    """Move closed months from the lake to an archive partitioned by month."""
    return {
        "rows_archived": archiving.archive_months(
            spark, args.lake_root, args.target_root, args.before, args.table
        )
    }


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a damaged lake with all repairs applied, and account for every row."""
    return repairing.repair_lake(
        spark, args.lake_root, args.target_root, args.quarantine_root, args.table
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the lake, compacting the small files in each partition."""
    return compaction.compact(
        *_read_listing_and_rows(spark, args), args.target_root, prefix=""
    )


def drop_rerun_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the lake, dropping duplicate rows created by repeated appends."""
    return reruns.drop_rerun_duplicates(
        *_read_listing_and_rows(spark, args), args.target_root, args.quarantine_root
    )


def repair_misplaced(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the lake, writing each row to the partition that matches its start time."""
    return placement.repair_misplaced(
        *_read_listing_and_rows(spark, args),
        args.target_root,
        args.quarantine_root,
        prefix="",
    )


def conform_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the lake, conforming drifted column names and types to the declared schema."""
    return (
        drift.conform_lake(
            spark, args.lake_root, args.target_root, args.quarantine_root
        )
        .groupBy("status")
        .count()
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a table, a lake or files."""
    return REPORTS[args.name](_filter_requested_days(_read_trips(spark, args), args))


def estimate_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a sketch for each source day, then estimate distinct trip counts from all stored sketches."""
    estimates.store_trip_sketches(
        _filter_requested_days(_read_trips(spark, args), args), args.target_root
    )
    return estimates.estimate_trip_counts(spark, args.target_root)


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast hourly trip starts per station for the week beginning on the given day."""
    return demand.forecast_station_demand(
        _read_trips(spark, args), args.day, half_life_days=args.half_life_days
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a duration or subscription plan model on the training trips, then score the source trips."""
    return (
        MODELS[args.model]
        .fit(conform(read_source(spark, args.train_on)))
        .predict(_read_trips(spark, args))
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a landing directory."""
    start_job, schema = STREAMS[args.job]
    stream_df = read_landing_stream(spark, args.landing, schema)
    start_job(
        stream_df, args.target_root, args.checkpoint, args.interval
    ).awaitTermination()


def close_hours(spark: SparkSession, args: Namespace) -> None:
    """Flush the open windows of the hourly-starts stream. Run only after the stream is drained and stopped."""
    hourly.close_open_windows(spark, args.target_root)


def stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert streaming updates into a trips table, bootstrapping it from the source if it is empty."""
    if Lake(spark, args.target_root).is_empty():
        ingest.create_current_trips(_read_trips(spark, args), args.target_root)
    updates = read_landing_stream(spark, args.landing, UPDATE_SCHEMA)
    query = ingest.start_update_merge(
        updates, args.target_root, args.set_aside_root, args.checkpoint, args.interval
    )
    query.awaitTermination()


def _read_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform(
        read_source(
            spark,
            args.source,
            args.source_format,
            days=_get_requested_days(args),
            **dict(args.source_option),
        )
    )


def _get_requested_days(args: Namespace) -> list[dt.date] | None:
    return days_between(*args.days) if getattr(args, "days", None) else None


def _filter_requested_days(trips: DataFrame, args: Namespace) -> DataFrame:
    return loading.filter_trips_between(trips, *args.days) if args.days else trips


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform(read_source(spark, args.updates, schema=UPDATE_SCHEMA))


def _read_listing_and_rows(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return listing.list_objects(spark, args.lake_root), layouts.read_object_rows(
        spark, args.lake_root
    )
