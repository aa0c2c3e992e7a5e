"""Check every named query against its reference SQL or its invariants."""

import pytest

from tests.support import guarantees
from tests.support.compare import assert_matches_sql
from tests.support.fixtures import sample_dir
from tripmart.maintenance import queries as maintenance
from tripmart.models import queries as models
from tripmart.network import queries as network
from tripmart.operators import capping, skew
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports
from tripmart.sources import queries as sources
from tripmart.streaming import queries as streaming

STANDARD_REPORTS = {
    reports.daily_trip_count: reports.DAILY_TRIP_COUNT_SQL,
    reports.daily_avg_duration: reports.DAILY_AVG_DURATION_SQL,
    reports.top_start_stations: reports.TOP_START_STATIONS_SQL,
    reports.daily_avg_hourly_trips: reports.DAILY_AVG_HOURLY_TRIPS_SQL,
    reports.most_common_route: reports.MOST_COMMON_ROUTE_SQL,
    reports.monthly_trip_count: reports.MONTHLY_TRIP_COUNT_SQL,
    reports.longest_avg_duration_station: reports.LONGEST_AVG_DURATION_STATION_SQL,
    reports.busiest_hour_per_day: reports.BUSIEST_HOUR_PER_DAY_SQL,
    reports.quietest_day: reports.QUIETEST_DAY_SQL,
}
SQL_CHECKED_QUERIES = {
    **STANDARD_REPORTS,
    plans.daily_load_and_register: plans.TWO_REGISTERED_DAYS_SQL,
    plans.extract_day: plans.STORED_DAY_SQL,
    plans.extract_day_capped: plans.STORED_CAPPED_DAY_SQL,
    plans.lagged_daily_load: plans.STORED_LAGGED_DAY_SQL,
    plans.derive_partition_columns: plans.TRIPS_WITH_PARTITION_SQL,
    plans.filter_day: plans.TRIPS_OF_DAY_SQL,
    plans.limit_rows: plans.CAPPED_DAYS_SQL,
    plans.skip_empty_batch: plans.THREE_RUNS_SQL,
    plans.publish_append: plans.APPENDED_PARTITIONS_SQL,
    plans.backfill_lake: plans.STORED_HISTORY_SQL,
    plans.catch_up_missing_days: plans.CAUGHT_UP_DAYS_SQL,
    plans.replay_load_runs: plans.RUN_OUTCOMES_SQL,
    plans.keep_table_current: plans.TABLE_AFTER_EACH_WRITE_SQL,
    plans.table_create: plans.REGISTERED_HISTORY_SQL,
    plans.table_update: plans.REGISTERED_UPDATES_SQL,
    plans.table_dry_run: plans.DRY_RUNS_SQL,
    plans.load_register_report: plans.ALL_REPORTS_SQL,
    plans.merge_trip_updates: plans.MERGED_TRIPS_SQL,
    plans.refresh_daily_reports: plans.REFRESHED_REPORTS_SQL,
    sources.scan_trips: sources.SOURCE_TRIPS_SQL,
    sources.write_partitioned: sources.PARTITION_SUMMARY_SQL,
    sources.read_lake_infer: sources.TRIPS_AND_UPDATES_SQL,
    sources.read_lake_partitions: sources.JANUARY_MORNINGS_SQL,
    sources.lake_file_inventory: sources.FILE_INVENTORY_SQL,
    sources.lake_validate: sources.COLUMN_VALIDATION_SQL,
    sources.table_stats: sources.TABLE_STATS_SQL,
    reports.avg_trips_by_hour_of_day: reports.AVG_TRIPS_BY_HOUR_OF_DAY_SQL,
    reports.busiest_hour_of_day: reports.BUSIEST_HOUR_OF_DAY_SQL,
    reports.busiest_day: reports.BUSIEST_DAY_SQL,
    reports.route_counts: reports.ROUTE_COUNTS_SQL,
    reports.trip_calendar_rollup: reports.TRIP_CALENDAR_ROLLUP_SQL,
    reports.daily_trend: reports.DAILY_TREND_SQL,
    reports.top_stations_per_day: reports.TOP_STATIONS_PER_DAY_SQL,
    reports.station_scorecard: reports.STATION_SCORECARD_SQL,
    reports.station_name_history: reports.STATION_NAME_HISTORY_SQL,
    reports.station_hourly_flow: reports.STATION_HOURLY_FLOW_SQL,
    reports.station_stock_needs: reports.STATION_STOCK_NEEDS_SQL,
    reports.route_duration_percentiles: reports.ROUTE_DURATION_PERCENTILES_SQL,
    reports.duration_outliers: reports.DURATION_OUTLIERS_SQL,
    reports.subscriber_usage: reports.SUBSCRIBER_USAGE_SQL,
    reports.bike_relocations: reports.BIKE_RELOCATIONS_SQL,
    reports.bike_usage: reports.BIKE_USAGE_SQL,
    reports.peak_concurrent_trips: reports.PEAK_CONCURRENT_TRIPS_SQL,
    reports.approx_frequent_routes: reports.FREQUENT_ROUTES_SQL,
    quality.profile_trip_columns: quality.COLUMN_PROFILES_SQL,
    quality.late_arrival_profile: quality.LATE_ARRIVAL_PROFILE_SQL,
    quality.preview_trip_updates: quality.UPDATE_EFFECTS_SQL,
    quality.cap_effect_by_day: quality.CAP_EFFECT_SQL,
    quality.deduplicate_trips: quality.DEDUPLICATED_TRIPS_SQL,
    quality.load_with_quarantine: quality.VERDICT_COUNTS_SQL,
    maintenance.lake_health_by_day: maintenance.LAKE_HEALTH_SQL,
    maintenance.reconcile_lake_with_source: maintenance.RECONCILIATION_SQL,
    maintenance.drop_rerun_copies: maintenance.RERUN_COPIES_SQL,
    maintenance.conform_drifted_types: maintenance.CONFORMED_ROWS_SQL,
    maintenance.repair_misplaced_rows: maintenance.MISPLACED_ROWS_SQL,
    maintenance.compact_lake: maintenance.COMPACTED_PARTITIONS_SQL,
    maintenance.repair_and_register_lake: maintenance.REPAIRED_HOURS_SQL,
    maintenance.archive_closed_months: maintenance.ARCHIVED_DAYS_SQL,
    streaming.stream_trips_to_lake: streaming.STREAMED_LAKE_SQL,
    streaming.stream_daily_reports: streaming.DAILY_REPORTS_SQL,
    streaming.stream_top_routes: streaming.TOP_ROUTES_SQL,
    streaming.stream_drop_redeliveries: streaming.DISTINCT_UPDATES_SQL,
    streaming.stream_merge_updates: streaming.CURRENT_TRIPS_SQL,
    streaming.stream_bike_last_seen: streaming.BIKE_POSITIONS_SQL,
    network.station_networks: network.STATION_NETWORKS_SQL,
    network.ride_time_from_hub: network.RIDE_TIME_FROM_HUB_SQL,
}
# These invariants hold for any input.
INVARIANT_CHECKED_QUERIES = {
    plans.register_lake: guarantees.registrations_count_all_rows,
    plans.register_new_files: guarantees.registrations_open_only_new_files,
    reports.approx_trip_counts: guarantees.trip_counts_are_within_five_percent,
    reports.approx_duration_quantiles: guarantees.quantiles_are_close_in_rank,
    reports.sample_trips_per_day: guarantees.sample_keeps_the_shape_of_each_day,
    streaming.stream_hourly_station_starts: guarantees.hourly_starts_add_up,
    network.station_rank: guarantees.scores_are_the_fixed_point,
}
# These checks require trip data with a learnable pattern.
MODEL_QUERIES = {
    network.station_communities: guarantees.districts_hold_most_trips,
    models.predict_trip_duration: guarantees.durations_beat_the_median,
    models.predict_subscriber_type: guarantees.plans_beat_the_commonest,
    models.forecast_station_demand: guarantees.forecast_beats_a_flat_one,
    models.cluster_station_profiles: guarantees.clusters_are_tight,
}
# These queries join or sort by key, with fallbacks for skewed keys and for lookups too large to broadcast.
SKEW_AWARE_QUERIES = (
    plans.merge_trip_updates,
    plans.refresh_daily_reports,
    plans.replay_load_runs,
    reports.station_stock_needs,
    reports.duration_outliers,
    reports.bike_relocations,
    reports.bike_usage,
    reports.peak_concurrent_trips,
    quality.cap_effect_by_day,
    quality.deduplicate_trips,
    maintenance.drop_rerun_copies,
    maintenance.repair_misplaced_rows,
    maintenance.compact_lake,
    maintenance.repair_and_register_lake,
)


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(*SQL_CHECKED_QUERIES)
def test_matches_reference_sql_on_dirty_tables(spark, untidy_dir, query):
    assert_matches_sql(query(spark, untidy_dir), untidy_dir, SQL_CHECKED_QUERIES[query])


@parametrize_queries(*SQL_CHECKED_QUERIES)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_CHECKED_QUERIES[query])


@parametrize_queries(*SKEW_AWARE_QUERIES)
def test_matches_reference_sql_with_forced_skew_handling(
    spark, untidy_dir, no_broadcast, monkeypatch, query
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 1)
    monkeypatch.setattr(capping, "MAX_TIES_PER_TASK", 1)
    assert_matches_sql(query(spark, untidy_dir), untidy_dir, SQL_CHECKED_QUERIES[query])


@parametrize_queries(plans.daily_load_and_register, *STANDARD_REPORTS)
def test_matches_reference_sql_on_sample_tables(spark, query):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_CHECKED_QUERIES[query])


@parametrize_queries(*INVARIANT_CHECKED_QUERIES)
def test_invariants_hold_on_dirty_tables(spark, untidy_dir, query):
    INVARIANT_CHECKED_QUERIES[query](query(spark, untidy_dir), untidy_dir)


@parametrize_queries(*INVARIANT_CHECKED_QUERIES)
def test_invariants_hold_on_empty_tables(spark, empty_dir, query):
    INVARIANT_CHECKED_QUERIES[query](query(spark, empty_dir), empty_dir)


@parametrize_queries(*MODEL_QUERIES)
def test_model_meets_quality_thresholds_on_sample_tables(spark, query):
    data_dir = sample_dir("sf0.01")
    MODEL_QUERIES[query](query(spark, data_dir), data_dir)


@parametrize_queries(*MODEL_QUERIES, models.detect_demand_anomalies)
def test_model_returns_no_rows_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
