"""Invariant checks for queries with no exact SQL equivalent: estimates, samples and models.

Each check takes the query result and the data directory the query ran on.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests.support.compare import query_duckdb, assert_close, sort_rows, collect_rows
from tripmart.sql_fragments import NUMERIC_END_STATION_ID, TRIP_COLUMNS

IS_PAST = "start_time < TIMESTAMPTZ '2024-01-29 00:00:00+00'"
PLAN = "nullif(lower(trim(subscriber_type, ' ')), '')"
HOUR_START = "date_trunc('hour', start_time)::TIMESTAMP"
STATION_STARTS = (
    "FROM trips WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL"
)
LINKS = f"""
    SELECT start_station_id AS source, {NUMERIC_END_STATION_ID} AS target, count(*) FROM trips
    WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY 1, 2
"""


def trip_counts_are_within_five_percent(result: DataFrame, data_dir: str) -> None:
    exact = query_duckdb(
        data_dir,
        """
        SELECT level, CASE WHEN level <> 'all' THEN date_trunc(level, start_time::TIMESTAMP)::DATE END,
               count(*), count(DISTINCT trip_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS level FROM trips)
        WHERE start_time IS NOT NULL AND trip_id IS NOT NULL GROUP BY 1, 2
        """,
    )
    estimated = collect_rows(result)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def quantiles_are_close_in_rank(result: DataFrame, data_dir: str) -> None:
    daily_durations = query_duckdb(
        data_dir,
        """
        SELECT start_time::DATE, list(duration_minutes ORDER BY duration_minutes) FROM trips
        WHERE start_time IS NOT NULL AND duration_minutes IS NOT NULL GROUP BY 1
        """,
    )
    estimated = collect_rows(result)
    assert [row[:2] for row in estimated] == [
        (day, len(durations)) for day, durations in daily_durations
    ]
    for (_, count, *quantiles), (_, durations) in zip(estimated, daily_durations):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(durations, value)
            upper_rank = bisect_right(durations, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * count + 1
                and upper_rank >= (probability - 0.002) * count - 1
            )


def sample_keeps_the_shape_of_each_day(result: DataFrame, data_dir: str) -> None:
    source = query_duckdb(
        data_dir,
        f"""
        SELECT {TRIP_COLUMNS}, start_time::DATE AS day, count(*) OVER (PARTITION BY day)
        FROM trips WHERE start_time IS NOT NULL
        """,
    )
    sample = collect_rows(result)
    assert not Counter(sample) - Counter(source)
    source_counts = {row[-2]: row[-1] for row in source}
    sample_counts = Counter(row[-2] for row in sample)
    assert sample_counts == {
        day: min(count, 1000) for day, count in source_counts.items()
    }
    hourly_sample_counts = Counter((row[-2], row[3].hour) for row in sample)
    for (day, hour), count in Counter((row[-2], row[3].hour) for row in source).items():
        assert (
            abs(
                hourly_sample_counts[day, hour] / sample_counts[day]
                - count / source_counts[day]
            )
            <= 0.08
        )


def solve_pagerank(
    edges: list[tuple[int, int, int]], damping: float = 0.85
) -> list[tuple[int, float]]:
    """Compute exact PageRank scores for (source, target, trips) edges by solving the dense linear system."""
    stations = sorted({station for edge in edges for station in edge[:2]})
    if not stations:
        return []
    station_index = {station: index for index, station in enumerate(stations)}
    weights = np.zeros((len(stations), len(stations)))
    for source, target, trips in edges:
        weights[station_index[target], station_index[source]] += trips
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(stations)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(stations), (1 - damping) / len(stations))
    )
    return list(zip(stations, scores.tolist()))


def scores_are_the_fixed_point(result: DataFrame, data_dir: str) -> None:
    scores = collect_rows(result)
    assert_close(scores, solve_pagerank(query_duckdb(data_dir, LINKS)), tolerance=0.001)
    assert not scores or math.isclose(sum(score for _, score in scores), 1)


def districts_hold_most_trips(result: DataFrame, data_dir: str) -> None:
    edges = query_duckdb(data_dir, LINKS)
    districts = dict(collect_rows(result, "station_id", "district_id"))
    assert districts.keys() == {station for edge in edges for station in edge[:2]}
    total_trips = sum(trips for *_, trips in edges)
    coverage = (
        sum(
            trips
            for source, target, trips in edges
            if districts[source] == districts[target]
        )
        / total_trips
    )
    district_degrees = Counter()
    for source, target, trips in edges:
        district_degrees[districts[source]] += trips
        district_degrees[districts[target]] += trips
    random_coverage = sum(
        (degree / (2 * total_trips)) ** 2 for degree in district_degrees.values()
    )
    assert coverage > 0.7 and coverage - random_coverage > 0.4


def hourly_starts_add_up(result: DataFrame, data_dir: str) -> None:
    rows = collect_rows(result)
    exact_sql = f"SELECT start_station_id, {HOUR_START}, count(*) FROM trips WHERE start_time IS NOT NULL GROUP BY 1, 2"
    assert [
        (station, hour, total) for station, hour, _, _, total in rows
    ] == query_duckdb(data_dir, exact_sql)
    assert all(
        min(on_time, late) >= 0 and on_time + late == total
        for *_, on_time, late, total in rows
    )


def registrations_count_all_rows(result: DataFrame, data_dir: str) -> None:
    counts_sql = "SELECT (SELECT count(start_time) FROM trips), (SELECT count(start_time) FROM trip_updates)"
    [(trip_count, update_count)] = query_duckdb(data_dir, counts_sql)
    calls = collect_rows(result, "call_no", "action", "num_rows", "num_bytes")
    assert [call[:3] for call in calls] == [
        (1, "create", trip_count),
        (2, "update", trip_count + update_count),
    ]
    assert (calls[0][3] > 0, calls[1][3] > calls[0][3]) == (
        trip_count > 0,
        update_count > 0,
    )


def durations_beat_the_median(result: DataFrame, data_dir: str) -> None:
    predictions = collect_rows(result)
    holdout_sql = f"SELECT trip_id, start_time::TIMESTAMP, duration_minutes FROM trips WHERE NOT {IS_PAST}"
    assert [row[:3] for row in predictions] == query_duckdb(data_dir, holdout_sql)
    assert all(0 < minutes < math.inf for *_, minutes in predictions)
    [(median,)] = query_duckdb(
        data_dir,
        f"SELECT median(duration_minutes) FROM trips WHERE {IS_PAST} AND duration_minutes BETWEEN 1 AND 1440",
    )
    actual, predicted = np.array(
        [row[2:] for row in predictions if 1 <= (row[2] or 0) <= 1440]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()


def plans_beat_the_commonest(result: DataFrame, data_dir: str) -> None:
    predictions = collect_rows(result)
    train_filter = f"coalesce({PLAN} IS NOT NULL AND {IS_PAST}, false)"
    holdout_sql = f"SELECT trip_id, start_time::TIMESTAMP, {PLAN} FROM trips WHERE NOT {train_filter}"
    assert [row[:3] for row in predictions] == query_duckdb(data_dir, holdout_sql)
    label_counts = dict(
        query_duckdb(
            data_dir,
            f"SELECT {PLAN}, count(*) FROM trips WHERE {train_filter} GROUP BY 1",
        )
    )
    assert {predicted for *_, predicted in predictions} <= label_counts.keys()
    actual, predicted = np.array(
        [row[2:] for row in predictions if row[2] is not None]
    ).T
    assert (actual == predicted).mean() >= (
        actual == max(label_counts, key=label_counts.get)
    ).mean() + 0.1


def forecast_beats_a_flat_one(result: DataFrame, data_dir: str) -> None:
    forecast = collect_rows(result)
    baseline = dict(
        query_duckdb(
            data_dir,
            f"""
            SELECT start_station_id, count(*) FILTER (start_time::DATE >= '2024-01-01') / 672
            {STATION_STARTS} AND {IS_PAST} GROUP BY 1
            """,
        )
    )
    assert Counter(
        station for station, _ in {row[:2] for row in forecast}
    ) == dict.fromkeys(baseline, 168)
    assert len(forecast) == 168 * len(baseline)
    counts = query_duckdb(
        data_dir,
        f"SELECT start_station_id, {HOUR_START}, count(*) {STATION_STARTS} GROUP BY 1, 2",
    )
    hourly_starts = {row[:2]: row[2] for row in counts}
    assert all(
        row[2] == hourly_starts.get(row[:2], 0) and 0 <= row[3] < math.inf
        for row in forecast
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    assert squared_error < sum(
        (actual - baseline[station]) ** 2 for station, _, actual, _ in forecast
    )


def clusters_are_tight(result: DataFrame, data_dir: str) -> None:
    counts = defaultdict(lambda: np.zeros(24))
    hourly_counts_sql = f"SELECT start_station_id, hour(start_time), count(*) {STATION_STARTS} GROUP BY 1, 2"
    for station, hour, count in query_duckdb(data_dir, hourly_counts_sql):
        counts[station][hour] = count
    stations = collect_rows(result)
    assert [row[:2] for row in stations] == sort_rows(
        (station, hourly.sum()) for station, hourly in counts.items()
    )

    profiles = np.array([counts[station] / total for station, total, _ in stations])
    clusters = np.array([cluster for *_, cluster in stations])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(stations)), clusters]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def registrations_open_only_new_files(result: DataFrame, data_dir: str) -> None:
    def count_rows_and_partitions(*sources: str) -> tuple:
        union_sql = " UNION ALL ".join(
            f"SELECT start_time FROM {source}" for source in sources
        )
        return query_duckdb(
            data_dir,
            f"SELECT count(start_time), count(DISTINCT {HOUR_START}) FROM ({union_sql})",
        )[0]

    day_filters = ("<> '2024-02-04'", "= '2024-02-04'", "= '2024-01-05'")
    initial, last_day, reloaded = (
        f"trips WHERE start_time::DATE {day_filter}" for day_filter in day_filters
    )
    appended = "trip_updates WHERE start_time::DATE = '2024-01-06'"
    scanned = [initial, last_day, reloaded, appended, "trips WHERE false"]
    stored = [[initial], ["trips"], ["trips"], ["trips", appended], ["trips", appended]]
    assert collect_rows(
        result,
        "call_no",
        "rows_checked",
        "partitions_checked",
        "num_rows",
        "num_partitions",
    ) == [
        (
            call_no,
            *count_rows_and_partitions(new_source),
            *count_rows_and_partitions(*all_sources),
        )
        for call_no, (new_source, all_sources) in enumerate(zip(scanned, stored), 1)
    ]
    assert result.filter(
        "files_checked < partitions_checked OR (action = 'create') <> (call_no = 1)"
    ).isEmpty()
