"""SQL fragments shared by the `*_SQL` reference statements defined alongside the named queries.

Each statement defines a query's expected result in plain SQL. The statements target DuckDB with its time zone set
to UTC, and the tests compare every query against its reference statement.
"""

DECLARED_COLUMNS = """
    trip_id, subscriber_type, bikeid, start_time::TIMESTAMP AS start_time, start_station_id,
    start_station_name, end_time::TIMESTAMP AS end_time, end_station_id, end_station_name, duration_minutes
"""
TRIP_COLUMNS = f"{DECLARED_COLUMNS}, bike_type"
DATE_AND_HOUR = "start_time::DATE AS date, strftime(start_time, '%H') AS hour"
TRIP_SORT_ORDER = """
    start_time, trip_id, subscriber_type, bikeid, start_station_id, start_station_name,
    end_time, end_station_id, end_station_name, duration_minutes, bike_type
"""
NUMERIC_END_STATION_ID = "CASE WHEN regexp_full_match(end_station_id, '[0-9]{1,18}') THEN end_station_id::BIGINT END"
