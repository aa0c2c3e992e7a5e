"""Helpers for writing test tables and lake files without Spark, and for inspecting files on disk."""

from __future__ import annotations

import datetime as dt
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.rows import to_datetime
from tripmart.schema import TRIP_SCHEMA
from tripmart.sources.tables import TABLE_SCHEMAS

# All values below are synthetic, and the malformed ones are intentional.
_DAYS = ["2023-12-31", "2024-01-04", *["2024-01-05"] * 6, "2024-01-06", "2024-01-30"]
_CLOCK_TIMES = [
    "00:00:00",
    "07:00:00",
    "07:00:00.5",
    "07:20:00",
    "07:45:10",
    "23:59:59.999999",
]
_EDGE_CASE_IDS = [None, "", " ", "7 ", "K7", "k7", "～", "\U0001f6b2"]
_PLANS = [None, "", " ", "Annual", " annual ", "ANNUAL", "Étudiant", "Day pass"]
_NAMES = [None, "", "Café", "Café", "café ", "Dock " * 400]
_END_STATIONS = [
    None,
    "",
    "Event",
    "event",
    "02",
    "2.0",
    " 2",
    "2\n",
    "9" * 19,
    "1",
    "1",
    "2",
    "3",
    "10",
    "77",
]
_DRIFTED_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.5,
    -3.0,
    2.0**53,
    2.0**53 + 2,
    1e30,
    *[12.0] * 9,
]
_EDGE_CASE_OBJECT_NAMES = [
    "trips/_SUCCESS",
    "trips/date=2024-01-05/hour=07/note.txt",
    "trips/date=2024-01-05/hour=07/.a.parquet.crc",
    "trips/date=2024-01-05/hour=07/a.parquet.tmp",
    "trips/date=2024-01-05/hour=07/unnamed.parquet",
    "trips/date=2024-01-05/hour=07/deeper/a.parquet",
    "trips/date=2024-01-05/hour=24/a.parquet",
    "trips/date=2024-02-30/hour=07/a.parquet",
    "trips/date=2024-01-06/hour=07/a.PARQUET",
    "trips/_temporary/0/date=2024-01-06/hour=07/a.parquet",
    "trips_old/date=2024-01-30/hour=07/a.parquet",
    "loose.parquet",
]
_RUN_SETTINGS = [
    (None, None, None),
    (None, None, "5"),
    (None, None, "0"),
    ("007", "0200", "1001"),
    ("7", "199", "999999999"),
    ("other", "1", None),
    ("../main", None, None),
    ("Main", None, None),
    (None, " 200", None),
    (None, "200\n", None),
    (None, None, "1e3"),
    (None, "-5", ""),
]


def write_rows(
    path: Path | str, rows: list[dict], schema: StructType = TRIP_SCHEMA, **options
) -> Path:
    """Write rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, **options)
    return Path(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table to `folder`. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def get_data_file_mtimes(root: Path | str) -> dict[str, int]:
    """Map each Parquet file under `root` to its modification time, so tests can detect rewrites."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in Path(root).rglob("*.parquet")
    }


def list_partition_folders(root: Path | str) -> list[str]:
    """List the date/hour partition folders of a lake."""
    return sorted(
        str(path.relative_to(root)) for path in Path(root).glob("date=*/hour=*")
    )


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties and skewed keys in a few partitions. One day exceeds the row limit."""
    rng = random.Random(seed)
    trips = [_random_trip(rng) for _ in range(1600)]
    trips += rng.choices(trips, k=300) + [trips[0]] * 100
    updates = [
        {
            "update_id": update_id,
            "received_at": to_datetime(f"2024-01-{rng.randint(4, 20):02} 23:30"),
            **_random_trip(rng),
        }
        for update_id in rng.sample(range(1000), 150)
    ]
    objects = _random_objects(rng)
    drifted_rows = [_add_schema_drift(rng, row) for row in trips[:200]]
    runs = [
        {
            "run_id": run_id,
            "execution_date": to_datetime("2024-07-23 23:30"),
            "run_type": "manual",
        }
        | dict(zip(("bucket_name", "days_ago", "row_limit"), settings))
        for run_id, settings in enumerate(_RUN_SETTINGS)
    ]
    return {
        "trips": trips,
        "trip_updates": updates + rng.choices(updates, k=30),
        "lake_objects": objects,
        "lake_rows": [
            {**row, "object_id": rng.randint(3, len(objects) + 2)}
            for row in drifted_rows * 3
        ],
        "load_runs": runs[::-1],
    }


def _random_trip(rng: random.Random) -> dict:
    start = to_datetime(f"{rng.choice(_DAYS)} {rng.choice(_CLOCK_TIMES)}")
    minutes = rng.choice([-5, 0, 4000, *range(1, 30)])
    return {
        "trip_id": rng.choice(
            [rng.choice(_EDGE_CASE_IDS), "crowded", str(rng.randrange(900))]
        ),
        "subscriber_type": rng.choice(_PLANS),
        "bikeid": rng.choice([None, "", "1", "1", "01", str(rng.randrange(80))]),
        "start_time": rng.choice([None, *[start] * 30]),
        "start_station_id": rng.choice([None, -4, 1, 1, 1, 2, 3, 10]),
        "start_station_name": rng.choice(_NAMES),
        "end_time": rng.choice(
            [
                None,
                to_datetime("1969-12-31 23:59:59.5"),
                *[start + dt.timedelta(minutes=minutes)] * 9,
            ]
        ),
        "end_station_id": rng.choice(_END_STATIONS),
        "end_station_name": rng.choice(_NAMES),
        "duration_minutes": rng.choice([None, *[minutes] * 9]),
        "bike_type": rng.choice([None, "pedal", "cargo"]),
    }


def _random_objects(rng: random.Random) -> list[dict]:
    write_ids = [uuid.UUID(int=rng.getrandbits(128)) for _ in range(3)]
    partitions = [
        "2024-01-05/hour=07",
        "2024-01-05/hour=7",
        "2024-01-05/hour=23",
        "2023-12-31/hour=00",
    ]
    names = [
        f"trips/date={partition}/part-0-{write_id}.c000.snappy.parquet"
        for partition in partitions
        for write_id in write_ids
    ]
    sizes = {name: rng.randint(1, 9000) for name in [*names, *_EDGE_CASE_OBJECT_NAMES]}
    sizes = {"trips/date=2024-01-04/hour=09/failed.parquet": 0, **sizes}
    return [
        {
            "object_id": i,
            "object_name": name,
            "size_bytes": size,
            "uploaded_at": to_datetime(f"2024-07-{i + 1:02}"),
        }
        for i, (name, size) in enumerate(sizes.items())
    ]


def _add_schema_drift(rng: random.Random, row: dict) -> dict:
    drifted_values = {
        column: rng.choice(_DRIFTED_NUMBERS)
        for column in ("start_station_id", "duration_minutes")
    }
    return {**row, "bike_id": row["bikeid"], **drifted_values}
