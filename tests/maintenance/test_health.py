import uuid

from tests.support.compare import collect_rows
from tests.support.rows import JAN_5, JAN_6, make_df
from tripmart.maintenance.health import lake_health_by_day


def test_health_report_counts_each_issue_type_per_day(spark):
    first_run_suffix, second_run_suffix = (
        f"{uuid.UUID(int=run_number)}.parquet" for run_number in (1, 2)
    )
    object_sizes = {
        f"trips/date=2024-01-05/hour=07/a-{first_run_suffix}": 10,
        f"trips/date=2024-01-05/hour=7/a-{second_run_suffix}": 0,
        f"trips/date=2024-01-05/hour=24/a-{first_run_suffix}": 5,
        "trips/date=2024-01-05/hour=08/note.txt": 3,
        f"trips/date=2024-01-06/hour=07/a-{first_run_suffix}": 10**8,
        f"trips/date=2024-01-06/hour=07/b-{first_run_suffix}": 10**8,
        f"trips/date=2024-01-06/hour=07/.b-{first_run_suffix}.crc": 1,
        f"trips/date=2024-02-30/hour=07/a-{first_run_suffix}": 2,
        f"trips_old/date=2024-01-06/hour=07/a-{first_run_suffix}": 2,
    }
    assert collect_rows(
        lake_health_by_day(
            make_df(
                spark, "object_name string, size_bytes bigint", *object_sizes.items()
            )
        )
    ) == [
        (JAN_5, 3, 15, 1, 1, 1, 1, 1),
        (JAN_6, 2, 2 * 10**8, 0, 0, 0, 0, 0),
        (None, 1, 2, 0, 0, 1, 0, 0),
    ]
