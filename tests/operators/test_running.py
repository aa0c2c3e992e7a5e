import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import sort_rows, collect_rows
from tests.support.plans import largest_task_share
from tests.support.rows import make_df
from tripmart.functions.rows import ascending
from tripmart.operators.running import max_before, sum_before

SCANS = {sum_before: sum, max_before: lambda values: max(values, default=None)}


@pytest.mark.parametrize("scan", SCANS)
def test_prefix_scan_matches_aggregate_of_preceding_rows(spark, scan):
    rng = random.Random(3)
    keys = ["a", "a", "b", None]
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(-9, step)]))
        for step in range(300)
    ]
    df = make_df(spark, "key string, step int, value bigint", *rows)

    def get_preceding_values(key, step):
        return [
            value
            for row_key, _, value in rows[:step]
            if row_key == key and value is not None
        ]

    expected = sort_rows(
        (key, step, value, SCANS[scan](get_preceding_values(key, step)))
        for key, step, value in rows
    )
    assert (
        collect_rows(scan(df, ["key"], ascending("step"), F.col("value"), "before"))
        == expected
    )


def test_prefix_scan_distributes_single_group_across_tasks(spark, no_broadcast):
    df = spark.range(50_000).withColumn("key", F.lit("crowded"))
    prefix_sums = sum_before(df, ["key"], ascending("id"), F.col("id"), "before")
    assert prefix_sums.filter(
        F.col("before") != F.col("id") * (F.col("id") - 1) / 2
    ).isEmpty()
    assert largest_task_share(prefix_sums.filter(F.col("before") >= 0)) < 0.3
