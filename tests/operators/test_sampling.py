from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tripmart.operators.sampling import sample_per_group


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(500).withColumn("key", F.col("id") < 5)
    sample = collect_rows(sample_per_group(df, ["key"], 20, seed=7))
    assert Counter(key for _, key in set(sample)) == {True: 5, False: 20}
    assert (
        collect_rows(
            sample_per_group(
                df.orderBy(F.desc("id")).repartition(3), ["key"], 20, seed=7
            )
        )
        == sample
    )
    assert collect_rows(sample_per_group(df, ["key"], 20, seed=8)) != sample


def test_sampling_is_uniform_with_duplicate_rows(spark):
    """In each of 300 groups, 30 of the 100 rows are duplicates, so the number sampled is hypergeometric."""
    df = spark.range(30_000).selectExpr("id div 100 AS key", "least(id % 100, 70) AS v")
    duplicate_counts = (
        sample_per_group(df, ["key"], 20)
        .groupBy("key")
        .agg(F.count_if(F.col("v") == 70).alias("n"))
    )
    mean, variance = duplicate_counts.agg(F.avg("n"), F.variance("n")).first()
    assert mean == pytest.approx(20 * 0.3, abs=0.35)
    assert variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.25)


def test_rejects_zero_sample_size(spark):
    with pytest.raises(ValueError, match="at least 1"):
        sample_per_group(spark.range(1), ["id"], 0)
