import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tripmart.operators import membership
from tripmart.operators.membership import semi_join, anti_join_parts


@pytest.fixture
def rows(spark):
    return spark.range(6_000).select(
        F.nullif(F.col("id") % 3_000, F.lit(5)).cast("string").alias("key"), "id"
    )


@pytest.mark.parametrize(
    ("count", "blocks"),
    [(0, 100), (2_000, 100), (2_000, 1)],
    ids=["empty", "roomy", "overfull"],
)
def test_prefiltered_joins_match_plain_joins(
    spark, rows, no_broadcast, monkeypatch, count, blocks
):
    monkeypatch.setattr(membership, "MAX_BLOCKS", blocks)
    keys = spark.range(count).select(
        F.nullif(F.col("id") * 3, F.lit(9)).cast("string").alias("key")
    )
    unshuffled, shuffled = anti_join_parts(rows, keys)
    assert collect_rows(unshuffled.unionByName(shuffled)) == collect_rows(
        rows.join(keys, "key", "anti")
    )
    assert collect_rows(semi_join(rows, keys)) == collect_rows(
        rows.join(keys, "key", "semi")
    )


def test_anti_join_shuffles_few_unmatched_rows(rows, no_broadcast):
    unshuffled, shuffled = anti_join_parts(rows, rows.filter("id < 1000").select("key"))
    assert shuffled.count() < 0.03 * unshuffled.count()
