import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.plans import count_nodes, largest_task_share
from tests.support.rows import make_df
from tripmart.operators.copies import count_copies, expand_copies
from tripmart.operators.skew import lookup_join, transform_with_skew_handling
from tripmart.session import session_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are duplicates with key 0 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 5000
    )
    return spark.range(0, 80_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 4000).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(facts, lookup, no_broadcast, how):
    salted = lookup_join(facts, lookup, ["key"], how)
    plain = facts.join(lookup, "key", how)
    assert collect_rows(count_copies(salted)) == collect_rows(count_copies(plain))


def test_lookup_join_distributes_hot_key_across_tasks(facts, lookup, no_broadcast):
    assert largest_task_share(facts.join(lookup, "key", "left")) > 0.5
    assert largest_task_share(lookup_join(facts, lookup, ["key"], "left")) < 0.25


def test_broadcasts_lookup_only_if_actual_size_is_within_threshold(spark, lookup):
    facts = spark.range(10**6).toDF("key")
    large_lookup = lookup.withColumn("note", F.repeat(F.lit("x"), 1000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            count_nodes(lookup_join(facts, lookup, ["key"]), "BroadcastHashJoin") == 1
        )
        assert (
            count_nodes(lookup_join(facts, large_lookup, ["key"]), "BroadcastHashJoin")
            == 0
        )


def test_rejects_join_type_incompatible_with_salting(facts, lookup):
    with pytest.raises(ValueError, match="not a lookup join"):
        lookup_join(facts, lookup, ["key"], "full")


def by_key(rows):
    return rows.repartition("key").withColumn("way", F.lit("ordinary"))


def as_they_lie(rows):
    return rows.withColumn("way", F.lit("crowded"))


def test_skew_path_handles_hot_key_and_few_other_keys(facts, no_broadcast):
    result = transform_with_skew_handling(facts, ["key"], by_key, as_they_lie)
    path_by_key = dict(collect_rows(result.distinct()))
    assert (
        path_by_key[0] == "crowded"
        and list(path_by_key.values()).count("crowded") < len(path_by_key) / 20
    )
    assert collect_rows(count_copies(result).drop("way")) == collect_rows(
        count_copies(facts)
    )
    assert largest_task_share(result) < 0.25


def test_unskewed_input_uses_one_scan_and_one_shuffle(spark, no_broadcast):
    uniform_df = spark.range(80_000).withColumn("key", F.col("id") % 5000)
    counts = (
        transform_with_skew_handling(uniform_df, ["key"], by_key, as_they_lie)
        .groupBy("key")
        .count()
    )
    assert (count_nodes(counts, "Range"), count_nodes(counts, "Exchange")) == (1, 1)


def test_count_and_expand_copies_round_trip(facts, no_broadcast):
    counts = count_copies(facts)
    assert collect_rows(count_copies(expand_copies(counts))) == collect_rows(counts)


def test_expand_copies_distributes_large_counts_and_drops_zero_counts(
    spark, no_broadcast
):
    expanded = expand_copies(
        make_df(spark, "key string, copies bigint", ("a", 500_001), ("b", 0), (None, 2))
    )
    assert collect_rows(count_copies(expanded)) == [("a", 500_001), (None, 2)]
    assert largest_task_share(expanded) < 0.3
