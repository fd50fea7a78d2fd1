"""Tests that skew-aware joins return complete results and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.building import collect_column, make_df, get_query_plan, collect_rows
from tidegauge.skew.joins import (
    BROADCAST_LIMIT_SETTING,
    KeySet,
    join_with_fanout,
    join_aggregate,
)


@pytest.fixture
def no_automatic_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 20000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS k")


def largest_partition_share(df) -> float:
    partition_sizes = collect_column(
        df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("id >= 0")).alias("n")
        ),
        "n",
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_key_set_is_broadcast_only_within_limit(
    monkeypatch, configure, no_automatic_broadcast, limit, is_broadcast
):
    monkeypatch.setattr("tidegauge.skew.joins.LISTED_KEYS", 1)
    configure(BROADCAST_LIMIT_SETTING, limit)
    df = make_df("k string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    keys = KeySet(make_df("key string", [("a",), ("z",)]))

    assert collect_column(keys.matching(df, F.col("k")), "n") == [1, 2]
    assert collect_column(keys.others(df, F.col("k")), "n") == [3, 4]
    assert (
        "Broadcast" in get_query_plan(keys.matching(df, F.col("k")))
    ) == is_broadcast


def test_empty_key_set_matches_nothing():
    df = make_df("k string", [("a",)])
    keys = KeySet(make_df("key string", []))
    assert (
        collect_rows(keys.matching(df, F.col("k"))),
        collect_rows(keys.others(df, F.col("k"))),
    ) == ([], [("a",)])


def test_join_aggregate_splits_hot_key_across_partitions(
    configure, no_automatic_broadcast, skewed
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    counts_df = skewed.groupBy("k").count()

    assert largest_partition_share(skewed.join(counts_df, "k")) > 0.5
    assert largest_partition_share(join_aggregate(skewed, counts_df, ["k"])) < 0.2
    assert (
        join_aggregate(skewed, counts_df, ["k"])
        .filter("count = if(k = 0, 10000, 1)")
        .count()
        == 20000
    )


def test_join_with_fanout_distributes_large_row_across_partitions(
    spark, no_automatic_broadcast, skewed
):
    joined_df = join_with_fanout(
        skewed,
        spark.range(2).selectExpr("id AS k", "sequence(0, 9) AS load"),
        "k",
        spread_by="id",
    )
    assert sorted(joined_df.columns) == ["id", "k", "load"]
    assert joined_df.count() == 10001
    assert largest_partition_share(joined_df) < 0.3


def test_small_string_key_set_filters_without_join():
    matched_df = KeySet(make_df("k string", [("a",), (None,)])).matching(
        make_df("k string", [("a",), ("b",), ()]), F.col("k")
    )
    assert "Join" not in get_query_plan(matched_df) and collect_column(
        matched_df, "k"
    ) == ["a"]
