"""Tests for the lookup join, prefix scan and connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows
from tidegauge.llm.balanced import BROADCAST_BYTES_SETTING, look_up, prefix_scan
from tidegauge.llm.components import connected_components, reduce_to_stars


def find_connected_groups(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark, any_table_size):
    df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "b"), (3, "b")], "id int, name string"
    )
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "name string, value int")
    joined_df = look_up(df, lookup_df, "name", F.col("id"))
    assert sort_rows(joined_df.collect()) == [
        (1, "a", 10),
        (2, None, 20),
        (3, "b", None),
        (3, "b", None),
    ]


def test_salted_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(4000).withColumn("name", F.lit("hot"))
    lookup_df = spark.createDataFrame([("hot", 1)], ["name", "x"])
    partition_sizes = (
        look_up(df, lookup_df, "name", F.col("id"))
        .groupBy(F.spark_partition_id(), "x")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 2200


def test_prefix_scan_across_partitions_matches_window_function(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(600).selectExpr(
        "id", "if(id % 9 < 2, id % 9, NULL) AS key", "nullif(id * 7 % 11, 3) AS value"
    )
    scanned_df = prefix_scan(
        df, ["key"], ["id"], total=(F.sum, F.col("value")), peak=(F.max, F.col("value"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    assert sort_rows(scanned_df.collect()) == sort_rows(expected_df.collect())


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(-1, n) for n in range(1000, 1400)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    node_roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert {
        frozenset(node for node, node_root in node_roots if node_root == root)
        for _, root in node_roots
    } == find_connected_groups(edges)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_reduce_to_stars_preserves_connectivity(edges):
    centers, leaves = reduce_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert find_connected_groups(
        zip(centers, leaves, strict=True)
    ) == find_connected_groups(edges)
    assert len(set(leaves)) == len(leaves) and not set(leaves) & set(centers)
