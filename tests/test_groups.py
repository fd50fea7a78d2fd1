"""Tests that ordered per-group operations return the same rows with and without skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_rows
from tidegauge.skew.groups import (
    SkewedGroups,
    top_n_per_group,
    last_row_per_group,
    sequence,
)


@pytest.mark.parametrize("spread", [False, True])
def test_sequence_matches_sorted_list(configure, spread):
    # Disable AQE coalescing so that the sort splits each large group across several partitions.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 20 + [None] * 9 + ["cold"]), n, rng.choice([None, 1, 2]))
        for n in range(300)
    ]
    rng.shuffle(rows)
    df = make_df("k string, n int, v int", rows)

    result_df = sequence(
        df, ["k"], [F.desc("n")], previous=["v"], following=["n"], spread=spread
    )

    expected = []
    for key in (None, "cold", "hot"):
        group = sorted((row for row in rows if row[0] == key), key=lambda row: -row[1])
        lag_values, lead_values = [None] + [row[2] for row in group], [
            row[1] for row in group[1:]
        ] + [None]
        expected += reversed(
            [
                (*row, i + 1, lag_values[i], lead_values[i])
                for i, row in enumerate(group)
            ]
        )
    assert (
        collect_rows(result_df, "k", "n", "v", "place", "previous_v", "following_n")
        == expected
    )


def test_split_isolates_only_groups_above_limit():
    df = make_df("k string", [("a",)] * 3 + [("b",)] * 2)
    regular_df, skewed_df = SkewedGroups(df, ["k"], limit=2).split(df)
    assert (collect_rows(regular_df), collect_rows(skewed_df)) == (
        [("b",)] * 2,
        [("a",)] * 3,
    )
    assert SkewedGroups(df, ["k"], limit=3).split(df)[1] is None


def test_top_n_and_last_row_per_group():
    df = make_df(
        "k string, n int, v string",
        [("a", 2, "x"), ("a", 1, "y"), ("a", 3, None), ("b", 9, "z")],
    )
    assert collect_rows(top_n_per_group(df, ["k"], ["n"], 2, "at"), "k", "n", "at") == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]
    assert collect_rows(last_row_per_group(df, ["k"], ["n"])) == [
        ("a", 3, None),
        ("b", 9, "z"),
    ]
