"""Tests for the k-d tree, the early termination criterion, and recall against brute-force search."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidegauge.llm import queries
from tidegauge.llm.kd_tree import KdTree
from tidegauge.llm.neighbours import SearchConfig, nearest_neighbours
from tidegauge.llm.projections import RandomProjection, chi_square_quantile


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def group_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query: dict, vectors: np.ndarray, k: int) -> float:
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert len(neighbours) == k and neighbours == sorted(
            neighbours, key=lambda hit: (-hit[1], hit[0])
        )
        assert dict(neighbours) == pytest.approx(
            {vec_id: scores[vec_id] for vec_id, _ in neighbours}, rel=1e-12
        )
        hits += len(dict(neighbours).keys() & set(np.argsort(-scores)[:k]))
    return hits / k / len(neighbours_by_query)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_search_radius_coverage_matches_confidence():
    row = np.array([[0.5, -1.0, 2.0]])
    query = np.array([[3.0, 0.0, 4.0]])
    projections = [RandomProjection(3, 4.0, 6, 0.8, seed) for seed in range(1500)]
    within_radius = [
        ((p.of_rows(row) - p.of_queries(query)) ** 2).sum() <= p.reach(9.5, 5.0)
        for p in projections
    ]
    assert np.mean(within_radius) == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize("reach", [20.0, math.inf])
def test_kd_tree_yields_all_points_within_radius_in_distance_order(reach):
    points = np.random.default_rng(1).integers(0, 6, (900, 3)).astype(float)
    tree = KdTree(points, 8)
    query_point = np.array([2.2, 7.0, 0.9])
    distances = ((points - query_point) ** 2).sum(axis=1)
    batches = list(tree.nearest_first(query_point, lambda: reach))
    assert (
        sorted(np.concatenate(batches)) == np.flatnonzero(distances <= reach).tolist()
        and len(batches) > 1
    )
    assert all(
        distances[near].max() <= distances[far].min() + 1e-9
        for near, far in pairwise(batches)
    )
    assert all(
        tree.leaf_distances(point)[leaf] == 0
        for point, leaf in zip(points, tree.leaf_of(points), strict=True)
    )


def test_recall_across_many_cells_increases_with_confidence(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(30, 24)).repeat(100, axis=0) + rng.normal(
        size=(3000, 24)
    )
    vectors = clustered * rng.uniform(1, 2, (3000, 1))
    df = table(spark, enumerate(vectors.tolist()))

    def recall_at(confidence: float) -> float:
        config = SearchConfig(confidence=confidence, sample_size=400, block_size=100)
        return compute_recall(
            group_by_query(
                nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, config)
            ),
            vectors,
            10,
        )

    assert recall_at(0.05) < 0.9 <= recall_at(SearchConfig.confidence)


def test_splits_duplicate_vectors_across_blocks_and_breaks_ties_by_lowest_id(spark):
    df = table(
        spark,
        [(n, [0.3, 0.7, 0.1] if n % 2 else [0.1, n / 2000, 0.2]) for n in range(600)],
    )
    neighbours_by_query = group_by_query(
        nearest_neighbours(
            df, df.filter("vec_id % 2 = 1"), 3, SearchConfig(block_size=64)
        )
    )
    expected = {
        n: [other for other in (1, 3, 5, 7) if other != n][:3] for n in range(1, 600, 2)
    }
    assert {
        n: list(dict(neighbours)) for n, neighbours in neighbours_by_query.items()
    } == expected


def test_handles_invalid_vectors_duplicate_ids_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 2.0]),
    ]
    df = table(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "cell", "score", "query_id", "rank"], F.lit("extra"))
    )
    assert group_by_query(nearest_neighbours(df, df, 20)) == {
        1: [(3, 4.0), (2, -3.0)],
        2: [(3, 0.0), (1, -3.0)],
        3: [(1, 4.0), (2, 0.0)],
    }
    assert nearest_neighbours(df.limit(0), df, 20).collect() == []
    assert nearest_neighbours(df, df.filter("vec_id >= 10"), 20).collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            group_by_query(queries.projected_neighbours(spark, data_dir)), vectors, 20
        )
        >= 0.9
    )
