"""Approximate maximum inner product search, based on SRS (Sun et al., 2014).

Vectors are projected to a low-dimensional space and indexed with a kd-tree. Each query visits candidates in order
of projected distance and scores them against the original vectors. It terminates early once a chi-square test shows,
at the configured confidence, that any vector better than its current k-th result would already have been visited.

The top of the tree is built from a bounded sample, and its leaves are the *cells* used to partition rows in Spark.
Tasks build the subtrees for their cells. A query probes its own cell first, then only the cells that the termination
test cannot prune. Large cells and large query sets are split into blocks. Pruning depends on the data: when the
nearest vectors are barely closer than the rest, many candidates must be scored.

Rows are ignored if the id is null or the vector is null, empty, all zeros, or has a null or non-finite component.
Shorter vectors are zero-padded. Ties are broken by the smaller id. Queries and neighbours are deduplicated by id,
keeping the highest score. Empty input produces an empty result. Extra columns are ignored.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.corpus import use_small_batches
from tidegauge.llm.kd_tree import KdTree
from tidegauge.llm.projections import RandomProjection, stable_norms
from tidegauge.session import materialize
from tidegauge.skew.groups import top_n_per_group
from tidegauge.skew.joins import repartition_before_fanout
from tidegauge.sources.tables import create_empty_df

LEAF_SIZE = 64

# Minimum number of sampled points per cell, so the sample size bounds the number of cells.
SAMPLES_PER_CELL = 8

_TILE_KEYS = ["cell", "row_block", "query_block"]


@dataclass(frozen=True)
class SearchConfig:
    """Index construction and search settings.

    Each true neighbour is found with probability at least `confidence`. The top of the tree is built from
    `sample_size` rows. A task processes up to roughly `block_size` rows and `block_size` queries.
    """

    dimensions: int = 12
    confidence: float = 0.95
    sample_size: int = 100_000
    block_size: int = 8192
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the top `k` neighbours of each query, excluding rows with the query's own id.

    Both inputs must have `vec_id` and `embedding`. The result has `query_id`, `rank` (1-based), `vec_id` and
    `score`, the inner product in double precision.
    """
    use_small_batches(rows.sparkSession)
    rows = _filter_valid_vectors(rows)
    queries = _filter_valid_vectors(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    row_count, max_norm, width = rows.agg(
        F.count("*"), F.max(norm), F.max(F.size("vector"))
    ).first()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not row_count or not query_width:
        return create_empty_df(
            rows.sparkSession, "query_id long, rank int, vec_id long, score double"
        )
    width = max(width, query_width)
    rows = _pad_vectors(rows, width)
    queries = _pad_vectors(queries, width).toDF("query_id", "query")
    projection = RandomProjection(
        width,
        min(max_norm, sys.float_info.max),
        config.dimensions,
        config.confidence,
        config.seed,
    )
    tree = _build_partition_tree(rows, row_count, projection, config)

    @F.arrow_udf("long")
    def assign_row_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_rows(_matrix(vectors))))

    @F.arrow_udf("long")
    def assign_query_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(projection.of_queries(_matrix(vectors))))

    index = materialize(rows.withColumn("cell", assign_row_cell("vector")))
    queries = materialize(queries.withColumn("cell", assign_query_cell("query")))
    initial_hits = materialize(
        _select_top_k(
            _probe_cells(
                index,
                queries.withColumn("floor", F.lit(-np.inf)),
                projection,
                k,
                config,
            ),
            k,
        )
    )
    min_scores = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    probes = _find_additional_probes(
        queries.join(min_scores, "query_id", "left").fillna(-np.inf, "floor"),
        tree,
        projection,
    )
    candidates = initial_hits.drop("rank").unionByName(
        _probe_cells(index, materialize(probes), projection, k, config)
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < np.inf)
    return vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _pad_vectors(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(
        "vector",
        F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))),
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _build_partition_tree(
    rows: DataFrame, row_count: int, projection: RandomProjection, config: SearchConfig
) -> KdTree:
    """Build a kd-tree from a projected sample, with each leaf covering roughly one block of rows."""

    @F.arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(list(projection.of_rows(_matrix(vectors))))

    hash_bucket = F.pmod(F.xxhash64("vec_id", "vector"), row_count)
    sample = (
        rows.filter(hash_bucket < config.sample_size)
        .select(project_vectors("vector").alias("point"))
        .distinct()
        .toArrow()
    )
    points = (
        sample["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, config.dimensions)
    )
    return KdTree(
        np.unique(points, axis=0),
        max(SAMPLES_PER_CELL, config.block_size * len(points) / row_count),
    )


def _find_additional_probes(
    queries: DataFrame, tree: KdTree, projection: RandomProjection
) -> DataFrame:
    """Return one row per query and unprobed cell that may contain a vector scoring at least the query's `floor`."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, 2**14 // tree.leaves)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            vectors = _matrix(chunk["query"])
            distances = np.array(
                [tree.leaf_distances(point) for point in projection.of_queries(vectors)]
            )
            within_radius = (
                distances
                <= projection.reach(chunk["floor"].to_numpy(), stable_norms(vectors))[
                    :, None
                ]
            )
            within_radius[np.arange(len(chunk)), chunk["cell"].to_numpy()] = False
            query_indices, cells = np.nonzero(within_radius)
            yield chunk.drop_columns("cell").take(query_indices).append_column(
                "cell", pa.array(cells)
            )

    probes = queries.select("query_id", "query", "floor", "cell")
    return probes.mapInArrow(
        route_queries, "query_id long, query array<double>, floor double, cell long"
    )


def _probe_cells(
    index: DataFrame,
    probes: DataFrame,
    projection: RandomProjection,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's hits in the cells it probes. Within a cell, every row block is paired with every query block."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / config.block_size).alias(output_col)
        )

    def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
        hits = []
        if len(rows) and len(queries):
            block = _IndexBlock(
                rows["vec_id"].to_numpy(),
                _matrix(rows["vector"].combine_chunks()),
                projection,
            )
            ids = queries["query_id"].to_pylist()
            min_scores = queries["floor"].to_numpy()
            for query_id, query, min_score in zip(
                ids, _matrix(queries["query"].combine_chunks()), min_scores, strict=True
            ):
                hits += [
                    (query_id, *hit)
                    for hit in block.search(query_id, query, min_score, k)
                ]
        hit_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(hits, hit_type))

    # Safe to broadcast: there is one row per cell, and the sample size bounds the number of cells.
    block_counts = F.broadcast(
        materialize(
            count_blocks(index, "across").join(count_blocks(probes, "down"), "cell")
        )
    )
    rows = index.join(block_counts, "cell").selectExpr(
        "*",
        "pmod(xxhash64(vec_id, vector), across) AS row_block",
        "explode(sequence(0, down - 1)) AS query_block",
    )
    queries = probes.join(block_counts, "cell").selectExpr(
        "*",
        "explode(sequence(0, across - 1)) AS row_block",
        "pmod(xxhash64(query_id, query), down) AS query_block",
    )
    rows, queries = (
        repartition_before_fanout(df.drop("across", "down"), *_TILE_KEYS)
        for df in (rows, queries)
    )
    tiles = rows.groupBy(_TILE_KEYS).cogroup(queries.groupBy(_TILE_KEYS))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")


class _IndexBlock:
    """A block of indexed vectors with a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: RandomProjection
    ):
        self.ids = ids
        self.vectors = vectors
        self.projection = projection
        self.tree = KdTree(projection.of_rows(vectors), LEAF_SIZE)
        # A float32 prefilter rejects most rows using half the memory bandwidth. `slack` bounds its rounding error.
        self.rough = (vectors / projection.longest).astype(np.float32)
        self.slack = (vectors.shape[1] + 2) * np.finfo(np.float32).eps

    def search(
        self, query_id: int, query: np.ndarray, min_score: float, k: int
    ) -> list[tuple[int, float]]:
        """Return up to `k` best (id, score) pairs found before early termination, each scoring at least `min_score`."""
        norm, top_hits = stable_norms(query), {}
        unit_query, sq_radius = (query / norm).astype(
            np.float32
        ), self.projection.reach(min_score, norm)
        for candidates in self.tree.nearest_first(
            self.projection.of_queries(query[None])[0], lambda: sq_radius
        ):
            prefilter_threshold = (
                min_score / norm / self.projection.longest - self.slack
            )
            indices = candidates[
                self.rough.take(candidates, axis=0) @ unit_query >= prefilter_threshold
            ]
            # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
            ids = self.ids[indices]
            scores = np.einsum("ij,j->i", self.vectors.take(indices, axis=0), query)
            matches = np.flatnonzero((scores >= min_score) & (ids != query_id))
            for vec_id, score in zip(
                ids[matches].tolist(), scores[matches].tolist(), strict=True
            ):
                top_hits[vec_id] = max(score, top_hits.get(vec_id, score))
            if len(matches) and len(top_hits) >= k:
                top_hits = dict(
                    sorted(top_hits.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
                )
                min_score = min(top_hits.values())
                sq_radius = self.projection.reach(min_score, norm)
        return list(top_hits.items())
