"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into more segments than the maximum Hamming distance, any two within that distance
share some identical segments (Manku, Jain and Das Sarma, 2007). Each combination of segments that could match is
used as a blocking key to self-join the distinct fingerprints, and the candidate pairs are then verified by Hamming
distance. Blocking introduces no false negatives.

A null text, or one without words, has fingerprint zero and is matched like any other. Every input row is returned,
including duplicates. A null id can belong to a cluster but is only used as the cluster id if there is no other.
Empty input gives an empty result. Extra columns are ignored, whatever their names. Texts are never truncated, and
fingerprinting one takes about 15 times its size in memory. A bit with a tied shingle vote is set to 0.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidegauge.llm.arrays import (
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    split_words,
    to_utf8_buffers,
)
from tidegauge.llm.balanced import look_up
from tidegauge.llm.components import connected_components, reduce_to_stars
from tidegauge.llm.corpus import doc_id, wrap_rows, use_small_batches, sanitized_text
from tidegauge.session import materialize
from tidegauge.skew.joins import join_aggregate

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Blocks with more fingerprints than this are split into slices, and each pair of slices is compared separately.
SLICE_SIZE = 1024

COMPARISON_BATCH_SIZE = 1_000_000

# Approximate cost of shuffling one extra replica of a fingerprint, measured in comparisons.
COMPARISONS_PER_REPLICA = 200


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (a long) and `component_id`, the minimum id in its cluster."""
    fingerprints_df = _compute_fingerprints(docs_df, shingle_words)
    representatives_df = _find_representatives(fingerprints_df, max_distance).drop(
        "document"
    )
    return join_aggregate(
        fingerprints_df, representatives_df, ["fingerprint"]
    ).selectExpr("document.doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the minimum id, preserving all columns."""
    representatives_df = _find_representatives(
        _compute_fingerprints(docs_df, shingle_words), max_distance
    ).filter("document = leader")
    deduped_df = (
        wrap_rows(docs_df, document=_document_key())
        .dropDuplicates(["document"])
        .join(representatives_df, "document", "semi")
    )
    return deduped_df.select("row.*")


def build_similarity_edges(
    fingerprints_df: DataFrame,
    masks: list[int],
    max_distance: int,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints with the same connectivity as all pairs within `max_distance`."""
    # Blocks are keyed by hash. A collision only causes extra comparisons.
    block_keys = F.transform(
        F.lit(np.array(masks)),
        lambda mask: F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint"))),
    )
    blocks_df = fingerprints_df.select(
        "fingerprint", F.explode(block_keys).alias("block")
    )
    slice_counts_df = blocks_df.groupBy("block").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    blocks_df = look_up(
        blocks_df,
        materialize(slice_counts_df.filter("slices > 1")),
        "block",
        F.col("fingerprint"),
    ).fillna(1, "slices")
    slices_df = materialize(
        blocks_df.groupBy(
            "block",
            "slices",
            F.pmod(F.xxhash64("fingerprint"), "slices").alias("slice"),
        )
        .agg(F.collect_list("fingerprint").alias("ours"))
        .filter("slices > 1 OR size(ours) > 1")
    )
    replicated_df = slices_df.selectExpr(
        "block", "explode(sequence(slice, slices - 1)) AS slice", "ours AS theirs"
    )
    slice_pairs_df = slices_df.join(replicated_df, ["block", "slice"]).select(
        "ours", "theirs"
    )
    return slice_pairs_df.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    ).distinct()


def choose_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    More segments mean more masks, but wider ones with fewer random collisions. The segment count with the lowest
    estimated cost for `n_fingerprints` is chosen; every choice finds the same matches.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")

    def estimate_cost(n: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            FINGERPRINT_BITS * (n - max_distance) / n
        )
        return math.comb(n, max_distance) * (
            COMPARISONS_PER_REPLICA + expected_collisions
        )

    n_segments = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    segments = [
        2 ** (FINGERPRINT_BITS * (i + 1) // n_segments)
        - 2 ** (FINGERPRINT_BITS * i // n_segments)
        for i in range(n_segments)
    ]
    masks = [sum(block) for block in combinations(segments, n_segments - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _document_key() -> Column:
    """Build a key that sorts by id with nulls last and uses a text hash to distinguish documents with the same id."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        doc_id(),
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_hash_shingles(texts, shingle_words)))

    use_small_batches(docs_df.sparkSession)
    return materialize(
        docs_df.select(
            _document_key().alias("document"),
            fingerprint(sanitized_text()).alias("fingerprint"),
        )
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `document` key, and its cluster's minimum as `leader`."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    edges_df = build_similarity_edges(
        distinct_df, choose_block_masks(distinct_df.count(), max_distance), max_distance
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = materialize(distinct_df.join(components_df, "fingerprint"))
    representatives_df = join_aggregate(
        clustered_df,
        clustered_df.groupBy("root").agg(F.min("document").alias("leader")),
        ["root"],
    )
    joined_df = distinct_df.join(
        representatives_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "document"))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    buffer, byte_offsets = to_utf8_buffers(words, " ")
    ends = (
        byte_offsets[
            first_words
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    data = buffer.tobytes()
    bounds = zip(byte_offsets[first_words].data, ends.data, strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SEED) for start, end in bounds),
        np.uint64,
        len(first_words),
    )
    return hashes.view(np.int64), sizes_to_offsets(shingle_counts)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shingle_counts = np.diff(offsets)
    fingerprints = np.zeros(len(shingle_counts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints |= (
            2 * row_sums(hashes >> bit & 1, offsets) > shingle_counts
        ).astype(np.int64) << bit
    return fingerprints


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each slice pair by Hamming distance, and reduce matches to star graphs within the task."""
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = flatten_lists(
            batch["ours"]
        ), flatten_lists(batch["theirs"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(left_offsets))
        starts = right_offsets[row_indices]
        candidate_counts = np.diff(right_offsets)[row_indices]
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(candidate_counts) // COMPARISON_BATCH_SIZE)
            )
            + 1
        )
        for chunk in np.split(np.arange(len(left)), split_points):
            a = np.repeat(left[chunk], candidate_counts[chunk])
            b = right[concat_ranges(starts[chunk], candidate_counts[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            yield pa.record_batch(
                list(reduce_to_stars(a[is_match], b[is_match])), ["a", "b"]
            )
