"""Tests for SimHash fingerprints and near-duplicate groups, using all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_balanced import find_connected_groups
from tidegauge.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_groups(fingerprints) -> set[frozenset]:
    return find_connected_groups(
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    )


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    group_by_fingerprint = {
        member: members
        for members in find_near_duplicate_groups(
            value for _, value in doc_fingerprints
        )
        for member in members
    }

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if doc_id is not None
                and other in group_by_fingerprint.get(value, {value})
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in doc_fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    original = random_text("original", 900)
    edited_rows = [(200 + n, f"{original} {random_text(n, 2 * n)}") for n in range(25)]
    return [
        *edited_rows,
        (300, original.upper().replace(" ", "\n\t")),
        (None, original),
        (301, "a b a b a b a b a"),
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = simhash.find_near_duplicates(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == sort_rows(compute_expected_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 200}) > 5


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, value)
        for doc_id, value, component_id in compute_expected_groups(rows)
        if doc_id == component_id
    }
    assert sort_rows(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == sort_rows(representatives)


def test_sliced_blocks_preserve_connectivity_without_emitting_all_pairs(
    spark, any_table_size
):
    rng = random.Random(2)
    random_fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(400)
    }
    fingerprints = random_fingerprints | set(range(256))
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.build_similarity_edges(
        df, simhash.choose_block_masks(len(fingerprints), 4), 4, slice_size=50
    ).collect()
    assert find_connected_groups(edges) == find_near_duplicate_groups(fingerprints)
    assert len(edges) < 4 * len(fingerprints)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**10])
def test_at_least_one_block_is_unchanged_by_four_bit_flips(fingerprints):
    masks = np.array(simhash.choose_block_masks(fingerprints, 4))
    flips = np.bitwise_or.reduce(
        1 << np.random.default_rng(1).integers(0, 64, (20_000, 4)), axis=1
    )
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()
    assert (
        fingerprints / 2.0 ** np.bitwise_count(masks.view(np.uint64)).min()
        < simhash.SLICE_SIZE
    )


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in compute_expected_groups(list(corpus.items()))
    ]
    assert sort_rows(queries.simhash_groups(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
