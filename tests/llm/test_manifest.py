"""Tests for the Merkle manifest, using trees built level by level in plain Python as the reference."""

import hashlib
import zlib
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    with_clashing_columns,
)
from tidegauge.llm import manifest, queries
from tidegauge.llm.manifest import TreeShape

FIELDS = ("doc_id", "text", "source")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(fields) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        ]
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Build a Merkle tree and return its root and the inclusion proof of each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (nodes[start:node_index], nodes[node_index + 1 : start + arity])
            )
        nodes, span = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def build_expected_manifest(leaves: list[tuple], arity: int) -> list[tuple]:
    """Build the expected manifest rows from (source, doc_id, leaf hash) tuples."""
    sorted_leaves = sorted(
        leaves, key=lambda leaf: [(value is not None, value) for value in leaf]
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_leaves, lambda leaf: leaf[0])
    ]
    subtrees = [tree([leaf for _, _, leaf in group], arity) for group in source_groups]
    root, upper_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, source, leaf, subroot, root, lower_proof + upper_proof)
        for group, (subroot, proofs), upper_proof in zip(
            source_groups, subtrees, upper_proofs, strict=True
        )
        for (source, doc_id, leaf), lower_proof in zip(group, proofs, strict=True)
    ]


def assert_matches_brute_force(spark, rows: list[tuple], shape: TreeShape) -> None:
    clashing_columns = dict.fromkeys(
        ["tree", "node", "rank", "proof", "roots", "leaf", "root", "digit_0"],
        F.lit("extra"),
    )
    manifest_df = manifest.build_manifest(
        with_clashing_columns(make_documents(spark, rows)).withColumns(
            clashing_columns
        ),
        FIELDS,
        shape,
    )
    result = manifest_df.withColumn(
        "folded", manifest.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    expected = (
        build_expected_manifest(
            [(row[2], row[0], leaf_of(row)) for row in rows], shape.arity
        )
        if rows
        else []
    )
    assert sort_rows(
        (*row[:5], list(map(tuple, row.proof))) for row in result
    ) == sort_rows(expected)
    assert all(row.folded == row.root for row in result)


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)], ids=str
)
def test_manifest_matches_brute_force_at_block_boundaries(spark, shape):
    rows = [
        (7 * n % 101, f"text {n}", f"source {size}")
        for size in (*range(1, 11), 27, 28, 82)
        for n in range(size)
    ]
    assert_matches_brute_force(spark, rows, shape)


def test_handles_edge_case_rows_and_sorts_sources_by_bytes(spark):
    sources = ["", "Z", "～", "\U0001f30a"]
    assert_matches_brute_force(
        spark,
        [*make_edge_case_rows(), *[(-1, "-", source) for source in sources]],
        TreeShape(),
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone", "web")]])
def test_handles_empty_and_single_document_corpus(spark, rows):
    assert_matches_brute_force(spark, rows, TreeShape())


def test_plan_has_no_joins_or_python_udfs(spark, materialized_plans):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id % 2) AS source"
    )
    plans = [
        get_executed_plan(manifest.build_manifest(docs_df, FIELDS, TreeShape(3, 3))),
        *materialized_plans,
    ]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Join", "Python", "Arrow")
    )


def test_verifies_received_corpus_against_stored_manifest(spark, tmp_path):
    sent_rows = [
        *make_edge_case_rows(),
        *[(doc_id, f"text {doc_id}", "web") for doc_id in range(200, 205)],
    ]
    manifest.build_manifest(make_documents(spark, sent_rows), FIELDS).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    root = manifest_df.first().root

    # Simulate corruption: drop 200, edit 201, duplicate 202, edit both 203 and its manifest entry, and insert 205.
    forged_row = (203, "edited", "web")
    received_rows = [
        *make_edge_case_rows(),
        (201, "edited"),
        *[(202, "text 202")] * 2,
        forged_row,
        (204, "text 204"),
        (205, "new"),
    ]
    tampered_manifest_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 203, leaf_of(forged_row)).otherwise(F.col("leaf")),
    )
    docs_df = with_clashing_columns(make_documents(spark, received_rows)).withColumns(
        dict.fromkeys(["leaf", "verdict"], F.lit("x"))
    )
    expected_failures = {
        200: "missing",
        201: "changed",
        202: "changed",
        203: "unproven",
        205: "unlisted",
    }
    verdicts_df = manifest.verify_corpus(docs_df, tampered_manifest_df, root, FIELDS)
    assert "Join" not in get_executed_plan(verdicts_df)
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        ({row[0]: "intact" for row in sent_rows} | expected_failures).items()
    )
    assert {
        row.verdict
        for row in manifest.verify_corpus(
            docs_df.limit(0), manifest_df, digest(), FIELDS
        ).collect()
    } == {"unproven"}
    assert manifest.verify_corpus(
        docs_df.limit(0), manifest_df.limit(0), root, FIELDS
    ).isEmpty()


def test_duplicate_or_forged_entries_cannot_hide_missing_entry(spark):
    leaves = [
        (f"source {size}", 100 * size + n, digest(str(n // 2)))
        for size in (1, 2, 10)
        for n in range(size)
    ]
    rows = build_expected_manifest(leaves, 3)
    entries = [(leaf, proof) for _, _, leaf, _, _, proof in rows]
    root = rows[0][4]

    def is_complete(manifest_entries: list[tuple], trusted_root: str = root) -> bool:
        return manifest.is_complete(
            spark.createDataFrame(
                manifest_entries, f"leaf string, proof {manifest.PROOF_SCHEMA}"
            ),
            trusted_root,
        )

    # Both synthetic forgeries hash to the root: one concatenates two siblings, the other shifts the hash boundaries.
    leaf, ((_, (second, third)), *upper_proof) = entries[1]
    merged_entry = (leaf, [([], [second + third]), *upper_proof])
    shifted_entry = (
        leaf[1:] + second[0],
        [([leaf[0]], [second[1:], third]), *upper_proof],
    )
    assert is_complete(
        [
            *entries,
            entries[0],
            merged_entry,
            shifted_entry,
            (None, None),
            (digest("stray"), entries[0][1]),
        ]
    )
    assert is_complete([(leaf, [])], leaf) and not is_complete([])
    for replacement in (
        entries[1],
        merged_entry,
        shifted_entry,
        (digest("stray"), entries[2][1]),
    ):
        assert not is_complete([*entries[:2], replacement, *entries[3:]])


def test_query_matches_brute_force_and_detects_modified_text(spark, corpus_dir):
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    leaves = [
        (row["source"], doc_id, leaf_of(map(row.get, manifest.DEFAULT_LEAF_FIELDS)))
        for doc_id, row in docs.items()
    ]
    expected = []
    for doc_id, _, leaf, subroot, root, proof in build_expected_manifest(leaves, 3):
        row = docs[doc_id]
        received_row = (
            row
            if zlib.crc32(str(doc_id).encode()) % 2
            else row | {"text": row["text"].replace("\n", "")}
        )
        computed_root = leaf_of(map(received_row.get, manifest.DEFAULT_LEAF_FIELDS))
        for left, right in proof:
            computed_root = digest(*left, computed_root, *right)
        siblings = [sibling for left, right in proof for sibling in left + right]
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest(*siblings),
                computed_root,
                received_row == row,
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert sort_rows(queries.merkle_manifest(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
