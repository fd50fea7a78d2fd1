"""Build and verify a Merkle manifest of a corpus: one root digest and an inclusion proof for every document.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots. The digits of a
node's rank encode its path. Within a block of bounded size, nodes are aggregated one digit at a time, and each
aggregation nests the children in their parent's struct, so a block collapses to one row after a single shuffle. The
block digests become the nodes of the next tier. In the top-down pass, each block is grouped with the proof of its
root and unnested with `transform` and `inline`. There are no joins or broadcasts, no text is shuffled, and no task
holds more than one block of a source at a time.

Every row is a leaf, including duplicates. Leaves are sorted by id (nulls first), then by digest. Sources are sorted
in byte order, nulls first. Null and empty fields hash differently. Texts are never truncated; hashing one takes
twice its size in memory. Empty input produces empty output. Extra columns are ignored, regardless of their names.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.balanced import prefix_scan
from tidegauge.llm.corpus import doc_id
from tidegauge.session import materialize

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

DIGEST_CHARS = 64

# One step per level, from leaf to root: the sibling digests before and after the node on the path.
PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """A node has up to `arity` children, and a block spans `block_levels` levels. Only the arity affects digests."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs an arity of two or more, and a block at least one level."
            )


DEFAULT_TREE_SHAPE = TreeShape()


def leaf_digest(fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<byte length>:<text>`, or as `-` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    return _digest(
        *[
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS,
    shape: TreeShape = DEFAULT_TREE_SHAPE,
    **extra_cols: Column,
) -> DataFrame:
    """Return one row per document: `doc_id`, `source`, any `extra_cols`, `leaf`, `subroot`, `root` and `proof`."""
    source = F.col("source").cast("string")
    entry = F.struct(
        doc_id(),
        source.alias("source"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    leaves_df = materialize(
        docs.select(
            source.alias("tree"), _make_node(leaf_digest(fields), entry.alias("entry"))
        )
    )
    document_forest = _MerkleForest(
        leaves_df, ["node.entry.doc_id", "node.digest"], shape
    )

    subroots_df = document_forest.tops.select(
        F.lit(0).alias("tree"), _make_node(F.col("node.digest"), F.col("tree"))
    )
    source_forest = _MerkleForest(subroots_df, ["node.tree"], shape)

    root_df = source_forest.tops.withColumns(
        {"proof": F.array().cast(PROOF_SCHEMA), "roots": F.col("node.digest")}
    )
    source_proofs_df = source_forest.hand_down(root_df).selectExpr(
        "node.tree",
        "0L AS rank",
        "proof",
        "struct(node.digest AS subroot, roots AS root) AS roots",
    )
    return document_forest.hand_down(source_proofs_df).selectExpr(
        "node.entry.*", "node.digest AS leaf", "roots.*", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the document is unchanged."""
    return F.aggregate(
        proof, leaf, lambda digest, step: _digest(step["before"], digest, step["after"])
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, level by level and from left to right."""
    return _digest(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
        )
    )


def verify_corpus(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """Verify a received corpus against its manifest, trusting only `root`. Return one row per `doc_id`.

    The `verdict` is the first that applies: `unproven` if an entry's proof does not resolve to the root, `unlisted` if
    the id has no manifest entry, `missing` if it has no document, `changed` if the leaf digests or their counts
    differ, and `intact` otherwise. Null ids form a single group. Only digests are shuffled, and duplicates are
    aggregated before the shuffle. A proof only establishes inclusion, so use `is_complete` to detect a document that
    was removed together with its entry.
    """
    is_proven = compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    expected_df = manifest.select(
        doc_id(), "leaf", F.lit(True).alias("is_entry"), is_proven.alias("is_proven")
    )
    actual_df = docs.select(doc_id(), leaf_digest(fields), F.lit(False), F.lit(True))
    counts = F.count_if("is_entry").alias("entries"), F.count_if(
        ~F.col("is_entry")
    ).alias("copies")
    leaf_counts_df = (
        expected_df.union(actual_df)
        .groupBy("doc_id", "leaf")
        .agg(*counts, F.every("is_proven").alias("is_proven"))
    )
    verdict_sql = """CASE WHEN NOT every(is_proven) THEN 'unproven' WHEN sum(entries) = 0 THEN 'unlisted'
        WHEN sum(copies) = 0 THEN 'missing' WHEN some(entries != copies) THEN 'changed' ELSE 'intact' END"""
    return leaf_counts_df.groupBy("doc_id").agg(F.expr(verdict_sql).alias("verdict"))


def is_complete(manifest: DataFrame, root: str) -> bool:
    """Return whether the manifest has a valid proof for every leaf under `root`. An empty manifest is incomplete.

    Each node splits its weight evenly among its children, so the weights of the distinct paths sum to exactly one
    only if no path is missing. Duplicate and unproven entries contribute nothing. Paths are counted by their
    per-level child counts, which have few distinct combinations, and the driver sums the weights as exact fractions.
    If `verify_corpus` also reports every id as intact, the corpus is the one the root was computed from.
    """

    def count_digests(siblings: Column) -> Column:
        # Digests are hashed without separators, so only their total length is authenticated, not the array boundaries.
        return F.length(F.concat_ws("", siblings)) / DIGEST_CHARS

    proven_df = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    paths_df = proven_df.filter(F.length("leaf") == DIGEST_CHARS).select(
        F.transform("proof", lambda step: count_digests(step["before"])).alias(
            "places"
        ),
        F.transform(
            "proof",
            lambda step: count_digests(step["before"])
            + 1
            + count_digests(step["after"]),
        ).alias("widths"),
    )
    valid_paths_df = paths_df.filter(
        F.forall("places", lambda position: position % 1 == 0)
    ).distinct()
    path_counts = (
        valid_paths_df.groupBy(F.sort_array(F.col("widths").cast("array<long>")))
        .count()
        .collect()
    )
    return sum(Fraction(count, math.prod(widths)) for widths, count in path_counts) == 1


class _MerkleForest:
    """Merkle trees built from rows of `tree` and `node`. `tops` holds the root node of each tree."""

    def __init__(self, leaves: DataFrame, order: Sequence[str], shape: TreeShape):
        ranked_df = prefix_scan(leaves, ["tree"], order, rank=(F.sum, F.lit(1))).fillna(
            0, ["rank"]
        )
        max_leaves = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
        depth = next(
            levels for levels in range(64) if shape.arity**levels >= max_leaves
        )

        self._arity = shape.arity
        self._tiers: list[tuple[DataFrame, int]] = []
        self.tops = ranked_df
        for base_level in range(0, max(depth, 1), shape.block_levels):
            levels = min(shape.block_levels, depth - base_level)
            blocks_df = materialize(_nest(self.tops, shape.arity, levels))
            self._tiers.append((blocks_df, levels))
            self.tops = blocks_df.select(
                "tree", "rank", _make_node(F.col("node.digest"))
            )

    def hand_down(self, paths: DataFrame) -> DataFrame:
        """Propagate `proof` and `roots` from each tree root to its leaves, returning them with each leaf's `node`."""
        for blocks_df, levels in reversed(self._tiers):
            combined_df = blocks_df.unionByName(
                paths.select("tree", "rank", "proof", "roots"), allowMissingColumns=True
            )
            agg_exprs = [
                F.first(name, ignorenulls=True).alias(name)
                for name in ("node", "proof", "roots")
            ]
            paths = _unnest(
                combined_df.groupBy("tree", "rank").agg(*agg_exprs), self._arity, levels
            )
        return paths


def _nest(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Aggregate nodes over the last `levels` digits of their rank into one row per block, ranked within its tree."""
    digit_cols = [f"digit_{level}" for level in range(levels)]
    digit_exprs = [
        f"rank div {arity**level} % {arity} AS {digit_col}"
        for level, digit_col in enumerate(digit_cols)
    ]
    nodes = nodes.selectExpr(
        "tree", f"rank div {arity**levels} AS rank", *digit_exprs, "node"
    ).repartition("tree", "rank")
    children = F.col("children")
    for level, digit_col in enumerate(digit_cols):
        parent_keys = ["rank", *digit_cols[level + 1 :]]
        sorted_children = F.sort_array(F.collect_list(F.struct(digit_col, "node")))[
            "node"
        ]
        parents_df = nodes.groupBy("tree", *parent_keys).agg(
            sorted_children.alias("children")
        )
        # If the first sibling group of a level has a single node, it is the tree's root, so its digest is not rehashed.
        is_root = (sum(map(F.col, parent_keys)) == 0) & (F.size(children) == 1)
        digest = F.when(is_root, children[0]["digest"]).otherwise(
            _digest(children["digest"])
        )
        nodes = parents_df.select(
            "tree", *parent_keys, _make_node(digest, is_root.alias("is_top"), children)
        )
    return nodes


def _unnest(paths: DataFrame, arity: int, levels: int) -> DataFrame:
    """Explode each node into its descendants `levels` levels down, prepending the steps in between to their proofs."""
    digests_col = "node.children.digest"
    step_sql = f"struct(slice({digests_col}, 1, i) AS before, slice({digests_col}, i + 2, {arity}) AS after)"
    proof_sql = f"if(node.is_top, proof, concat(array({step_sql}), proof))"
    child_sql = (
        f"struct(rank * {arity} + i AS rank, child AS node, {proof_sql} AS proof)"
    )
    for _ in range(levels):
        paths = paths.selectExpr(
            "tree",
            "roots",
            f"inline(transform(node.children, (child, i) -> {child_sql}))",
        )
    return paths


def _make_node(digest: Column, *fields: Column) -> Column:
    return F.struct(digest.alias("digest"), *fields).alias("node")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)
