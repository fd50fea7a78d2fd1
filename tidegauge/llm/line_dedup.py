"""Deduplicate lines across documents by removing blocks that already appear in an earlier document.

Candidate pairs follow one rule, regardless of line frequency: each minimal block of at least `min_block_words` words
pairs a document with the first document that contains it. A text with fewer words is paired with the first document
that contains all of it, and with its first copy. A passage shared by n documents therefore produces n - 1 pairs, and
a short line such as `}` produces none on its own.

Each pair is aligned with patience diff, and all aligned lines are removed from the later document, however short the
match. Unaligned lines are only removed if they form a block that would produce the pair on its own. With
`min_block_words=1`, that is every line found in an earlier document. Pairing and alignment use hashes only; texts are
shuffled once, to apply the removals.

Lines are split on line feeds and compared exactly. Lines without words are never compared and are only removed from
inside a block. "Earlier" means a smaller id, so rows with the same id, including duplicate rows, do not affect each
other; ties for first occurrence are broken by text hash. Rows with a null id cannot be ordered and are left
unchanged, as are null or empty texts. Texts are never truncated, and each shared line costs a few hundred bytes.
Every row is returned. Empty input produces empty output. Extra columns are ignored, regardless of their names.
"""

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    wrap_rows,
    use_small_batches,
    sanitized_text,
    word_count,
)
from tidegauge.llm.patience import Text, find_repeated_lines, find_shortest_blocks
from tidegauge.session import materialize
from tidegauge.skew.joins import (
    join_with_fanout,
    join_aggregate,
    repartition_before_fanout,
)

# Shorter blocks, such as headings or greetings, are not enough evidence on their own that two documents overlap.
MIN_BLOCK_WORDS = 8

# A document's shorter partners are batched to roughly its own size or this many lines, whichever is larger.
LINES_PER_BATCH = 2000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]

# Hash seeds that distinguish a run of consecutive lines from a whole text made up of exactly those lines.
_STRETCH, _WHOLE_TEXT = 0, 1


def deduplicate_lines(
    docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Return one row per document: `doc_id`, the deduplicated `text` and the zero-based `removed_lines`."""
    return _cut(docs, min_block_words).select("doc_id", "text", "removed_lines")


def drop_repeated_blocks(
    docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Return the rows with all columns and deduplicated text, dropping those whose words were all removed."""
    retained_df = _cut(docs, min_block_words).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return retained_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_shared_lines(docs: DataFrame) -> DataFrame:
    """Return one excerpt row per `document` that shares lines with another id.

    `lines` holds the shared lines, and `n_lines` counts all of the document's lines that contain words. Each line has
    its index among lines with words (`pos`), its index among all lines (`number`), its word count (`words`) and two
    hashes. Documents are paired on `hash` and aligned on the independent `check`, so a single hash collision cannot
    cause a removal.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias(
            "check"
        )
        return F.struct(
            line_number.alias("number"), word_count(line).alias("words"), *hashes
        )

    lines = F.filter(
        F.transform(F.split(sanitized_text(), "\n"), build_line_struct),
        lambda line: line.words > 0,
    )
    hashed_df = docs.select(
        doc_id(), F.xxhash64("text").alias("text_hash"), lines.alias("lines")
    )
    distinct_df = materialize(
        hashed_df.dropna(subset="doc_id").dropDuplicates(_DOCUMENT_KEYS)
    )
    lines_df = distinct_df.selectExpr(
        *_DOCUMENT_KEYS, "size(lines) AS n_lines", "posexplode(lines)"
    ).select("*", "col.*")
    shared_flags_df = lines_df.groupBy("hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    excerpts = (
        join_aggregate(lines_df, shared_flags_df.filter("is_shared"), ["hash"])
        .groupBy(*_DOCUMENT_KEYS, "n_lines")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pos", "number", "words", "hash", "check"))
            ).alias("lines")
        )
    )
    document = F.struct(*_DOCUMENT_KEYS, F.size("lines").alias("size"))
    return materialize(excerpts.select(document.alias("document"), "n_lines", "lines"))


def find_candidate_pairs(
    excerpts: DataFrame, min_block_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """Pair each `document` from `find_shared_lines` with every `earlier` document it should be aligned with."""
    schema = (
        excerpts.select("document")
        .schema.add("joint_hash", "long")
        .add("sought", "boolean")
    )
    blocks_df = materialize(
        excerpts.mapInArrow(partial(_hash_blocks, least=min_block_words), schema)
    )
    first_occurrences_df = blocks_df.groupBy("joint_hash").agg(
        F.min("document").alias("earlier")
    )
    pairs_df = join_aggregate(
        blocks_df.filter("sought"), first_occurrences_df, ["joint_hash"]
    )
    return (
        pairs_df.filter("earlier.doc_id < document.doc_id")
        .select("document", "earlier")
        .distinct()
    )


def batch_pairs(excerpts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group pairs into rows of one `longer` excerpt and a batch of its shorter `partners`, earlier or later.

    The longer excerpt is replicated roughly once per multiple of its size in its partners' combined size. This keeps
    the total output close to the size of the pairs' shorter sides and spreads a document with very many partners
    across many rows.
    """
    pair_by_size = "if(document.size <= earlier.size, array(document, earlier), array(earlier, document))"
    ordered_df = materialize(
        pairs.selectExpr(
            f"{pair_by_size}[0] AS shorter", f"{pair_by_size}[1] AS longer"
        )
    )
    partner_sizes_df = ordered_df.groupBy("longer").agg(
        F.sum("shorter.size").alias("demand")
    )
    batch_id = F.expr(
        f"pmod(xxhash64(shorter), ceil(demand / greatest(longer.size, {LINES_PER_BATCH}))) AS bundle"
    )
    assignments_df = materialize(
        join_with_fanout(ordered_df, partner_sizes_df, "longer", "shorter").select(
            "shorter", "longer", batch_id
        )
    )

    lookup_df = excerpts.select("document", F.struct("*"))
    batch_keys = ["longer", "bundle"]
    partners_df = repartition_before_fanout(
        join_with_fanout(
            assignments_df, lookup_df.toDF("shorter", "partner"), "shorter", "longer"
        ),
        *batch_keys,
    )
    batches_df = partners_df.groupBy(batch_keys).agg(
        F.sort_array(F.collect_list("partner")).alias("partners")
    )
    replicated_df = (
        assignments_df.select(batch_keys)
        .distinct()
        .join(lookup_df.toDF("longer", "excerpt"), "longer")
    )
    return batches_df.join(replicated_df, batch_keys).selectExpr(
        "excerpt AS longer", "partners"
    )


def _cut(docs: DataFrame, min_block_words: int) -> DataFrame:
    if min_block_words < 1:
        raise ValueError("A block needs at least one word.")
    use_small_batches(docs.sparkSession)
    excerpts = find_shared_lines(docs)
    duplicate_lines_df = batch_pairs(
        excerpts, find_candidate_pairs(excerpts, min_block_words)
    ).mapInArrow(
        partial(_align_pairs, least=min_block_words),
        "doc_id long, text_hash long, number int",
    )
    removals_df = duplicate_lines_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )

    joined_df = wrap_rows(docs, doc_id=doc_id(), text_hash=F.xxhash64("text")).join(
        removals_df, _DOCUMENT_KEYS, "left"
    )
    lines = F.col("lines")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"),
        lambda i: lines[i],
    )
    return joined_df.withColumn(
        "lines", F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
    ).select(
        "row",
        "doc_id",
        F.when(F.isnull("removed"), F.col("row.text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
    )


def _hash_blocks(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [
            (i, *block)
            for i, excerpt in enumerate(batch.to_pylist())
            for block in set(_excerpt_hashes(excerpt, least))
        ]
        record_type = pa.struct(
            {"row": pa.int64(), "joint_hash": pa.uint64(), "sought": pa.bool_()}
        )
        row_indices, hashes, is_lookup_key = pa.array(records, record_type).flatten()
        columns = [
            batch["document"].take(row_indices),
            hashes.view(pa.int64()),
            is_lookup_key,
        ]
        yield pa.record_batch(columns, ["document", "joint_hash", "sought"])


def _excerpt_hashes(excerpt: dict, least: int) -> Iterator[tuple[int, bool]]:
    """Yield the hash of each block and shorter run of lines, and whether to look up its first occurrence."""
    lines = _insert_gap_markers(excerpt)
    word_counts = [line["words"] for line in lines]

    def hash_lines(start: int, stop: int, seed: int = _STRETCH) -> int:
        return xxhash.xxh64_intdigest(
            array("q", [line["hash"] for line in lines[start:stop]]), seed
        )

    for block in find_shortest_blocks(word_counts, least):
        yield hash_lines(block.start, block.stop), True
    for start in range(len(lines)):
        running_totals = accumulate(takewhile(bool, word_counts[start : start + least]))
        yield from (
            (hash_lines(start, stop), False)
            for stop, total in enumerate(running_totals, start + 1)
            if total < least
        )
    if all(word_counts) and sum(word_counts) < least:
        yield from (
            (hash_lines(0, len(lines), seed), True) for seed in (_STRETCH, _WHOLE_TEXT)
        )


def _align_pairs(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Align each pair and yield the lines to remove from its later document."""
    line_type = pa.struct(
        {"doc_id": pa.int64(), "text_hash": pa.int64(), "number": pa.int32()}
    )
    for batch in batches:
        removals = []
        for row in batch.to_pylist():
            longer, *partners = (
                _Excerpt(excerpt, least)
                for excerpt in (row["longer"], *row["partners"])
            )
            removals += longer.losses(
                [partner for partner in partners if partner.key < longer.key]
            )
            removals += [
                line
                for partner in partners
                if partner.key > longer.key
                for line in partner.losses([longer])
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(removals, line_type))


class _Excerpt:
    """A row from `find_shared_lines`, prepared for alignment."""

    def __init__(self, excerpt: dict, least: int):
        self.key = [excerpt["document"][name] for name in _DOCUMENT_KEYS]
        self.lines = _insert_gap_markers(excerpt)
        self.text = Text(
            [line["check"] for line in self.lines],
            [line["words"] for line in self.lines],
            least,
        )

    def losses(self, earlier: list["_Excerpt"]) -> list[tuple]:
        """Return the document key and line number of each line duplicated from the `earlier` documents."""
        duplicates = (
            find_repeated_lines(self.text, [other.text for other in earlier])
            if earlier
            else {}
        )
        bounds = [
            (self.lines[i]["number"], self.lines[i + continues]["number"])
            for i, continues in duplicates.items()
        ]
        return [
            (*self.key, line_number)
            for start, end in bounds
            for line_number in range(start, max(end, start + 1))
        ]


def _insert_gap_markers(excerpt: dict) -> list[dict]:
    """Return an excerpt's lines with a zero-word sentinel at each gap. The sentinel never matches another text."""
    gap_marker = {"words": 0, "check": object()}
    lines = []
    next_pos = 0
    for line in excerpt["lines"]:
        lines += [line] if line["pos"] == next_pos else [gap_marker, line]
        next_pos = line["pos"] + 1
    return lines if next_pos == excerpt["n_lines"] else [*lines, gap_marker]
