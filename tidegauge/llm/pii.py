"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds the anchors: at-signs, URL schemes, digits, plus signs, and keywords
such as `IBAN` or `password`. Parsers run only at those positions. Spans of the same kind never overlap, and the
leftmost takes precedence. A candidate that fails validation is dropped without retrying any part of it. Spans of
different kinds may overlap. Offsets are zero-based code point indices with exclusive ends. No shuffle is required.

A null text has no spans and stays null when masked. Every input row is returned, including duplicates and rows with
a null id. Empty input produces an empty result. All columns pass through, except that an existing column with the
output name is replaced. Texts are always scanned in full, with long texts in their own batch, so a task needs enough
memory for a few copies of its longest text.
"""

from collections.abc import Collection

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.corpus import use_small_batches, sanitized_text
from tidegauge.llm.pii_parsers import PII_KINDS

Span = tuple[str, int, int]


def find_pii(
    docs: DataFrame,
    kinds: Collection[str] = tuple(PII_KINDS),
    output_col: str = "spans",
) -> DataFrame:
    """Add a column of the PII spans in `text`, as structs of `kind`, `start` and `end` ordered by start, then kind."""
    automaton = _build_anchor_automaton(kinds)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan_texts(texts, automaton)], pa.list_(span_type)
        )

    use_small_batches(docs.sparkSession)
    return docs.withColumn(output_col, detect_spans(sanitized_text()))


def mask_pii(docs: DataFrame, kinds: Collection[str] = tuple(PII_KINDS)) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<email>`. Overlapping spans merge and use the first span's kind."""
    automaton = _build_anchor_automaton(kinds)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(text, spans) for text, spans in _scan_texts(texts, automaton)],
            pa.string(),
        )

    use_small_batches(docs.sparkSession)
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), mask_texts(sanitized_text()))
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _build_anchor_automaton(kinds: Collection[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and the PII kinds it triggers."""
    if not kinds or not set(kinds) <= PII_KINDS.keys():
        raise ValueError(f"Choose some of the kinds {', '.join(PII_KINDS)}.")
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for kind in kinds for anchor in PII_KINDS[kind].anchors}:
        automaton.add_word(
            anchor,
            (
                len(anchor),
                [kind for kind in kinds if anchor in PII_KINDS[kind].anchors],
            ),
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    texts: pa.Array, automaton: ahocorasick.Automaton
) -> list[tuple[str, list[Span]]]:
    text_pairs = zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True)
    return [
        (text, _find_spans(text, lower_text, automaton))
        for text, lower_text in text_pairs
    ]


def _find_spans(
    text: str, lower_text: str, automaton: ahocorasick.Automaton
) -> list[Span]:
    spans, cursors = [], dict.fromkeys(PII_KINDS, 0)
    for last_index, (length, kinds) in automaton.iter(lower_text):
        anchor_start = last_index + 1 - length
        for kind in kinds:
            if anchor_start >= cursors[kind]:
                start, cursors[kind], is_valid = PII_KINDS[kind].parse(
                    text, anchor_start, last_index + 1, cursors[kind]
                )
                if is_valid:
                    spans.append((kind, start, cursors[kind]))
    kind_order = list(PII_KINDS)
    return sorted(spans, key=lambda span: (span[1], kind_order.index(span[0])))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
