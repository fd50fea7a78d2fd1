"""Detect the licences that documents mention by name or quote.

The tokens of all licence names and templates are indexed in a single suffix automaton. Texts are streamed through
it, and its matching statistics yield every token sequence that a text shares with them. A name only counts as a
mention if it matches in full. Long template matches are chained, in both text and template order, into spans that
tolerate edits such as a filled-in copyright holder. Case, punctuation, comment markers and line breaks are ignored.

Null text is treated as empty and has no matches. Each row is scanned and returned independently, including
duplicates and rows with a null id. Empty input produces empty output. Extra columns are ignored, regardless of
their names. Texts are never truncated; scanning one takes about ten times its size in memory. Ties between
overlapping spans are broken by label, then by start position.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidegauge.llm.arrays import row_sums, split_words
from tidegauge.llm.corpus import doc_id, use_small_batches, sanitized_text
from tidegauge.llm.licence_texts import LICENCE_NAMES, TEMPLATES
from tidegauge.llm.suffix_automaton import Match, SuffixAutomaton

LICENCE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SCAN_RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<name: string, label: string, start: long>>,
    spans array<struct<label: string, start: long, end: long, template_start: int, template_end: int,
                       covered: int, coverage: double>>
"""


class Span(NamedTuple):
    """A chain of matches against one template. Positions are zero-based word offsets with exclusive ends."""

    label: str
    start: int
    end: int
    template_start: int
    template_end: int
    covered: int
    coverage: float


def scan_licences(
    docs: DataFrame,
    names: Mapping[str, str] = LICENCE_NAMES,
    templates: Mapping[str, str] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 30,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, name `mentions`, template `spans`, `labels` and `score`.

    `names` maps phrases to labels, and `templates` maps labels to licence texts. Matches of at least `min_match`
    words are chained across gaps of up to `max_gap` words. `labels` holds the sorted labels of all mentions and of
    spans that cover at least `min_coverage` of their template. `score` is the maximum coverage, or 0 if there are
    no spans. No shuffle is required.
    """
    scanner = _Scanner(names, templates, min_match, max_gap)
    result_type = to_arrow_type(StructType.fromDDL(SCAN_RESULT_SCHEMA))

    @F.arrow_udf(SCAN_RESULT_SCHEMA)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), result_type)

    use_small_batches(docs.sparkSession)
    scanned_df = docs.select(
        doc_id(), scan_udf(sanitized_text()).alias("found")
    ).select("doc_id", "found.*")
    qualifying_spans = F.filter("spans", lambda span: span.coverage >= min_coverage)
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(
                F.array_union(F.col("mentions.label"), qualifying_spans.label)
            ),
            "score": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
        }
    )


class _Scanner:
    """Tokenizes texts and matches them against a suffix automaton that indexes the names, then the templates."""

    def __init__(
        self,
        names: Mapping[str, str],
        templates: Mapping[str, str],
        min_match: int,
        max_gap: int,
    ):
        words, offsets = split_words(
            pc.ascii_lower(pa.array([*names, *templates.values()], pa.string())),
            LICENCE_WORD_PATTERN,
        )
        self.sizes = np.diff(offsets).tolist()
        self.shortest = min([min_match, *self.sizes])
        if self.shortest < 1:
            raise ValueError("Every name, template and match needs at least one word.")
        encoded = words.dictionary_encode()
        sequences = [
            encoded.indices[start:end].to_pylist() for start, end in pairwise(offsets)
        ]
        self.vocabulary = encoded.dictionary
        self.pairs = [
            a * len(self.vocabulary) + b
            for sequence in sequences
            for a, b in pairwise(sequence)
        ]
        self.name_openers = [sequence[0] for sequence in sequences[: len(names)]]
        self.automaton = SuffixAutomaton(sequences)
        self.names = list(names)
        self.labels = [*names.values(), *templates]
        self.min_match, self.max_gap = min_match, max_gap

    def scan(self, texts: pa.Array) -> list[tuple[int, list, list[Span]]]:
        """Return the word count, mentions and spans of each text."""
        words, offsets = split_words(pc.ascii_lower(texts), LICENCE_WORD_PATTERN)
        mentions = defaultdict(list)
        chains = defaultdict(list)
        for text_idx, run_offset, tokens in self._promising_runs(words, offsets):
            for match in self.automaton.maximal_matches(tokens, self.shortest):
                seq_idx = match.sequence
                end = run_offset + match.end
                if seq_idx < len(self.names) and match.length == self.sizes[seq_idx]:
                    mentions[text_idx].append(
                        (self.names[seq_idx], self.labels[seq_idx], end - match.length)
                    )
                elif seq_idx >= len(self.names) and match.length >= self.min_match:
                    chains[text_idx].append(
                        self._best_chain(match._replace(end=end), chains[text_idx])
                    )
        return [
            (n_words, mentions[i], _resolve_overlaps(chains[i]))
            for i, n_words in enumerate(np.diff(offsets).tolist())
        ]

    def _promising_runs(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, word offset and tokens of each run that could contain a name or a long match.

        A match cannot span a bigram that occurs in no licence, so texts are split at those bigrams.
        """
        tokens = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(tokens >= 0)
        tokens = tokens[positions].astype(np.int64)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        is_known_bigram = np.isin(
            tokens[:-1] * len(self.vocabulary) + tokens[1:], self.pairs
        )
        continues_run = (
            is_known_bigram & (np.diff(positions) == 1) & (np.diff(text_indices) == 0)
        )
        run_bounds = np.concatenate(
            [[0], np.flatnonzero(~continues_run) + 1, [len(tokens)]]
        )
        name_start_counts = row_sums(
            np.isin(tokens, self.name_openers).astype(np.int64), run_bounds
        )
        for run_idx in np.flatnonzero(
            (np.diff(run_bounds) >= self.min_match) | (name_start_counts > 0)
        ):
            start, end = run_bounds[run_idx : run_idx + 2]
            yield int(text_indices[start]), int(
                positions[start] - offsets[text_indices[start]]
            ), tokens[start:end].tolist()

    def _best_chain(self, match: Match, previous_chains: list[Span]) -> Span:
        """Return the highest-coverage chain ending in `match`, given the best chain for each previous match."""
        label = self.labels[match.sequence]
        start = match.end - match.length
        best = match.length, start, match.sequence_end - match.length
        for chain in reversed(previous_chains):
            if start - chain.end > self.max_gap:
                break
            gain = min(
                match.length,
                match.end - chain.end,
                match.sequence_end - chain.template_end,
            )
            if chain.label == label and gain > 0:
                best = max(
                    best, (chain.covered + gain, chain.start, chain.template_start)
                )
        covered, start, template_start = best
        coverage = covered / self.sizes[match.sequence]
        return Span(
            label,
            start,
            match.end,
            template_start,
            match.sequence_end,
            covered,
            coverage,
        )


def _resolve_overlaps(chains: list[Span]) -> list[Span]:
    """Greedily select non-overlapping chains by matched words times template coverage, breaking ties by label."""
    selected, used_positions = [], set()
    for chain in sorted(
        chains, key=lambda chain: (-chain.covered * chain.coverage, chain)
    ):
        if used_positions.isdisjoint(positions := range(chain.start, chain.end)):
            selected.append(chain)
            used_positions.update(positions)
    return sorted(selected, key=lambda span: span.start)
