"""Exchange clustering: reassign each word to the class that maximizes the likelihood of a class bigram model.

The objective follows Brown et al. (1992) and the exchange moves follow Kneser and Ney (1993). As in Uszkoreit and
Brants (2008), words are partitioned into shards. In each sweep, a shard reassigns its own words (frequent words
sequentially, rare words in batches), and shards synchronize between sweeps. Sweeps do not rescan the text. The
number of shards depends on the corpus size, so the corpus size also affects which words move concurrently.

A shard stores the neighbour counts of its words, except for *hubs*: the most frequent words, at most one per shard.
A hub can be adjacent to half the vocabulary, so its neighbours are aggregated by class in their own shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import sizes_to_offsets, concat_ranges
from tidegauge.llm.balanced import materialize_and_release
from tidegauge.llm.class_table import CLASS_TABLE_SCHEMA, ClassLookup, ClassTable
from tidegauge.llm.packed_counts import ShuffleRoute, compress, unpack_chunk, pieces
from tidegauge.session import materialize

# Approximate maximum number of bigrams per shard, even if all of them are distinct.
SHARD_BIGRAMS = 4_000_000
MIN_SHARDS = 4
MAX_HUB_WORDS = 4096

# Moving all words concurrently would cause oscillation, so each word skips one in every SKIP_INTERVAL sweeps.
SKIP_INTERVAL = 3

# Approximate batch limits, as a fraction of all tokens and a number of neighbours. The first one reached applies.
BATCH_SHARE, BATCH_NEIGHBOURS = 1e-3, 4096

AFTER, BEFORE = 0, 1


class TransitionCounts(NamedTuple):
    """Class-to-class transition counts, and counts of each class occurring after and before each hub."""

    transitions: np.ndarray
    beside_hubs: np.ndarray


class NeighbourCounts(NamedTuple):
    """Counts of each `other` word occurring on a given `side` of a shard's `own` word, sorted by `own`."""

    own: np.ndarray
    side: np.ndarray
    other: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class Sharding:
    """Vocabulary partitioning. Word ids run from 0 by descending frequency. Word 0, the boundary, is alone in class 0."""

    n_words: int
    n_shards: int
    n_classes: int

    @classmethod
    def of_corpus(cls, n_words: int, n_tokens: int, n_classes: int) -> "Sharding":
        """Choose the number of shards for a corpus. Each bigram is sent to the shards of both its words."""
        if n_words >= 2**31:
            raise ValueError(
                "A bigram is kept in one long, so there must be fewer than 2**31 distinct words."
            )
        return cls(
            n_words,
            min(max(MIN_SHARDS, math.ceil(2 * n_tokens / SHARD_BIGRAMS)), n_words),
            n_classes,
        )

    @property
    def n_hubs(self) -> int:
        """The number of hubs. Words with an id below this value are hubs."""
        return min(self.n_shards, MAX_HUB_WORDS)

    def count_bigrams(
        self, first: np.ndarray, second: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Count bigrams into packed chunks, partitioned by both words to avoid skew from frequent words."""
        return self._by_pair().send(
            sender, *np.unique(first << 32 | second, return_counts=True)
        )

    def link(self, bigrams: DataFrame) -> DataFrame:
        """Shuffle the chunks from `count_bigrams` into one chunk of `NeighbourCounts` per shard."""
        by_owner = ShuffleRoute(
            self.n_shards, lambda keys: (keys >> 32) % self.n_shards
        )
        n_hubs = self.n_hubs

        def route_to_owners(
            shard: int, pairs: np.ndarray, counts: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            first, second = pairs >> 32, pairs & 0xFFFFFFFF
            for side, own, other in ((AFTER, first, second), (BEFORE, second, first)):
                keys = own << 32 | side << 31 | other
                selected = np.flatnonzero((own >= n_hubs) | (other < n_hubs))
                order = (
                    selected if side == AFTER else selected[np.argsort(keys[selected])]
                )
                yield by_owner.send(shard, keys[order], counts[order])

        return by_owner.receive(
            self._by_pair().receive(bigrams, route_to_owners), _to_single_chunk
        )

    def words_of(self, piece: pa.StructScalar) -> np.ndarray:
        """Return the ids of all words whose classes the shard needs to look up."""
        return np.concatenate(
            [
                np.arange(self.n_hubs),
                self.own_words(piece["shard"].as_py()),
                unpack_neighbour_counts(piece).other,
            ]
        )

    def own_words(self, shard: int) -> np.ndarray:
        """Return the ids of the words owned by a shard."""
        return np.arange(shard, self.n_words, self.n_shards)

    def _by_pair(self) -> ShuffleRoute:
        return ShuffleRoute(
            self.n_shards,
            lambda pairs: ((pairs >> 32) + (pairs & 0xFFFFFFFF)) % self.n_shards,
        )


def cluster_words(
    bigrams: DataFrame, initial_classes: DataFrame, sharding: Sharding, sweeps: int
) -> tuple[ClassTable, np.ndarray]:
    """Run the sweeps and return the highest-likelihood class assignment with its transition counts.

    `bigrams` contains the chunks from `count_bigrams`, and `initial_classes` the rows of the starting `ClassTable`.
    """
    shards = materialize_and_release(sharding.link(bigrams)).coalesce(sharding.n_shards)

    def evaluate(rows: DataFrame) -> tuple[ClassTable, TransitionCounts]:
        classes = ClassTable(
            materialize(rows), sharding.n_words, sharding.n_shards, sharding.n_classes
        )
        shard_counts = classes.apply(
            shards,
            "shard",
            sharding.words_of,
            partial(_count_transitions, sharding),
            "cell long, count long",
        )
        cells = (
            shard_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        n = sharding.n_classes
        totals = np.bincount(
            cells["cell"], cells["count"], n * (n + 2 * sharding.n_hubs)
        ).astype(float)
        return classes, TransitionCounts(
            totals[: n * n].reshape(n, n), totals[n * n :].reshape(-1, 2, n)
        )

    history = [evaluate(initial_classes)]
    for sweep in range(sweeps):
        classes, counts = history[-1]
        sweep_fn = partial(_sweep_shard, sharding, counts, sweep)
        history.append(
            evaluate(
                classes.apply(
                    shards, "shard", sharding.words_of, sweep_fn, CLASS_TABLE_SCHEMA
                )
            )
        )
    classes, counts = max(
        history, key=lambda result: log_likelihood(result[1].transitions)
    )
    return classes, counts.transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def compute_class_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    neighbours: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of assigning each word to each class, relative to removing the word.

    `neighbours` counts other adjacent words by side and class. `self_loops` counts how often a word follows itself.
    """
    n_words, n = len(classes), len(transitions)
    nonzero = np.flatnonzero(neighbours != 0)
    (word, context), increments = np.divmod(nonzero, 2 * n), neighbours.ravel()[nonzero]
    context_counts = np.concatenate([transitions.T, transitions])
    own_class = classes[word]
    opposite = neighbours.ravel()[word * 2 * n + (context + n) % (2 * n)]

    # Compute each (side, class, count) gain once: it is the same for all words, except those in that class.
    is_own_class = context % n == own_class
    gain_keys = np.where(is_own_class, -1 - nonzero, increments * 2 * n + context)
    _, first_idx, key_idx = np.unique(gain_keys, return_index=True, return_inverse=True)
    cells = context_counts[context[first_idx]]
    own_idx = first_idx[: is_own_class.sum()]
    cells[: len(own_idx)] -= neighbours[word[own_idx], 1 - context[own_idx] // n]
    gains = _sum_rows(
        _x_log_x_delta(cells, increments[first_idx, None]), key_idx, word, n_words
    )

    counts = np.bincount(word, increments * (context < n), n_words) + self_loops
    class_sizes = transitions.sum(axis=1)
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    gains -= (2 * _x_log_x_delta(class_sizes, unique_counts[:, None]))[inverse]

    # For a word's current class, first subtract the word from the transition counts and the class size.
    baseline = (
        context_counts[context, own_class]
        - increments
        - is_own_class * (opposite + self_loops[word])
    )
    current_gains = np.bincount(
        word, _x_log_x_delta(baseline, increments), n_words
    ) - 2 * _x_log_x_delta(class_sizes[classes] - counts, counts)
    gains[np.arange(n_words), classes] = current_gains

    # Correct the diagonal cells, which receive the counts from both sides and the self-loops together.
    on_both_sides = (word * n + context)[
        (context < n) & (opposite > 0) & (self_loops[word] == 0)
    ]
    word, class_id = np.divmod(
        np.append(
            on_both_sides, np.flatnonzero(self_loops)[:, None] * n + np.arange(n)
        ),
        n,
    )
    terms = (
        neighbours[word, AFTER, class_id],
        neighbours[word, BEFORE, class_id],
        self_loops[word],
    )
    diagonal = transitions[class_id, class_id] - (class_id == classes[word]) * sum(
        terms
    )
    gains[word, class_id] += _x_log_x_delta(
        diagonal + terms[AFTER], sum(terms[1:])
    ) - _x_log_x_delta(diagonal, terms[BEFORE])
    return gains


def unpack_neighbour_counts(piece: pa.StructScalar) -> NeighbourCounts:
    """Decode a shard's packed chunk into `NeighbourCounts`."""
    keys, counts = unpack_chunk(piece)
    return NeighbourCounts(keys >> 32, keys >> 31 & 1, keys & 0x7FFFFFFF, counts)


def _to_single_chunk(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield pieces([(shard, keys, counts)])


def _count_transitions(
    sharding: Sharding, piece: pa.StructScalar, class_of: ClassLookup
) -> pa.RecordBatch:
    """Compute one shard's partial `TransitionCounts` as sparse (cell, count) rows."""
    (own, side, other, count), n, n_hubs = (
        unpack_neighbour_counts(piece),
        sharding.n_classes,
        sharding.n_hubs,
    )
    # Count each hub separately from the rest of its class.
    n_groups = n + n_hubs
    cells = np.where(other < n_hubs, other + n, class_of(other))
    cells += (side * n + class_of(own)) * n_groups
    hub_rows = slice(np.searchsorted(own, n_hubs))
    all_counts, hub_counts, self_loops = (
        np.bincount(cells[: len(weights)], weights, 2 * n * n_groups).reshape(
            2, n, n_groups
        )
        for weights in (
            count,
            count[hub_rows],
            count[hub_rows] * (own[hub_rows] == other[hub_rows]),
        )
    )
    hub_classes = np.eye(n)[class_of(np.arange(n_hubs))]
    # A bigram from a hub to a non-hub is stored only in the second word's shard.
    from_hubs = ((all_counts - hub_counts)[BEFORE, :, n:] @ hub_classes).T
    transitions = (
        all_counts[AFTER, :, :n] + all_counts[AFTER, :, n:] @ hub_classes + from_hubs
    )
    totals = np.append(
        transitions, (all_counts - self_loops)[::-1, :, n:].transpose(2, 0, 1)
    ).astype(np.int64)
    return pa.record_batch(
        {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _sweep_shard(
    sharding: Sharding,
    counts: TransitionCounts,
    sweep: int,
    piece: pa.StructScalar,
    class_of: ClassLookup,
) -> pa.RecordBatch:
    shard = _Shard(sharding, piece, class_of, counts.transitions)
    active = np.flatnonzero(
        np.arange(len(shard.classes)) % SKIP_INTERVAL != sweep % SKIP_INTERVAL
    )
    if shard.number < sharding.n_hubs and 0 in active[:1]:
        shard.move_hub(counts.beside_hubs[shard.number])
        active = active[1:]
    for batch in shard.batches(active):
        shard.move(batch)
    return pa.record_batch(
        {"shard": [shard.number], "classes": [compress(shard.classes)]}
    )


class _Shard:
    """Shard state during a sweep: its words' `classes` by local index, and a local copy of the transition counts."""

    def __init__(
        self,
        sharding: Sharding,
        piece: pa.StructScalar,
        class_of: ClassLookup,
        transitions: np.ndarray,
    ):
        self.number = piece["shard"].as_py()
        self._n_shards = sharding.n_shards
        self._class_of = class_of
        self._links = unpack_neighbour_counts(piece)
        self._table = transitions.copy()
        words = sharding.own_words(self.number)
        self.classes = class_of(words).astype(np.int64)
        self._offsets = np.searchsorted(
            self._links.own, np.append(words, sharding.n_words)
        )

    def batches(self, indices: np.ndarray) -> list[np.ndarray]:
        """Split the given words into batches that move together, skipping words with no neighbours."""
        token_counts = np.diff(sizes_to_offsets(self._links.count)[self._offsets])
        indices = indices[token_counts[indices] > 0]
        by_tokens = np.cumsum(token_counts[indices]) // (
            2 * BATCH_SHARE * self._table.sum() or 1
        )
        by_neighbours = np.cumsum(np.diff(self._offsets)[indices]) // BATCH_NEIGHBOURS
        return np.split(
            indices, np.flatnonzero(np.diff(by_tokens + by_neighbours, prepend=-1))
        )[1:]

    def move(self, indices: np.ndarray) -> None:
        """Reassign each word in a batch to its best class and update the transition counts."""
        n = len(self._table)
        sizes = self._offsets[indices + 1] - self._offsets[indices]
        rows = concat_ranges(self._offsets[indices], sizes)
        word = np.repeat(np.arange(len(indices)), sizes)
        own, side, other, count = (column[rows] for column in self._links)
        other_class = self._class_of(other).astype(np.int64)
        local_rows = np.flatnonzero(other % self._n_shards == self.number)
        local_indices = other[local_rows] // self._n_shards
        # A bigram with both words in this batch appears twice, so halve its weight.
        weights = count.astype(float)
        weights[local_rows[np.isin(local_indices, indices)]] /= 2

        def count_batch_transitions() -> np.ndarray:
            other_class[local_rows], own_class = (
                self.classes[local_indices],
                self.classes[indices][word],
            )
            return np.bincount(
                np.where(
                    side == AFTER,
                    own_class * n + other_class,
                    other_class * n + own_class,
                ),
                weights,
                n * n,
            ).reshape(n, n)

        old_transitions = count_batch_transitions()
        neighbours = np.bincount(
            (2 * word + side) * n + other_class,
            count * (own != other),
            len(indices) * 2 * n,
        )
        self_loops = np.bincount(word, weights * (own == other), len(indices))
        self._choose(indices, neighbours.reshape(-1, 2, n), self_loops)
        self._table += count_batch_transitions() - old_transitions

    def move_hub(self, neighbours: np.ndarray) -> None:
        """Reassign the shard's hub (its first word) and update the transition counts. The boundary token is skipped."""
        if self.number == 0 or not neighbours.any():
            return
        own, _, other, count = (column[: self._offsets[1]] for column in self._links)
        self_loops = count[own == other].sum() / 2
        old_class = self.classes[0]
        self._choose(np.array([0]), neighbours[None], np.array([self_loops]))
        for class_id, sign in ((old_class, -1), (self.classes[0], 1)):
            self._table[class_id, :] += sign * neighbours[AFTER]
            self._table[:, class_id] += sign * neighbours[BEFORE]
            self._table[class_id, class_id] += sign * self_loops

    def _choose(
        self, indices: np.ndarray, neighbours: np.ndarray, self_loops: np.ndarray
    ) -> None:
        gains = compute_class_gains(
            self._table, self.classes[indices], neighbours, self_loops
        )
        # A move must gain more than log(n_classes), the cost of encoding a class, or rare words would overfit to noise.
        gains[np.arange(len(indices)), self.classes[indices]] += np.log(
            len(self._table)
        )
        self.classes[indices] = 1 + gains[:, 1:].argmax(axis=1)


def _sum_rows(
    rows: np.ndarray, row_indices: np.ndarray, word: np.ndarray, n_words: int
) -> np.ndarray:
    """Sum the selected rows per word. `word` must be sorted. Words with equal row counts are processed together."""
    sizes = np.bincount(word, minlength=n_words)
    sums = np.zeros((n_words, rows.shape[1]))
    starts = sizes_to_offsets(sizes)
    for size in np.unique(sizes[sizes > 0]):
        group = np.flatnonzero(sizes == size)
        sums[group] = rows.take(
            row_indices[starts[group] + np.arange(size)[:, None]], axis=0
        ).sum(axis=0)
    return sums


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    delta = _x_log_x(counts + increments)
    delta -= _x_log_x(counts)
    return delta


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    logs = np.maximum(counts, 1.0)
    return np.multiply(np.log(logs, out=logs), counts, out=logs)
