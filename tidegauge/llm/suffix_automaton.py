"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class Match(NamedTuple):
    """A substring shared by a text and an indexed sequence. `end` and `sequence_end` are both exclusive."""

    sequence: int
    end: int
    sequence_end: int
    length: int


class SuffixAutomaton:
    """Each state represents substrings with the same end positions, and links to the state of their next shorter suffix."""

    def __init__(self, sequences: Sequence[list[int]]):
        self.sequences = sequences
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self._places: list[set[tuple[int, int]]] = [set() for _ in self._link]
        for state, end_position in prefixes:
            while state != ROOT:
                self._places[state].add(end_position)
                state = self._link[state]

    def matching_statistics(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, tokens: list[int], min_length: int) -> Iterator[Match]:
        """Yield all matches of at least `min_length` tokens that cannot be extended either way, ordered by end position."""
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            seen_positions: set[tuple[int, int]] = set()
            while length >= min_length:
                for sequence_index, sequence_end in sorted(
                    self._places[state] - seen_positions
                ):
                    if end == len(tokens) or self.sequences[sequence_index][
                        sequence_end : sequence_end + 1
                    ] != [tokens[end]]:
                        yield Match(sequence_index, end, sequence_end, length)
                seen_positions = self._places[state]
                state = self._link[state]
                length = self._longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` followed by `token`, cloning one if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
