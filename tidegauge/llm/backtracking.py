"""Backtracking byte-pair encoding (BPE), which produces the standard BPE output without applying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: their
concatenated text encodes to those same two tokens. The encoder takes the longest matching token, tries shorter ones
while it is incompatible with the previous token, and backtracks when none is compatible. Each prefix has exactly one
such sequence, so no position is visited twice and encoding runs in linear time.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

# All byte-level characters are below this code point. Adding it to a word's last character marks the end of the word.
WORD_END_SHIFT = 0x200

# Pair compatibility is cached on first use. The cache is cleared once it exceeds this many entries.
TABLE_SIZE = 500_000


class BacktrackingEncoder:
    """Encodes pre-tokenized pieces of text written in the byte-level alphabet."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._marks_word_end = bool(word_suffix)
        self._width = vocab_size = max(vocabulary.values()) + 1
        self._rank = [-1] * vocab_size
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        id_to_text = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        id_to_text |= {
            vocabulary[text + word_suffix]: self._spell(text)
            for text in id_to_text.values()
        }
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if self._rank[token] >= 0 or any(
                part not in id_to_text and self._rank[part] < 0
                for part in (left, right)
            ):
                raise ValueError("Every merge must make a new token out of older ones.")
            # The token is unreachable if an earlier merge always applies across the boundary between its two parts.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[token] = id_to_text[left] + id_to_text[right]
            self._rank[token], self._halves[token] = rank, (left, right)
            self._merge_rank[left * vocab_size + right] = rank

        self._size = [len(id_to_text.get(token, "")) for token in range(vocab_size)]
        self._shorter: list[int | None] = [None] * vocab_size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in sorted(id_to_text.items(), key=lambda item: len(item[1])):
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (self._automaton.get(p) for p in prefixes if p in self._automaton), None
            )
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Return the token IDs of a piece, which must not be empty."""
        token_lengths = self._size
        next_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._width
        if len(pair_cache) > TABLE_SIZE:
            pair_cache.clear()
        length = len(piece)
        longest_match = [0] * length
        for end_index, token in self._automaton.iter(self._spell(piece)):
            longest_match[end_index + 1 - token_lengths[token]] = token

        tokens, pos = [], 0
        while pos < length:
            token = longest_match[pos]
            while tokens:
                pair_key = tokens[-1] * vocab_size + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
                if is_compatible:
                    break
                while next_prefix[token] is None:
                    token = tokens.pop()
                    pos -= token_lengths[token]
                token = next_prefix[token]
            tokens.append(token)
            pos += token_lengths[token]
        return tokens

    def _spell(self, piece: str) -> str:
        return (
            piece[:-1] + chr(ord(piece[-1]) + WORD_END_SHIFT)
            if self._marks_word_end
            else piece
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that two tokens are compatible, meaning that no merge applies across their boundary.

        Undoes the boundary merges, latest first, looking for an earlier one across it. Rank ties go to the leftmost.
        """
        rank, no_merge_rank = self._rank, self._width
        rank_limit = no_merge_rank
        while (
            self._merge_rank.get(left * self._width + right, no_merge_rank)
            >= rank_limit
        ):
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
