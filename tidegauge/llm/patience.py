"""Patience diff of two sequences of lines or line hashes.

Each text is indexed once. After that, the cost of a diff is roughly proportional to the length of the shorter text.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, islice, pairwise


class Text:
    """Lines and their word counts. A zero-word line is a placeholder for a run of lines found in no other text."""

    def __init__(
        self,
        lines: Sequence[Hashable],
        words: Sequence[int] = (),
        min_block_words: int = 1,
    ):
        self.lines = lines
        self.words = words
        self.min_block_words = min_block_words

    def places(self, line: Hashable, bounds: range) -> Sequence[int]:
        """Return a zero-copy view of the positions of `line` within `bounds`."""
        positions = self._places.get(line)
        return (
            memoryview(positions)[
                bisect_left(positions, bounds.start) : bisect_left(
                    positions, bounds.stop
                )
            ]
            if positions
            else ()
        )

    @cached_property
    def blocks(self) -> dict[tuple, list[range]]:
        """Map the lines of each block from `find_shortest_blocks` to the ranges where that block occurs."""
        index: dict[tuple, list[range]] = {}
        for block in find_shortest_blocks(self.words, self.min_block_words):
            index.setdefault(tuple(self.lines[block.start : block.stop]), []).append(
                block
            )
        return index

    @cached_property
    def _places(self) -> dict[Hashable, array]:
        index: dict[Hashable, array] = {}
        for pos, line in enumerate(self.lines):
            index.setdefault(line, array("i")).append(pos)
        return index


def find_shortest_blocks(words: Sequence[int], least: int) -> Iterator[range]:
    """Yield the shortest line ranges with at least `least` words that start or end at each line.

    Ranges containing a zero-word line are skipped.
    """
    prefix_sums = [0, *accumulate(words)]
    for pos in range(len(words)):
        forward = pos, bisect_left(prefix_sums, prefix_sums[pos] + least)
        backward = bisect_right(prefix_sums, prefix_sums[pos + 1] - least) - 1, pos + 1
        for start, stop in {forward, backward}:
            if start >= 0 and stop <= len(words) and all(words[start:stop]):
                yield range(start, stop)


def align(
    old: Text, new: Text, old_start: int = 0, new_start: int = 0
) -> Iterator[tuple[int, range]]:
    """Yield matching runs as (start in `old`, range in `new`). The runs have the same relative order in both texts.

    The common prefix and suffix are matched first. Among the remaining lines that are unique on both sides, the
    longest increasing subsequence provides anchors, and the gaps between anchors are aligned the same way. If no
    line is unique, the n-th occurrence on one side is paired with the n-th on the other.
    """
    gaps = [(range(old_start, len(old.lines)), range(new_start, len(new.lines)))]
    while gaps:
        old_range, new_range = gaps.pop()
        if size := _count_equal_lines(old, new, old_range, new_range):
            yield old_range[0], new_range[:size]
            old_range = old_range[size:]
            new_range = new_range[size:]
        if size := _count_equal_lines(old, new, old_range[::-1], new_range[::-1]):
            yield old_range[-size], new_range[-size:]
            old_range = old_range[:-size]
            new_range = new_range[:-size]
        if anchors := _find_anchors(old, new, old_range, new_range):
            yield from (
                (old_pos, range(new_pos, new_pos + 1)) for old_pos, new_pos in anchors
            )
            boundaries = [
                (old_range.start - 1, new_range.start - 1),
                *anchors,
                (old_range.stop, new_range.stop),
            ]
            gaps += filter(
                all,
                (
                    (range(a[0] + 1, b[0]), range(a[1] + 1, b[1]))
                    for a, b in pairwise(boundaries)
                ),
            )


def find_repeated_lines(new: Text, earlier_texts: Iterable[Text]) -> dict[int, bool]:
    """Map each position in `new` that matches an overlapping earlier text to whether the match continues on the next line.

    Texts overlap if they share a block or the diff matches all of `new`. Because a diff preserves order, it misses
    moved or duplicated blocks. For each such block, another diff starts at the block's position in both texts, and
    only its first matching run is used.
    """
    repeated, pending_blocks = {}, dict(new.blocks)

    def record_matches(runs: Iterable[tuple[int, range]]) -> None:
        new_to_old = {
            pos: old_pos
            for start, run in runs
            for old_pos, pos in enumerate(run, start)
        }
        repeated.update(
            (pos, repeated.get(pos) or new_to_old.get(pos + 1) == old_pos + 1)
            for pos, old_pos in new_to_old.items()
        )

    for old in earlier_texts:
        aligned = list(align(old, new))
        is_contained = sum(len(run) for _, run in aligned) == len(new.lines)
        if is_contained or not new.blocks.keys().isdisjoint(old.blocks.keys()):
            record_matches(aligned)
        shared_blocks = [
            (block.start, block.stop, old.blocks[lines][0].start)
            for lines in pending_blocks.keys() & old.blocks.keys()
            for block in pending_blocks.pop(lines)
        ]
        for start, stop, old_start in sorted(shared_blocks):
            if not all(pos in repeated for pos in range(start, stop)):
                record_matches(islice(align(old, new, old_start, start), 1))
    return repeated


def _count_equal_lines(old: Text, new: Text, old_range: range, new_range: range) -> int:
    size = 0
    max_size = min(len(old_range), len(new_range))
    while size < max_size and old.lines[old_range[size]] == new.lines[new_range[size]]:
        size += 1
    return size


def _find_anchors(
    old: Text, new: Text, old_range: range, new_range: range
) -> list[tuple[int, int]]:
    shorter, bounds = (
        (old, old_range) if len(old_range) < len(new_range) else (new, new_range)
    )
    common = [
        (old.places(line, old_range), new.places(line, new_range))
        for line in {shorter.lines[pos] for pos in bounds}
    ]
    unique = [
        (old_positions, new_positions)
        for old_positions, new_positions in common
        if len(old_positions) == len(new_positions) == 1
    ]
    pairs = [
        pair
        for old_positions, new_positions in unique or common
        for pair in zip(old_positions, new_positions, strict=False)
    ]
    return _longest_increasing_subsequence(sorted(pairs, key=lambda pair: pair[1]))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest increasing subsequence by patience sorting, linking each pair to the top of the previous pile."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
