"""Helpers for processing an Arrow batch inside a task. Ragged arrays are stored as flat values plus row offsets."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.corpus import WORD_PATTERN

Item = TypeVar("Item")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_utf8_buffers(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, with `suffix` appended to each string."""
    if suffix:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(suffix, texts.type)
        )
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_byte_mask(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match the pattern."""
    return np.array([bool(re.fullmatch(pattern, chr(byte))) for byte in range(256)])


def split_words(
    texts: pa.Array, word_pattern: str = WORD_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and per-text offsets. Word delimiters must be ASCII characters."""
    data, offsets = to_utf8_buffers(texts, " ")
    in_word = build_byte_mask(word_pattern)[data]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return from_utf8_buffers(
        data[in_word], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches the limit."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
