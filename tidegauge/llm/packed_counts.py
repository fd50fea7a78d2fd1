"""Shuffle counts of integer keys as one compressed chunk per shard instead of one row per key."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import batch_by_size

CHUNK_SCHEMA = "shard long, keys binary, counts binary"

# Chunks are merged once they hold this many keys, so memory scales with the number of distinct keys in a shard.
_MAX_KEYS_PER_BATCH = 2_000_000

# Maximum number of shards that one sender writes chunks to.
FAN_OUT = 256

# Produces output chunks from a shard id and that shard's aggregated keys and counts.
ShardHandler = Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle that routes keys to their `target` shards.

    Each stage resolves one more base-`FAN_OUT` digit of the shard id. This keeps chunks large, and their number
    grows linearly rather than quadratically with the number of shards.
    """

    n_shards: int
    target: Callable[[np.ndarray], np.ndarray]

    def send(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Pack ascending keys and their counts into chunks for the first stage. `sender_id` may be any integer."""
        return next(self._leg(self._strides()[0], sender_id, keys, counts))

    def receive(self, chunks_df: DataFrame, handler: ShardHandler) -> DataFrame:
        """Run the remaining stages, then call `handler` once per shard, including empty shards."""
        for stride in self._strides()[1:]:
            chunks_df = self._at_shards(chunks_df, partial(self._leg, stride))
        empty_payload = F.lit(compress(np.zeros(0)))
        placeholders_df = chunks_df.sparkSession.range(self.n_shards).select(
            "id", empty_payload, empty_payload
        )
        return self._at_shards(chunks_df.union(placeholders_df), handler)

    def _strides(self) -> list[int]:
        return [
            FAN_OUT**power
            for power in reversed(range(32))
            if FAN_OUT**power < max(self.n_shards, 2)
        ]

    def _leg(
        self, stride: int, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        groups = self.target(keys) // stride
        order = np.argsort((groups % FAN_OUT).astype(np.uint16), kind="stable")
        group_indices = np.split(
            order, np.flatnonzero(np.diff(groups[order], prepend=-1))
        )[1:]
        yield pieces(
            (groups[idx[0]] * stride + sender_id % stride, keys[idx], counts[idx])
            for idx in group_indices
        )

    def _at_shards(self, chunks_df: DataFrame, handler: ShardHandler) -> DataFrame:
        def process_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from handler(key[0].as_py(), *sum_counts_by_key(batches))

        return (
            chunks_df.repartition(self.n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, CHUNK_SCHEMA)
        )


def compress(numbers: np.ndarray) -> bytes:
    """Compress integers, splitting them into byte planes for a better ratio and omitting all-zero high-order planes."""
    numbers = numbers.astype("<i8")
    byte_width = max((int(numbers.view("<u8").max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.concatenate(
        [numbers.view(np.uint8)[byte_index::8] for byte_index in range(byte_width)]
    )
    return bytes([byte_width]) + zstandard.compress(planes, 1)


def decompress(payload: pa.BinaryScalar) -> np.ndarray:
    """Decode integers encoded by `compress`."""
    payload = payload.as_py()
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    numbers = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        numbers.view(np.uint8)[byte_index::8] = plane
    return numbers


def pieces(
    shard_counts: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Pack each (shard, ascending keys, counts) tuple into a compressed chunk, delta-encoding the keys."""
    chunks = [
        (shard, compress(np.diff(keys, prepend=0)), compress(counts))
        for shard, keys, counts in shard_counts
    ]
    chunk_type = pa.struct(
        {"shard": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))


def unpack_chunk(piece: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a chunk into its keys and counts."""
    return np.cumsum(decompress(piece["keys"])), decompress(piece["counts"])


def sum_counts_by_key(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge chunks into distinct ascending keys and their total counts. Keys must be non-negative."""
    keys = counts = np.zeros(0, np.int64)
    chunks = (
        unpack_chunk(piece) for batch in batches for piece in batch.to_struct_array()
    )
    for chunk_batch in batch_by_size(
        chunks, lambda piece: len(piece[0]), _MAX_KEYS_PER_BATCH
    ):
        keys, counts = map(
            np.concatenate, zip((keys, counts), *chunk_batch, strict=True)
        )
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return keys, counts
