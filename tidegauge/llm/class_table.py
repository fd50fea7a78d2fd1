"""Distributed word-to-class table, with lookups for tasks that need the classes of a subset of the words."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.balanced import broadcast_limit
from tidegauge.llm.packed_counts import compress, decompress

CLASS_TABLE_SCHEMA = "shard long, classes binary"

# Each page is replicated to this many tasks, each of which serves a share of its lookup requests.
PAGE_COPIES = 16

ClassLookup = Callable[[np.ndarray], np.ndarray]
ShardFunction = Callable[[pa.StructScalar, ClassLookup], pa.RecordBatch]


@dataclass(frozen=True)
class ClassTable:
    """Word class assignments, stored in `rows` with one row per shard. Words are assigned to shards round-robin.

    The table is split into pages that fit the broadcast limit. A single page is broadcast. With multiple pages,
    each input row requests only the words it contains, and the responses are joined back to it.
    """

    rows: DataFrame
    n_words: int
    n_shards: int
    n_classes: int

    def apply(
        self,
        df: DataFrame,
        key: str,
        get_word_ids: Callable[[pa.StructScalar], np.ndarray],
        func: ShardFunction,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each row, passing it a class lookup that covers the words in `get_word_ids(row)`."""
        if self._n_pages > 1:
            return self._apply_joined(df, key, get_word_ids, func, schema)
        classes = self._only_page
        return _map_rows(df, lambda row: func(row, classes.take), schema)

    def sizes(self) -> np.ndarray:
        """Return the number of words in each class."""

        def count_by_class(row: pa.StructScalar) -> pa.RecordBatch:
            return pa.record_batch(
                list(np.unique(decompress(row["classes"]), return_counts=True)),
                ["class", "words"],
            )

        shard_counts_df = _map_rows(self.rows, count_by_class, "class long, words long")
        totals = (
            shard_counts_df.groupBy("class")
            .agg(F.sum("words").alias("words"))
            .toArrow()
        )
        return np.bincount(totals["class"], totals["words"], self.n_classes)

    @cached_property
    def _n_pages(self) -> int:
        size_bytes = self.n_words * np.min_scalar_type(self.n_classes).itemsize
        return min(
            math.ceil(size_bytes / max(broadcast_limit(self.rows.sparkSession), 1)),
            self.n_shards,
        )

    @cached_property
    def _only_page(self) -> np.ndarray:
        return _build_page(self.rows.toArrow(), self.n_classes).ravel()

    def _apply_joined(
        self,
        df: DataFrame,
        key: str,
        get_word_ids: Callable[[pa.StructScalar], np.ndarray],
        func: ShardFunction,
        schema: str,
    ) -> DataFrame:
        n_shards = self.n_shards
        n_pages = self._n_pages
        n_classes = self.n_classes

        def get_words_and_page_order(
            row: pa.StructScalar,
        ) -> tuple[np.ndarray, np.ndarray]:
            words = np.unique(get_word_ids(row))
            return words, np.argsort(words % n_shards % n_pages, kind="stable")

        def build_requests(row: pa.StructScalar) -> pa.RecordBatch:
            words = np.take(*get_words_and_page_order(row))
            pages, starts = np.unique(words % n_shards % n_pages, return_index=True)
            word_lists = pa.array(
                map(compress, np.split(words, starts)[1:]), pa.binary()
            )
            return pa.record_batch(
                {
                    "asker": pa.repeat(row[key], len(pages)),
                    "page": pages,
                    "words": word_lists,
                }
            )

        def serve_requests(requests: pa.Table, shards: pa.Table) -> pa.Table:
            page = _build_page(shards, n_classes)
            word_lists = map(decompress, requests["words"])
            responses = [
                compress(page[words // n_shards, words % n_shards // n_pages])
                for words in word_lists
            ]
            return requests.select(["asker", "page"]).append_column(
                "classes", pa.array(responses, pa.binary())
            )

        def apply_with_lookup(row: pa.StructScalar) -> pa.RecordBatch:
            words, order = get_words_and_page_order(row)
            classes = np.empty_like(words)
            classes[order] = np.concatenate(
                [decompress(page["classes"]) for page in row["answers"]]
            )
            return func(row, lambda word_ids: classes[np.searchsorted(words, word_ids)])

        requests_df = _map_rows(
            df, build_requests, "asker long, page long, words binary"
        )
        requests_df = requests_df.withColumn(
            "copy", F.expr(f"int(pmod(xxhash64(asker), {PAGE_COPIES}))")
        )
        pages_df = self.rows.selectExpr(
            "*",
            f"shard % {n_pages} AS page",
            f"explode(sequence(0, {PAGE_COPIES - 1})) copy",
        )
        cogrouped = requests_df.groupBy("page", "copy").cogroup(
            pages_df.groupBy("page", "copy")
        )
        by_key = cogrouped.applyInArrow(
            serve_requests, "asker long, page long, classes binary"
        ).groupBy(F.col("asker").alias(key))
        responses_df = by_key.agg(
            F.sort_array(F.collect_list(F.struct("page", "classes"))).alias("answers")
        )
        return _map_rows(df.join(responses_df, key), apply_with_lookup, schema)


def _build_page(shards: pa.Table, n_classes: int) -> np.ndarray:
    """Stack the class assignments of the given shards into a matrix with one column per shard, in shard order."""
    columns = [
        decompress(packed).astype(np.min_scalar_type(n_classes))
        for packed in shards.sort_by("shard")["classes"]
    ]
    return np.column_stack([np.resize(column, len(columns[0])) for column in columns])


def _map_rows(
    df: DataFrame, func: Callable[[pa.StructScalar], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(row) for batch in batches for row in batch.to_struct_array())

    return df.mapInArrow(map_batches, schema)
