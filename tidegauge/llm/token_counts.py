"""Count the tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids in which a separator terminates each document. Files are split into
blocks, which tasks read by byte range and scan for separators. A prefix scan over the block summaries gives each
block the number of documents that ended before it and the position of the previous separator, so documents can span
any number of blocks. Tokens are never shuffled, and even a single huge file is processed in parallel.

Two consecutive separators produce an empty document. Tokens after a file's last separator form a document with
`terminated` set to false; documents never span files. Empty files, null paths or lengths, and an empty file list
produce no rows. Duplicate paths are counted once, and extra columns are ignored. A file whose length is not a
multiple of the token width does not match the given dtype and raises an error.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.balanced import prefix_scan
from tidegauge.session import materialize

BLOCK_TOKENS = 2**21
BLOCKS_PER_TASK = 64


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` in bytes of matching files, without reading their contents."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path", "length")


def count_tokens(
    files_df: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: `path`, zero-based `doc_no` and `first_token`, `n_tokens` and `terminated`.

    `files_df` holds the `path` and `length` of each file, which must be on a file system that Arrow can read. `dtype`
    is the NumPy dtype of a token id. Counts exclude the separator.
    """
    blocks_df = _blocks(files_df, np.dtype(dtype).itemsize, block_tokens)
    scan_blocks = partial(
        _find_separators, separator=np.dtype(dtype).type(separator), dtype=dtype
    )
    scan_schema = "path string, start long, stop long, total long, ends array<long>"
    scanned_df = materialize(blocks_df.mapInArrow(scan_blocks, scan_schema))

    summaries_df = scanned_df.selectExpr(
        "path", "start", "size(ends) AS found", "array_max(ends) AS last_end"
    )
    offsets_df = prefix_scan(
        summaries_df,
        ["path"],
        ["start"],
        ended=(F.sum, F.col("found")),
        previous_end=(F.max, F.col("last_end")),
    ).fillna({"ended": 0, "previous_end": -1})
    has_unterminated_doc = (
        "stop = total AND coalesce(last_end, previous_end) < total - 1"
    )
    doc_ends_df = scanned_df.join(offsets_df, ["path", "start"]).selectExpr(
        "path",
        "total",
        "ended",
        "previous_end",
        f"if({has_unterminated_doc}, array_append(ends, total), ends) AS ends",
    )
    bounds_expr = "transform(ends, (end, i) -> struct(coalesce(get(ends, i - 1), previous_end) + 1 AS first, end AS end))"
    return doc_ends_df.selectExpr(
        "path", "total", "ended", f"posexplode({bounds_expr}) AS (place, bounds)"
    ).selectExpr(
        "path",
        "ended + place AS doc_no",
        "bounds.first AS first_token",
        "bounds.end - bounds.first AS n_tokens",
        "bounds.end < total AS terminated",
    )


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a Spark path, which is an unescaped URI, to an Arrow file system and a path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


def _blocks(files_df: DataFrame, token_width: int, block_tokens: int) -> DataFrame:
    """Return each block's `path`, `start`, `stop` and file `total`, measured in tokens and repartitioned for parallelism."""
    length = F.col("length").cast("long")
    partial_token_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold whole tokens of {token_width} bytes."))
    )
    total_tokens = F.when(
        length % token_width == 0, (length / token_width).cast("long")
    ).otherwise(partial_token_error)
    totals_df = (
        files_df.filter(F.isnotnull("path") & (length > 0))
        .groupBy("path")
        .agg(F.max(total_tokens).alias("total"))
    )
    starts_df = totals_df.selectExpr(
        "path", "total", f"explode(sequence(0L, total - 1, {block_tokens}L)) AS start"
    )
    blocks_df = materialize(
        starts_df.selectExpr(
            "path", "start", f"least(start + {block_tokens}, total) AS stop", "total"
        )
    )
    n_partitions = max(
        blocks_df.count() // BLOCKS_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks_df.repartition(n_partitions, "path", "start")


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: np.integer, dtype: str
) -> Iterator[pa.RecordBatch]:
    token_width = np.dtype(dtype).itemsize
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            file_system, file_path = resolve_arrow_path(block["path"])
            n_tokens = block["stop"] - block["start"]
            with file_system.open_input_file(file_path) as file:
                tokens = np.frombuffer(
                    file.read_at(n_tokens * token_width, block["start"] * token_width),
                    dtype,
                    n_tokens,
                )
            separator_positions = block["start"] + np.flatnonzero(tokens == separator)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([separator_positions], pa.list_(pa.int64()))
            )
