"""Pack a corpus into dictionary-encoded token blocks, each with its own vocabulary.

Counting words and joining the counts back to the tokens would shuffle one row per token. Blocks reduce this to one
row per block and distinct word, about a tenth as many, and keep the most frequent words from becoming hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import batch_by_size, split_words, to_utf8_buffers
from tidegauge.llm.corpus import doc_id, use_small_batches, sanitized_text
from tidegauge.llm.packed_counts import compress, decompress
from tidegauge.session import materialize

BLOCK_BYTES = 16 * 2**20

# End-of-sequence token appended to every document. The empty string cannot collide with a real word.
EOS_TOKEN = ""

_BLOCK_SCHEMA = """
    doc_ids array<long>, held_out array<boolean>, sizes array<long>,
    words array<string>, counts array<long>, endings binary, tokens binary
"""


def pack_token_blocks(
    docs_df: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per `block` of whole documents, each tokenized into ASCII-lowercased words followed by EOS.

    `doc_ids`, `held_out` and `sizes` have one entry per document. `words` is the block's vocabulary, with suffixes in
    `endings` and frequencies in `counts` (excluding held-out documents). `tokens` holds the texts as vocabulary indices.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _build_block,
            batch_by_size(batches, lambda batch: batch.nbytes, block_bytes),
        )

    use_small_batches(docs_df.sparkSession)
    texts_df = docs_df.select(
        doc_id(),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitized_text().alias("text"),
    )
    return materialize(
        texts_df.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def encode_word_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each word as an integer."""
    data, offsets = to_utf8_buffers(words, "  ")
    return data.take(offsets[1:] - 3, mode="wrap").astype(np.int64) << 8 | data.take(
        offsets[1:] - 4, mode="wrap"
    )


def get_tokens(block: pa.StructScalar) -> np.ndarray:
    """Return the token ids of all documents in a block."""
    return decompress(block["tokens"])


def get_training_tokens(block: pa.StructScalar) -> np.ndarray:
    """Return the token ids of a block, excluding held-out documents."""
    return get_tokens(block)[
        _training_mask(block["held_out"].values, block["sizes"].values.to_numpy())
    ]


def _training_mask(held_out: pa.Array, doc_lengths: np.ndarray) -> np.ndarray:
    return np.repeat(~held_out.to_numpy(zero_copy_only=False), doc_lengths)


def _build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokenized = [split_words(pc.ascii_lower(batch["text"])) for batch in batches]
    encoded = pa.concat_arrays([words for words, _ in tokenized]).dictionary_encode()
    n_words = np.concatenate([np.diff(offsets) for _, offsets in tokenized])
    vocabulary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([EOS_TOKEN])]
    )
    tokens = np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), len(vocabulary) - 1
    )
    held_out = pa.concat_arrays([batch["held_out"] for batch in batches])
    list_values = {
        "doc_ids": pa.concat_arrays([batch["doc_id"] for batch in batches]),
        "held_out": held_out,
        "sizes": n_words + 1,
        "words": vocabulary,
        "counts": np.bincount(
            tokens[_training_mask(held_out, n_words + 1)], minlength=len(vocabulary)
        ),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch(
        columns
        | {
            "endings": [compress(encode_word_suffixes(vocabulary))],
            "tokens": [compress(tokens)],
        }
    )
