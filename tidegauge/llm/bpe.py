"""Encode and decode documents with a byte-level BPE tokenizer.

The tokenizer file's normalizer and pre-tokenizer split a text into pieces, and the backtracking encoder converts
them to tokens. Each task encodes a distinct word once and assembles the documents from the cached tokens.
Decoding gathers bytes from a single buffer of all tokens using an offset table. Neither step requires a shuffle.

Null text is treated as empty and has no tokens. Null or unknown IDs are skipped when decoding, and a null list
decodes to an empty string. Every input row yields one output row, including duplicates and rows with a null ID.
Empty input yields an empty result. All columns pass through, but an existing output column is overwritten. Texts of
any length are encoded in full, using about ten times their size in memory. Merge ties go to the leftmost pair.
"""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidegauge.llm.arrays import (
    build_byte_mask,
    sizes_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tidegauge.llm.backtracking import BacktrackingEncoder
from tidegauge.llm.corpus import use_small_batches, sanitized_text

# Size limit of each task's word-to-IDs cache. Eviction keeps the older half, which holds the most common words.
MAX_CACHE_BYTES = 32 * 2**20

# Bytes that cannot start a Unicode whitespace character in UTF-8.
NON_SPACE_BYTE_PATTERN = r"[^\x00-\x20\xC2\xE1-\xE3]"

# Latin, Greek and Cyrillic letters. Unlike combining marks and Hangul jamo, no two of them compose into one character.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Synthetic text used to check that a tokenizer can be applied word by word.
PROBE_TEXT = "It's one of the  words, e.g. in the U.S.: 12 of them?!\n Yes; the end of McDonald's Überstundenzuschläge."


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    special_tokens: bool = True,
    output: str = "ids",
) -> DataFrame:
    """Add a column with the token IDs of `text`, without inserting extra tokens, truncating or padding.

    If `special_tokens` is true, special token strings map to their IDs. Otherwise they are encoded as ordinary text.
    """
    encoder = _TextEncoder(_load_tokenizer_definition(tokenizer_path), special_tokens)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encoder.encode, batches)

    use_small_batches(docs.sparkSession)
    return docs.withColumn(output, encode_udf(sanitized_text()))


def decode(
    df: DataFrame, tokenizer_path: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded text of each list of token IDs, including special tokens.

    With a byte-level decoder, tokens are converted back to their bytes. If the tokenizer has no decoder, their
    vocabulary strings are joined with spaces.
    """
    decoder = _OffsetTable(_load_tokenizer_definition(tokenizer_path))

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    use_small_batches(df.sparkSession)
    return df.withColumn(output, F.make_valid_utf8(decode_udf(ids).cast("string")))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, special_tokens: bool = True
) -> DataFrame:
    """Add `ids` and `decoded` as `encode` and `decode` do, but use one Python worker per task instead of two."""
    definition = _load_tokenizer_definition(tokenizer_path)
    encoder = _TextEncoder(definition, special_tokens)
    decoder = _OffsetTable(definition)

    @F.arrow_udf("ids array<int>, bytes binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(encoder.encode, batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "bytes"]
            )

    use_small_batches(docs.sparkSession)
    output_cols = {
        "ids": F.col("ids.ids"),
        "decoded": F.make_valid_utf8(F.col("ids.bytes").cast("string")),
    }
    return docs.withColumn("ids", round_trip_udf(sanitized_text())).withColumns(
        output_cols
    )


def _load_tokenizer_definition(path: str) -> dict:
    """Load a JSON file in the `tokenizers` library format, raising ValueError if the tokenizer is not supported."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    added = definition["added_tokens"]
    if model["type"] != "BPE" or not set(ByteLevel.alphabet()) <= model["vocab"].keys():
        raise ValueError(f"{path} is not a byte-level BPE tokenizer.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[name] for t in added)
    ]
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append(definition["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"{path} uses options that are not supported: {', '.join(unsupported)}."
        )
    return definition


class _TextEncoder:
    """Encodes a batch of texts word by word, caching the token IDs of each word."""

    def __init__(self, definition: dict, special_tokens: bool):
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.pieces = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        tokenizer = Tokenizer.from_str(json.dumps(definition))
        self.splitter = _PreTokenizer(tokenizer)
        self.added = {
            t["content"]: t["id"]
            for t in definition["added_tokens"]
            if special_tokens or not t["special"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self.around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.words = pa.array([], pa.large_string())
        self.packed_ids = pa.array([], pa.large_binary())

        probe = " ".join([PROBE_TEXT, *self.added])
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if (
            self.encode(pa.array([probe]))[0].as_py()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "The tokenizer's pieces reach across spaces or punctuation."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text."""
        while self.words.nbytes + self.packed_ids.nbytes > MAX_CACHE_BYTES:
            half = len(self.words) // 2
            self.words, self.packed_ids = self.words[:half], self.packed_ids[:half]
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        dict_encoded = from_utf8_buffers(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = to_utf8_buffers(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
            id_bytes.view(np.int32),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token IDs of distinct words, encoding and caching any cache misses."""
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        packed = pa.array(
            map(self._encode_word, misses.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        self.words, self.packed_ids = pa.concat_arrays(
            [self.words, misses]
        ), pa.concat_arrays([self.packed_ids, packed])
        return self.packed_ids.take(cache_indices)

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for part in self.around_added.split(word):
            if part in self.added:
                ids.append(self.added[part])
                continue
            for piece in self.splitter.split(part):
                ids += self.pieces.encode(piece)
        return array("i", ids).tobytes()


class _PreTokenizer:
    """Splits a word into normalized pieces written in the byte-level alphabet.

    Precomputes each letter's byte-level form and whether the tokenizer keeps it in one piece with adjacent letters.
    Words made only of such letters use that translation table as a fast path. Others fall back to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        char_map = {letter: "".join(self._ask(letter)) for letter in LETTERS}
        safe_letters = [
            char
            for char, mapped in char_map.items()
            if mapped and self._ask(f"a{char}a") == [f"a{mapped}a"]
        ]
        char_map[" "] = "".join(self._ask(" a")).removesuffix("a")
        space_prefix = " ?" if self._ask(" a") == [f"{char_map[' ']}a"] else ""
        self.plain_word = re.compile(
            f"{space_prefix}[{''.join(safe_letters)}]+" if safe_letters else "(?!)"
        )
        self.spelling = str.maketrans(char_map)

    def split(self, word: str) -> list[str]:
        """Split a word into normalized pieces."""
        return (
            [word.translate(self.spelling)]
            if self.plain_word.fullmatch(word)
            else self._ask(word)
        )

    def _ask(self, word: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(word) if self.normalizer is not None else word
        )
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no piece spans: before each text, a word's leading space and its trailing punctuation."""
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & build_byte_mask(
        NON_SPACE_BYTE_PATTERN
    )[next_bytes]
    is_boundary[1:-1] |= (
        build_byte_mask("[A-Za-z]")[current_bytes]
        & build_byte_mask("[.,;:!?]")[next_bytes]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _OffsetTable:
    """Stores the bytes of all tokens in one buffer, each followed by the separator, with start offsets by token ID."""

    def __init__(self, definition: dict):
        id_to_text = {
            token: text for text, token in definition["model"]["vocab"].items()
        }
        if definition["decoder"]:
            self.separator = b""
            char_to_byte = _build_char_to_byte_map()
            tokens = {
                token: text.translate(char_to_byte).encode("latin-1")
                for token, text in id_to_text.items()
            }
        else:
            self.separator, tokens = b" ", {
                token: text.encode() for token, text in id_to_text.items()
            }
        tokens |= {
            added["id"]: added["content"].encode()
            for added in definition["added_tokens"]
        }
        self.unknown = max(tokens) + 1
        entries = [
            tokens[token] + self.separator if token in tokens else b""
            for token in range(self.unknown + 1)
        ]
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = sizes_to_offsets(np.array([len(entry) for entry in entries]))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        data, token_offsets = to_utf8_buffers(
            from_utf8_buffers(self.data, self.offsets).take(ids)
        )
        row_offsets = token_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().removesuffix(self.separator)
            for start, end in pairwise(row_offsets)
        ]
        return pa.array(texts, pa.binary())


def _build_char_to_byte_map() -> dict[int, int]:
    """Map byte-level characters from U+0100 onward to non-printable bytes, in order. Printable bytes are unchanged."""
    alphabet = {ord(character) for character in ByteLevel.alphabet()}
    return dict(enumerate((byte for byte in range(256) if byte not in alphabet), 0x100))
