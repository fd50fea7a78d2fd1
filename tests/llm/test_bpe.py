"""Tests for BPE encoding and decoding against a naive merge implementation and the `tokenizers` library."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tidegauge.llm import bpe, queries
from tidegauge.llm.backtracking import BacktrackingEncoder


def get_tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_naively(
    symbols: list[str], merges: list[tuple[str, str]]
) -> list[str]:
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    return symbols


def make_adversarial_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "​",
        "́",
        "'s",
        "'LL",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "The",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "42",
        "½",
        "。",
        "🌊",
    ]
    fragment_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    code_points = [
        code_point for code_point in range(0x1FFFF) if not 0xD800 <= code_point < 0xE000
    ]
    unicode_texts = [
        separator.join(map(chr, rng.choices(code_points, k=30)))
        for separator in ["", "", " ", "a"] * 50
    ]
    word_texts = [
        " ".join("".join(rng.choices(bpe.LETTERS, k=length)) for length in range(1, 9))
        for _ in range(300)
    ]
    return [
        *fragment_texts,
        *unicode_texts,
        *word_texts,
        " ".join(bpe.LETTERS),
        bpe.LETTERS,
        "a" * 30_001,
        "ab" * 9_000 + "c",
        " " * 5_000,
    ]


@pytest.mark.parametrize("word_end", ["", "</w>"])
def test_backtracking_matches_naive_merging_on_random_vocabularies(word_end):
    rng = random.Random(1)
    for _ in range(300):
        tokens, merges = (
            list(dict.fromkeys(["a", "b", f"a{word_end}", f"b{word_end}"])),
            [],
        )
        for _ in range(rng.randrange(25)):
            left = rng.choice([token for token in tokens if "<" not in token])
            right = rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        rng.shuffle(tokens)
        encoder = BacktrackingEncoder(
            {token: token_id for token_id, token in enumerate(tokens)}, merges, word_end
        )
        for length in range(1, 25):
            word = "".join(rng.choices("aab", k=length))
            expected = apply_merges_naively([*word[:-1], word[-1] + word_end], merges)
            assert [tokens[token_id] for token_id in encoder.encode(word)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("special_tokens", [True, False])
def test_matches_reference_tokenizer_on_edge_case_and_adversarial_texts(
    spark, name, special_tokens
):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_file(name))
    path = get_tokenizer_file(name)
    reference_tokenizer.encode_special_tokens = not special_tokens
    rows = make_edge_case_rows() + list(enumerate(make_adversarial_texts()))
    actual = bpe.decode(
        bpe.encode(
            with_clashing_columns(make_documents(spark, rows)), path, special_tokens
        ),
        path,
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference_tokenizer.decode(
            row.ids, skip_special_tokens=False
        )
        assert name.startswith("word") or row.decoded == (row.text or "")


def test_decode_handles_unknown_ids_and_truncated_utf8(spark):
    path = get_tokenizer_file("byte_bpe_50k.json")
    truncated_ids = Tokenizer.from_file(path).encode("🌊").ids[:-1]
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, -1, None, 10**6, 65],), (truncated_ids,)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids_df, path).collect()] == [
        "",
        "",
        "ab",
        "�",
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(queries.tokenizer_path()).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_documents(spark, []), str(tmp_path / "random.json"))


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    reference_tokenizer = Tokenizer.from_file(queries.tokenizer_path())

    def compute_digests(text: str) -> tuple:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in corpus.items()]
    assert sort_rows(queries.bpe_round_trip(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
