"""Tests for per-document token counts, using a sequential scan of each file as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows
from tidegauge.llm.token_counts import count_tokens, list_token_files

END_TOKEN_ID = 0x0102


def split_tokens_naively(file_name: str, tokens: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == END_TOKEN_ID:
            documents.append((file_name, len(documents), start, position - start, True))
            start = position + 1
    return documents + [
        (file_name, len(documents), start, len(tokens) - start, False)
    ] * (start < len(tokens))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_documents_that_span_block_boundaries(
    spark, tmp_path, configure, dtype, block_tokens
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    tokens_by_file = {
        "random.bin": np.random.default_rng(1)
        .choice([END_TOKEN_ID, 5, 6, 7, 8], 300)
        .tolist(),
        "empty.bin": [],
        "only ends 100%.bin": [END_TOKEN_ID] * 14,
        "no_end.bin": [9] * 21,
        "long.bin": [END_TOKEN_ID, *[9] * 200, END_TOKEN_ID, 9],
        "end_between_tokens.bin": [0x0200, 0x0001, 0x0200],
    }
    for file_name, tokens in tokens_by_file.items():
        np.array(tokens, dtype).tofile(tmp_path / file_name)
    (tmp_path / "notes.txt").write_text("not a token file.")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END_TOKEN_ID, dtype, block_tokens
    )
    actual = counts_df.withColumn("path", F.substring_index("path", "/", -1)).collect()
    assert sort_rows(actual) == sort_rows(
        row for item in tokens_by_file.items() for row in split_tokens_naively(*item)
    )


def test_handles_file_listing_edge_cases(spark, tmp_path):
    path = str(tmp_path / "tokens.bin")
    np.array([3, END_TOKEN_ID], "<u2").tofile(path)
    file_rows = [(path, 4, 1), (path, 4, 2), (None, 4, 3), (path, None, 4)]
    files_df = spark.createDataFrame(file_rows, ["path", "length", "start"])
    assert sort_rows(count_tokens(files_df, END_TOKEN_ID).collect()) == [
        (path, 0, 0, 1, True)
    ]
    assert count_tokens(files_df.limit(0), END_TOKEN_ID).collect() == []
    with pytest.raises(Exception, match="whole tokens of 8 bytes"):
        count_tokens(files_df, END_TOKEN_ID, "<u8")
