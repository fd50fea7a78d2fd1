"""Tests for the corpus pipeline, stage by stage and end to end."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tidegauge.llm.queries import tokenizer_path


def test_each_stage_produces_expected_output(spark, tmp_path):
    original = random_text("original", 900)
    passage = random_text("passage", 60)
    texts = [
        "too short",
        original,
        original.upper(),
        f"{passage}\n{random_text(3)}",
        f"{random_text(4)}\n{passage}",
        original,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, enumerate(texts)).withColumn("n_chars", F.length("text"))
    )
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = docs_df.orderBy("doc_id").collect()

    ids_by_stage = {
        name: [row.doc_id for row in rows] for name, rows in results.items()
    }
    assert ids_by_stage["quality_rules"] == [1, 2, 3, 4, 5]
    assert (ids_by_stage["line_dedup"], ids_by_stage["simhash_near_dedup"]) == (
        [1, 2, 3, 4],
        [1, 3, 4],
    )
    assert (results["line_dedup"][3].text, results["line_dedup"][3].n_chars) == (
        random_text(4),
        len(random_text(4)),
    )
    assert (
        set(ids_by_stage["mix_sources"]) == {1, 3, 4}
        and 3 < len(ids_by_stage["mix_sources"]) < 6
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        reference_tokenizer.encode(row.text).ids for row in results["mix_sources"]
    ]
    assert [row.ids for row in results["bpe_encoding"]] == expected
    assert [
        row.decoded for row in results["bpe_encoding"]
    ] == reference_tokenizer.decode_batch(expected)
    assert sorted(row.place for row in results["bpe_encoding"]) == list(
        range(len(ids_by_stage["mix_sources"]))
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], set()), (make_edge_case_rows(), {None, 100, 101, 102, 103})],
)
def test_pipeline_handles_empty_corpus_and_edge_case_rows(
    spark, tmp_path, rows, survivors
):
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    } == survivors
