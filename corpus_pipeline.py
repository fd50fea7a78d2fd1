"""Corpus pipeline that converts raw documents to token ids in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including any extra ones. Null and empty texts fail the quality rules, duplicate
rows are treated as near duplicates and reduced to one, rows with a null id or source are processed normally, and
empty input produces empty output. See each operator's documentation for how it handles these cases.

Every stage processes whole texts, so a task needs memory of a few tens of times the size of its longest text.
Deduplication breaks ties by keeping the smallest id, and ties in the training order are broken by a row hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import bpe, line_dedup, mixing, quality, simhash
from tidegauge.llm.queries import read_documents, tokenizer_path
from tidegauge.session import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from hosts with a high failure rate."""
    return quality.filter_clean_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left with no words, and recompute `n_chars`."""
    deduplicated_df = line_dedup.drop_repeated_blocks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet its source's target, and sort into training order."""
    return mixing.build_mix(docs, mixing.build_cyclic_schedule(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `place` (training position), `n_tokens`, token `ids` and `decoded` text for each input row."""
    decoded_df = bpe.encode_and_decode(
        mixing.index_stored_mix(docs.select("doc_id", "text")), tokenizer_path()
    )
    return decoded_df.select(
        "doc_id",
        "place",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{stage_name}")
    return docs
