"""Queries that run each operator with its production settings on a full table from a data directory.

Where a query has reference SQL, it computes the algorithm-independent columns in DuckDB for the tests to compare.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import (
    bpe,
    class_lm,
    classifier,
    licences,
    line_dedup,
    manifest,
    mixing,
    neighbours,
    pii,
    quality,
    simhash,
    whitening,
)
from tidegauge.llm.arrays import flatten_lists
from tidegauge.llm.licence_texts import FAMILY_NAMES
from tidegauge.session import materialize
from tidegauge.sources.tables import repartition_small_scan

TOKENIZER_FILE = "word_bpe_49k.json"

# PII types that can be detected by pattern matching alone.
PATTERN_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the production tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host rejection status and whether it is kept."""
    return quality.assess_quality(
        repartition_small_scan(read_documents(spark, data_dir))
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.arrays_overlap("failed_rules", F.lit(["few_words", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *["host", "host_rate", "host_rejected"],
    )


DOCUMENT_METRICS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS spelled
        FROM split
    ), repeated AS (
        SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(
        repartition_small_scan(read_documents(spark, data_dir))
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the four common licence families, along with all detected licences."""
    licences_df = licences.scan_licences(
        repartition_small_scan(read_documents(spark, data_dir))
    )
    family_mentions = F.filter(
        "mentions", lambda mention: mention["name"].isin(*FAMILY_NAMES)
    )
    return licences_df.withColumn("families", family_mentions).select(
        "doc_id",
        "n_words",
        F.size("families").cast("long").alias("n_base"),
        F.array_min("families.start").alias("first_word"),
        F.array_max("families.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("families.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        _listed(F.col("spans"), "label").alias("spans"),
    )


LICENCE_FAMILIES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(range(len(words))) AS start,
               unnest([array_to_string(words[i + 1:i + 4], ' ') || ' ' FOR i IN range(len(words))]) AS ahead
        FROM split
    ), mentions AS (
        SELECT doc_id, start, label FROM places JOIN (
            VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
                   ('mit license ', 'mit')
        ) AS families(phrase, label) ON starts_with(ahead, phrase)
    )
    SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN mentions USING (doc_id) GROUP BY ALL
"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a 150% data mix, ordered by first position."""
    docs_df = read_documents(spark, data_dir)
    plan_df = mixing.plan_mix(docs_df, mixing.build_cyclic_schedule(docs_df)).select(
        *["doc_id", "size", "source_size", "target", "taken", "source"],
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    )
    return plan_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


MIX_TARGETS_SQL = r"""
    WITH sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source
    ), levels AS (
        SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER capped - source_size))
               / (sum(weight) OVER () - sum(weight) OVER capped + weight) AS level
        FROM sources WINDOW capped AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
    )
    SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    path = tokenizer_path()
    # Hashing the ids needs a second Python worker anyway, and decoding shares that worker.
    decoded_df = bpe.decode(
        bpe.encode(repartition_small_scan(read_documents(spark, data_dir)), path), path
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_id_lists, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and all its PII spans."""
    spans = F.col("spans")
    return pii.find_pii(repartition_small_scan(read_documents(spark, data_dir))).select(
        "doc_id",
        *[
            F.size(pii.filter_spans_by_kind(spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(
            _listed(pii.filter_spans_by_kind(spans, *PATTERN_KINDS), "kind"), 256
        ).alias("base_sha256"),
        _listed(spans, "kind").alias("spans"),
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks that occur in an earlier document, and return the remaining text and removed lines."""
    return line_dedup.deduplicate_lines(
        repartition_small_scan(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based language model trained on 6/7 of the corpus."""
    scored_df = class_lm.score_documents(
        repartition_small_scan(read_documents(spark, data_dir)),
        held_out=_cv_fold(7) == 2,
    )
    return scored_df.withColumnRenamed("unigram_score", "base_score").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


UNIGRAM_SCORES_SQL = r"""
    WITH checksummed AS (
        SELECT doc_id, text, xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> i) & 1 FOR i IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295)) AS crc32
        FROM documents
    ), tokens AS (
        SELECT doc_id, crc32 % 7 = 2 AS held_out, unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') || ['']) AS token
        FROM checksummed
    ), counts AS (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of each vector whose id is divisible by 20."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to integers offset by one million and return its top 32 whitened components.

    `deviation` is the vector's squared distance from the mean, times n squared. It is null if it overflows a long.
    """
    embedding = F.col("embedding").cast("array<double>")
    quantized = F.transform(
        embedding, lambda x: F.when(F.abs(x) < 2.0**56, F.floor(64 * x) + 1_000_000)
    )
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantized.alias("embedding")
    )
    model = whitening.fit(vectors_df, 32)
    n = model.centre.count
    origin = model.centre.origin
    differences = model.centre.differences
    sums = F.lit([int(total) for total in differences]).cast("array<long>")
    shifted = F.zip_with(
        "embedding", F.lit([int(x) for x in origin]).cast("array<long>"), F.try_subtract
    )
    residuals = F.zip_with(
        shifted,
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total),
    )
    deviation = F.aggregate(
        residuals,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )

    whitened_df = materialize(
        whitening.whiten(vectors_df, model).select(
            "vec_id", deviation.alias("deviation"), "whitened"
        )
    )
    variance_ratios = F.lit(
        [float(variance / model.total_variance) for variance in model.variances]
    ).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        variance_ratios[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digests and whether its Merkle proof verifies after stripping newlines from half the texts."""
    tampered_text = F.when(_cv_fold(2) == 0, F.replace("text", F.lit("\n"))).otherwise(
        F.col("text")
    )
    received_leaf = manifest.leaf_digest(
        [
            tampered_text if field == "text" else field
            for field in manifest.DEFAULT_LEAF_FIELDS
        ]
    )
    proofs_df = manifest.build_manifest(
        repartition_small_scan(read_documents(spark, data_dir)), received=received_leaf
    ).select(
        *["doc_id", "leaf", "subroot", "root"],
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.compute_root_from_proof(F.col("received"), F.col("proof")).alias(
            "folded_root"
        ),
    )
    return proofs_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def rule_ensemble_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a rule ensemble trained on 3/4 of the labels."""
    held_out = _cv_fold(4).eqNullSafe(2)
    features_df = materialize(
        classifier.extract_features(
            repartition_small_scan(read_documents(spark, data_dir))
        )
    )
    model = classifier.train(
        features_df, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    return classifier.score(features_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def _cv_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _listed(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label_field], span.start, span.end),
        ),
        ",",
    )


def _hash_id_lists(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
