"""Document-level and host-level quality filtering.

Each document's metrics are checked against the rules. Failures are then aggregated by host, and each failure rate is
shrunk towards a beta prior fitted across all hosts, so a few bad pages do not cause a small site to be rejected.
If the posterior shows with high confidence that a host's failure rate is too high, all of its documents are dropped,
including those that pass the rules.

A null text is treated as empty and fails the minimum word count. Texts are always processed in full, which takes about
twenty times their size in memory. A metric equal to its threshold passes. A document with a null source has no host and
is evaluated on document rules only. Every row is counted and returned separately, including duplicates and rows with a
null id. Empty input produces an empty result. Extra columns do not affect the result, regardless of their names.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import factorize, concat_ranges, row_sums, split_words
from tidegauge.llm.balanced import look_up
from tidegauge.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    wrap_rows,
    use_small_batches,
    sanitized_text,
)
from tidegauge.session import materialize

REPEAT_WINDOW = 8

# Key for the rate of documents that fail at least one rule.
ANY_RULE = "any"

# Minimum and maximum prior strength (alpha + beta), as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is rejected if its posterior mean failure rate exceeds `max_host_rate` by more than `host_margin`
    posterior standard deviations.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_rate: float = 0.5
    host_margin: float = 1.645

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the document metric columns."""
        n_words = F.col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "few_words": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per document with `doc_id`, `host`, its metrics, `failed_rules`, the host verdict and `kept`."""
    metrics_df = materialize(_compute_metrics(docs, rules).drop("row"))
    verdicts_df = compute_host_verdicts(metrics_df, rules).select(
        "host", "host_rate", "host_rejected"
    )
    joined_df = look_up(metrics_df, verdicts_df, "host", F.col("doc_id")).fillna(
        {"host_rejected": False}
    )
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all their original columns.

    Metrics are computed twice to avoid shuffling the texts.
    """
    rejected_df = (
        compute_host_verdicts(_compute_metrics(docs, rules), rules)
        .filter("host_rejected")
        .select("host", "host_rejected")
    )
    joined_df = look_up(
        wrap_rows(docs, host=extract_host(F.col("source"))),
        rejected_df,
        "host",
        F.col("row.doc_id"),
    )
    accepted_host_docs = joined_df.filter("host_rejected IS NULL").select("row.*")
    return (
        _compute_metrics(accepted_host_docs, rules)
        .filter(F.size("failed_rules") == 0)
        .select("row.*")
    )


def extract_host(source: Column) -> Column:
    """Return the lowercase URL host without a leading `www.`. A non-URL source is used as the host itself."""
    source = source.cast("string")
    return F.regexp_replace(
        F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), source)),
        r"^www\.",
        "",
    )


def compute_host_verdicts(
    metrics_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each document's `host` and `failed_rules` into one row per host.

    The result has `documents`, the smoothed per-rule failure `rates`, the any-rule `host_rate`, and `host_rejected`.
    """
    conditions = {
        rule: F.array_contains("failed_rules", rule) for rule in rules.failures()
    }
    conditions[ANY_RULE] = F.size("failed_rules") > 0
    failure_counts = [
        F.count_if(condition).alias(rule) for rule, condition in conditions.items()
    ]
    hosts_df = materialize(
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), *failure_counts)
    )

    n_docs = F.col("documents")
    priors = (
        hosts_df.agg(
            *[_fit_beta_prior(F.col(rule), n_docs).alias(rule) for rule in conditions]
        )
        .first()
        .asDict()
    )
    rates = {
        rule: (F.col(rule) + alpha) / (n_docs + alpha + beta)
        for rule, (alpha, beta) in priors.items()
    }
    host_rate = rates.pop(ANY_RULE)
    posterior_stddev = F.sqrt(
        host_rate * (1 - host_rate) / (n_docs + sum(priors[ANY_RULE]) + 1)
    )
    return hosts_df.select(
        "host",
        "documents",
        F.struct(*[rate.alias(rule) for rule, rate in rates.items()]).alias("rates"),
        host_rate.alias("host_rate"),
        (host_rate - rules.host_margin * posterior_stddev > rules.max_host_rate).alias(
            "host_rejected"
        ),
    )


def _fit_beta_prior(n_failures: Column, n_docs: Column) -> Column:
    """Estimate alpha and beta by the method of moments, weighting hosts equally so one large host cannot dominate.

    Observed rates include sampling variance, which is higher for smaller hosts. Only the excess variance reflects
    real differences between hosts, and the lower it is, the stronger the prior. The strength is capped at the
    effective sample size of the mean, then clamped to `PRIOR_STRENGTH_BOUNDS`.
    """
    mean = F.coalesce(F.avg(n_failures / n_docs), F.lit(0.0))
    sampling_var = F.avg(1 / n_docs)
    excess_var = (
        F.try_divide(F.var_samp(n_failures / n_docs), mean * (1 - mean)) - sampling_var
    )
    min_strength, max_strength = map(F.lit, PRIOR_STRENGTH_BOUNDS)
    fitted_strength = F.when(
        excess_var > 0, (1 - sampling_var) / excess_var - 1
    ).otherwise(max_strength)
    strength = F.greatest(
        F.least(fitted_strength, F.count(n_docs) / sampling_var, max_strength),
        min_strength,
    )
    return F.struct(mean * strength, (1 - mean) * strength)


def _compute_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    use_small_batches(docs.sparkSession)
    word_metrics_udf = F.arrow_udf(
        _compute_word_metrics, "n_words long, word_chars long, n_repeat_words long"
    )
    features_df = wrap_rows(
        docs,
        doc_id=doc_id(),
        host=extract_host(F.col("source")),
        words=word_metrics_udf(sanitized_text()),
        n_symbols=F.regexp_count(sanitized_text(), F.lit("[#*$%&|<>]")),
        lines=F.filter(
            F.split(sanitized_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    )
    metrics_df = features_df.selectExpr(
        "row",
        "doc_id",
        "host",
        "words.*",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )
    failed_rules = [
        F.when(condition, rule) for rule, condition in rules.failures().items()
    ]
    return metrics_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    char_counts = row_sums(pc.utf8_length(words).to_numpy(), offsets)
    columns = [
        np.diff(offsets),
        char_counts,
        _count_repeated_words(factorize(words), offsets),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "word_chars", "n_repeat_words"]
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in that text.

    All n-grams of a text start in one group. Each step splits the groups by the next word and discards singletons.
    """
    ngram_counts = np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    group_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    for step in range(REPEAT_WINDOW):
        group_ids = factorize(group_ids * len(word_ids) + word_ids[starts + step])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered_words = np.minimum(np.diff(starts, append=len(word_ids)), REPEAT_WINDOW)
    return row_sums(covered_words, np.searchsorted(starts, offsets))
