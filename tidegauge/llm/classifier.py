"""Score document quality with a sparse ensemble of weighted rules trained on labelled data.

Each rule is a conjunction of thresholds on document-level text features, so low scores are interpretable. The model
is fitted on at most `TrainingConfig.sample_size` labelled rows and compiled into a single column expression.
Feature extraction and scoring need no Python UDFs or shuffles. Scores depend only on the text.

Null text is treated as empty, with all features zero. Text is never truncated, and feature extraction needs tens of
times its size in memory. Rows are scored independently, including duplicates and rows with a null id. Labels other
than 0 and 1 are ignored, duplicate labels count once, and a document with both is an example of each class. Ties
between splits go to the first feature and the lowest threshold. With no labels every score is 0.5, and with a single
class it is the smoothed prior. Empty input gives empty output. Extra columns are ignored regardless of their names.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.corpus import WORD_PATTERN, doc_id, sanitized_text
from tidegauge.llm.rule_fit import (
    Condition,
    Rule,
    evaluate_rule,
    prior_log_odds,
    generate_candidate_rules,
    fit_sparse_logistic,
)

# Character classes whose fraction of the text is used as a feature.
_CHAR_CLASS_PATTERNS = {
    "capital": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "punctuation": "[.,;:]",
    "exclamation": "[!?]",
    "symbol": r"[#*$%&|<>{}\[\]=@^~\\/_+]",
}

# SQL expression for each feature, over the columns `body`, `n_chars`, `words` (lowercased) and `lines` (non-blank).
FEATURES = {
    "n_words": "size(words)",
    "chars_per_word": "try_divide(n_chars, size(words))",
    "words_per_line": "try_divide(size(words), size(lines))",
    "distinct_word_share": "try_divide(size(array_distinct(words)), size(words))",
    "distinct_trigram_share": """try_divide(size(array_distinct(transform(words,
        (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))), size(words))""",
    "distinct_line_share": "try_divide(size(array_distinct(lines)), size(lines))",
    "finished_line_share": "try_divide(size(filter(lines, line -> endswith(rtrim(line), '.'))), size(lines))",
    **{
        f"{name}_share": f"try_divide(regexp_count(body, r'{pattern}'), n_chars)"
        for name, pattern in _CHAR_CLASS_PATTERNS.items()
    },
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: the maximum number of labelled rows, and the number and size of the trees."""

    sample_size: int = 20_000
    n_trees: int = 40
    depth: int = 3
    min_leaf: int = 3


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class RuleEnsemble:
    """A trained model. The log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the columns from `extract_features`."""
        terms = [
            F.when(_compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        names, lines = list(FEATURES), []
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = [
                f"{names[column]} {'>' if above else '<='} {threshold:.4g}"
                for column, above, threshold in rule
            ]
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return lines

    def to_json(self) -> str:
        """Serialize the model to JSON, referencing features by name, so it can be reused on other corpora."""
        names = list(FEATURES)
        rules = [
            {
                "weight": weight,
                "conditions": [
                    [names[column], above, threshold]
                    for column, above, threshold in rule
                ],
            }
            for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model written by `to_json`. Raises `ValueError` if it references an unknown feature."""
        names = list(FEATURES)
        payload = json.loads(text)
        weights = {}
        for rule in payload["rules"]:
            conditions = [
                Condition(names.index(name), above, threshold)
                for name, above, threshold in rule["conditions"]
            ]
            weights[tuple(conditions)] = rule["weight"]
        return cls(payload["intercept"], weights)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` and a column for each of the `FEATURES`."""
    return _select_with_features(docs, "doc_id", doc_id())


def train(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> RuleEnsemble:
    """Train a model on the labelled documents, sampled deterministically by a hash of `doc_id`."""
    valid_labels = (
        labels.select(doc_id(), F.col(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    sample = draw_sample(
        features_df.join(valid_labels, "doc_id"), training.sample_size
    ).toArrow()
    features = np.column_stack([sample[name] for name in FEATURES])
    targets = sample["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return RuleEnsemble(prior_log_odds(targets), {})

    rules = generate_candidate_rules(
        features, targets, training.n_trees, training.depth, training.min_leaf
    )
    rule_matrix = (
        np.array([evaluate_rule(rule, features) for rule in rules], float)
        .reshape(len(rules), len(features))
        .T
    )
    intercept, weights = fit_sparse_logistic(rule_matrix, targets)
    return RuleEnsemble(
        float(intercept), {rules[i]: float(weights[i]) for i in np.flatnonzero(weights)}
    )


def score(features_df: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` column, between 0 and 1, to the extracted features."""
    return features_df.withColumn("score", model.score())


def score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or overwrite the `score` column, preserving all other columns. Supports streaming DataFrames."""
    scored = score(_select_with_features(docs, "row", F.struct("*")), model)
    return scored.select(
        F.col("row").withField("score", F.col("score")).alias("row")
    ).select("row.*")


def draw_sample(examples: DataFrame, size: int) -> DataFrame:
    """Return the first `size` examples, ordered by the hash of `doc_id`.

    A plain limit would send up to `size` rows from every partition to a single task. To avoid that, hashes are counted
    in log2 buckets and only the lowest buckets needed to reach `size` are kept, at most about twice `size` rows.
    """
    bucket = F.floor(F.log2(F.xxhash64("doc_id") + 2.0**63 + 1))
    counts = sorted(examples.groupBy(bucket).count().collect())
    totals = accumulate(n_rows for _, n_rows in counts)
    max_bucket = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(counts, totals, strict=True)
            if total >= size
        ),
        math.inf,
    )
    return (
        examples.filter(bucket <= max_bucket)
        .orderBy(F.xxhash64("doc_id"), "label", *FEATURES)
        .limit(size)
    )


def _select_with_features(
    docs: DataFrame, passthrough_name: str, passthrough_col: Column
) -> DataFrame:
    body = F.col("body")
    tokenized = docs.select(
        passthrough_col.alias(passthrough_name), sanitized_text().alias("body")
    ).withColumns(
        {
            "n_chars": F.length(body),
            "words": F.regexp_extract_all(F.lower(body), F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(body, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    return tokenized.selectExpr(
        passthrough_name,
        *[f"coalesce(double({sql}), 0D) AS {name}" for name, sql in FEATURES.items()],
    )


def _compile_rule(rule: Rule) -> Column:
    columns = [F.col(name) for name in FEATURES]
    return reduce(
        and_,
        [
            columns[i] > threshold if above else columns[i] <= threshold
            for i, above, threshold in rule
        ],
    )
