"""Tests for the rule ensemble: feature extraction, training, compiled scoring and held-out accuracy."""

import unicodedata
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    random_text,
    with_clashing_columns,
    words_of,
)
from tidegauge.llm import classifier, queries, rule_fit
from tidegauge.llm.classifier import FEATURES, RuleEnsemble, TrainingConfig


def compute_expected_features(text: str | None) -> list[float]:
    text = text or ""
    words = words_of(text.lower())
    lines = [line for line in text.split("\n") if words_of(line)]
    categories = [unicodedata.category(character) for character in text]
    punctuation_counts = [
        sum(map(text.count, characters))
        for characters in (".,;:", "!?", "#*$%&|<>{}[]=@^~\\/_+")
    ]
    ratios = [
        (len(words), 1),
        (len(text), len(words)),
        (len(words), len(lines)),
        (len(set(words)), len(words)),
        (len({tuple(words[i : i + 3]) for i in range(len(words))}), len(words)),
        (len(set(lines)), len(lines)),
        (sum(line.rstrip(" ").endswith(".") for line in lines), len(lines)),
        *[
            (count, len(text))
            for count in (
                categories.count("Lu"),
                categories.count("Nd"),
                *punctuation_counts,
            )
        ],
    ]
    return [
        numerator / denominator if denominator else 0.0
        for numerator, denominator in ratios
    ]


def make_corner_dataset(
    n_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return random features, true labels from a conjunction of two thresholds, and labels with 5% flipped."""
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, len(FEATURES)))
    true_labels = (features[:, 1] > 0.4) & (features[:, 3] <= 0.6)
    return (
        features,
        true_labels,
        (true_labels ^ (rng.random(n_rows) < 0.05)).astype(float),
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_features_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (300, "Go, go GO!? 42 [a/b\\c]. \nsame.\nsame.\n \na b c a b c a b"),
    ]
    clashing_columns = dict.fromkeys(
        ["body", "n_chars", "label", *FEATURES], F.lit("extra")
    )
    features_df = classifier.extract_features(
        with_clashing_columns(make_documents(spark, rows)).withColumns(clashing_columns)
    )
    assert sort_rows(features_df.collect()) == sort_rows(
        (row[0], *compute_expected_features(row[1])) for row in rows
    )


@pytest.mark.parametrize("penalty", [0.05, 0.002])
def test_lasso_weights_satisfy_kkt_conditions(penalty):
    features, _, labels = make_corner_dataset(500, 1)
    rules = rule_fit.generate_candidate_rules(features, labels, 10, 3, 3)
    rule_matrix = np.column_stack(
        [rule_fit.evaluate_rule(rule, features) for rule in rules]
    ).astype(float)
    intercept, weights = rule_fit.fit_lasso_logistic(
        rule_matrix, labels, penalty, 0.0, np.zeros(len(rules))
    )
    residuals = labels - 1 / (1 + np.exp(-intercept - rule_matrix @ weights))
    gradient = residuals @ rule_matrix / len(labels)
    is_active = weights != 0
    assert 0 < is_active.sum() < len(rules) and abs(residuals.mean()) < 1e-5
    assert gradient[is_active] == pytest.approx(
        penalty * np.sign(weights[is_active]), abs=1e-5
    )
    assert np.abs(gradient[~is_active]).max() <= penalty + 1e-5


def test_learns_conjunction_from_noisy_labels_and_compiles_to_same_scores(spark):
    features, true_labels, noisy_labels = make_corner_dataset(3000, 2)
    features_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(features.tolist())], ["doc_id", *FEATURES]
    )
    labels_df = make_labels(spark, enumerate(map(int, noisy_labels[:2000])))
    training_config = TrainingConfig(sample_size=1500)
    model = classifier.train(features_df, labels_df, training=training_config)
    assert len(model.weights) < 15 and "chars_per_word > 0." in model.describe()[0]
    assert model == classifier.train(
        features_df.repartition(5), labels_df.union(labels_df), training=training_config
    )

    scores = np.array(
        [row.score for row in sorted(classifier.score(features_df, model).collect())]
    )
    log_odds = model.intercept + sum(
        weight * rule_fit.evaluate_rule(rule, features)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5)[2000:] == true_labels[2000:]) > 0.97

    plan = get_executed_plan(
        classifier.score(
            classifier.extract_features(make_documents(spark, [(1, "text")])), model
        )
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("size", [1, 100, 3000, 9000])
def test_sample_takes_first_rows_by_hash_and_limits_sort_input(
    spark, monkeypatch, size
):
    examples_df = spark.range(3000, numPartitions=8).toDF("doc_id")
    examples_df = examples_df.withColumns(
        dict.fromkeys(["label", *FEATURES], F.lit(0.0))
    )
    expected = examples_df.orderBy(F.xxhash64("doc_id")).take(size)
    sort_input_counts = []
    original_order_by = type(examples_df).orderBy

    def order_by_spy(df, *sort_columns):
        sort_input_counts.append(df.count())
        return original_order_by(df, *sort_columns)

    monkeypatch.setattr(type(examples_df), "orderBy", order_by_spy)
    assert classifier.draw_sample(examples_df, size).collect() == expected
    assert sort_input_counts[0] <= 3 * size + 10


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, None), (None, 1), (2, 7), (999, 0)], 0.5),
        ([(1, 1), (1, 1)], 0.75),
        ([(3, 0), (3, 1)], 0.5),
    ],
)
def test_uninformative_labels_give_constant_score_on_edge_case_rows(
    spark, labels, expected
):
    features_df = classifier.extract_features(
        make_documents(spark, make_edge_case_rows())
    )
    scored_df = classifier.score(
        features_df, classifier.train(features_df, make_labels(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [expected] * len(make_edge_case_rows())
    )


def test_saved_model_scores_batch_and_streaming_input_preserving_columns(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *[
            (n, random_text(n) if n % 3 else random_text(n).upper())
            for n in range(200, 260)
        ],
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "body", F.lit("extra")
    )
    features_df = classifier.extract_features(docs)
    model = classifier.train(
        features_df, make_labels(spark, [(n, int(n % 3 > 0)) for n in range(200, 260)])
    )
    loaded_model = RuleEnsemble.from_json(model.to_json())
    assert model.weights and loaded_model == model

    scored_df = classifier.score_documents(docs, loaded_model)
    expected = sort_rows(
        classifier.score(features_df, model).select("doc_id", "score").collect()
    )
    assert scored_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        scored_df
    )
    assert sort_rows(scored_df.drop("score").collect()) == sort_rows(
        docs.drop("score").collect()
    )
    assert sort_rows(scored_df.select("doc_id", "score").collect()) == expected
    assert classifier.score_documents(docs.limit(0), loaded_model).isEmpty()

    docs.write.parquet(f"{tmp_path}/landed")
    stream_df = classifier.score_documents(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/landed"), loaded_model
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.start(f"{tmp_path}/scored").awaitTermination()
    assert (
        sort_rows(
            spark.read.parquet(f"{tmp_path}/scored").select("doc_id", "score").collect()
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 120])
def test_query_does_not_leak_held_out_labels_into_training(spark, tmp_path, size):
    docs = make_documents(
        spark,
        [(n, random_text(n) if n % 3 else random_text(n).upper()) for n in range(size)],
    )
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(size)]
    results = []
    for flipped in (False, True):
        labels_df = make_labels(
            spark,
            [(n, int((n % 3 > 0) ^ (flipped and held_out[n]))) for n in range(size)],
        )
        labels_df.write.parquet(f"{tmp_path}/{flipped}/labels.parquet")
        docs.write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        results.append(
            sorted(
                queries.rule_ensemble_quality(spark, f"{tmp_path}/{flipped}").collect()
            )
        )
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == [
        (held_out[n], n % 3 > 0) for n in range(size)
    ]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    held_out_rows = [
        row
        for row in queries.rule_ensemble_quality(spark, data_dir).collect()
        if row.held_out
    ]
    prediction_and_labels = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in held_out_rows
            if row.doc_id in labels
        ]
    )
    assert np.mean(prediction_and_labels[:, 0] == prediction_and_labels[:, 1]) > max(
        0.92, prediction_and_labels[:, 1].mean() + 0.04
    )
