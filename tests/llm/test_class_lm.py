"""Tests for the class-based language model, using a naive reference and a synthetic grammar with known classes."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    with_clashing_columns,
    words_of,
)
from tidegauge.llm import class_lm, exchange, packed_counts, queries
from tidegauge.llm.balanced import BROADCAST_BYTES_SETTING
from tidegauge.llm.token_blocks import encode_word_suffixes, pack_token_blocks

GRAMMAR = [
    [f"{pos_tag}{n}" for n in range(12)]
    for pos_tag in ("det", "noun", "verb", "adverb")
]
SMALL_TRAINING_CONFIG = class_lm.TrainingConfig(n_classes=8, sweeps=5)


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(pos_words) for pos_words in GRAMMAR * 5)


def get_word_classes(model: class_lm.ClassModel, words) -> dict[str, int]:
    word_ids = dict(model.lexicon.words.select("word", "number").collect())
    n_shards = model.classes.n_shards
    shards = [
        packed_counts.decompress(compressed)
        for compressed in model.classes.rows.orderBy("shard").toArrow()["classes"]
    ]
    known_classes = {
        word: shards[word_id % n_shards][word_id // n_shards]
        for word, word_id in word_ids.items()
    }
    suffix_classes = class_lm.assign_classes_by_suffix(
        encode_word_suffixes(pa.array(list(words))), model.classes.n_classes
    )
    return {
        word: known_classes.get(word, suffix_class)
        for word, suffix_class in zip(words, suffix_classes, strict=True)
    }


def test_class_gains_match_recomputed_log_likelihood_deltas():
    rng = np.random.default_rng(1)
    for _ in range(100):
        token_ids, classes = rng.zipf(1.5, 80) % 12, rng.integers(0, 4, 12)
        bigrams = np.zeros((12, 12))
        np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
        membership = np.eye(4)[classes]
        off_diagonal = bigrams - np.diag(bigrams.diagonal())
        neighbour_counts = np.stack(
            [off_diagonal @ membership, off_diagonal.T @ membership], axis=1
        )
        gains = exchange.compute_class_gains(
            membership.T @ bigrams @ membership,
            classes,
            neighbour_counts,
            bigrams.diagonal(),
        )
        for word_id in range(12):
            candidates = [
                np.eye(4)[np.where(np.arange(12) == word_id, target_class, classes)]
                for target_class in range(4)
            ]
            likelihoods = np.array(
                [
                    exchange.log_likelihood(candidate.T @ bigrams @ candidate)
                    for candidate in candidates
                ]
            )
            assert gains[word_id] - gains[word_id, 0] == pytest.approx(
                likelihoods - likelihoods[0], abs=1e-9
            )


def test_scores_unchanged_with_cogrouped_classes_and_multi_stage_shuffle(
    spark, configure, monkeypatch
):
    docs = make_documents(
        spark, [(n, f"{sentence(n)} rare{n % 50} rare{n % 50}") for n in range(90)]
    )
    scoring_args = (
        docs,
        F.col("doc_id") % 5 == 0,
        class_lm.TrainingConfig(n_classes=8, sweeps=2),
    )
    monkeypatch.setattr(exchange, "MIN_SHARDS", 5)
    expected = sorted(class_lm.score_documents(*scoring_args).collect())
    configure(BROADCAST_BYTES_SETTING, 50)
    monkeypatch.setattr(packed_counts, "FAN_OUT", 2)
    scored_df = class_lm.score_documents(*scoring_args)
    assert sorted(scored_df.collect()) == expected and "CoGroups" in get_executed_plan(
        scored_df
    )


def test_neighbours_of_most_frequent_word_stay_in_their_own_shards(spark):
    sharding = exchange.Sharding(n_words=8008, n_shards=8, n_classes=4)
    rare_word_ids = np.arange(8, 8008)
    token_ids = np.column_stack([np.ones_like(rare_word_ids), rare_word_ids]).ravel()
    bigrams_df = spark.createDataFrame(
        sharding.count_bigrams(np.roll(token_ids, 1), token_ids, 0).to_pylist(),
        packed_counts.CHUNK_SCHEMA,
    )
    shards = sharding.link(bigrams_df).toArrow().to_struct_array()
    assert [len(exchange.unpack_neighbour_counts(shard).own) for shard in shards] == [
        2000
    ] * 8


def test_scores_match_reference_on_edge_case_rows_across_blocks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = make_edge_case_rows() + [(200 + n, sentence(n)) for n in range(40)]
    blocks_df = pack_token_blocks(
        with_clashing_columns(make_documents(spark, rows)),
        F.col("doc_id") % 4 == 0,
        block_bytes=2000,
    )
    model = class_lm.train(blocks_df, class_lm.TrainingConfig(n_classes=8, sweeps=1))

    tokenized_docs = [
        (
            row[0],
            row[0] is not None and row[0] % 4 == 0,
            [*words_of(ascii_lower(row[1])), ""],
        )
        for row in rows
    ]
    word_classes = get_word_classes(
        model, {token for _, _, tokens in tokenized_docs for token in tokens}
    )
    train_sequences = [tokens for _, held_out, tokens in tokenized_docs if not held_out]
    token_counts = Counter(token for tokens in train_sequences for token in tokens)
    transition_counts = Counter(
        (word_classes[a], word_classes[b])
        for tokens in train_sequences
        for a, b in pairwise(["", *tokens])
    )
    tokens_per_class = Counter(map(word_classes.get, token_counts.elements()))
    words_per_class = Counter(map(word_classes.get, token_counts))
    total_tokens = token_counts.total()

    def compute_probability(prev_token: str, token: str) -> float:
        a = word_classes[prev_token]
        b = word_classes[token]
        return (
            (transition_counts[a, b] + 0.5)
            / (tokens_per_class[a] + 4)
            * (token_counts[token] + 0.5)
            / (tokens_per_class[b] + (words_per_class[b] + 1) / 2)
        )

    def compute_scores(tokens: list[str]) -> tuple:
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        class_score = sum(
            math.log10(compute_probability(*pair)) for pair in pairwise(["", *tokens])
        )
        return (
            len(tokens),
            sum(token in token_counts for token in tokens),
            unigram_score,
            class_score,
            10 ** (-class_score / len(tokens)),
        )

    assert blocks_df.count() > 2 and dict(model.vocabulary.collect()) == token_counts
    expected = sort_rows(
        (doc_id, held_out, *compute_scores(tokens), total_tokens)
        for doc_id, held_out, tokens in tokenized_docs
    )
    assert sort_rows(class_lm.score(blocks_df, model).collect()) == [
        pytest.approx(row) for row in expected
    ]


def test_exchange_recovers_parts_of_speech_regardless_of_partitioning(spark):
    docs = make_documents(spark, [(n, sentence(n)) for n in range(300)])
    model = class_lm.train(pack_token_blocks(docs, F.lit(False)), SMALL_TRAINING_CONFIG)
    classes_per_pos = [
        set(get_word_classes(model, pos_words).values()) for pos_words in GRAMMAR
    ]
    assert sum(map(len, classes_per_pos)) == len(set().union(*classes_per_pos))
    repartitioned_model = class_lm.train(
        pack_token_blocks(docs.repartition(5), F.lit(False)), SMALL_TRAINING_CONFIG
    )
    assert sorted(repartitioned_model.classes.rows.collect()) == sorted(
        model.classes.rows.collect()
    )

    held_out_docs = make_documents(
        spark, [(1, sentence(1000)), (2, " ".join(reversed(sentence(1000).split())))]
    )
    fluent_row, reversed_row = (
        class_lm.score(pack_token_blocks(held_out_docs, F.lit(True)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent_row.perplexity < 14 and reversed_row.perplexity > 1000
    assert (
        fluent_row.score
        > fluent_row.unigram_score
        == pytest.approx(reversed_row.unigram_score)
    )


def test_singleton_word_is_clustered_by_context_in_large_corpus(spark):
    grammatical_texts = ["det1 meadowling verb1 adverb1", "det1 noun1 hurtling adverb1"]
    swapped_texts = ["det1 hurtling verb1 adverb1", "det1 noun1 meadowling adverb1"]
    filler_text = " ".join(map(sentence, range(600)))
    docs = make_documents(
        spark,
        enumerate(
            [
                *grammatical_texts,
                *swapped_texts,
                *grammatical_texts,
                *[filler_text] * 100,
            ]
        ),
    )
    rows = sorted(
        class_lm.score_documents(docs, F.col("doc_id") < 4, SMALL_TRAINING_CONFIG)
        .filter("held_out")
        .collect()
    )
    assert rows[0].train_tokens > 1_200_000
    assert rows[0].score > rows[2].score + 3 and rows[1].score > rows[3].score + 3


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_scores_with_empty_training_set(spark, rows):
    scored_df = class_lm.score_documents(
        make_documents(spark, rows),
        F.lit(True),
        class_lm.TrainingConfig(n_classes=10, sweeps=1),
    )
    actual = scored_df.select(
        "doc_id", "n_known", "train_tokens", "unigram_score", "score"
    ).collect()
    assert (
        sort_rows(actual) == [(1, 0, 0, 0.0, -3.0), (2, 0, 0, 0.0, -1.0)][: len(rows)]
    )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(spark, data_dir):
    result_df = queries.class_lm_scores(spark, data_dir)
    assert_matches_sql(
        result_df.drop("score", "perplexity"), queries.UNIGRAM_SCORES_SQL, data_dir
    )
    class_score, unigram_score, n_tokens = (
        result_df.filter("held_out")
        .groupBy()
        .sum("score", "base_score", "n_tokens")
        .first()
    )
    assert 10 ** (-class_score / n_tokens) < 0.7 * 10 ** (-unigram_score / n_tokens)
