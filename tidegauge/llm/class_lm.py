"""Score documents with a Brown class-based bigram model trained on the corpus.

A token's probability is P(class | previous token's class) * P(word | class). Each word's initial class is determined
by its suffix, and out-of-vocabulary words keep that class. Exchange clustering then evaluates every word seen in
training, however rare, against every class. Words, counts and class assignments are stored in distributed tables,
and the assignments are broadcast only if they fit within the broadcast limit.

Null text is treated as empty and has only the EOS token. Texts of any length are scored in full, using about ten
times their size in memory. Documents with a null `held_out` are used for training. Every input row is counted and
yields one output row, including duplicates and rows with a null ID. Ties between words are broken lexicographically,
and ties between classes go to the first class. Without training text, all classes are equally likely. Empty input
yields an empty result. Extra columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import sizes_to_offsets, row_sums
from tidegauge.llm.balanced import materialize_and_release, prefix_scan
from tidegauge.llm.class_table import CLASS_TABLE_SCHEMA, ClassLookup, ClassTable
from tidegauge.llm.exchange import Sharding, cluster_words
from tidegauge.llm.packed_counts import CHUNK_SCHEMA, compress, decompress
from tidegauge.llm.token_blocks import (
    EOS_TOKEN,
    encode_word_suffixes,
    pack_token_blocks,
    get_tokens,
    get_training_tokens,
)

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B9

_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `smoothing` is added to every word count and transition count."""

    n_classes: int = 64
    sweeps: int = 6
    smoothing: float = 0.5

    def __post_init__(self) -> None:
        if self.n_classes < 2 or self.smoothing <= 0:
            raise ValueError("A model needs two classes and a positive smoothing.")


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class Vocabulary:
    """The `word`, `count` and `number` (word ID) of each word. EOS has ID 0, and the rest follow by descending count."""

    words: DataFrame
    n_words: int
    n_tokens: int


@dataclass(frozen=True)
class ClassModel:
    """A trained model: distributed vocabulary and class assignment tables, plus small per-class count arrays."""

    lexicon: Vocabulary
    classes: ClassTable
    transitions: np.ndarray
    words_in_class: np.ndarray
    smoothing: float

    @property
    def vocabulary(self) -> DataFrame:
        """The `word` and `count` of every token seen in training."""
        return self.lexicon.words.select("word", "count")


def assign_classes_by_suffix(suffixes: np.ndarray, n_classes: int) -> np.ndarray:
    """Hash encoded word suffixes to initial classes. Class 0 is reserved for the EOS token."""
    return 1 + (suffixes * _HASH_MULTIPLIER >> 16) % (n_classes - 1)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train on the documents that are not held out, then `score` all. Texts are read and words looked up only once."""
    blocks = pack_token_blocks(docs, held_out)
    vocab = _build_vocabulary(blocks)
    encoded_df = materialize_and_release(_encode_words(blocks, vocab))
    return _score(encoded_df, _train(encoded_df, vocab, training))


def train(
    blocks: DataFrame, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ClassModel:
    """Train a model on the packed documents that are not held out."""
    vocab = _build_vocabulary(blocks)
    return _train(_encode_words(blocks, vocab), vocab, training)


def score(blocks: DataFrame, model: ClassModel) -> DataFrame:
    """Return one row per packed document, with the log10 probability of its text as `score`, and its `perplexity`.

    The output also includes `doc_id`, `held_out`, `n_tokens`, `n_known` (the number of in-vocabulary tokens), the
    model's `train_tokens`, and `unigram_score`, a baseline from a unigram model with add-one smoothing.
    """
    return _score(_encode_words(blocks, model.lexicon), model)


def _build_vocabulary(blocks: DataFrame) -> Vocabulary:
    entries_df = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).filter("count > 0")
    counts_df = materialize_and_release(
        entries_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_tokens = counts_df.agg(F.count("*"), F.sum("count")).first()
    ranked_df = prefix_scan(
        counts_df,
        [],
        [F.col("word") != EOS_TOKEN, F.desc("count"), "word"],
        number=(F.sum, F.lit(1)),
    )
    return Vocabulary(ranked_df.fillna(0, ["number"]), max(n_words, 1), n_tokens or 0)


def _encode_words(blocks: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Replace each block's word strings with compressed word IDs (`numbers`) and training `counts`.

    An out-of-vocabulary word gets a negative ID: the bitwise complement of its encoded suffix.
    """
    passthrough_cols = ["block", "doc_ids", "held_out", "sizes", "tokens"]

    def pack_matches(matches: pa.Table) -> pa.Table:
        sorted_matches = matches.sort_by("slot")
        packed_cols = {
            name: [compress(sorted_matches[name].to_numpy())]
            for name in ("slot", "number", "count")
        }
        return pa.table({"home": matches["home"][:1]} | packed_cols)

    def encode_block(block: pa.Table, packed_matches: pa.Table) -> pa.Table:
        # The last word of a block is the EOS token.
        word_ids = np.append(~decompress(block["endings"][0])[:-1], 0)
        counts = np.zeros_like(word_ids)
        if len(packed_matches):
            slot, word_id, count = (
                decompress(packed_matches[name][0])
                for name in ("slot", "number", "count")
            )
            word_ids[slot], counts[slot] = word_id, count
        packed_cols = {"numbers": [compress(word_ids)], "counts": [compress(counts)]}
        return pa.table({name: block[name] for name in passthrough_cols} | packed_cols)

    words_df = blocks.selectExpr("block AS home", "posexplode(words) AS (slot, word)")
    matched_df = words_df.join(vocab.words, "word").drop("word")
    packed_df = matched_df.groupBy("home").applyInArrow(
        pack_matches, "home long, slot binary, number binary, count binary"
    )
    lookup_df = materialize_and_release(packed_df)
    schema = (
        blocks.select(*passthrough_cols)
        .schema.add("numbers", "binary")
        .add("counts", "binary")
    )
    projected_df = blocks.select(*passthrough_cols, "endings")
    return (
        projected_df.groupBy("block")
        .cogroup(lookup_df.groupBy("home"))
        .applyInArrow(encode_block, schema)
    )


def _train(
    encoded_df: DataFrame, vocab: Vocabulary, training: TrainingConfig
) -> ClassModel:
    sharding = Sharding.of_corpus(vocab.n_words, vocab.n_tokens, training.n_classes)
    initial_df = _init_classes(vocab, sharding)
    classes, transitions = cluster_words(
        _count_training_bigrams(encoded_df, sharding),
        initial_df,
        sharding,
        training.sweeps,
    )
    return ClassModel(
        vocab,
        classes,
        transitions,
        classes.sizes() * (vocab.n_tokens > 0),
        training.smoothing,
    )


def _score(encoded_df: DataFrame, model: ClassModel) -> DataFrame:
    smoothing = model.smoothing
    n_classes = model.classes.n_classes
    smoothed = model.transitions + smoothing
    log_transition = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
    # Each class has one extra member that represents its out-of-vocabulary words.
    class_mass = model.transitions.sum(axis=0) + smoothing * (model.words_in_class + 1)
    train_tokens = int(model.transitions.sum())
    unigram_mass = train_tokens + model.words_in_class.sum() + 1

    def get_word_ids(block: pa.StructScalar) -> np.ndarray:
        return np.maximum(decompress(block["numbers"]), 0)

    def score_block(block: pa.StructScalar, get_classes: ClassLookup) -> pa.RecordBatch:
        ids = decompress(block["numbers"])
        counts = decompress(block["counts"])
        word_classes = np.where(
            ids < 0,
            assign_classes_by_suffix(~ids, n_classes),
            get_classes(get_word_ids(block)),
        )
        sizes = block["sizes"].values.to_numpy()
        log_emission = np.log10((counts + smoothing) / class_mass[word_classes])
        tokens = get_tokens(block)
        offsets = sizes_to_offsets(sizes)
        class_seq = word_classes[tokens]
        return pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "held_out": block["held_out"].values,
                "n_tokens": sizes,
                "n_known": row_sums((counts > 0).astype(np.int64)[tokens], offsets),
                "unigram_score": row_sums(
                    np.log10((counts + 1) / unigram_mass)[tokens], offsets
                ),
                "score": row_sums(
                    log_transition[_previous_tokens(class_seq), class_seq]
                    + log_emission[tokens],
                    offsets,
                ),
            }
        )

    scored_df = model.classes.apply(
        encoded_df, "block", get_word_ids, score_block, _SCORES_SCHEMA
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scored_df.withColumns(
        {"perplexity": perplexity, "train_tokens": F.lit(train_tokens).cast("long")}
    )


def _init_classes(vocab: Vocabulary, sharding: Sharding) -> DataFrame:
    def init_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        word_ids = rows["number"].to_numpy()
        classes = np.zeros_like(sharding.own_words(shard))
        suffixes = encode_word_suffixes(rows["word"].combine_chunks())
        classes[word_ids // sharding.n_shards] = assign_classes_by_suffix(
            suffixes, sharding.n_classes
        ) * (word_ids > 0)
        return pa.table({"shard": [shard], "classes": [compress(classes)]})

    # The EOS token needs a class even if there is no training text.
    eos_df = vocab.words.sparkSession.range(1).select(F.lit(EOS_TOKEN), "id")
    words_df = (
        vocab.words.select("word", "number")
        .union(eos_df)
        .withColumn("shard", F.col("number") % sharding.n_shards)
    )
    return (
        words_df.repartition(sharding.n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(init_shard, CLASS_TABLE_SCHEMA)
    )


def _count_training_bigrams(encoded_df: DataFrame, sharding: Sharding) -> DataFrame:
    """Count the word bigrams in the training documents."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                word_ids = decompress(block["numbers"])[get_training_tokens(block)]
                yield sharding.count_bigrams(
                    _previous_tokens(word_ids), word_ids, block["sender"].as_py()
                )

    sender = F.xxhash64("block").alias("sender")
    return encoded_df.select(
        sender, "held_out", "sizes", "numbers", "tokens"
    ).mapInArrow(count_batches, CHUNK_SCHEMA)


def _previous_tokens(tokens: np.ndarray) -> np.ndarray:
    """Return each token's predecessor. A text's first token is preceded by EOS, which doubles as the start token."""
    return np.roll(tokens, 1)
