"""A quality classifier based on supervised subword embeddings (Joulin et al. 2017).

A word's embedding is the mean of the learned vectors of the hashed word and its character n-grams.
A text's embedding is the mean over its words, which a softmax layer maps to class probabilities.
Two marker tokens capture signals lost by mean pooling: an end-of-text marker, whose weight encodes
the text length, and a repeat marker, which replaces any word equal to the previous one.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tallymark.llm.arrays import (
    RollingHash,
    EncodedWords,
    code_points,
    flatten_lists,
    list_array,
    mix64,
    parent_indices,
    chunk_strings,
    concat_ranges,
    broadcast_model,
    split_words,
)
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot

MIN_SCORE = 0.7

_NGRAM_SIZES = (2, 3, 4)
_NUM_CLASSES = 2
# The markers are whitespace, so they cannot collide with a real word.
_MARKERS = (" ", "\t\n")
# Shard models are averaged on the executors in this many parts, so only one model is collected.
_MODEL_PARTS = 64
# Each bucket contributes little to a text's embedding, so vectors need a far higher learning rate.
_OUTPUT_RATE, _VECTOR_RATE = 0.1, 20.0


@dataclass(frozen=True)
class QualityModel:
    """``weights`` holds one embedding per hash bucket, followed by one output row per class."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, buckets: int, dimensions: int, seed: int) -> Self:
        """Initialize a model that scores every text as 0.5."""
        weights = np.zeros((buckets + _NUM_CLASSES, dimensions), np.float32)
        stddev = 1 / math.sqrt(dimensions)
        weights[buckets:] = np.random.default_rng(seed).normal(
            0, stddev, (_NUM_CLASSES, dimensions)
        )
        return cls(weights)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from a DataFrame produced by :meth:`to_table`."""
        rows = table.select("row", "weights").toArrow().sort_by("row")
        if len(rows) <= _NUM_CLASSES or not np.array_equal(
            rows["row"], np.arange(len(rows))
        ):
            raise ValueError("the table does not hold exactly one whole quality model")
        return cls(
            flatten_lists(rows["weights"].combine_chunks())[0].reshape(len(rows), -1)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame of ``row`` and ``weights`` for saving and reuse."""
        num_rows, dimensions = self.weights.shape
        weights = list_array(self.weights.ravel(), np.arange(num_rows + 1) * dimensions)
        return spark.createDataFrame(
            pa.table({"row": np.arange(num_rows), "weights": weights})
        )

    @property
    def vectors(self) -> np.ndarray:
        return self.weights[:-_NUM_CLASSES]

    @property
    def output(self) -> np.ndarray:
        return self.weights[-_NUM_CLASSES:]

    @property
    def margins(self) -> np.ndarray:
        """Each bucket's logit margin (class 1 minus class 0), which is all that scoring needs."""
        return self.vectors @ (self.output[1] - self.output[0])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 8000,
    buckets: int = 2**18,
    dimensions: int = 8,
    epochs: int = 2,
    steps: int = 6000,
    seed: int = 0,
    shard_docs: int = 2000,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Up to ``max_training_docs`` are sampled by ID hash, with their full texts, and split into shards
    of about ``shard_docs``. In each of the ``epochs``, every shard runs ``steps`` steps of
    stochastic gradient descent in a task, and the resulting models are averaged.

    The model does not depend on input partitioning. Rows are deduplicated by ID, keeping the lowest
    label and the text that sorts first. If the sample does not contain both classes, the model is
    returned untrained.
    """
    sample_df = _sample_labelled_docs(docs, labels, max_training_docs, seed)
    sample = snapshot(sample_df, has_both=F.min("quality") < F.max("quality"))
    num_shards = (
        math.ceil(sample.count / shard_docs) if sample.metrics["has_both"] else 0
    )
    model = QualityModel.untrained(buckets, dimensions, seed)
    # Decay the learning rate linearly across all epochs.
    schedule = np.linspace(1, 0, epochs * steps, endpoint=False).reshape(epochs, steps)
    for epoch, learning_rates in enumerate(schedule if num_shards else []):
        model = _train_averaged_epoch(
            sample.df, num_shards, model, learning_rates, seed + epoch
        )
    sample.release()
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given only its text.

    Null and empty texts are scored as texts without words. Duplicate rows are preserved. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        doc_id(), _build_scorer(docs, model)(sanitized_text()).alias("score")
    )


def drop_rejected(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, preserving all columns.

    An untrained model's scores are uninformative, so it keeps all rows.
    """
    if not model.vectors.any():
        return docs
    return docs.filter(_build_scorer(docs, model)(sanitized_text()) >= min_score)


def score_texts(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1. Logits are linear, so margins can be averaged."""
    words = _tokenize_with_markers(texts)
    hashed_chunks = (
        _hash_subwords(chunk, len(margins)) for chunk in chunk_strings(words.distinct)
    )
    word_margins = np.concatenate(
        [
            np.bincount(word_ids, margins[bucket_ids]) / np.bincount(word_ids)
            for word_ids, bucket_ids in hashed_chunks
        ]
    )
    text_margins = np.bincount(words.row, word_margins[words.word]) / np.bincount(
        words.row
    )
    return (1 + np.tanh(text_margins / 2)) / 2


def extract_features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of one text and their weights in its embedding."""
    words = _tokenize_with_markers(text)
    word_ids, bucket_ids = _hash_subwords(words.distinct, buckets)
    word_weights = np.bincount(words.word, minlength=len(words.distinct)) / len(
        words.word
    )
    distinct_buckets, inverse = np.unique(bucket_ids, return_inverse=True)
    feature_weights = np.bincount(
        inverse, (word_weights / np.bincount(word_ids))[word_ids]
    )
    return distinct_buckets.astype(np.int32), feature_weights.astype(np.float32)


def run_sgd(
    model: QualityModel,
    texts: pa.Array,
    labels: np.ndarray,
    learning_rates: np.ndarray,
    seed: int,
) -> QualityModel:
    """Run one SGD step on the cross-entropy loss per learning rate, with texts in random order."""
    model = QualityModel(model.weights.copy())
    vectors, output = model.vectors, model.output
    features = [
        extract_features(texts.slice(row, 1), len(vectors)) for row in range(len(texts))
    ]
    order = np.random.default_rng(seed).permutation(
        max(len(learning_rates), len(features))
    ) % len(features)
    for row, rate in zip(order, learning_rates.tolist()):
        bucket_ids, feature_weights = features[row]
        embeddings = vectors.take(bucket_ids, axis=0)
        hidden = feature_weights @ embeddings
        logits = output @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[row]] -= 1
        vectors[bucket_ids] = embeddings - np.outer(
            feature_weights, rate * _VECTOR_RATE * error @ output
        )
        output -= np.outer(rate * _OUTPUT_RATE * error, hidden)
    return model


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, seed: int
) -> DataFrame:
    """Sample up to ``max_docs`` rows of ``doc_id``, ``quality`` and ``text``.

    Only the sampled texts are shuffled.
    """
    valid_labels = labels.select(doc_id(), col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sampled_labels = snapshot(
        valid_labels.join(docs.select(doc_id()).distinct(), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_docs)
    )
    joined_df = lookup_join(
        docs.select(doc_id(), "text"), sampled_labels.df, "doc_id", sampled_labels.count
    )
    sanitized_df = joined_df.select("doc_id", "quality", sanitized_text())
    return sanitized_df.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))


def _train_averaged_epoch(
    sample_df: DataFrame,
    num_shards: int,
    model: QualityModel,
    learning_rates: np.ndarray,
    seed: int,
) -> QualityModel:
    model_broadcast = broadcast_model(sample_df.sparkSession, model)

    def train_shard(key: tuple, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        texts = docs["text"].combine_chunks()
        labels = docs["quality"].to_numpy()
        trained = run_sgd(model_broadcast.value, texts, labels, learning_rates, seed)
        parts = [
            part.tobytes() for part in np.array_split(trained.weights, _MODEL_PARTS)
        ]
        part_ids = np.arange(_MODEL_PARTS)
        return pa.table(
            {"shard": [key[0]] * _MODEL_PARTS, "part": part_ids, "weights": parts}
        )

    def average_weights(shard_parts: pa.Table) -> pa.Table:
        ordered = shard_parts.sort_by("shard")["weights"].to_pylist()
        mean = sum(np.frombuffer(weights, np.float32) for weights in ordered) / len(
            ordered
        )
        return pa.table({"part": shard_parts["part"][:1], "weights": [mean.tobytes()]})

    shard_id = pmod(xxhash64("doc_id", lit(seed)), lit(num_shards)).cast("int")
    averaged_df = (
        sample_df.withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "shard int, part long, weights binary")
        .groupBy("part")
        .applyInArrow(average_weights, "part long, weights binary")
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in sorted(averaged_df.collect())), np.float32
    )
    model_broadcast.destroy()
    return QualityModel(weights.reshape(model.weights.shape))


def _build_scorer(docs: DataFrame, model: QualityModel) -> Callable[[Column], Column]:
    margins = broadcast_model(docs.sparkSession, model.margins)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [score_texts(chunk, margins.value) for chunk in chunk_strings(texts)]
        return pa.array(np.concatenate(scores))

    return quality_score


def _tokenize_with_markers(texts: pa.Array) -> EncodedWords:
    vocabulary, word_ids, row_ids = split_words(texts.cast(pa.string()))
    end_marker = len(vocabulary)
    repeat_marker = len(vocabulary) + 1
    token_ids = word_ids.copy()
    token_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] = repeat_marker
    return EncodedWords(
        pa.concat_arrays([vocabulary, pa.array(_MARKERS)]),
        np.append(token_ids, np.full(len(texts), end_marker)),
        np.append(row_ids, np.arange(len(texts))),
    )


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, wrapped in ``<`` and ``>``, and its n-grams; return word and bucket IDs."""
    chars, offsets = code_points(pc.binary_join_element_wise("<", words, ">", ""))
    hasher = RollingHash(chars)
    word_ids = [np.arange(len(words))]
    hashes = [hasher.of(offsets[:-1], offsets[1:])]
    for size in _NGRAM_SIZES:
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        starts = concat_ranges(offsets[:-1], counts)
        word_ids.append(parent_indices(counts))
        hashes.append(hasher.of(starts, starts + size))
    return np.concatenate(word_ids), (mix64(np.concatenate(hashes)) % buckets).view(
        np.int64
    )
