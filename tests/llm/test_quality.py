"""Test the quality classifier's held-out accuracy and its optimized scoring against a reference."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymark.llm import jobs, quality
from tallymark.llm.arrays import mix64
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

SMALL_MODEL_PARAMS = {"buckets": 2**12, "steps": 300}


def make_low_quality_text(seed):
    return random_text(seed).replace(" ", "$$$ ")


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        spark.createDataFrame(list(labels), "doc_id long, quality int")
    )


def test_scores_match_softmax_of_mean_vector():
    weights = np.random.default_rng(1).normal(size=(1000 + 2, 8)).astype(np.float32)
    model = quality.QualityModel(weights)
    texts = ["", "a", "a a a b", "é日 x\ty", random_text(1)]
    for text, score in zip(
        texts, quality.score_texts(pa.array(texts), model.margins), strict=True
    ):
        buckets, feature_weights = quality.extract_features(pa.array([text]), 1000)
        exp_logits = np.exp(model.output @ (feature_weights @ model.vectors[buckets]))
        assert (feature_weights.sum(), score) == pytest.approx(
            (1, exp_logits[1] / exp_logits.sum()), abs=1e-5
        )


def dense_features(text, num_buckets):
    words = text.split()
    tokens = [
        "\t\n" if word == prev_word else word
        for prev_word, word in zip([None, *words], words)
    ]
    features = np.zeros(num_buckets)
    for word in (f"<{word}>" for word in [*tokens, " "]):
        ngrams = [
            word,
            *(
                word[start : start + n]
                for n in (2, 3, 4)
                for start in range(len(word) - n + 1)
            ),
        ]
        for ngram in ngrams:
            ngram_hash = sum(
                ord(c) * 0x9E3779B97F4A7C15**pos for pos, c in enumerate(ngram)
            )
            features[mix64(ngram_hash % 2**64) % num_buckets] += (
                1 / len(ngrams) / (len(words) + 1)
            )
    return features


@pytest.mark.parametrize("text", ["", "a a a b", "é日 x\ty", random_text(1)])
def test_features_match_reference(text):
    buckets, feature_weights = quality.extract_features(pa.array([text]), 100)
    assert np.bincount(buckets, feature_weights, 100) == pytest.approx(
        dense_features(text, 100), abs=1e-6
    )


def test_sgd_step_matches_numerical_gradient():
    def loss(weights):
        logits = weights[-2:] @ (dense_features(text, 20) @ weights[:-2])
        return np.logaddexp.reduce(logits) - logits[1]

    text = "one two two"
    weights = np.random.default_rng(2).normal(size=(20 + 2, 3))
    perturbations = np.eye(weights.size).reshape(-1, *weights.shape) * 1e-6
    gradient = np.reshape(
        [(loss(weights + delta) - loss(weights)) / 1e-6 for delta in perturbations],
        (-1, 3),
    )
    learning_rates = 0.5 * np.array(
        [[quality._VECTOR_RATE]] * 20 + [[quality._OUTPUT_RATE]] * 2
    )
    model = quality.QualityModel(weights)
    updated_model = quality.run_sgd(
        model, pa.array([text]), np.array([1]), np.array([0.5]), 0
    )
    assert updated_model.weights == pytest.approx(
        weights - learning_rates * gradient, abs=1e-4
    )


def test_held_out_labels_do_not_affect_the_scores(spark, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert held_out
    assert_same_rows(
        *(rows(jobs.quality_scores(spark, d)) for d in (sample_dir, str(tmp_path)))
    )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = rows(jobs.quality_scores(spark, medium_dir))
    correct_by_class = {0: [], 1: []}
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in true_labels:
            correct_by_class[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    assert np.mean(correct_by_class[0]) >= 0.9 and np.mean(correct_by_class[1]) >= 0.98


def test_shard_averaging_is_independent_of_input_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, random_text(n) if n % 2 else make_low_quality_text(n))
            for n in range(100)
        ],
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    input_dfs = (docs_df, docs_df.repartition(7))
    model, repartitioned_model = (
        quality.train(df, labels_df, 60, shard_docs=20, **SMALL_MODEL_PARAMS)
        for df in input_dfs
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    low_score, high_score = quality.score_texts(
        pa.array([make_low_quality_text(-1), random_text(-2)]), model.margins
    )
    assert low_score < 0.3 and high_score > 0.7


def test_handles_edge_case_documents_and_labels(spark):
    docs = EDGE_CASE_DOCUMENTS + [(n, make_low_quality_text(n)) for n in range(20, 26)]
    labels = [
        (i, int(bool(text and text.strip()) and "$" not in text)) for i, text in docs
    ]
    labels += [(20, 1), (21, None), (22, 7), (99, 0)]
    docs_df = make_documents_df(spark, docs)
    model = quality.train(docs_df, make_labels_df(spark, labels), **SMALL_MODEL_PARAMS)
    scores = rows(quality.score(docs_df, model))
    assert len(scores) == len(docs) and all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1

    filtered_df = quality.drop_rejected(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected = [(i, text) for i, text in EDGE_CASE_DOCUMENTS if text and text.strip()]
    assert_same_rows(rows(filtered_df.select("doc_id", "text")), expected)


def test_saved_model_reproduces_scores_without_labels(spark, sample_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    jobs.quality_model(spark, sample_dir).write.parquet(model_path)
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    scores_df = jobs.quality_scores(spark, str(tmp_path), saved_model=model_path)
    assert_same_rows(rows(scores_df), rows(jobs.quality_scores(spark, sample_dir)))
    with pytest.raises(ValueError, match="whole quality model"):
        quality.QualityModel.from_table(
            spark.read.parquet(model_path).filter("row <> 7")
        )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (3, 0)]])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    model = quality.train(docs_df, make_labels_df(spark, labels))
    assert rows(quality.score(docs_df, model)) == [(1, 0.5), (2, 0.5)]
    assert quality.drop_rejected(docs_df, model).count() == 2
    assert rows(quality.score(make_documents_df(spark, []), model)) == []
