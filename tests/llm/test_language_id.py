"""Test the lattice against exhaustive segmentation and check the model's held-out accuracy."""

import math
import zlib
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from tallymark.llm import jobs, language_id
from tallymark.llm.language_id import Lattice, PieceTrie
from tallymark.llm.vocabulary import PieceVocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

WORDS = [" the", " station", " é日", " a", "x"]
# Synthetic: a compound, a script without spaces, and character runs where pieces span every offset.
LONG_WORDS = [
    " " + "international" * 9,
    " " + "日本語の文章です" * 40,
    "a" * 5000,
    "=" * 300 + "x",
]


def make_labelled_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "doc_id long, text string, lang string")
    )


def segmentations(word, piece_ids):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                [piece_ids[word[:end]], *rest]
                for rest in segmentations(word[end:], piece_ids)
            )


def test_lattice_sums_over_all_segmentations():
    vocab = PieceVocabulary.load()
    piece_ids = {piece: i for i, piece in enumerate(vocab.spellings)}
    weights = np.random.default_rng(1).dirichlet(np.ones(len(vocab.spellings))) ** 0.2
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(weights))
    for word, count in zip(WORDS, word_counts):
        paths = [
            (path, math.prod(weights[path]))
            for path in segmentations(word.encode(), piece_ids)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])

    trie = PieceTrie(vocab)
    lattice = Lattice(trie, pa.array(WORDS))
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    assert np.allclose(lattice.expected_counts(weights, word_counts), expected_counts)


def test_long_words_cover_all_segmentations_without_underflow():
    vocab = PieceVocabulary.load()
    piece_ids = {piece: i for i, piece in enumerate(vocab.spellings)}
    piece_lengths = np.array(list(map(len, vocab.spellings)))
    probs = np.random.default_rng(2).dirichlet(np.ones(len(piece_lengths)))
    max_length = piece_lengths.max()

    def compute_log_likelihood(word):
        forward_probs = [Decimal(1)]
        for end in range(1, len(word) + 1):
            starts = [
                i
                for i in range(max(end - max_length, 0), end)
                if word[i:end] in piece_ids
            ]
            forward_probs.append(
                sum(
                    forward_probs[i] * Decimal(probs[piece_ids[word[i:end]]])
                    for i in starts
                )
            )
        return float(forward_probs[-1].ln())

    lattice = Lattice(PieceTrie(vocab), pa.array(LONG_WORDS))
    encoded_words = [word.encode() for word in LONG_WORDS]
    assert lattice.log_likelihoods(probs) == pytest.approx(
        list(map(compute_log_likelihood, encoded_words)), 1e-10
    )
    piece_counts = lattice.expected_counts(probs, np.ones(len(encoded_words)))
    assert piece_counts @ piece_lengths == pytest.approx(sum(map(len, encoded_words)))


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = rows(jobs.document_languages(spark, medium_dir))
    outcomes = Counter()
    assert sorted(row[0] for row in predictions) == sorted(labels)
    for doc_id, held_out, language, score in predictions:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        )
        outcomes[language == labels[doc_id]] += held_out
    assert outcomes[True] >= 0.98 * outcomes.total()


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    records = [
        (n, random_text(n), "seen" if zlib.crc32(str(n).encode()) % 5 else "hidden")
        for n in range(40)
    ]
    make_labelled_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row[2] for row in rows(jobs.document_languages(spark, str(tmp_path)))} == {
        "seen"
    }


def test_edge_case_documents(spark):
    records = [(i, text, "made-up") for i, text in EDGE_CASE_DOCUMENTS]
    records += [(20, "один два три", "ru"), (21, "eins", None), (22, None, "never")]
    model = language_id.train(make_labelled_df(spark, records))
    assert model.languages == ["made-up", "ru"]

    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (30, "ДВА"), (31, "1 + 2")]
    )
    predictions = rows(language_id.predict(docs_df, model))
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    assert {row for row in predictions if row[2] < 0.5} == {
        (i, "und", 0) for i in (1, 2, 3, 31, None)
    }
    identified = {row[:2] for row in predictions if row[0] in (4, 6, 9, 30)}
    assert identified == {(4, "made-up"), (6, "made-up"), (9, "made-up"), (30, "ru")}


def test_ties_resolve_to_first_language_with_downsampling(spark):
    records = [(n, "same words", lang) for lang in "ba" for n in range(200)]
    model = language_id.train(
        make_labelled_df(spark, records), docs_per_language=20, iterations=1
    )
    assert rows(
        language_id.predict(make_documents_df(spark, [(1, "same")]), model)
    ) == [(1, "a", 0.5)]


def test_score_is_length_normalized_and_lower_for_mixed_languages():
    vocab = PieceVocabulary.load(None)
    probs = np.ones((2, len(vocab.spellings)))
    for lang_index, word in enumerate((b" the", b" und")):
        probs[lang_index, vocab.spellings.index(word)] = 100
    probs /= probs.sum(axis=1, keepdims=True)
    model = language_id.LanguageModel(
        ["a", "b"], np.full(2, 0.5), probs, PieceTrie(vocab)
    )

    texts = ["the", "the " * 5000, "the the the und " * 500, "the und " * 500 + "the"]
    predictions, scores = model.identify(pa.array(texts))
    assert predictions.to_pylist() == ["a"] * 4
    odds = 100 ** np.array([1, 1, 1 / 2, 1 / 1001])
    assert scores == pytest.approx(odds / (odds + 1), 1e-3)


def test_empty_training_set(spark):
    model = language_id.train(make_labelled_df(spark, []))
    assert rows(
        language_id.predict(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]
    assert rows(language_id.predict(make_documents_df(spark, []), model)) == []


def test_saved_model_reproduces_predictions_on_unlabelled_data(
    spark, sample_dir, tmp_path
):
    model_path = f"{tmp_path}/model"
    jobs.language_model(spark, sample_dir).write.parquet(model_path)
    unlabelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").drop("lang")
    unlabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.document_languages(spark, str(tmp_path), saved_model=model_path)
    assert_same_rows(rows(result_df), rows(jobs.document_languages(spark, sample_dir)))

    model_df = spark.read.parquet(model_path)
    with pytest.raises(ValueError, match="another vocabulary"):
        language_id.LanguageModel.from_table(
            model_df.withColumn("vocabulary", model_df.vocabulary + 1)
        )
    assert (
        rows(language_id.LanguageModel.from_table(model_df.limit(0)).to_table(spark))
        == []
    )
