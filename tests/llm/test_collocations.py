"""Test phrase counts and collocations against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymark.llm import collocations, jobs, jobs_sql, phrase_trees
from tallymark.llm.arrays import binary_array
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def make_texts_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(records, "lang string, text string")
    )


def count_ngrams(records, max_words):
    counts = Counter()
    for lang, text in records:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:n]) for n in stops
                )
    return counts


def rank_phrases(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    scored, ranks = [], Counter()
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        score = 2_000_000 * count // (left + right)
        scored.append(
            (lang, " ".join(words), count, left, right, counts[lang, ()], score)
        )
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *fields


def make_skewed_texts(count):
    """Yield (lang, text) pairs with a small vocabulary, fixed phrases and every separator.

    A single word accounts for about a third of all tokens.
    """
    rng = random.Random(count)
    words = ["the"] * 6 + [
        "New York",
        "É",
        "é",
        "Ａ",
        "\U0001f30d",
        "a\xa0b",
        "ad hoc net",
        "\x00",
    ]
    separators = [" "] * 30 + [*"\t.,;:!?\n\v\f\r", "  ", " . "]
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        yield rng.choice(["en", "en", "", "und", None]), text


@pytest.mark.parametrize("budget", [3, 200, 10**6])
def test_counts_are_exact_under_any_budget(spark, monkeypatch, budget):
    monkeypatch.setattr(phrase_trees, "_PORTION_WORDS", 101)
    records = list(make_skewed_texts(80))
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_ngrams(records, 4).items()
        if count >= 5 or not words
    ]
    result_df = collocations.phrase_counts(make_texts_df(spark, records), 4, 5, budget)
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("depth", [1, 4, 30])
def test_leaves_match_distinct_suffixes_at_any_depth(depth):
    rng = random.Random(depth)
    segments = [[str(rng.randrange(3000)) for _ in range(n)] for n in range(70)] * 2
    segments += [["0", *segment[1:]] for segment in segments]
    (suffixes,) = phrase_trees.iter_suffixes(
        pa.array(map(" ".join, segments)), "en", depth
    )
    positions, counts = suffixes.leaves()
    leaf_texts = (
        binary_array(*suffixes.spelled(positions)).cast(pa.string()).to_pylist()
    )
    all_suffixes = (
        " ".join(segment[i : i + depth]) + " "
        for segment in segments
        for i in range(len(segment))
    )
    assert sorted(zip(leaf_texts, counts)) == sorted(Counter(all_suffixes).items())


def test_groups_stay_within_budget_under_word_skew(spark):
    texts = [text for _, text in make_skewed_texts(500)]
    df = spark.createDataFrame(
        [("en", text) for text in texts], "lang string, text string"
    )
    partition = collocations._vertical_partition(df, 4, 1000)
    (suffixes,) = phrase_trees.iter_suffixes(pa.array(texts), "en", 4)
    _, groups, prefix_lengths = partition.locate(
        suffixes, np.arange(len(suffixes.length))
    )
    # A suffix that ends above the subtrees is shuffled only as a count, regardless of frequency.
    group_sizes = np.bincount(groups[prefix_lengths < suffixes.length])
    assert (
        group_sizes.sum() > 15_000
        and prefix_lengths.max() > 1
        and group_sizes.max() <= 1000
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_collocations_match_brute_force(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    records = [
        *make_skewed_texts(150),
        *[("tie", "b a. Ａ c. \U0001f30d d. x y z. x y z w. q q q q q")] * 4,
    ]
    result_df = collocations.mine_collocations(
        make_texts_df(spark, records), min_count=4, top=60, group_suffixes=500
    )
    assert_same_rows(rows(result_df), rank_phrases(count_ngrams(records, 4), 4, 60))


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    max_long = 2**63 - 1
    counts = {
        (): max_long,
        ("a",): max_long,
        ("b",): max_long - 1,
        ("a", "b"): max_long - 1,
    }
    records = [("en", " ".join(words), count) for words, count in counts.items()]
    df = spark.createDataFrame(records, "lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: df)
    assert rows(collocations.mine_collocations(df)) == [
        ("en", 1, "a b", max_long - 1, max_long, max_long - 1, max_long, 999_999)
    ]


def test_edge_case_documents(spark):
    records = [
        (None if doc_id is None else "en", text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    result_df = collocations.mine_collocations(
        make_texts_df(spark, records), min_count=3
    )
    assert_same_rows(rows(result_df), rank_phrases(count_ngrams(records, 4), 3, 2000))


def test_empty_input_and_invalid_max_words(spark):
    for records in ([], [("en", None), (None, " .\t")]):
        assert rows(collocations.mine_collocations(make_texts_df(spark, records))) == []
    with pytest.raises(ValueError, match="max_words"):
        collocations.mine_collocations(make_texts_df(spark, []), max_words=0)


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.phrase_collocations(spark, medium_dir)
    assert result_df.count() > 100
    assert_matches_sql(result_df, medium_dir, "documents", jobs_sql.PHRASE_COLLOCATIONS)
