"""Test greedy string tiling and contamination detection against a brute-force reference."""

import itertools
import random
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymark.llm import decontamination, jobs, tiling
from tallymark.llm.word_hashes import folding_table, hash_words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def make_benchmark_df(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(list(records), "item_id long, text string")
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def greedy_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        best = (0, 0, 0)
        for pattern_pos, text_pos in itertools.product(
            range(len(pattern)), range(len(text))
        ):
            if pattern[pattern_pos] == text[text_pos]:
                matches = [
                    a == b for a, b in zip(pattern[pattern_pos:], text[text_pos:])
                ]
                best = max(
                    best, ([*matches, False].index(False), -pattern_pos, -text_pos)
                )
        length, pattern_pos, text_pos = best[0], -best[1], -best[2]
        if length < min_length:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = ("<" * length, ">" * length)


TOKENS = st.lists(st.integers(1, 3), max_size=25)


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiles_match_greedy_reference(pattern, text, min_length):
    actual = tiling.find_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == greedy_tiles(pattern, text, min_length)


@pytest.mark.parametrize(
    "opening, most_words", [("", 21), ("which of the following is true", 999)]
)
def test_excerpt_size_stays_bounded_with_many_quoted_items(opening, most_words):
    items = [f"{opening} {random_text(n, 20)}" for n in range(10_000)]
    hashes, offsets = hash_words(pa.array(items), folding_table())
    index = tiling.SeedIndex(hashes, np.arange(len(hashes)), 5)
    assert (
        max(len(index.excerpt(item)[0]) for item in np.split(hashes, offsets[1:-1]))
        <= most_words
    )


def test_document_quoting_entire_benchmark_is_tiled_in_chunks(spark, monkeypatch):
    def parts_spy(*dfs):
        chunk_sizes.extend(rows(original(*dfs).selectExpr("size(items)")))
        return original(*dfs)

    chunk_sizes, original = [], decontamination._parts
    monkeypatch.setattr(decontamination, "_parts", parts_spy)
    items = [random_text(n, 30) for n in range(1000)]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, [(1, " ".join(items))]),
        make_benchmark_df(spark, enumerate(items)),
    )
    expected = [(n, [(0, 30 * n, 30)]) for n in range(1000)]
    assert_same_rows(
        [(row[1], list(map(tuple, row[3]))) for row in rows(result_df)], expected
    )
    assert len(chunk_sizes) == 8 and max(chunk_sizes) < (200,)


def test_items_that_are_too_short_are_reported(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "two words"), (2, None), (3, random_text(3, 5))]
    )
    assert rows(decontamination.find_unmatchable_items(benchmark_df)) == [(1, 2)]
    with pytest.warns(UserWarning, match="1 benchmark items have under 5 words"):
        decontamination.find_contamination(make_documents_df(spark, []), benchmark_df)


def test_contamination_matches_brute_force_with_saturated_filter(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", (4, 4))
    monkeypatch.setattr(decontamination, "_PART_WORDS", 40)
    rng = random.Random(2)
    phrases = [random_text(n, rng.randint(2, 8)) for n in range(25)]
    items = [(n, " ".join(rng.choices(phrases, k=4))) for n in range(25)]
    docs = [(n, ", ".join(rng.choices(phrases, k=6))) for n in range(40)]
    expected = []
    for (doc_id, text), (item_id, item) in itertools.product(docs, items):
        tiles = greedy_tiles(tokenize_words(item), tokenize_words(text), 4)
        if (
            coverage := sum(tile[2] for tile in tiles) / len(tokenize_words(item))
        ) >= 0.5:
            expected.append((doc_id, item_id, coverage, tiles))

    result_df = decontamination.find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), 4, 0.5
    )
    assert len(expected) > 20
    assert_same_rows(
        [(*row[:3], list(map(tuple, row[3]))) for row in rows(result_df)], expected
    )


@pytest.mark.filterwarnings("ignore:1 benchmark items")
def test_reordered_and_edge_case_documents(spark):
    item = random_text(100, 30)
    chunks = [" ".join(item.split()[start : start + 6]) for start in range(0, 30, 6)]
    contaminated_docs = [
        (20, " and so on. ".join(reversed(chunks)).upper()),
        (21, f"{LONG_TEXT} {item}"),
        (22, " ".join(item.split()[:15])),
        (None, item),
        (6, item),
        (6, item),
    ]
    clean_docs = [
        *EDGE_CASE_DOCUMENTS,
        (23, " ".join(item.split()[:14])),
        (24, f"{chunks[0]} " * 50),
        (25, "a b"),
    ]
    docs_df = make_documents_df(spark, contaminated_docs + clean_docs)
    benchmark_df = make_benchmark_df(
        spark, [(2, item), (1, item), (1, item), (3, None), (None, "a b")]
    )

    actual = rows(decontamination.flag_contaminated(docs_df, benchmark_df))
    expected = [(20, True, 2, 1, 1.0, 5), (22, True, 2, 1, 0.5, 1)]
    expected += [(doc_id, True, 2, 1, 1.0, 1) for doc_id in (21, None, 6, 6)]
    assert_same_rows(
        actual,
        expected + [(doc_id, False, 0, None, 0.0, 0) for doc_id, _ in clean_docs],
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(rows(clean_df.select("doc_id", "text")), clean_docs)


def test_word_counts_across_unicode_scripts():
    expected_counts = {
        "": 0,
        "\u0301\u200b": 0,
        "भारत की राजधानी": 3,
        "日本語です。GPU版": 6,
        "\u2764\ufe0f a": 1,
    }
    _, offsets = hash_words(pa.array(list(expected_counts)), folding_table())
    assert np.diff(offsets).tolist() == list(expected_counts.values())


def test_detects_unicode_variants_and_items_without_spaces(spark):
    # These questions are synthetic.
    french = "Où était né l'élève déjà cité en 1850"
    chinese = "下列哪一项是光合作用的主要产物"
    item_id_by_text = {
        unicodedata.normalize("NFD", french): 1,
        "OU ETAIT NE L’ELEVE DEJA CITE EN １８５０": 1,
        french.replace("é", "é\xad"): 1,
        f"请回答{chinese}并说明理由": 2,
        f"{chinese[6:]}就在{chinese[:6]}": 2,
    }
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*item_id_by_text, "下列哪一项不是哺乳动物的主要特征", random_text(1)]
        ),
    )
    result_df = decontamination.find_contamination(
        docs_df, make_benchmark_df(spark, [(1, french), (2, chinese)])
    )
    expected = [
        (doc_id, item_id, 1.0)
        for doc_id, item_id in enumerate(item_id_by_text.values())
    ]
    assert_same_rows(rows(result_df.drop("tiles")), expected)


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_table_rows(medium_dir, "benchmark")
    ]
    docs = read_table_rows(medium_dir, "documents")
    texts = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in docs}
    actual = dict(
        row[:2] for row in rows(jobs.benchmark_contamination(spark, medium_dir))
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())


def test_empty_benchmark(spark):
    docs_df = make_documents_df(spark, [(1, random_text(1))])
    result_df = decontamination.flag_contaminated(docs_df, make_benchmark_df(spark, []))
    assert rows(result_df) == [(1, False, 0, None, 0.0, 0)]


def test_empty_corpus(spark):
    benchmark_df = make_benchmark_df(spark, [(1, random_text(1))])
    assert (
        rows(
            decontamination.flag_contaminated(
                make_documents_df(spark, []), benchmark_df
            )
        )
        == []
    )
