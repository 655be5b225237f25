"""Test word reports on directories, count table merges and approximate vocabulary jobs."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallymark.operators.frequent_words import find_frequent_words
from tallymark.plans import corpus, imports, inputs, sketches
from tallymark.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    configured,
    rows,
    write_files,
    write_tables,
    read_output_lines,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data", ["medium_dir", "awkward_dir", "empty_dir"]
)


def read_tokenized_files(data_dir):
    files = pq.read_table(f"{data_dir}/corpus_files.parquet").to_pylist()
    return [
        (file["dataset"], file["modified_at"].date(), (file["body"] or "").split())
        for file in files
        if file["file_path"].endswith(".txt")
    ]


def read_vocabularies(data_dir):
    vocabularies = defaultdict(set)
    for dataset, _, words in read_tokenized_files(data_dir):
        vocabularies[dataset].update(words)
    return {dataset: words for dataset, words in vocabularies.items() if words}


def approx_count(count, of=None):
    return pytest.approx(count, abs=max(0.05 * (of or count), 2))


def test_frequency_report(spark, tmp_path):
    files = {"a.txt": "the cat the\nThe dog.", "sub/b.txt": "cat\xa0the\tné"}
    input_dir = write_files(tmp_path / "in", files | {"empty.txt": "", "notes.md": "x"})
    report_df = corpus.word_frequency_report(spark, input_dir, 3, str(tmp_path / "out"))
    assert_same_rows(
        rows(report_df),
        [
            ("file_count", 0, None, 3),
            ("checksum", 0, None, 24),
            ("top_word", 1, "the", 3),
            ("top_word", 2, "cat", 2),
            ("top_word", 3, "The", 1),
        ],
    )
    assert read_output_lines(tmp_path / "out/report") == [
        "checksum: 24",
        "the: 3",
        "cat: 2",
        "The: 1",
    ]


def test_merge_skips_already_merged_count_tables(spark, tmp_path):
    for name, counts in {"a": [("x", 1), ("y", 2)], "b": [("y", 3), ("z", 4)]}.items():
        spark.createDataFrame(counts, "word string, n long").write.parquet(
            str(tmp_path / name)
        )
    totals_dir = str(tmp_path / "total")
    corpus.merge_count_tables(spark, [f"{tmp_path}/a"], totals_dir)
    for _ in range(2):
        merged_df = corpus.merge_count_tables(
            spark, [f"{tmp_path}/b", f"file:{tmp_path}/a/"], totals_dir
        )
        assert_same_rows(rows(merged_df), [("x", 1, 1), ("y", 5, 2), ("z", 4, 1)])


def test_merge_word_counts_is_idempotent(spark, awkward_dir, tmp_path):
    initial_totals = rows(corpus.merge_word_counts(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        rows(corpus.merge_word_counts(spark, awkward_dir, str(tmp_path))),
        initial_totals,
    )


def test_merge_handles_added_updated_and_deleted_datasets(spark, tmp_path):
    def run_merge(*files):
        records = [
            (f"{name}/{n}.txt", name, datetime(2025, 3, 1), body)
            for name, n, body in files
        ]
        data_dir = write_tables(tmp_path, corpus_files=records)
        totals = sorted(
            rows(corpus.merge_word_counts(spark, data_dir, f"{tmp_path}/out"))
        )
        return totals, StoredTable(spark, f"{tmp_path}/out/total").folders

    file_a = ("a", 1, "x y y z")
    file_b = ("b", 1, "y")
    _, (base_dir,) = run_merge(file_a)
    totals, table_dirs = run_merge(file_a, file_b)
    assert (
        totals == [("x", 1, 1), ("y", 3, 2), ("z", 1, 1)] and table_dirs[0] == base_dir
    )
    assert run_merge(file_a, file_b) == (totals, table_dirs)
    assert run_merge(file_a, file_b, ("b", 2, "x"))[0] == [
        ("x", 2, 2),
        ("y", 3, 2),
        ("z", 1, 1),
    ]
    assert run_merge(file_b)[0] == [("y", 1, 1)]
    counts_table = StoredTable(spark, f"{tmp_path}/out/tables")
    assert (
        rows(counts_table.read().select("word", "n")) == [("y", 1)]
        and len(counts_table.loads) == 1
    )


def test_compare_texts_detects_content_change_with_same_timestamp(spark, tmp_path):
    for body in ("old", "new"):
        data_dir = write_tables(
            tmp_path, corpus_files=[("a/1.txt", "a", datetime(2025, 3, 1), body)]
        )
        totals_df = corpus.merge_word_counts(
            spark, data_dir, f"{tmp_path}/out", compare_texts=True
        )
        assert rows(totals_df) == [(body, 1, 1)]


def test_import_quarantines_invalid_utf8_files(spark, tmp_path):
    # Deliberately invalid UTF-8: Latin-1, an overlong encoding, a surrogate, a truncated sequence.
    contents = (b"caf\xe9 x", b"\xc0\x80", b"a\xed\xa0\x80", b"ab\xe2\x82")
    invalid_files = {f"{index}.txt": content for index, content in enumerate(contents)}
    valid_files = {"d/a.txt": "\ufeffné \ufffd\r\n", "d/empty.txt": ""}
    input_dir = write_files(tmp_path / "in", invalid_files | valid_files)
    data_dir = str(tmp_path / "tables")
    error_offsets = dict(zip(invalid_files, (3, 0, 1, 2)))
    expected = [
        (
            name,
            "bad_encoding",
            len(invalid_files[name]),
            error_offsets[name],
            None,
            None,
        )
        for name in invalid_files
    ]
    expected += [
        ("d/a.txt", "ok", 12, None, 7, 2),
        ("d/empty.txt", "ok", 0, None, 0, 0),
    ]
    assert_same_rows(rows(imports.import_corpus(spark, input_dir, data_dir)), expected)
    assert (
        dict(rows(inputs.texts(spark, data_dir).select("file_path", "body")))
        == valid_files
    )
    rejected_df = spark.read.parquet(f"{data_dir}/rejected_files.parquet")
    assert dict(rows(rejected_df.drop("byte_count"))) == error_offsets
    with pytest.raises(PythonException, match=r"\d.txt is not UTF-8"):
        imports.import_corpus(spark, input_dir, str(tmp_path / "other"), strict=True)


def test_hll_folder_study_matches_report_on_imported_table(spark, tmp_path):
    texts = {
        "a/x/1.txt": " ".join(map(str, range(900))),
        "b/2.txt": "p q p",
        "c/3.txt": " ",
    }
    input_dir = write_files(tmp_path / "in", texts)
    out_dir = tmp_path / "out"
    study_df = sketches.hll_folder_study(
        spark, [f"{input_dir}/{name}/" for name in "abc"], 7, 20, str(out_dir)
    )
    assert sorted(row[:4] for row in rows(study_df)) == [
        (name, m, true_n, 20 if m == 1024 else 2)
        for name, true_n in (("a", 900), ("b", 2))
        for m in (16, 256, 1024, 32768)
    ]

    imports.import_corpus(spark, f"{input_dir}/a", str(tmp_path))
    report_df = sketches.hll_error_report(spark, str(tmp_path), 7, 20)
    seed_sweep_df = study_df.filter("dataset = 'a' AND m = 1024").drop("dataset", "m")
    assert_same_rows(rows(seed_sweep_df), rows(report_df))
    row_counts = {
        path.name: spark.read.csv(str(path), header=True).count()
        for path in out_dir.iterdir()
    }
    assert row_counts == {"grid": 12, "estimates": 60, "summary": 2, "histogram": 42}
    with pytest.raises(NotADirectoryError):
        sketches.hll_folder_study(spark, [f"{input_dir}/b/2.txt"])


@PARAMETRIZE_DATASETS
def test_approximate_distinct_words(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vocabularies = read_vocabularies(data_dir)
    expected = {
        ("dataset", name): approx_count(len(words))
        for name, words in vocabularies.items()
    }
    expected["all", None] = approx_count(len(set().union(*vocabularies.values())))
    actual = rows(corpus.approx_distinct_words(spark, data_dir))
    assert {
        (grain, dataset): estimate for grain, dataset, estimate in actual
    } == expected


@PARAMETRIZE_DATASETS
def test_approximate_overlap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vocabularies = read_vocabularies(data_dir)
    actual = sorted(rows(corpus.approx_vocabulary_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(vocabularies), 2)
    )
    for a, b, union, intersection, jaccard in actual:
        exact_union = len(vocabularies[a] | vocabularies[b])
        exact_intersection = len(vocabularies[a] & vocabularies[b])
        assert (union, intersection) == (
            approx_count(exact_union),
            approx_count(exact_intersection, of=exact_union),
        )
        assert 0 <= jaccard == intersection / union <= 1


@PARAMETRIZE_DATASETS
def test_approximate_rolling_vocabulary(spark, request, data):
    data_dir = request.getfixturevalue(data)
    files = read_tokenized_files(data_dir)
    expected = []
    for window_end in sorted({day for _, day, _ in files}):
        window_files = [
            words
            for _, day, words in files
            if window_end - timedelta(6) <= day <= window_end
        ]
        expected.append(
            (
                window_end,
                len(window_files),
                approx_count(len(set().union(*window_files))),
            )
        )
    assert sorted(rows(corpus.approx_rolling_vocabulary(spark, data_dir))) == expected


def assert_frequent_words(estimates, exact_counts, support):
    threshold = support * exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= threshold} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.75 * threshold
        assert 0 <= exact_counts[word] - estimate <= threshold / 4


@PARAMETRIZE_DATASETS
def test_frequent_words(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        word for _, _, words in read_tokenized_files(data_dir) for word in words
    )
    assert_frequent_words(
        dict(rows(corpus.approx_frequent_words(spark, data_dir))), counts, 0.001
    )


def test_frequent_words_are_retained_after_repeated_pruning(spark):
    rng = random.Random(3)
    bodies = [
        " ".join(
            [f"burst{n}"] * 3 + ["steady"] * 5 + [str(rng.random()) for _ in range(92)]
        )
        for n in range(200)
    ]
    texts_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        estimates = dict(rows(find_frequent_words(texts_df, 0.05)))
    assert_frequent_words(estimates, Counter(" ".join(bodies).split()), 0.05)
