"""Tests for chunked file storage and for syncing a corpus with its source folder."""

import io
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import PythonException

from tallymark.plans import corpus, imports, inputs
from tallymark.sources import pieces, store
from tallymark.sources.pieces import LINE_END, WORD_END, PieceReader
from tallymark.sources.stored_corpus import StoredCorpus
from tallymark.streaming import jobs
from tests.awkward_rows import BOM, WIDE_SPACE
from tests.support import assert_same_rows, rows, write_files

BOOK = (
    BOM
    + "".join(f"né{n % 37} the\r\nend{n % 5}\r🌍{WIDE_SPACE}" for n in range(150))
    + "last"
)
FILE_TREE = {
    "big/book.txt": BOOK,
    "big/note.txt": "the end",
    "tiny/empty.txt": "",
    "x.txt": "w" * 500,
}
TEXTS = st.lists(st.sampled_from(["a", "é", " ", "\r", "\n", WIDE_SPACE, "b" * 9])).map(
    "".join
)


def read_stored_texts(spark, data_dir):
    texts = {}
    for chunk in inputs.texts(spark, data_dir).orderBy("piece_start").collect():
        texts[chunk.file_path] = texts.get(chunk.file_path, "") + chunk.body
    return texts


def assert_corpus_matches(spark, data_dir, expected_texts):
    assert read_stored_texts(spark, data_dir) == expected_texts
    counts_df = StoredCorpus(spark, data_dir).counts()
    assert_same_rows(
        rows(counts_df), Counter(" ".join(expected_texts.values()).split()).items()
    )


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    TEXTS, st.integers(1, 12), st.integers(1, 5), st.sampled_from([WORD_END, LINE_END])
)
def test_chunks_respect_word_and_line_boundaries(
    tmp_path, monkeypatch, text, chunk_bytes, window_bytes, boundary
):
    monkeypatch.setattr(pieces, "_WINDOW_BYTES", window_bytes)
    root = write_files(tmp_path, {"a": text})
    size = len(text.encode())
    reader = PieceReader(fs.LocalFileSystem(), f"{root}/", chunk_bytes, boundary)
    offsets = range(0, max(size, 1), chunk_bytes)
    chunks = [
        chunk for offset in offsets for chunk in reader._pieces("a", size, offset)
    ]
    split = (
        str.split
        if boundary == WORD_END
        else lambda body: io.StringIO(body, "").readlines()
    )
    assert "".join(chunk["body"] for chunk in chunks) == text
    assert [token for chunk in chunks for token in split(chunk["body"])] == split(text)
    assert [
        sum(chunk[flag] for chunk in chunks) for flag in ("starts_file", "ends_file")
    ] == [1, 1]


def test_stale_file_size_never_causes_silent_truncation(tmp_path):
    reader = PieceReader(
        fs.LocalFileSystem(), f"{write_files(tmp_path, {'a': 'x y z w'})}/", 3
    )
    assert "".join(chunk["body"] for chunk in reader._pieces("a", 2, 0)) == "x y z w"
    with pytest.raises(OSError, match="changed while it was being read"):
        list(reader._pieces("a", 5, 0))


@pytest.fixture(scope="module")
def whole_and_divided(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("imported")
    source_dir = write_files(root / "in", FILE_TREE)
    unchunked_dir = f"{root}/whole"
    chunked_dir = f"{root}/divided"
    report_df = imports.import_corpus(spark, source_dir, chunked_dir, piece_bytes=100)
    expected = [
        (name, "ok", len(text.encode()), None, len(text), len(text.split()))
        for name, text in FILE_TREE.items()
    ]
    assert_same_rows(rows(report_df), expected)
    assert_same_rows(
        rows(imports.import_corpus(spark, source_dir, unchunked_dir)), expected
    )
    return unchunked_dir, chunked_dir


def test_large_file_is_stored_in_size_limited_chunks(spark, whole_and_divided):
    sizes = inputs.texts(spark, whole_and_divided[1]).filter(
        "file_path = 'big/book.txt'"
    )
    sizes = [len(row.body.encode()) for row in sizes.collect()]
    assert len(sizes) > 30 and max(sizes) < 110
    assert read_stored_texts(spark, whole_and_divided[1]) == FILE_TREE


@pytest.mark.parametrize(
    "job",
    [
        corpus.word_counts,
        corpus.word_counts_per_file,
        corpus.word_file_spread,
        corpus.dataset_word_summary,
        corpus.vocabulary_growth,
        corpus.approx_rolling_vocabulary,
        jobs.stream_word_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_word_jobs_match_on_chunked_and_unchunked_input(spark, whole_and_divided, job):
    assert_same_rows(*(rows(job(spark, data_dir)) for data_dir in whole_and_divided))


def test_invalid_byte_in_later_chunk_rejects_entire_file(spark, tmp_path):
    # Deliberately corrupted for the test.
    size = len(BOOK.encode())
    source_dir = write_files(
        tmp_path / "in", {"a.txt": BOOK.encode() + b" \xe9 \xff", "b.txt": "x"}
    )
    report_df = imports.import_corpus(spark, source_dir, str(tmp_path), piece_bytes=100)
    expected = [("a.txt", "bad_encoding", size + 4, size + 1, None, None)]
    assert_same_rows(rows(report_df), [*expected, ("b.txt", "ok", 1, None, 1, 1)])
    assert rows(inputs.texts(spark, str(tmp_path)).select("body")) == [("x",)]


def test_sync_corpus_handles_all_change_types(spark, tmp_path):
    # Two files are deliberately corrupted for the test.
    unchanged_files = {"big/steady.txt": BOOK * 3, "touched.txt": "same words"}
    initial_files = {
        "big/growing.txt": BOOK[:999],
        "swapped.txt": "ab cd",
        "gone.txt": "only here",
    }
    encoding_cases = {"mended.txt": b"caf\xe9", "spoilt.txt": "fine"}
    source_dir = write_files(
        tmp_path / "in", unchanged_files | initial_files | encoding_cases
    )
    data_dir = str(tmp_path)
    imports.sync_corpus(spark, source_dir, data_dir, piece_bytes=200)
    assert_corpus_matches(
        spark, data_dir, unchanged_files | initial_files | {"spoilt.txt": "fine"}
    )

    mtime_ns = os.stat(f"{source_dir}/swapped.txt").st_mtime_ns
    updated_files = {
        "big/growing.txt": BOOK,
        "swapped.txt": "cd ef",
        "mended.txt": "café",
        "new.txt": "",
    }
    write_files(
        source_dir,
        unchanged_files | updated_files | {"spoilt.txt": BOOK.encode() + b"\xff"},
    )
    os.utime(f"{source_dir}/swapped.txt", ns=(mtime_ns, mtime_ns))
    Path(source_dir, "gone.txt").unlink()
    word_count = len(BOOK.split())
    assert_same_rows(
        rows(imports.sync_corpus(spark, source_dir, data_dir)),
        [
            (
                "big/steady.txt",
                "unchanged",
                "ok",
                "ok",
                3 * word_count - 2,
                3 * word_count - 2,
            ),
            ("touched.txt", "unchanged", "ok", "ok", 2, 2),
            (
                "big/growing.txt",
                "changed",
                "ok",
                "ok",
                len(BOOK[:999].split()),
                word_count,
            ),
            ("swapped.txt", "changed", "ok", "ok", 2, 2),
            ("mended.txt", "changed", "bad_encoding", "ok", None, 1),
            ("spoilt.txt", "changed", "ok", "bad_encoding", 1, None),
            ("gone.txt", "removed", "ok", None, 2, None),
            ("new.txt", "added", None, "ok", None, 0),
        ],
    )
    assert_corpus_matches(spark, data_dir, unchanged_files | updated_files)
    run_by_path = dict(rows(inputs.texts(spark, data_dir).select("file_path", "run")))
    assert run_by_path == dict.fromkeys(unchanged_files, 1) | dict.fromkeys(
        updated_files, 2
    )
    assert rows(corpus.top_words(spark, data_dir, 1)) == [(1, "the", 600)]

    paths_before = sorted(tmp_path.rglob("*"))
    rerun_report_df = imports.sync_corpus(spark, source_dir, data_dir)
    assert rows(rerun_report_df.groupBy("change").count()) == [("unchanged", 7)]
    assert sorted(tmp_path.rglob("*")) == paths_before

    stored_corpus = StoredCorpus(spark, data_dir)
    stored_corpus.purge()
    assert_corpus_matches(spark, data_dir, unchanged_files | updated_files)
    (active_folder,) = set(map(str, tmp_path.glob("corpus/texts/*"))) - set(
        stored_corpus.superseded_folders()
    )
    assert spark.read.parquet(active_folder).count() == stored_corpus.texts().count()


def test_failed_or_interrupted_sync_leaves_corpus_unchanged(
    spark, as_if_huge, tmp_path
):
    def fail_commit(*_):
        raise OSError("stopped")

    source_dir = write_files(tmp_path / "in", {"a.txt": "one two"})
    data_dir = str(tmp_path)
    imports.sync_corpus(spark, source_dir, data_dir)
    # Deliberately corrupted for the test.
    write_files(source_dir, {"a.txt": "two", "bad.txt": b"\xe9 \xe9 omega"})
    with pytest.raises(
        PythonException, match=re.escape("bad.txt is not UTF-8 at byte 0")
    ):
        imports.sync_corpus(spark, source_dir, data_dir, strict=True)
    write_files(source_dir, {"bad.txt": "é é omega"})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, "write_version", fail_commit)
        imports.sync_corpus(spark, source_dir, data_dir, strict=True)
    assert_corpus_matches(spark, data_dir, {"a.txt": "one two"})
    imports.sync_corpus(spark, source_dir, data_dir, strict=True)
    assert_corpus_matches(spark, data_dir, {"a.txt": "two", "bad.txt": "é é omega"})


def test_sync_can_trust_mtimes_and_empty_source_clears_corpus(spark, tmp_path):
    source_dir = write_files(tmp_path / "in", {"a.txt": "one"})
    data_dir = str(tmp_path)
    for text in ("one", "two"):
        os.utime(Path(write_files(source_dir, {"a.txt": text}), "a.txt"), (0, 0))
        imports.sync_corpus(spark, source_dir, data_dir, trust_stamps=True)
    assert_corpus_matches(spark, data_dir, {"a.txt": "one"})
    Path(source_dir, "a.txt").unlink()
    assert rows(imports.sync_corpus(spark, source_dir, data_dir).select("change")) == [
        ("removed",)
    ]
    assert_corpus_matches(spark, data_dir, {})
