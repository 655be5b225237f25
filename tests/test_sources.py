"""Tests for readers, writers and intermediate tables."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tallymark.operators import words
from tallymark.sources import delimited, sinks, stored_table
from tallymark.sources.pieces import WHOLE_FILE_CHUNK_BYTES
from tallymark.sources.scratch import (
    resolve_output_folder,
    scratch_scope,
    get_checkpoint_folder,
    snapshot,
)
from tallymark.sources.store import TableStore
from tallymark.sources.stored_table import StoredTable
from tallymark.sources.text_tree import read_text_tree
from tests.awkward_rows import BOM
from tests.support import assert_same_rows, rows, write_files

FILE_TREE = {
    "a.txt": f"{BOM}one two\r\nthree  né\r\n\r\n{'long' * 2000} two\rlast",
    "empty.txt": "",
    "_under/.dot.txt": "x\n",
    "1/2/3/4/5/deep [é] 100%.txt": "🌍🌍 🌍🌍",
    "folder.txt/inside.txt": " ",
}


@pytest.mark.parametrize("piece_bytes", [3, WHOLE_FILE_CHUNK_BYTES])
def test_file_stats_are_independent_of_chunk_size(spark, tmp_path, piece_bytes):
    folder = write_files(
        tmp_path / "a tree #1", FILE_TREE | {"b.TXT": "no", "c.txt.bak": "no"}
    )
    tree = read_text_tree(spark, folder, piece_bytes)
    expected = [
        (
            name,
            len(body),
            len(body.splitlines()),
            len(tokens),
            len(set(tokens)),
            len("".join(tokens)),
        )
        for name, body in FILE_TREE.items()
        for tokens in [body.split()]
    ]
    assert_same_rows(rows(words.compute_file_stats(tree.texts)), expected)
    assert (
        tree.files.count() == tree.texts.filter("ends_file").count() == len(FILE_TREE)
    )


def test_read_text_tree_requires_directory(spark, tmp_path):
    write_files(tmp_path, {"a.txt": "x"})
    for path in ("a.txt", "missing"):
        with pytest.raises(NotADirectoryError):
            read_text_tree(spark, str(tmp_path / path))


def test_directory_symlinks_are_not_followed(spark, tmp_path):
    write_files(tmp_path, {"real/a.txt": "x"})
    links = {"again": "real", "real/up": ".", "b.txt": "real/a.txt", "c.txt": "nowhere"}
    for link, target in links.items():
        (tmp_path / link).symlink_to(tmp_path / target)
    files_df = read_text_tree(spark, str(tmp_path)).files
    assert sorted(rows(files_df.select("file_path", "size"))) == [
        ("b.txt", 1),
        ("real/a.txt", 1),
    ]


def test_invalid_utf8_is_replaced_and_reported_or_raises_in_strict_mode(
    spark, tmp_path
):
    # Deliberately corrupted for the test.
    folder = write_files(tmp_path, {"bad.txt": b"one two caf\xe9 three"})
    invalid_chunks_df = read_text_tree(spark, folder, 3).texts.filter(
        "bad_offset IS NOT NULL"
    )
    assert rows(invalid_chunks_df.select("body", "bad_offset")) == [("caf\ufffd ", 11)]
    with pytest.raises(PythonException, match="bad.txt is not UTF-8 at byte 11"):
        read_text_tree(spark, folder, strict=True).texts.collect()


@pytest.mark.parametrize("few_files", [0, 32])
def test_read_lines_preserves_leading_bom(
    spark, request, tmp_path, monkeypatch, few_files
):
    if not few_files:
        request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(delimited, "_FEW_FILES", few_files)
    files = {"a 100% é": f"{BOM}a\r\n\n{BOM}b\n", "b": f"c\n{BOM}d", "c": BOM, "d": ""}
    lines_df = delimited.read_lines(spark, write_files(tmp_path / "some lines", files))
    expected = [f"{BOM}a", "", f"{BOM}b", "c", f"{BOM}d", BOM]
    assert_same_rows(rows(lines_df), zip(expected))


def test_csv_round_trip(spark, tmp_path):
    original = [(1, ' a, "b" \\', 0.1 + 0.2), (2, None, None), (-(2**63), "é", 1e-300)]
    df = spark.createDataFrame(original, "n long, text string, x double")
    assert_same_rows(
        rows(sinks.write_csv(df, str(tmp_path / "csv"))), original, tolerance=0
    )


def test_word_count_round_trip(spark, tmp_path):
    original = [(f"{BOM}first", 1), ("x:", 2), (":", 3), ("a:1", 2**40), (BOM, 5)]
    counts_df = spark.createDataFrame(original, "word string, n long")
    assert_same_rows(
        rows(sinks.write_word_counts(counts_df, str(tmp_path / "counts"))), original
    )


def test_writers_do_not_overwrite(spark, tmp_path):
    write_files(tmp_path, {"kept": "x"})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_table(spark.range(1), str(tmp_path))
    assert os.listdir(tmp_path) == ["kept"]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": 'X,B,A\n1,"two\nlines", 007\n'})
    df = delimited.read_csv_columns(spark, path, {"A": "a", "B": "b"}, multi_line=True)
    assert rows(df) == [(" 007", "two\nlines")]
    with pytest.raises(ValueError, match="no column C"):
        delimited.read_csv_columns(spark, path, {"C": "c"})


def test_snapshots_remain_in_checkpoint_dir_until_replaced(spark):
    first = snapshot(spark.range(5), total=F.sum("id"))
    assert (first.count, first.metrics) == (5, {"total": 10})
    assert Path(first.folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    second = snapshot(first.df.filter("id > 9"), replacing=first)
    assert (second.count, rows(second.df)) == (0, [])
    assert not Path(first.folder.path).exists()


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    outer = snapshot(spark.range(1))
    with scratch_scope():
        inner = snapshot(outer.df)
    assert [Path(snap.folder.path).exists() for snap in (outer, inner)] == [True, False]


def test_scratch_scope_deletes_default_outputs_but_keeps_explicit_paths(
    spark, tmp_path
):
    with scratch_scope():
        folders = [
            resolve_output_folder(spark, out_dir, "result")
            for out_dir in (None, str(tmp_path / "out"))
        ]
        for folder in folders:
            sinks.write_table(spark.range(1), folder)
    assert [Path(folder).exists() for folder in folders] == [False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestStoredTable:
    SCHEMA = "key long, value long"

    def open(self, spark, path):
        return StoredTable(spark, str(path), self.SCHEMA, keys=["key"])

    def load(self, spark, values):
        return spark.createDataFrame(list(values.items()), self.SCHEMA)

    def test_small_upsert_does_not_rewrite_table(self, spark, tmp_path):
        table = self.open(spark, tmp_path)
        assert rows(table.read()) == []
        table.merge(self.load(spark, {1: 1, 2: 2, 3: 3}))
        (base,) = table.folders
        table.merge(self.load(spark, {2: None, 4: 4}))
        assert table.folders[0] == base
        expected = {1: 1, 2: None, 3: 3, 4: 4}
        assert dict(rows(self.open(spark, tmp_path).read())) == expected
        table.compact()
        assert_same_rows(rows(spark.read.parquet(*table.folders)), expected.items())

    def test_empty_upsert_writes_nothing(self, spark, tmp_path):
        self.open(spark, tmp_path).merge(self.load(spark, {1: 1}))
        paths_before = sorted(tmp_path.rglob("*"))
        self.open(spark, tmp_path).merge(self.load(spark, {}))
        assert sorted(tmp_path.rglob("*")) == paths_before

    def test_small_upserts_are_compacted_without_rewriting_base(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "_MAX_PARTS", 3)
        self.open(spark, tmp_path).merge(self.load(spark, dict.fromkeys(range(9), 0)))
        (base,) = self.open(spark, tmp_path).folders
        for value in (1, 2, 3):
            self.open(spark, tmp_path).merge(self.load(spark, {0: value}))
        reader = StoredTable(spark, str(tmp_path))
        assert len(reader.folders) == 2 and reader.folders[0] == base
        assert dict(rows(reader.read())) == dict.fromkeys(range(9), 0) | {0: 3}
        assert (
            len(reader.superseded_folders()) == 3
            and base not in reader.superseded_folders()
        )

    def test_compacting_small_parts_does_not_rewrite_large_delta(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "_MAX_PARTS", 3)
        table = self.open(spark, tmp_path)
        for size in (9, 8):
            table.merge(self.load(spark, dict.fromkeys(range(size), size)))
        large_parts = table.folders
        for value in (1, 2):
            table.merge(self.load(spark, {0: value}))
        assert table.folders[:-1] == large_parts
        assert dict(rows(table.read())) == dict.fromkeys(range(8), 8) | {0: 2, 8: 9}

    def test_failure_before_commit_leaves_table_unchanged(
        self, spark, tmp_path, monkeypatch
    ):
        self.open(spark, tmp_path).merge(self.load(spark, {1: 1}), ["first"])

        def fail_commit(*_):
            raise OSError("stopped")

        monkeypatch.setattr(stored_table, "write_note", fail_commit)
        with pytest.raises(OSError, match="stopped"):
            self.open(spark, tmp_path).merge(self.load(spark, {1: 2}), ["second"])
        reopened = self.open(spark, tmp_path)
        assert (rows(reopened.read()), reopened.loads) == ([(1, 1)], {"first"})

    def test_concurrent_writer_is_rejected(self, spark, tmp_path):
        first_writer = self.open(spark, tmp_path)
        second_writer = self.open(spark, tmp_path)
        first_writer.merge(self.load(spark, {1: 1}))
        with pytest.raises(FileExistsError):
            second_writer.merge(self.load(spark, {2: 2}))

    def test_cleanup_deletes_only_parts_from_current_run(self, spark, tmp_path):
        previous_run = self.open(spark, tmp_path)
        previous_run.replace(self.load(spark, {0: 0}))
        table, written_folders = self.open(spark, tmp_path), []
        for value in (1, 2, 3):
            table.replace(self.load(spark, {0: value}))
            written_folders += table.folders
        folder_exists = [
            Path(folder).exists() for folder in previous_run.folders + written_folders
        ]
        assert folder_exists == [True, False, True, True]


def test_store_transaction_is_atomic_across_tables(spark, tmp_path):
    def get_store_state(store):
        return [
            store.table(name, "id long").read().count() for name in "ab"
        ], store.facts

    store = TableStore(spark, str(tmp_path))
    with store.transaction() as metadata:
        store.table("a").merge(spark.range(2))
        metadata["loaded"] = 1
        assert get_store_state(TableStore(spark, str(tmp_path))) == ([0, 0], {})
        store.table("b").merge(spark.range(3))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(OSError, match="stopped"), store.transaction() as metadata:
        store.table("a").merge(spark.range(9))
        metadata["loaded"] = 2
        raise OSError("stopped")
    assert (
        get_store_state(store)
        == get_store_state(TableStore(spark, str(tmp_path)))
        == ([2, 3], {"loaded": 1})
    )
    assert sorted(tmp_path.rglob("*")) == paths_before
