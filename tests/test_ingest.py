"""Raw files are loaded once each, through stops and repairs. Bad input is made up for the tests."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymark.sources import listing, store
from tallymark.sources.store import TableStore
from tallymark.sources.stored_table import StoredTable
from tallymark.streaming import ingest, jobs
from tallymark.streaming.arrivals import WatchedTree
from tests.awkward_rows import BOM
from tests.support import assert_same_rows, rows, write_files


def read_stored_rows(spark, out_dir, table_name):
    return rows(TableStore(spark, str(out_dir)).table(table_name).read())


def test_counts_match_batch_job_after_invalid_files_are_fixed_or_removed(
    spark, tmp_path
):
    texts = {
        "a.txt": "alpha",
        "b.txt": "é é é é é é alpha omega",
        "c.txt": "ü",
        "d.txt": "last",
    }
    input_dir = write_files(
        tmp_path / "in", {name: t.encode("latin-1") for name, t in texts.items()}
    )

    def run_stream():
        counts_df = jobs.stream_folder_word_counts(
            spark, input_dir, 3, None, f"{tmp_path}/out", True
        )
        return dict(rows(counts_df)), rows(
            StoredTable(spark, f"{tmp_path}/out/file_count").read()
        )

    with pytest.raises(StreamingQueryException, match="[bc].txt is not UTF-8"):
        run_stream()
    Path(
        write_files(input_dir, {"b.txt": texts["b.txt"], "e.txt": "alpha"}), "c.txt"
    ).unlink()
    assert run_stream() == ({"alpha": 3, "é": 6, "omega": 1, "last": 1}, [(4,)])
    write_files(input_dir, {"c.txt": "ü"})
    assert run_stream() == ({"alpha": 3, "é": 6, "omega": 1, "last": 1, "ü": 1}, [(5,)])


def test_file_discovery_is_incremental(spark, tmp_path, monkeypatch, snapshot_sizes):
    monkeypatch.setattr(listing, "_SETTLED_SECONDS", 0)
    input_dir = write_files(
        tmp_path / "in", {f"{n % 4}/{n}.txt": "" for n in range(400)}
    )
    source = WatchedTree(spark, input_dir, f"{tmp_path}/arrivals")
    for _ in range(2):
        source.discover()
    snapshot_sizes.clear()
    paths_before = sorted(tmp_path.rglob("*"))
    source.discover()
    assert sorted(tmp_path.rglob("*")) == paths_before
    write_files(input_dir, {"new/a.txt": ""})
    source.discover()
    assert max(snapshot_sizes) < 20 and (
        source.queued().count(),
        source.batch_count(),
    ) == (401, 2)


def test_directory_without_timestamp_is_diffed_only_when_file_names_change(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"old/a.txt": ""})
    source = WatchedTree(spark, input_dir, f"{tmp_path}/arrivals")
    for _ in range(2):
        source.discover()
    write_files(input_dir, {"new/b.txt": ""})
    source.discover(taken=source.queued().limit(0))
    assert sorted(rows(source.queued())) == [
        ("new/b.txt", "new/"),
        ("old/a.txt", "old/"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"{n}: {n + 1}, {n}" if n % 7 else ["x", " \t", "1: y"][n % 3]
        for n in range(1, 200)
    ]
    text = "".join(
        line + ["\n", "\r", "\r\n"][n % 3] for n, line in enumerate(lines)
    ).rstrip("\n")
    files = {"a/big": text, "marked": f"{BOM}1: 2\n\n3: 4", "empty": ""}
    files |= {"_SUCCESS": "", ".a/b": "x"}
    input_dir = write_files(tmp_path / "in", files)
    out_dir = tmp_path / "out"
    source = WatchedTree(
        spark, input_dir, f"{out_dir}/arrivals", 2, of_lines=True, piece_bytes=50
    )
    report_df = ingest.ingest_follow_edges(source, str(out_dir))

    edges = [("a/big", n, dst) for n in range(1, 200) if n % 7 for dst in (n + 1, n)]
    statuses = {"x": "no_colon", "1: y": "bad_target"}
    rejected_rows = [
        ("a/big", n, t, statuses[t]) for n, t in enumerate(lines, 1) if t in statuses
    ]
    big_file_stats = (
        "a/big",
        199,
        lines.count(" \t"),
        len(edges) // 2,
        len(rejected_rows),
        14,
        len(edges),
    )
    other_file_stats = [("marked", 3, 1, 1, 1, 1, 1), ("empty", 0, 0, 0, 0, None, 0)]
    assert_same_rows(rows(report_df), [big_file_stats, *other_file_stats])
    assert_same_rows(
        read_stored_rows(spark, out_dir, "edges"), [*edges, ("marked", 3, 4)]
    )
    bom_row = ("marked", 1, f"{BOM}1: 2", "bad_owner")
    assert_same_rows(
        read_stored_rows(spark, out_dir, "rejected"), [*rejected_rows, bom_row]
    )


def test_strict_ingest_reports_malformed_line_and_resumes_after_fix(spark, tmp_path):
    valid_csv = (
        "Constellation,Star,Planet\nA,Prime,I,x,x,9\nA,Beta,I,x,x,-2\nA,Beta,II,x,x,4\n"
    )
    input_dir = write_files(tmp_path / "in", {"1": valid_csv})
    out_dir = tmp_path / "out"
    jobs.stream_planet_ingest(spark, input_dir, 1, out_dir=str(out_dir), strict=True)
    write_files(input_dir, {"2": f"{valid_csv}A,B"})
    with pytest.raises(
        StreamingQueryException, match=r"line 5 of 2 is malformed \(short\)"
    ):
        jobs.stream_planet_ingest(
            spark, input_dir, 1, out_dir=str(out_dir), strict=True
        )
    assert Counter(row[0] for row in read_stored_rows(spark, out_dir, "records")) == {
        "1": 3
    }

    write_files(input_dir, {"2": f"{valid_csv}A,B,I,x,x,100"})
    report_df = jobs.stream_planet_ingest(
        spark, input_dir, 1, out_dir=str(out_dir), strict=True
    )
    headers = [(name, "header", 1, None, None) for name in "12"]
    assert_same_rows(
        rows(report_df), [("1", "ok", 3, 2, 11), ("2", "ok", 4, 3, 111), *headers]
    )


@pytest.mark.parametrize("is_committed", [False, True])
def test_ingest_is_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, is_committed
):
    input_dir = write_files(tmp_path / "in", {"a": "1: 2\nx"})
    out_dir = tmp_path / "out"
    original_write_version = store.write_version

    def fail_write_version(*args):
        if is_committed:
            original_write_version(*args)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "write_version", fail_write_version)
        jobs.stream_follow_ingest(spark, input_dir, out_dir=str(out_dir))
    report_df = jobs.stream_follow_ingest(spark, input_dir, out_dir=str(out_dir))
    assert rows(report_df) == [("a", 2, 0, 1, 1, 2, 1)]
    assert read_stored_rows(spark, out_dir, "rejected") == [("a", 2, "x", "no_colon")]
