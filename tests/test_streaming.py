"""Streaming results match batch results regardless of batch size, arrival order and restarts."""

import os
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymark.plans import climate_sql, corpus, corpus_sql, sketches_sql
from tallymark.sources.stored_table import StoredTable
from tallymark.streaming import arrivals, ingest, jobs, jobs_sql, running
from tests import awkward_rows
from tests.awkward_rows import BOM
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    rows,
    write_files,
)

CASES = {
    jobs.stream_word_counts: ("corpus_files", corpus_sql.WORD_COUNTS),
    jobs.stream_hll_registers: ("corpus_files", sketches_sql.HLL_REGISTERS),
    jobs.stream_follower_counts: ("follow_lines", jobs_sql.FOLLOWER_COUNTS),
    jobs.stream_top_star_systems: ("planet_lines", jobs_sql.TOP_STAR_SYSTEMS),
    jobs.stream_reading_ingest: ("station_readings", jobs_sql.INGESTED_READINGS),
    jobs.stream_trend_slopes: ("station_readings", climate_sql.TREND_SLOPES),
    jobs.stream_rental_daily_totals: ("hourly_rentals", jobs_sql.SITE_DAILY_TOTALS),
}


class InputBatches:
    """A table's sample and edge-case rows, shuffled and split into three Parquet files."""

    def __init__(self, sample_dir, table_name, folder):
        edge_cases = make_arrow_table(table_name, awkward_rows.TABLES[table_name])
        sample_rows = (
            pq.read_table(f"{sample_dir}/{table_name}.parquet")
            .cast(edge_cases.schema)
            .to_pylist()
        )
        used_ids = {row.get("record_id") for row in edge_cases.to_pylist()} - {None}
        self._rows = edge_cases.to_pylist() + [
            row for row in sample_rows if row.get("record_id") not in used_ids
        ]
        random.Random(2).shuffle(self._rows)
        self._schema = edge_cases.schema
        self._folder = Path(folder) / f"{table_name}.parquet"
        self._folder.mkdir(parents=True)
        self.data_dir = str(folder)

    def deliver(self, *file_indices):
        """Write the given files, each with an mtime a year before the last, as in a backfill."""
        for index in file_indices:
            part = pa.Table.from_pylist(self._rows[index::3], self._schema)
            pq.write_table(part, self._folder / f"{index}.parquet")
            backdate(self._folder / f"{index}.parquet", years=index)


def backdate(path, years):
    os.utime(path, (time.time() - years * 365 * 86400,) * 2)


def make_line_stream(spark, folder, new_files):
    input_dir = write_files(folder / "in", new_files)
    source = arrivals.WatchedTree(spark, input_dir, f"{folder}/arrivals", of_lines=True)
    source.discover()
    return source.lines()


def read_stored_rows(spark, path, schema=None):
    return rows(StoredTable(spark, str(path), schema).read())


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_stream_resumes_and_matches_batch_result(spark, sample_dir, tmp_path, job):
    table_name, sql = CASES[job]
    source = InputBatches(sample_dir, table_name, tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for file_indices in ([0], [1, 2]):
        source.deliver(*file_indices)
        assert_matches_sql(
            job(spark, source.data_dir, batch=1, out_dir=out_dir), source.data_dir, sql
        )


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_stream_handles_empty_table(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, CASES[job][1])


@pytest.mark.parametrize(
    "job", [jobs.stream_follower_counts, jobs.stream_rental_daily_totals]
)
def test_replaying_uncommitted_batch_is_idempotent(spark, sample_dir, tmp_path, job):
    table_name, sql = CASES[job]
    source = InputBatches(sample_dir, table_name, tmp_path / "in")
    out_dir = str(tmp_path / "out")
    source.deliver(0, 1, 2)
    original_merge = StoredTable.merge
    merge_results = []

    def fail_after_second_merge(self, updates_df):
        merge_results.append(original_merge(self, updates_df))
        if len(merge_results) == 2:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "merge", fail_after_second_merge)
        job(spark, source.data_dir, batch=1, out_dir=out_dir)
    assert not spark.streams.active
    assert_matches_sql(
        job(spark, source.data_dir, batch=1, out_dir=out_dir), source.data_dir, sql
    )


def test_daily_distinct_words_include_late_files(spark, medium_dir, tmp_path):
    source = InputBatches(medium_dir, "corpus_files", tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for file_indices in ([0], [1, 2]):
        source.deliver(*file_indices)
        actual = rows(
            jobs.stream_daily_distinct_words(
                spark, source.data_dir, batch=1, out_dir=out_dir
            )
        )

    words_by_day = defaultdict(list)
    for file in pq.read_table(f"{source.data_dir}/corpus_files.parquet").to_pylist():
        if file["file_path"].endswith(".txt") and (
            words := (file["body"] or "").split()
        ):
            words_by_day[file["modified_at"].date()] += words
    assert sorted(actual) == [
        (day, len(words), pytest.approx(len(set(words)), rel=0.05))
        for day, words in sorted(words_by_day.items())
    ]


def test_text_stream_publishes_top_words_checksum_and_estimate(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.txt": "to be\nor", "x/b.txt": "not to", "c.md": "no"}
    )
    jobs.stream_folder_word_counts(spark, folder, batch=2, out_dir=str(tmp_path))
    assert read_stored_rows(spark, tmp_path / "checksum") == [(11,)]
    top_words = read_stored_rows(spark, tmp_path / "top_words")
    assert sorted(top_words) == [
        (1, "to", 2),
        (2, "be", 1),
        (3, "not", 1),
        (4, "or", 1),
    ]

    source = arrivals.WatchedTree(spark, folder, f"{tmp_path}/arrivals")
    running.hll_registers(source.texts(), 0, 4096, str(tmp_path))
    assert read_stored_rows(spark, tmp_path / "estimate", "estimate double") == [
        (pytest.approx(4, abs=0.1),)
    ]


def test_folder_stream_matches_batch_report(spark, tmp_path):
    initial_files = {
        "a.txt": f"{BOM}one two",
        "_b.txt": "two",
        ".c/_d/.e.txt": "three",
        "empty.txt": "",
    }
    folder = write_files(tmp_path / "in", initial_files | {"f.TXT": "no"})
    out_dir = tmp_path / "out"
    (tmp_path / "in/link").symlink_to(tmp_path / "in/.c")
    jobs.stream_folder_word_counts(spark, folder, batch=3, out_dir=str(out_dir))
    backdate(
        Path(write_files(folder, {"new/late.txt": "two"}), "new/late.txt"), years=30
    )
    counts_df = jobs.stream_folder_word_counts(
        spark, folder, batch=3, out_dir=str(out_dir)
    )

    assert dict(rows(counts_df)) == {f"{BOM}one": 1, "two": 3, "three": 1}
    assert len(list(out_dir.glob("progress/counts/commits/[0-9]*"))) == 3
    report = dict(
        rows(corpus.word_frequency_report(spark, folder).select("metric", "amount"))
    )
    for metric, expected in {"file_count": 5, "checksum": 18}.items():
        assert (
            read_stored_rows(spark, out_dir / metric)
            == [(report[metric],)]
            == [(expected,)]
        )


def test_folder_stream_validates_arguments_and_strict_utf8(spark, tmp_path):
    # Deliberately invalid UTF-8.
    folder = write_files(tmp_path, {"bad.txt": b"\xff"})
    with pytest.raises(NotADirectoryError):
        jobs.stream_folder_word_counts(spark, f"{folder}/bad.txt")
    with pytest.raises(ValueError, match="at least one file"):
        jobs.stream_folder_word_counts(spark, folder, batch=0)
    with pytest.raises(StreamingQueryException, match="bad.txt is not UTF-8"):
        jobs.stream_folder_word_counts(spark, folder, strict=True)


def test_small_batch_does_not_rewrite_base_snapshot(spark, tmp_path):
    folders_per_run = []
    for file_name, text in (("1", "1: 2 3 4 5 6\n"), ("2", "2: 3\n"), ("3", "")):
        lines = make_line_stream(spark, tmp_path, {file_name: text})
        counts_df = running.follower_counts(lines, str(tmp_path))
        folders_per_run.append(StoredTable(spark, f"{tmp_path}/followers").folders)
    assert dict(rows(counts_df)) == {1: 0, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1}
    assert (
        folders_per_run[1]
        == folders_per_run[2]
        == [*folders_per_run[0], folders_per_run[1][1]]
    )


def test_malformed_lines_are_quarantined_once_and_totals_can_decrease(spark, tmp_path):
    # Synthetic test data.
    first_batch = "A,Prime,I,x,x,9\nB,Prime,I,x,x,5\nbroken\n"
    second_batch = "A,Prime,I,x,x,-7\n"
    steps = [
        (first_batch, "A", 9),
        (second_batch, "B", 5),
        ("C,Prime,I,x,x,4\n", "B", 5),
        (first_batch, "A", 11),
    ]
    for index, (text, *expected_top) in enumerate(steps):
        lines = make_line_stream(spark, tmp_path, {str(index): text})
        assert rows(running.top_star_systems(lines, 1, str(tmp_path))) == [
            (1, *expected_top)
        ]
    assert_same_rows(
        read_stored_rows(spark, tmp_path / "rejected"), [(None, "broken", "short", 2)]
    )


def test_job_with_trigger_interval_publishes_while_running(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": "one"})

    def wait_for_checksum(expected):
        deadline = time.monotonic() + 120
        while read_stored_rows(spark, tmp_path / "checksum", "checksum long") != [
            (expected,)
        ]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    source = arrivals.WatchedTree(spark, folder, f"{tmp_path}/arrivals")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.word_counts, source, str(tmp_path), "100 milliseconds"
        )
        try:
            wait_for_checksum(3)
            Path(write_files(tmp_path, {"b.txt": "more"}), "b.txt").rename(
                f"{folder}/b.txt"
            )
            wait_for_checksum(7)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert dict(rows(future.result())) == {"one": 1, "more": 1}


def test_rejects_zero_batch_size(spark, sample_dir):
    with pytest.raises(ValueError, match="at least one file"):
        jobs.stream_word_counts(spark, sample_dir, batch=0)
