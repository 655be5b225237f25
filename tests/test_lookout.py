"""Each poll returns exactly the unprocessed files while rechecking few previously seen paths."""

import random
from pathlib import Path

import pytest
from pyarrow import fs

from tallymark.sources import listing
from tallymark.sources.scratch import scratch_scope
from tallymark.streaming import lookout
from tests.support import get_executed_plan, write_files


def make_file_poller(spark, tmp_path, is_mounted=True):
    """Return a function that maps processed paths to new ones, keeping state only on disk."""
    local_fs = fs.LocalFileSystem()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), local_fs)
    location = (local_fs, f"{tmp_path}/in/") if is_mounted else (remote_fs, "in/")
    walker = listing.create_walker(*location, names_only=True)

    def poll(processed):
        history_df = spark.createDataFrame(zip(processed), "file_path string")
        with scratch_scope():
            new_files = lookout.NewFileDetector(
                spark, walker, f"{tmp_path}/notes"
            ).new_files(history_df)
            return (
                sorted(row.file_path for row in new_files.df.collect())
                if new_files
                else []
            )

    return poll


@pytest.mark.parametrize("is_huge_and_remote", [False, True])
def test_poll_returns_exactly_the_unprocessed_files(
    spark, tmp_path, monkeypatch, request, is_huge_and_remote
):
    if is_huge_and_remote:
        request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(lookout, "_SHARD_NAMES", 3)
    rng = random.Random(5)
    poll = make_file_poller(spark, tmp_path, not is_huge_and_remote)
    names = [f"{folder}{n}.txt" for folder in ("", "a/", "é/b/") for n in range(40)]
    existing = set(rng.sample(names, 40))
    processed = set()
    write_files(tmp_path / "in", dict.fromkeys(existing, ""))
    for _ in range(4):
        new_files = poll(processed)
        assert new_files == sorted(existing - processed)
        # Leave two files unprocessed, as happens when files disappear before they are read.
        processed.update(new_files[2:])
        removed = rng.sample(sorted(existing), 3)
        added = rng.sample(names, 9)
        for name in removed:
            Path(tmp_path, "in", name).unlink()
        write_files(tmp_path / "in", dict.fromkeys(added, ""))
        existing = existing.difference(removed).union(added)


def test_growing_flat_folder_rechecks_few_known_paths(spark, tmp_path, monkeypatch):
    compared_counts = []
    original_not_among = lookout._not_among

    def not_among_spy(candidates_df, processed_df):
        compared_counts.append(candidates_df.count())
        return original_not_among(candidates_df, processed_df)

    monkeypatch.setattr(lookout, "_SHARD_NAMES", 8)
    monkeypatch.setattr(lookout, "_not_among", not_among_spy)
    poll = make_file_poller(spark, tmp_path)
    processed = [f"{n}.txt" for n in range(1500)]
    write_files(tmp_path / "in", dict.fromkeys(processed, ""))
    for name in ("0a.txt", "7b.txt", "z.txt"):
        write_files(tmp_path / "in", {name: ""})
        assert poll(processed) == [name]
        processed.append(name)
    assert compared_counts[0] == 1501 and max(compared_counts[1:]) < 30


def test_history_scan_uses_predicate_pushdown_and_semi_join(
    spark, tmp_path, monkeypatch
):
    plans, original_snapshot = [], lookout.snapshot

    def snapshot_spy(df, *args, **metrics):
        plans.append(get_executed_plan(df))
        return original_snapshot(df, *args, **metrics)

    monkeypatch.setattr(lookout, "snapshot", snapshot_spy)
    spark.range(100).selectExpr("string(id) AS file_path").write.parquet(
        f"{tmp_path}/taken"
    )
    candidates_df = spark.range(98, 102).selectExpr(
        "string(id) AS file_path", "'' folder", "0L shard"
    )
    new_files = lookout._not_among(
        candidates_df, spark.read.parquet(f"{tmp_path}/taken")
    )
    assert sorted(row.file_path for row in new_files.df.collect()) == ["100", "101"]
    assert (
        "LeftSemi, BuildRight" in plans[-1]
        and "GreaterThanOrEqual(file_path" in plans[-1]
    )
