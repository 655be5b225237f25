"""Test that every listing strategy finds each file exactly once, with bounded work per visit."""

import bisect
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tallymark.sources import listing
from tallymark.sources.listing import S3KeyRangeWalker, list_files, create_walker
from tests.support import rows, write_files


def make_fake_s3_walker(keys):
    """Create a walker backed by a fake S3 client that lists the given keys."""

    class Client:
        def list_objects_v2(self, **request):
            matching_keys = [
                key for key in sorted_keys if key.startswith(request["Prefix"])
            ]
            remaining_keys = matching_keys[
                bisect.bisect_right(matching_keys, request["StartAfter"]) :
            ]
            metadata = {"Size": 2, "LastModified": datetime(2025, 3, 1, tzinfo=UTC)}
            page = [
                {"Key": key} | metadata for key in remaining_keys[: request["MaxKeys"]]
            ]
            return {"IsTruncated": len(remaining_keys) > len(page)} | (
                {"Contents": page} if page else {}
            )

    sorted_keys = sorted(keys, key=str.encode)
    return S3KeyRangeWalker(
        fs.LocalFileSystem(), "bucket/in/", listing.TEXT_FILE_PATTERN, Client
    )


def visit_in_rounds(walker):
    """Traverse breadth-first and return the sorted file paths and the number of rounds."""
    pending, files, rounds = [{"path": walker.root}], [], 0
    while pending:
        entries = [entry for work_item in pending for entry in walker._visit(work_item)]
        files += [entry["path"] for entry in entries if "size" in entry]
        pending, rounds = [
            entry for entry in entries if "size" not in entry
        ], rounds + 1
    return sorted(files), rounds


@pytest.mark.parametrize("kind", ["mounted", "remote", "bucket"])
def test_large_tree_is_listed_in_multiple_rounds(spark, tmp_path, monkeypatch, kind):
    for limit in ("_VISITS_PER_TASK", "_MEASURED_PER_FOLDER"):
        monkeypatch.setattr(listing, limit, 2)
    monkeypatch.setattr(listing, "_PAGE_KEYS", 9)
    expected_paths = [f"in/{n % 3}/{n % 5}/{n}.txt" for n in range(30)] + [
        f"in/é{n}.txt" for n in range(9)
    ]
    excluded_paths = ["in/0/other.md", "inside/not.txt"]
    root = write_files(tmp_path, dict.fromkeys(expected_paths + excluded_paths, "ab"))
    walker = {
        "mounted": create_walker(fs.LocalFileSystem(), f"{root}/in/"),
        "remote": create_walker(
            fs.SubTreeFileSystem(root, fs.LocalFileSystem()), "in/"
        ),
        "bucket": make_fake_s3_walker(
            [*expected_paths, *excluded_paths, "in/", "in/folder.txt/"]
        ),
    }[kind]
    result = list_files(spark, walker)
    assert sorted(f"in/{row.file_path}" for row in result.files.collect()) == sorted(
        expected_paths
    )
    assert (result.count, result.size) == (39, 78)


@settings(deadline=None)
@given(st.sets(st.text("01~/é\U0001f30d", max_size=5)), st.integers(1, 4))
def test_key_ranges_cover_every_key_once(names, page_size):
    keys = [f"in/{name}.txt" for name in names]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(listing, "_PAGE_KEYS", page_size)
        assert visit_in_rounds(make_fake_s3_walker(keys))[0] == sorted(
            f"bucket/{key}" for key in keys
        )


def test_flat_prefix_is_not_paginated_sequentially(monkeypatch):
    monkeypatch.setattr(listing, "_PAGE_KEYS", 10)
    files, rounds = visit_in_rounds(
        make_fake_s3_walker([f"in/{n:04}.txt" for n in range(5000)])
    )
    assert len(files) == 5000 and rounds < 500 / 10


def test_only_modified_directories_are_relisted(spark, tmp_path, monkeypatch):
    root = write_files(
        tmp_path, dict.fromkeys(["a/1", "a/b/2", "c/3", "c/_tmp/4", "c/.5"], "")
    )
    walker = create_walker(
        fs.LocalFileSystem(), f"{root}/", listing.VISIBLE_FILE_PATTERN
    )
    assert rows(list_files(spark, walker).folders.select("stamp").distinct()) == [
        (None,)
    ]
    monkeypatch.setattr(listing, "_SETTLED_SECONDS", 0)
    first = list_files(spark, walker)
    assert sorted(row.file_path for row in first.files.collect()) == [
        "a/1",
        "a/b/2",
        "c/3",
    ]
    write_files(tmp_path, {"a/b/new/deep/6": ""})
    second = list_files(spark, walker, first.folders)
    assert sorted(row.file_path for row in second.files.collect()) == [
        "a/b/2",
        "a/b/new/deep/6",
    ]
    assert second.folders.count() == first.folders.count() + 2


def test_names_only_listing_takes_one_round_and_skips_file_metadata(
    spark, tmp_path, monkeypatch, snapshot_sizes
):
    monkeypatch.setattr(listing, "_MEASURED_PER_FOLDER", 2)
    monkeypatch.setattr(listing, "_VISITS_PER_TASK", 2)
    names = [f"{n:02d}.txt" for n in range(30)]
    root = write_files(tmp_path, dict.fromkeys([*names, "other.md"], "x"))
    (tmp_path / "dangling.txt").symlink_to(tmp_path / "nowhere")
    result = list_files(
        spark, create_walker(fs.LocalFileSystem(), f"{root}/", names_only=True)
    )
    assert sorted(rows(result.files)) == [(name, None, None) for name in names]
    assert len(snapshot_sizes) == 1
