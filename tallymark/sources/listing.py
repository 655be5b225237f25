"""Distributed recursive file listing that never holds the full list on one machine.

A task visits a *work item*, which yields files and further work items. It processes a limited
number of those itself and emits the rest, which are repartitioned for the next step.

- On a mounted file system a work item is a folder. Its entries are streamed, and for a very large
  folder the ``stat`` calls are distributed to other tasks.
- On S3 a work item is a key range, split by prefix after each page, so even one flat folder is
  listed in parallel. This requires ``boto3``, which reads its configuration from the environment.
- On other file systems a work item is a folder, which Arrow lists in a single call.
"""

import os
import re
import stat
import time
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    substr,
    zeroifnull,
)

from tallymark.settings import get_parallelism
from tallymark.sources.scratch import snapshot

try:
    import boto3
except ImportError:
    boto3 = None

TEXT_SUFFIX = ".txt"
# Patterns for paths relative to the root: text files, and all files visible to Spark's readers.
TEXT_FILE_PATTERN = rf"{re.escape(TEXT_SUFFIX)}\Z"
VISIBLE_FILE_PATTERN = r"(?s)\A(?!(.*/)?[_.])"

_VISITS_PER_TASK = 1000
_MEASURED_PER_FOLDER = 10_000
_PAGE_KEYS = 1000
_BATCH_ENTRIES = 10_000
# Trust a folder's ctime only once it is this old, to allow for coarse timestamps and clock skew.
_SETTLED_SECONDS = 60

# Entry kinds: a file, a listed folder, a folder known to be unchanged, and a pending work item.
_FILE, _LISTED, _UNCHANGED, _TO_VISIT = range(4)
_ENTRY_FIELDS = {
    "kind": ("int", pa.int32()),
    "path": ("string", pa.string()),
    "size": ("long", pa.int64()),
    "modified_at": ("timestamp_ntz", pa.timestamp("us")),
    "stamp": ("long", pa.int64()),
    "until": ("string", pa.string()),
}


@dataclass(frozen=True)
class FileListing:
    """The ``files`` found, their ``count`` and total ``size``, and the ``folders`` visited.

    Each file has a relative ``file_path``, a ``size``, and ``modified_at`` in UTC. ``folders`` is
    populated only for mounted file systems. Its columns are ``folder`` (in :func:`parent_folder`
    format), ``stamp`` (the ctime, which changes with the folder's entries, or null while it is
    unreliable) and ``was_skipped``.
    """

    files: DataFrame
    count: int
    size: int
    folders: DataFrame


def parent_folder(file_path: str = "file_path") -> Column:
    """Return the path up to and including its last slash, or an empty string at the top level."""
    return regexp_extract(file_path, "(?s)^.*/", 0).alias("folder")


@dataclass(frozen=True)
class Walker:
    """Lists files under ``root`` whose paths match ``wanted``. ``root`` must end in a slash."""

    file_system: fs.FileSystem
    root: str
    wanted: str

    def walk(
        self, max_visits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield entries for the given work items and up to ``max_visits`` newly discovered ones."""

        def iter_entries(remaining_visits: int) -> Iterator[dict]:
            for batch in batches:
                queue = deque(batch.to_pylist())
                while queue:
                    for entry in self._visit(queue.popleft()):
                        if entry["kind"] != _TO_VISIT or not remaining_visits:
                            yield entry
                        else:
                            queue.append(entry)
                            remaining_visits -= 1

        entries = iter_entries(max_visits)
        schema = pa.schema({name: t for name, (_, t) in _ENTRY_FIELDS.items()})
        while chunk := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    def _visit(self, part: dict) -> Iterator[dict]:
        for info in self.file_system.get_file_info(fs.FileSelector(part["path"])):
            if info.type == fs.FileType.Directory:
                yield {"kind": _TO_VISIT, "path": info.path}
            elif info.is_file and self._is_wanted(info.path):
                yield _make_file_entry(info.path, info.size, info.mtime)

    def _is_wanted(self, path: str) -> bool:
        return bool(re.search(self.wanted, path[len(self.root) :]))


@dataclass(frozen=True)
class LocalWalker(Walker):
    """Lists files through OS calls, which expose symlinks and folder ctimes.

    With ``names_only``, file sizes and timestamps are omitted, saving one ``stat`` call per file.
    """

    names_only: bool = False

    def _visit(self, part: dict) -> Iterator[dict]:
        path = part["path"]
        try:
            if not path.endswith("/"):
                stat_result = os.stat(path)
                yield _make_file_entry(
                    path, stat_result.st_size, stat_result.st_mtime_ns // 1000
                )
                return
            # Only the root may be a symlink; its trailing slash makes lstat follow it.
            stat_result = os.lstat(path if path == self.root else path.rstrip("/"))
            if stat_result.st_ctime_ns == part.get("stamp"):
                yield part | {"kind": _UNCHANGED}
            elif stat.S_ISDIR(stat_result.st_mode):
                yield from self._scan(path, stat_result.st_ctime_ns)
        except (FileNotFoundError, NotADirectoryError):
            # Ignore paths that were deleted after their parent folder was listed.
            if path == self.root:
                raise

    def _scan(self, folder: str, stamp: int) -> Iterator[dict]:
        is_ctime_reliable = time.time() - stamp / 1e9 >= _SETTLED_SECONDS
        file_count = 0
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir(follow_symlinks=False):
                    yield {"kind": _TO_VISIT, "path": f"{entry.path}/"}
                elif self._is_wanted(entry.path):
                    # A dangling symlink can become valid without changing this folder's ctime.
                    is_ctime_reliable &= entry.is_file()
                    if entry.is_file() and self.names_only:
                        yield {"kind": _FILE, "path": entry.path}
                    elif entry.is_file():
                        part, file_count = {
                            "kind": _TO_VISIT,
                            "path": entry.path,
                        }, file_count + 1
                        yield from (
                            self._visit(part)
                            if file_count <= _MEASURED_PER_FOLDER
                            else [part]
                        )
        yield {
            "kind": _LISTED,
            "path": folder,
            "stamp": stamp if is_ctime_reliable else None,
        }


@dataclass(frozen=True)
class S3KeyRangeWalker(Walker):
    """Lists a bucket one page per visit, using the S3 client created by ``connect``.

    A work item is the key range from ``path`` (exclusive) to ``until`` (inclusive).
    """

    connect: Callable[[], Any]

    def _visit(self, part: dict) -> Iterator[dict]:
        (bucket, prefix), until = self.root.split("/", 1), part.get("until")
        start_after = part["path"].removeprefix(f"{bucket}/")
        list_objects = partial(
            self._client.list_objects_v2, Bucket=bucket, Prefix=prefix
        )
        page = list_objects(StartAfter=start_after, MaxKeys=_PAGE_KEYS)
        while page["IsTruncated"] and not page.get("Contents"):
            page = list_objects(
                ContinuationToken=page["NextContinuationToken"], MaxKeys=_PAGE_KEYS
            )
        objects = {f"{bucket}/{obj['Key']}": obj for obj in page.get("Contents", [])}
        for path, metadata in objects.items():
            if until and path > until:
                return
            if not path.endswith("/") and self._is_wanted(path):
                yield _make_file_entry(path, metadata["Size"], metadata["LastModified"])
        if page["IsTruncated"]:
            first, last = min(objects), max(objects)
            for start_after, end in pairwise(
                [last, *self._cuts(first, last, until), until]
            ):
                yield {"kind": _TO_VISIT, "path": start_after, "until": end}

    def _cuts(self, first: str, last: str, until: str | None) -> list[str]:
        """Return split points below ``until``: the upper bound of each prefix a page's keys share."""
        common_prefix = os.path.commonprefix([first, last])
        positions = (
            i
            for i in range(len(self.root), len(common_prefix))
            if " " <= common_prefix[i] < "\ud7ff"
        )
        upper_bounds = (
            common_prefix[:i] + chr(ord(common_prefix[i]) + 1) for i in positions
        )
        return sorted(bound for bound in upper_bounds if not until or bound < until)

    @cached_property
    def _client(self) -> Any:
        return self.connect()


def create_walker(
    file_system: fs.FileSystem,
    root: str,
    pattern: str = TEXT_FILE_PATTERN,
    names_only: bool = False,
) -> Walker:
    """Create a walker for the file system; ``names_only`` lets it skip fetching file metadata."""
    if isinstance(file_system, fs.LocalFileSystem):
        return LocalWalker(file_system, root, pattern, names_only)
    if boto3 and file_system.type_name == "s3":
        return S3KeyRangeWalker(file_system, root, pattern, partial(boto3.client, "s3"))
    return Walker(file_system, root, pattern)


def list_files(
    spark: SparkSession, walker: Walker, known: DataFrame | None = None
) -> FileListing:
    """List files recursively, in one step if the tree is small. File entries are never shuffled.

    Pass the ``folders`` of a previous listing as ``known`` to list incrementally. Folders whose
    ``stamp`` is unchanged are skipped, so their files are omitted.
    """
    kind = col("kind")
    path = col("path")
    num_partitions = get_parallelism(spark)
    totals = {"files": count_if(kind == _FILE), "size": zeroifnull(F.sum("size"))}
    schema = ", ".join(f"{name} {type_}" for name, (type_, _) in _ENTRY_FIELDS.items())
    steps = []

    def run_step(work_items: DataFrame, max_visits: int) -> DataFrame:
        entries = work_items.mapInArrow(partial(walker.walk, max_visits), schema)
        steps.append(snapshot(entries, **totals, left=count_if(kind == _TO_VISIT)))
        return steps[-1].df.filter(kind == _TO_VISIT).repartition(num_partitions, path)

    work_items = spark.range(1, numPartitions=1).select(lit(walker.root).alias("path"))
    if known is not None and isinstance(walker, LocalWalker):
        known = known.select(concat(lit(walker.root), "folder").alias("path"), "stamp")
        work_items = run_step(known.repartition(num_partitions, path), 0).join(
            known, "path", "anti"
        )
    while not steps or steps[-1].metrics["left"]:
        work_items = run_step(work_items, _VISITS_PER_TASK)

    all_entries = reduce(DataFrame.union, (step.df for step in steps))
    relative_path = substr(path, lit(len(walker.root) + 1))
    return FileListing(
        all_entries.filter(kind == _FILE).select(
            relative_path.alias("file_path"), "size", "modified_at"
        ),
        *(sum(step.metrics[name] for step in steps) for name in totals),
        all_entries.filter(kind.isin(_LISTED, _UNCHANGED)).select(
            relative_path.alias("folder"),
            "stamp",
            (kind == _UNCHANGED).alias("was_skipped"),
        ),
    )


def _make_file_entry(path: str, size: int, modified_at: object) -> dict:
    return {"kind": _FILE, "path": path, "size": size, "modified_at": modified_at}
