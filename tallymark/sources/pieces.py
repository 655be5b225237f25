"""Read files on executors, byte for byte, in chunks split at safe boundaries.

Files are opened through ``pyarrow.fs``, which supports local and mounted directories, HDFS and the
common object stores.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from tallymark.settings import get_parallelism
from tallymark.sources.folders import qualify_path

CHUNK_BYTES = 8 * 2**20
WHOLE_FILE_CHUNK_BYTES = 2**62

# Chunk boundary patterns. A CR only matches once it is known not to start a CRLF.
LINE_END = rb"\n|\r(?=[^\n])"
_SPACES = [
    space
    for space in map(chr, range(0x3001))
    if space.isspace() and space not in "\r\n"
]
WORD_END = b"|".join([LINE_END, *(space.encode() for space in _SPACES)])

_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 32 * 2**10
_BATCH_BYTES = 4 * 2**20
_WINDOW_BYTES, _LONGEST_END = 4096, 3
_CHUNK_FIELDS = {
    "file_path": ("string", pa.string()),
    "size": ("long", pa.int64()),
    "modified_at": ("timestamp_ntz", pa.timestamp("us")),
    "body": ("string", pa.string()),
    "piece_start": ("long", pa.int64()),
    "starts_file": ("boolean", pa.bool_()),
    "ends_file": ("boolean", pa.bool_()),
    "bad_offset": ("long", pa.int64()),
    "digest": ("long", pa.int64()),
}


def open_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark ``path`` to an Arrow file system and the path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path))
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def estimate_read_tasks(spark: SparkSession, files: int, size: int) -> int:
    """Estimate the number of read tasks from the file count and total size in bytes."""
    return max(
        (size + files * _OPEN_COST_BYTES) // _TASK_BYTES + 1, get_parallelism(spark)
    )


@dataclass(frozen=True)
class PieceReader:
    """Reads the files under ``root`` in chunks of about ``piece_bytes``.

    Chunks are split after a match of ``cut_after``. Invalid UTF-8 is replaced with U+FFFD, or in
    ``strict`` mode fails the job with an error naming the file.

    A file whose listed size fits in one chunk is read to its current end, even if its size has
    changed. Tasks reading a larger file must agree on its size, so a change raises an error.
    ``live`` mode allows concurrent writes: missing small files are skipped, and large files that
    have grown are read up to their listed size. It also adds a ``digest`` for change detection.
    """

    file_system: fs.FileSystem
    root: str
    piece_bytes: int = CHUNK_BYTES
    cut_after: bytes = WORD_END
    strict: bool = False
    live: bool = False

    def __post_init__(self) -> None:
        if self.piece_bytes < 1:
            raise ValueError(
                f"a piece must hold at least one byte, not {self.piece_bytes}"
            )

    def read(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Return one row per chunk of ``files``, a table or stream of ``file_path`` and ``size``.

        Adds ``body``, its byte offset ``piece_start``, the ``starts_file`` and ``ends_file`` flags,
        and ``bad_offset``, the file offset of the chunk's first invalid UTF-8 byte. An empty file
        produces one empty chunk.
        """
        last_offset = greatest(col("size") - 1, lit(0))
        offsets = sequence(lit(0), last_offset, lit(self.piece_bytes))
        schema = ", ".join(
            f"{name} {dtype}" for name, (dtype, _) in _CHUNK_FIELDS.items()
        )
        return (
            files.withColumn("offset", explode(offsets))
            .repartition(num_tasks, "file_path", "offset")
            .mapInArrow(self._read, schema)
        )

    def measure(self, files: DataFrame, num_tasks: int) -> DataFrame:
        """Return the current ``size`` and ``modified_at`` of the ``files`` that still exist."""

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for paths in (batch["file_path"] for batch in batches):
                infos = self.file_system.get_file_info(
                    [self.root + p for p in paths.to_pylist()]
                )
                sizes = pa.array([info.size for info in infos], pa.int64())
                mtimes = pa.array([info.mtime for info in infos], pa.timestamp("us"))
                stats = pa.record_batch(
                    {"file_path": paths, "size": sizes, "modified_at": mtimes}
                )
                yield stats.filter(sizes.is_valid())

        paths_df = files.select("file_path").repartition(num_tasks, "file_path")
        return paths_df.mapInArrow(
            stat_files, "file_path string, size long, modified_at timestamp_ntz"
        )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({name: dtype for name, (_, dtype) in _CHUNK_FIELDS.items()})
        chunks, buffered_size = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            for chunk in self._pieces(
                split["file_path"], split["size"], split["offset"]
            ):
                chunks.append(split | chunk)
                buffered_size += len(chunk["body"]) + len(split["file_path"])
                if buffered_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(chunks, schema)
                    chunks, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(chunks, schema)

    def _pieces(self, path: str, listed_size: int, offset: int) -> Iterator[dict]:
        is_multi_chunk = listed_size > self.piece_bytes
        try:
            file = self.file_system.open_input_file(f"{self.root}{path}")
        except FileNotFoundError:
            if is_multi_chunk or not self.live:
                raise
            return
        with file:
            size = listed_size if is_multi_chunk else file.size()
            if file.size() < size or (file.size() > size and not self.live):
                raise OSError(f"{self.root}{path} changed while it was being read")
            for pos in (
                [offset] if is_multi_chunk else range(0, max(size, 1), self.piece_bytes)
            ):
                start = self._next_cut(file, pos, size, pos + self.piece_bytes)
                if start is None:
                    continue
                end = self._next_cut(file, pos + self.piece_bytes, size, size)
                if start < end or not size:
                    boundary_flags = {
                        "starts_file": start == 0,
                        "ends_file": end == size,
                    }
                    content = self._content(
                        file.read_at(end - start, start), path, start
                    )
                    yield {
                        "size": size,
                        "piece_start": start,
                    } | boundary_flags | content

    def _content(self, data: bytes, path: str, start: int) -> dict:
        content = {}
        if self.live:
            digest = hashlib.sha256(start.to_bytes(8) + data).digest()
            content["digest"] = int.from_bytes(digest[:8], signed=True)
        try:
            return content | {"body": data.decode()}
        except UnicodeDecodeError as error:
            offset = start + error.start
        if self.strict:
            raise ValueError(f"{self.root}{path} is not UTF-8 at byte {offset}")
        return content | {"body": data.decode(errors="replace"), "bad_offset": offset}

    def _next_cut(
        self, file: pa.NativeFile, position: int, size: int, limit: int
    ) -> int | None:
        """Return the first chunk boundary after ``position``, or the file's start or end if there.

        Returns None if no delimiter starts before ``limit``; those bytes belong to an earlier chunk.
        """
        while 0 < position < size:
            if position >= limit:
                return None
            window = file.read_at(_WINDOW_BYTES + _LONGEST_END, position)
            if delimiter := re.search(self.cut_after, window):
                return min(position + delimiter.end(), size)
            position += _WINDOW_BYTES
        return min(position, size)
