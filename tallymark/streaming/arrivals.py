"""Streaming sources for new files in a folder, with a limit on files per micro-batch."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit
from pyspark.sql.streaming import DataStreamReader

from tallymark.functions.text import lines
from tallymark.operators.layout import is_underpartitioned
from tallymark.operators.ranking import add_running_totals
from tallymark.settings import get_parallelism
from tallymark.sources.folders import make_folder
from tallymark.sources.listing import (
    TEXT_FILE_PATTERN,
    VISIBLE_FILE_PATTERN,
    create_walker,
)
from tallymark.sources.pieces import LINE_END, CHUNK_BYTES
from tallymark.sources.scratch import Snapshot, scratch_scope, snapshot
from tallymark.sources.tables import HIGH_CARDINALITY_COLUMNS, read_table, table_path
from tallymark.sources.text_tree import create_tree_reader
from tallymark.streaming.lookout import NewFileDetector

FILES_PER_BATCH = 1000

# Spark ignores files more than maxFileAge (default: seven days) older than the latest file.
# Late files must always be processed, so the list of seen files is never pruned.
_UNLIMITED_FILE_AGE = "1000000d"
_ARRIVAL_SCHEMA = "file_path string, folder string"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's Parquet files using its declared schema."""
    static_df = read_table(spark, data_dir, table)
    reader = _create_stream_reader(spark, files_per_batch).schema(static_df.schema)
    if "is_divided" in static_df.columns:
        reader = reader.option("basePath", table_path(data_dir, table))
    # A streaming path must be a directory or a glob, but the table may be a single file.
    stream_df = reader.parquet(table_path(data_dir, f"{{{table}}}"))
    if is_underpartitioned(static_df):
        return stream_df.repartition(
            get_parallelism(spark), HIGH_CARDINALITY_COLUMNS[table]
        )
    return stream_df


class WatchedTree:
    """Streams new files under a folder, selecting the same files as the batch jobs.

    Selects ``.txt`` files or, with ``of_lines``, all files with no path component starting with
    ``_`` or ``.``. Spark's file source would miss some of them and strip byte-order marks. Instead,
    :meth:`discover` lists the tree on executors and appends new paths to a queue in ``queue_dir``,
    one Parquet file per batch, and the queue is streamed.

    The queue stores only paths. A file's metadata and contents are read when its batch runs, and
    deleted files are skipped. Files must be fully written by the time they appear.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        queue_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        strict: bool = False,
        of_lines: bool = False,
        piece_bytes: int = CHUNK_BYTES,
    ) -> None:
        self._spark, self._arrivals = spark, queue_dir
        self._files_per_batch = _validate_files_per_batch(files_per_batch)
        reader = create_tree_reader(spark, folder, piece_bytes, strict)
        self.reader = replace(reader, cut_after=LINE_END) if of_lines else reader
        file_pattern = VISIBLE_FILE_PATTERN if of_lines else TEXT_FILE_PATTERN
        walker = create_walker(
            reader.file_system, reader.root, file_pattern, names_only=True
        )
        self._lookout = NewFileDetector(spark, walker, queue_dir)
        make_folder(spark, queue_dir)

    def discover(self, taken: DataFrame | None = None) -> None:
        """Enqueue the files not in ``taken``, which defaults to the files already queued.

        ``taken`` needs a ``file_path`` column and must be append-only between calls. Paths matched
        in earlier scans are not compared again; see :mod:`tallymark.streaming.lookout`.
        """
        with scratch_scope():
            if new_files := self._lookout.new_files(
                self.queued() if taken is None else taken
            ):
                self._enqueue(new_files)

    def queued(self) -> DataFrame:
        """Return all files queued so far."""
        return self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(self._arrivals)

    def batch_count(self) -> int:
        """Return the number of batches queued so far."""
        return len(self.queued().inputFiles())

    def paths(self) -> DataFrame:
        """Stream the queued file paths."""
        return (
            _create_stream_reader(self._spark, 1)
            .schema(_ARRIVAL_SCHEMA)
            .parquet(self._arrivals)
        )

    def texts(self) -> DataFrame:
        """Stream the files' contents in chunks split at word boundaries."""
        num_tasks = get_parallelism(self._spark)
        return self.reader.read(self.reader.measure(self.paths(), num_tasks), num_tasks)

    def lines(self) -> DataFrame:
        """Stream the files' lines as ``raw_line``."""
        num_tasks = get_parallelism(self._spark)
        reader = replace(self.reader, cut_after=LINE_END)
        chunks = reader.read(reader.measure(self.paths(), num_tasks), num_tasks)
        return chunks.select(explode(lines("body")).alias("raw_line"))

    def _enqueue(self, new_files: Snapshot) -> None:
        if new_files.count:
            numbered_df = add_running_totals(
                new_files.df, ["folder", "file_path"], place=lit(1)
            )
            batch_id = floor((col("place") - 1) / self._files_per_batch).cast("int")
            batches = numbered_df.repartitionById(
                math.ceil(new_files.count / self._files_per_batch), batch_id
            )
            batches.select("file_path", "folder").write.mode("append").parquet(
                self._arrivals
            )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    limit = _validate_files_per_batch(files_per_batch)
    return spark.readStream.options(
        maxFilesPerTrigger=limit, maxFileAge=_UNLIMITED_FILE_AGE
    )


def _validate_files_per_batch(files_per_batch: int) -> int:
    if files_per_batch < 1:
        raise ValueError(f"a batch must hold at least one file, not {files_per_batch}")
    return files_per_batch
