"""Track which files of an input table a job has loaded, so that reruns skip them."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallymark.sources.scratch import snapshot
from tallymark.sources.stored_table import StoredTable
from tallymark.sources.tables import read_table, table_path

_FILE_SCHEMA = "file_path string, file_size long, stamp long"


@dataclass(frozen=True)
class FileBatch:
    """A batch of a table's ``files`` and their ``rows``, from a scan pruned to those files."""

    files: DataFrame
    rows: DataFrame


class ProcessedFileLog:
    """Tracks loaded files by path, size and modification time in a versioned table at ``path``.

    A file whose size or modification time has changed counts as new. If the job stops between
    loading a batch and recording it, the batch is replayed, so loads must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._loaded = StoredTable(spark, path, _FILE_SCHEMA, keys=["file_path"])

    def pending(
        self, data_dir: str, table: str, batch_size: int = 1000
    ) -> Iterator[FileBatch]:
        """Yield the table's unprocessed files in path order, at most ``batch_size`` at a time."""
        if batch_size < 1:
            raise ValueError(f"a batch must hold at least one file, not {batch_size}")
        all_files = self._spark.read.load(
            table_path(data_dir, table), "binaryFile"
        ).select(
            "_metadata.file_path",
            "_metadata.file_size",
            unix_micros("_metadata.file_modification_time").alias("stamp"),
        )
        new_files = snapshot(
            all_files.join(self._loaded.read(), all_files.columns, "anti")
        )
        # Create the scan after listing, so its file index includes every file that will be recorded.
        scan = read_table(self._spark, data_dir, table)
        path, last_path = col("file_path"), ""
        for _ in range(0, new_files.count, batch_size):
            page = new_files.df.filter(path > last_path).orderBy(path).take(batch_size)
            paths = [file.file_path for file in page]
            last_path = page[-1].file_path
            rows = scan.filter(col("_metadata.file_path").isin(paths))
            yield FileBatch(
                new_files.df.filter(path.between(paths[0], last_path)), rows
            )

    def record(self, batch: FileBatch) -> None:
        """Mark the batch's files as fully loaded."""
        self._loaded.merge(batch.files)
