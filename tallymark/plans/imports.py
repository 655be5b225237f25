"""Ingest raw files into the Parquet tables under ``data_dir`` for use by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    localtimestamp,
    monotonically_increasing_id,
)

from tallymark.sources import sinks
from tallymark.sources.delimited import WEATHER_COLUMNS, read_csv_columns, read_lines
from tallymark.sources.listing import list_files, create_walker
from tallymark.sources.pieces import CHUNK_BYTES, estimate_read_tasks
from tallymark.sources.stored_corpus import StoredCorpus
from tallymark.sources.tables import read_table, table_path
from tallymark.sources.text_tree import load_files, create_tree_reader

_LINE_COLUMNS = {
    "follow_lines": "raw_line",
    "planet_lines": "raw_line",
    "key_lines": "key_text",
}


def import_corpus(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    strict: bool = False,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Load the text files under a folder into ``corpus_files`` and return a per-file report.

    Each top-level folder is a dataset. Text is stored unmodified, with large files split into rows
    of about ``piece_bytes``. A file containing invalid UTF-8 contributes no text, and its path and
    first invalid offset are written to ``rejected_files``. In strict mode, such a file fails the
    job instead and no files are stored.
    """

    def write_chunks(chunks: DataFrame) -> DataFrame:
        return sinks.write_table(
            chunks, table_path(data_dir, "corpus_files"), "is_divided"
        )

    reader = create_tree_reader(spark, folder, piece_bytes, strict)
    listing = list_files(spark, create_walker(reader.file_system, reader.root))
    files = load_files(
        reader,
        listing.files,
        estimate_read_tasks(spark, listing.count, listing.size),
        write_chunks,
    )
    rejected_files = files.filter(col("status") != "ok").select(
        "file_path", "byte_count", "first_bad_offset"
    )
    sinks.write_table(rejected_files, table_path(data_dir, "rejected_files"))
    return files.drop("modified_at", "digest")


def sync_corpus(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    strict: bool = False,
    trust_stamps: bool = False,
    purge: bool = False,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Incrementally sync the stored ``corpus`` and its word counts with a folder of text files.

    Reports each file as ``added``, ``changed``, ``removed`` or ``unchanged``, with its status and
    word count before and after. Files are compared by content; with ``trust_stamps``, files whose
    size and modification time are unchanged are skipped. Only changes are stored and counted. A
    file containing invalid UTF-8 contributes no text until it is fixed; in strict mode, it fails
    the job and no changes are applied. ``purge`` rewrites the stored texts to drop those that were
    replaced or removed.
    """
    corpus = StoredCorpus(spark, data_dir)
    report = corpus.sync(folder, strict, trust_stamps, piece_bytes)
    if purge:
        corpus.purge()
    return report


def import_lines(
    spark: SparkSession, table: str, lines_path: str, data_dir: str
) -> DataFrame:
    """Load text files into ``follow_lines``, ``planet_lines`` or ``key_lines``."""
    if table not in _LINE_COLUMNS:
        raise ValueError(
            f"the table must be one of {', '.join(_LINE_COLUMNS)}, not {table}"
        )
    lines = read_lines(spark, lines_path, _LINE_COLUMNS[table])
    numbered_lines = lines.select(monotonically_increasing_id().alias("line_no"), "*")
    return _count_rows(sinks.write_table(numbered_lines, table_path(data_dir, table)))


def import_readings(
    spark: SparkSession, csv_path: str, data_dir: str, multi_line: bool = False
) -> DataFrame:
    """Append a weather CSV to ``station_readings`` as one batch with a load timestamp."""
    batch = read_csv_columns(spark, csv_path, WEATHER_COLUMNS, multi_line)
    timestamped_batch = batch.withColumn("loaded_at", localtimestamp())
    timestamped_batch.write.mode("append").parquet(
        table_path(data_dir, "station_readings")
    )
    return _count_rows(read_table(spark, data_dir, "station_readings"))


def _count_rows(table: DataFrame) -> DataFrame:
    return table.agg(count("*").alias("row_count"))
