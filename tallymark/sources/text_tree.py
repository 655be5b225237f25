"""Distributed listing and reading of a directory tree of text files.

Spark's text source is unsuitable for this input. It holds the whole listing on the driver, returns
no row for an empty file, skips names that start with ``_`` or ``.``, and either strips a leading
byte-order mark (line mode) or cannot split a large file (whole-text mode).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    substring_index,
    when,
)

from tallymark.functions.text import words
from tallymark.sources.listing import list_files, create_walker
from tallymark.sources.pieces import (
    CHUNK_BYTES,
    PieceReader,
    open_file_system,
    estimate_read_tasks,
)
from tallymark.sources.scratch import snapshot
from tallymark.sources.tables import column_names

# Schemas of the chunked corpus table and its file manifest.
STORED_CHUNK_SCHEMA = (
    "file_path string, dataset string, modified_at timestamp_ntz, body string, piece_start long, "
    "starts_file boolean, is_divided boolean, byte_count long, char_count long, word_count long, "
    "digest long"
)
STORED_FILE_SCHEMA = (
    "file_path string, status string, byte_count long, first_bad_offset long, char_count long, "
    "word_count long, modified_at timestamp_ntz, digest long"
)


@dataclass(frozen=True)
class TextTree:
    """The text files under a folder.

    ``files`` has one row per file: ``file_path`` relative to the folder, ``size``, and
    ``modified_at`` in UTC. ``texts`` has one row per chunk, as returned by ``PieceReader``. Chunks
    never split a word or a CRLF.
    """

    files: DataFrame
    texts: DataFrame


def read_text_tree(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    strict: bool = False,
) -> TextTree:
    """Read every ``.txt`` file under ``folder``, without following directory symlinks.

    Invalid UTF-8 is replaced with U+FFFD, or fails the job in ``strict`` mode.
    """
    reader = create_tree_reader(spark, folder, chunk_bytes, strict)
    listing = list_files(spark, create_walker(reader.file_system, reader.root))
    num_tasks = estimate_read_tasks(spark, listing.count, listing.size)
    return TextTree(listing.files, reader.read(listing.files, num_tasks))


def create_tree_reader(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    strict: bool = False,
) -> PieceReader:
    """Create a reader for the files under ``folder``, which must be a directory."""
    file_system, root = open_file_system(spark, folder)
    if file_system.get_file_info(root).type != fs.FileType.Directory:
        raise NotADirectoryError(f"{folder} is not a folder")
    return PieceReader(file_system, f"{root.rstrip('/')}/", chunk_bytes, strict=strict)


def inspect_files(reader: PieceReader, files: DataFrame, num_tasks: int) -> DataFrame:
    """Return each file's ``byte_count``, ``first_bad_offset``, ``modified_at`` and ``digest``."""
    chunks = reader.read(files, num_tasks).withColumnRenamed("size", "byte_count")
    return chunks.groupBy("file_path", "byte_count", "modified_at").agg(
        F.min("bad_offset").alias("first_bad_offset"), bit_xor("digest").alias("digest")
    )


def load_files(
    reader: PieceReader,
    files: DataFrame,
    num_tasks: int,
    write_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the chunks of the ``files`` that are valid UTF-8 and return a manifest of all files.

    ``write_fn`` writes ``STORED_CHUNK_SCHEMA`` rows and returns the stored rows; each top-level
    folder is a ``dataset``. The result follows ``STORED_FILE_SCHEMA``, with a status of ``ok`` or
    ``bad_encoding``. Only invalid and large files are read twice, the latter because they must be
    validated before any chunk is written.
    """
    path = col("file_path")
    is_invalid = isnotnull("first_bad_offset")
    is_large = col("size") > reader.piece_bytes
    large_invalid = snapshot(
        inspect_files(reader, files.filter(is_large), num_tasks).filter(is_invalid)
    )
    if large_invalid.count:
        files = files.join(large_invalid.df, "file_path", "anti")

    is_divided = ~(col("starts_file") & col("ends_file"))
    file_changed_error = raise_error(
        concat(path, lit(" changed while it was being read"))
    )
    is_valid = when(isnull("bad_offset"), True).when(is_divided, file_changed_error)
    derived_cols = {
        "dataset": when(path.contains("/"), substring_index(path, "/", 1)).otherwise(
            "."
        ),
        "is_divided": is_divided,
        "byte_count": col("size"),
        "char_count": length("body").cast("long"),
        "word_count": array_size(words("body")).cast("long"),
    }
    valid_df = reader.read(files, num_tasks).filter(is_valid).withColumns(derived_cols)
    stored_df = write_fn(valid_df.select(column_names(STORED_CHUNK_SCHEMA)))

    count_aggs = (F.sum(name).alias(name) for name in ("char_count", "word_count"))
    loaded_df = stored_df.groupBy(path, "byte_count", "modified_at").agg(
        *count_aggs, bit_xor("digest").alias("digest")
    )
    skipped_df = files.join(stored_df.filter("starts_file"), "file_path", "anti")
    invalid_df = (
        inspect_files(reader, skipped_df, num_tasks)
        .filter(is_invalid)
        .union(large_invalid.df)
    )
    manifest_df = loaded_df.unionByName(invalid_df, allowMissingColumns=True)
    status = when(is_invalid, "bad_encoding").otherwise("ok")
    return snapshot(
        manifest_df.withColumn("status", status).select(
            column_names(STORED_FILE_SCHEMA)
        )
    ).df
