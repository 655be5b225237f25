"""Readers for line-oriented text and CSV files."""

import codecs
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length, regexp_replace, split

from tallymark.functions.text import strip_line_end
from tallymark.operators.skew import lookup_join
from tallymark.settings import get_parallelism
from tallymark.sources.long_csv import split_large_files
from tallymark.sources.pieces import PieceReader, open_file_system, estimate_read_tasks
from tallymark.sources.scratch import Snapshot, snapshot

# Check up to this many files on the driver without starting a job, as Spark does for file listing.
_FEW_FILES = 32

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved in fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps the headers of a daily weather file to our column names.
WEATHER_COLUMNS = {
    "STATION": "station",
    "NAME": "station_name",
    "DATE": "obs_date",
    "TMAX": "tmax",
    "TMIN": "tmin",
}


def read_lines(spark: SparkSession, path: str, column: str = "raw_line") -> DataFrame:
    """Read UTF-8 text as one row per LF- or CRLF-terminated line, including blank lines.

    A byte-order mark (BOM) is preserved as an ordinary character. Spark's reader strips a leading
    BOM, so the few files that start with one are read with ``PieceReader`` instead.
    """
    lines = spark.read.text(path, lineSep="\n")
    bom_files = _find_bom_files(spark, sorted(lines.inputFiles()))
    if bom_files and bom_files.count:
        lines_with_uri = lines.select("value", _normalize_uri("_metadata.file_path"))
        bom_uris = bom_files.df.select(_normalize_uri("uri"))
        uri_bytes = bom_files.metrics["uri_bytes"]
        non_bom_lines = lookup_join(
            lines_with_uri, bom_uris, "uri", bom_files.count, "anti", uri_bytes
        )
        lines = non_bom_lines.select("value").union(_read_lines_chunked(bom_files))
    return lines.select(strip_line_end("value").alias(column))


def read_csv_inferred(
    spark: SparkSession, path: str, view: str | None = None
) -> DataFrame:
    """Read a CSV with a header and inferred schema, optionally registering a temp ``view``."""
    df = spark.read.csv(path, inferSchema=True, enforceSchema=False, **CSV_OPTIONS)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_csv_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str], multi_line: bool = False
) -> DataFrame:
    """Read selected CSV columns as strings; ``columns`` maps header names to output names.

    Files with mismatched headers raise an error rather than being misread. ``multi_line`` allows
    newlines in quoted fields, at the cost of staging large files in an intermediate table.
    """
    df = spark.read.csv(path, enforceSchema=False, multiLine=multi_line, **CSV_OPTIONS)
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    if multi_line:
        df = split_large_files(df, path, CSV_OPTIONS)
    return df.select(*(col(name).alias(new_name) for name, new_name in columns.items()))


def _find_bom_files(spark: SparkSession, uris: list[str]) -> Snapshot | None:
    """Return the ``uri``, ``file_path`` and ``size`` of the files that start with a BOM."""

    def filter_bom_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                _get_size_if_bom(file_system, path)
                for path in batch["file_path"].to_pylist()
            ]
            yield batch.append_column("size", pa.array(sizes, pa.int64())).drop_null()

    if not uris:
        return None
    file_system, paths = _resolve_paths(spark, uris)
    files = pa.table({"uri": uris, "file_path": paths})
    if len(uris) <= _FEW_FILES and not any(
        map(len, filter_bom_files(files.to_batches()))
    ):
        return None
    partitioned_files = spark.createDataFrame(files).repartition(
        get_parallelism(spark), "uri"
    )
    return snapshot(
        partitioned_files.mapInArrow(
            filter_bom_files, "uri string, file_path string, size long"
        ),
        size=F.sum("size"),
        uri_bytes=F.sum(octet_length("uri")),
        example=F.min("uri"),
    )


def _get_size_if_bom(file_system: fs.FileSystem, path: str) -> int | None:
    with file_system.open_input_file(path) as file:
        return (
            file.size() if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8 else None
        )


def _normalize_uri(column: str) -> Column:
    """Normalize a URI to one slash after the scheme, since Spark may use either one or three."""
    return regexp_replace(column, ":/+", ":/").alias("uri")


def _read_lines_chunked(files: Snapshot) -> DataFrame:
    spark = files.df.sparkSession
    reader = PieceReader(
        _resolve_paths(spark, [files.metrics["example"]])[0], "", cut_after=b"\n"
    )
    chunks = reader.read(
        files.df, estimate_read_tasks(spark, files.count, files.metrics["size"])
    )
    return chunks.select(explode(split(regexp_replace("body", r"\n\z", ""), "\n")))


def _resolve_paths(
    spark: SparkSession, uris: list[str]
) -> tuple[fs.FileSystem, list[str]]:
    """Return the file system shared by ``uris`` and their paths within it."""
    file_system, first_path = open_file_system(spark, unquote(uris[0]))
    prefix_length = len(unquote(uris[0])) - len(first_path)
    return file_system, [unquote(uri)[prefix_length:] for uri in uris]
