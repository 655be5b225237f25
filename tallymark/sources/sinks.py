"""Output writers. All of them fail if the target already exists.

Writers that return a DataFrame read it back from storage to avoid recomputation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    ltrim,
    substring_index,
    when,
)

from tallymark.sources.delimited import CSV_OPTIONS

_COUNT_SEPARATOR = ": "
_BYTE_ORDER_MARK = chr(0xFEFF)


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters malformed input."""


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write ``df`` as CSV files with a header, each file sorted by ``sort_cols``."""
    (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.csv(
        path, **CSV_OPTIONS
    )
    return df.sparkSession.read.csv(path, schema=df.schema, **CSV_OPTIONS)


def write_lines(df: DataFrame, path: str, separator: str = "\t") -> None:
    """Write one text line per row, with columns joined by ``separator`` and nulls left empty."""
    fields = (coalesce(col(name).cast("string"), lit("")) for name in df.columns)
    df.select(concat_ws(separator, *fields)).write.text(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a one-row summary as ``name: value`` lines."""
    string_df = summary.select(*(col(name).cast("string") for name in summary.columns))
    write_lines(
        string_df.unpivot([], summary.columns, "name", "value"), path, _COUNT_SEPARATOR
    )


def write_word_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write ``word`` and ``n`` as ``word: count`` lines.

    Text readers strip a byte-order mark at the start of a file, so a word that starts with one is
    escaped with a leading space. This is unambiguous because words never contain spaces.
    """
    word = col("word")
    escaped = when(word.startswith(_BYTE_ORDER_MARK), concat(lit(" "), word)).otherwise(
        word
    )
    write_lines(counts.select(escaped.alias("word"), "n"), path, _COUNT_SEPARATOR)
    return read_word_counts(counts.sparkSession, path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_word_counts`."""
    return spark.read.text(path).select(
        ltrim(substring_index("value", _COUNT_SEPARATOR, 1)).alias("word"),
        substring_index("value", _COUNT_SEPARATOR, -1).cast("long").alias("n"),
    )


def mark_rejected(df: DataFrame, is_rejected: Column, raw_col: str) -> DataFrame:
    """Add a ``rejected`` flag and set ``raw_col`` to null on rows that are not rejected."""
    return df.withColumns(
        {raw_col: when(is_rejected, col(raw_col)), "rejected": is_rejected}
    )


def write_partitioned_lines(
    lines: DataFrame, is_rejected: Column, path: str
) -> DataFrame:
    """Write parsed lines to ``path/rejected=false`` and ``path/rejected=true`` in one pass.

    Only rejected lines keep their ``raw_line``.
    """
    return write_table(mark_rejected(lines, is_rejected, "raw_line"), path, "rejected")


def raise_if_malformed(malformed_df: DataFrame, rejects_path: str | None) -> None:
    """Raise :class:`MalformedInputError` with a sample row if ``malformed_df`` is not empty."""
    if sample_row := malformed_df.first():
        fields = {
            name: value
            for name, value in sample_row.asDict().items()
            if value is not None
        }
        hint = (
            f"see {rejects_path}"
            if rejects_path
            else "name an output folder to keep all of it"
        )
        raise MalformedInputError(f"malformed input such as {fields}; {hint}")
