"""Parallel reader for large CSV files whose quoted fields may contain newlines.

A task cannot know whether its file split starts inside quotes, so it annotates its lines for both
cases. One summary row per split then resolves the actual quote state. Only records that span
multiple lines are shuffled for reassembly.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    from_csv,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from tallymark.settings import CSV_FILE_BYTES
from tallymark.sources.folders import read_first_bytes
from tallymark.sources.scratch import snapshot

_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_HEAD_BYTES = 2**16

# Match a line that ends inside quotes, given that it starts outside or inside them, respectively.
# A quote opens only at the start of a field, and text after a closing quote runs to the next comma.
_QUOTED = r'(?:[^"]|"")*'
_PLAIN = r'(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED}")?{_PLAIN},)*"{_QUOTED}'
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_OPEN_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED}(?:"{_PLAIN},{_OPEN_QUOTE_PATTERN})?\z',
)

# Columns suffixed 0 assume the split starts outside quotes; those suffixed 1 assume it starts inside.
_ANNOTATED_LINE_SCHEMA = (
    "file string, start long, line binary, number long, "
    "record0 long, open0 boolean, whole0 boolean, record1 long, open1 boolean, whole1 boolean"
)
# from_csv treats U+FFFF as a line separator, so it is escaped before parsing and restored after.
_RECORD_END = "\uffff"
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), (_RECORD_END, "\ufffe1"))


def split_large_files(df: DataFrame, path: str, csv_options: dict) -> DataFrame:
    """Return ``df``, an all-string multiline CSV scan of ``path``, with large files read in splits.

    A compressed file is still read by one task.
    """
    spark = df.sparkSession
    file = col("_metadata.file_path")
    all_files = spark.read.format("binaryFile").load(path)
    is_large = col("length") > CSV_FILE_BYTES.get(spark)
    large_files = all_files.filter(
        is_large & ~col("path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    uris_by_line_sep = defaultdict(list)
    for uri, file_path in large_files.select(file, "path").collect():
        if line_sep := re.search(
            rb"\r\n?|\n", read_first_bytes(spark, file_path, _HEAD_BYTES)
        ):
            uris_by_line_sep[line_sep[0].decode()].append(uri)
    if not uris_by_line_sep:
        return df

    partition_columns = all_files.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    data_columns = [name for name in df.columns if name not in partition_columns]
    lines = (
        _read_split_lines(spark, path, uris, line_sep)
        for line_sep, uris in uris_by_line_sep.items()
    )
    records = _assemble_records(reduce(DataFrame.union, lines))
    _validate_headers(records.filter("is_header"), data_columns, csv_options)
    fields = inline(array(_parse_record(len(data_columns), csv_options)))
    parsed = records.filter(~col("is_header")).select("file", fields)
    partition_values = large_files.select(
        file.alias("file"), struct("length", *partition_columns).alias("folder")
    )
    large_file_rows = parsed.join(broadcast(partition_values), "file").select(
        *(_unescape_field(col(f"_{i}")) for i in range(len(data_columns))),
        *(col("folder")[name] for name in partition_columns),
    )
    large_file_uris = [uri for uris in uris_by_line_sep.values() for uri in uris]
    return df.filter(~file.isin(large_file_uris)).union(large_file_rows)


def _read_split_lines(
    spark: SparkSession, path: str, uris: list[str], line_sep: str
) -> DataFrame:
    """Read each ``line`` of ``uris``, with its ``file`` and the ``start`` offset of its split."""
    file = col("_metadata.file_path")
    line = col("value")
    if line_sep == "\r\n":
        line = regexp_replace(line, r"\r\z", "")
    elif line_sep == "\r":
        line = explode(split(line, "\n"))
    text = spark.read.text(path, lineSep=line_sep[-1]).filter(file.isin(uris))
    lines = text.select(file, "_metadata.file_block_start", line).toDF(
        "file", "start", "line"
    )
    return lines.withColumn("line", col("line").cast("binary"))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into non-empty CSV records with ``file``, ``is_header`` and ``text`` columns."""
    annotated_lines = snapshot(
        lines.mapInArrow(_annotate_lines, _ANNOTATED_LINE_SCHEMA)
    ).df
    resolved_lines = annotated_lines.join(
        broadcast(snapshot(_compute_split_states(annotated_lines)).df),
        ["file", "start"],
    )
    record_index = col("earlier") + _select_by_quote_state("record")
    line = col("line").cast("string")
    resolved_lines = resolved_lines.withColumns(
        {"record": record_index, "is_header": record_index == col("header")}
    )
    sorted_lines = sort_array(
        collect_list(struct("start", "number", line.alias("line")))
    )
    multi_line_records = (
        resolved_lines.filter(~_select_by_quote_state("whole"))
        .groupBy("file", "is_header", "record")
        .agg(array_join(sorted_lines["line"], "\n").alias("text"))
    )
    single_line_records = resolved_lines.filter(
        _select_by_quote_state("whole") & (line != "")
    ).select("file", "is_header", line)
    return multi_line_records.drop("record").union(single_line_records)


def _compute_split_states(annotated_lines: DataFrame) -> DataFrame:
    """For each split, compute whether it starts ``inside`` quotes, how many records ended
    ``earlier`` in its file, and the index of the ``header`` record.
    """
    split_summaries = annotated_lines.groupBy("file", "start").agg(
        *(max_by(name, "number").alias(name) for name in ("open0", "open1")),
        *(F.max(name).alias(name) for name in ("record0", "record1")),
        F.min(when(length("line") > 0, col("record0"))).alias("blanks"),
    )
    file_window = Window.partitionBy("file")
    preceding_splits = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A split that ends in the same quote state in both cases resets the state, so earlier flips
    # no longer count.
    flips_at_reset = F.max(when(col("open0") == col("open1"), col("flips"))).over(
        preceding_splits
    )
    completed_records = _select_by_quote_state("record") + (
        ~_select_by_quote_state("open")
    ).cast("long")
    return (
        split_summaries.withColumn(
            "flips", zeroifnull(F.sum(col("open0").cast("long")).over(preceding_splits))
        )
        .withColumn("inside", (col("flips") - zeroifnull(flips_at_reset)) % 2 == 1)
        .withColumn(
            "earlier", zeroifnull(F.sum(completed_records).over(preceding_splits))
        )
        .withColumn("header", F.min(col("earlier") + col("blanks")).over(file_window))
        .select("file", "start", "inside", "earlier", "header")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("inside"), col(f"{prefix}1")).otherwise(col(f"{prefix}0"))


def _annotate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each line with its ``number`` and ``record`` index within the split, whether it
    ends inside quotes (``open``), and whether it is a complete record (``whole``).
    """
    for _, split_batches in groupby(
        _rebatch_by_split(batches), lambda batch: (batch["file"][0], batch["start"][0])
    ):
        line_count, states = 0, [(0, False), (0, True)]
        for batch in split_batches:
            opens_quote, stays_open = (
                np.array(pc.match_substring_regex(batch["line"], p))
                for p in _ENDS_IN_QUOTES_PATTERNS
            )
            annotations = {"number": line_count + np.arange(len(batch))}
            for case, (prior_records, was_open) in enumerate(states):
                flips = np.cumsum(np.append(was_open, opens_quote))
                flips_at_reset = np.maximum.accumulate(
                    np.where(opens_quote == stays_open, flips[:-1], 0)
                )
                is_open = (flips[1:] - flips_at_reset) % 2 == 1
                completed_records = prior_records + np.cumsum(~is_open)
                annotations[f"record{case}"] = np.append(
                    prior_records, completed_records[:-1]
                )
                annotations[f"open{case}"] = is_open
                annotations[f"whole{case}"] = ~is_open & ~np.append(
                    was_open, is_open[:-1]
                )
                states[case] = completed_records[-1], is_open[-1]
            line_count += len(batch)
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | annotations
            )


def _rebatch_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "start")
        )
        boundaries = np.flatnonzero(np.array(pc.or_(*changes))) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _validate_headers(
    headers: DataFrame, column_names: list[str], csv_options: dict
) -> None:
    expected = [*(lower(lit(name)) for name in column_names), lit(None)]
    fields = _parse_record(len(expected), csv_options)
    actual = (lower(_unescape_field(fields[f"_{i}"])) for i in range(len(expected)))
    mismatched_file = when(array(*actual) != array(*expected), col("file"))
    if file := headers.agg(F.min(mismatched_file)).first()[0]:
        raise ValueError(f"the header of {file} is not {', '.join(column_names)}")


def _parse_record(num_fields: int, csv_options: dict) -> Column:
    """Parse the first ``num_fields`` fields of ``text`` into a struct of ``_0``, ``_1``, etc."""
    text = col("text")
    for character, escape_sequence in _ESCAPE_SEQUENCES:
        text = replace(text, lit(character), lit(escape_sequence))
    schema = ", ".join(f"_{i} string" for i in range(num_fields))
    return from_csv(concat(text, lit(_RECORD_END)), schema, csv_options)


def _unescape_field(field: Column) -> Column:
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES):
        field = replace(field, lit(escape_sequence), lit(character))
    return field
