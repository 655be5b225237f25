"""Quarantine malformed lines in the same pass that aggregates the valid ones.

Each line gets a ``fault`` column: empty if it is valid, otherwise the raw line and error reason.
Adding it to the grouping key yields the valid totals plus one row per malformed line, so valid
input is never copied. An empty string, unlike a null, keeps the aggregate on Spark's fast hash map.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, from_json, struct, to_json, when

from tallymark.sources.scratch import Snapshot, resolve_output_folder, snapshot
from tallymark.sources.sinks import raise_if_malformed

_ERROR_SCHEMA = "line_no long, raw_line string, status string"


def with_parse_error(records: DataFrame, is_malformed: Column) -> DataFrame:
    """Add a ``fault`` column built from ``raw_line``, ``status`` and, if present, ``line_no``."""
    error_columns = [
        name for name in ("line_no", "raw_line", "status") if name in records.columns
    ]
    error_json = when(is_malformed, to_json(struct(*error_columns))).otherwise("")
    return records.withColumn("fault", error_json)


def has_parse_error() -> Column:
    """Return a predicate matching rows that represent malformed lines."""
    return col("fault") != ""


def materialize_aggregate(aggregates: DataFrame) -> Snapshot:
    """Materialize an aggregate grouped by ``fault``, counting error rows in the ``faults`` metric."""
    return snapshot(aggregates, faults=count_if(has_parse_error()))


def get_rejected_lines(
    aggregates: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the malformed lines in ``aggregates``, with the row count ``n`` as ``copies``."""
    error_details = from_json("fault", _ERROR_SCHEMA).alias("evidence")
    errors = aggregates.filter(has_parse_error()).select(
        error_details, col("n").alias("copies")
    )
    return errors.select(
        *(f"evidence.{name}" for name in (*extra_columns, "raw_line", "status")),
        "copies",
    )


def quarantine_malformed(
    aggregates: DataFrame, out_dir: str | None, strict: bool
) -> DataFrame:
    """Write any malformed lines to ``rejected`` and return the valid ``aggregates``.

    In strict mode any malformed line fails the job, after all have been written.
    """
    materialized = materialize_aggregate(aggregates)
    if materialized.metrics["faults"]:
        path = f"{resolve_output_folder(aggregates.sparkSession, out_dir, 'lines')}/rejected"
        get_rejected_lines(materialized.df).write.parquet(path)
        if strict:
            raise_if_malformed(get_rejected_lines(materialized.df), out_dir and path)
    return materialized.df.filter(~has_parse_error()).drop("fault")
