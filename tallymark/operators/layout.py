"""Helpers for controlling partitioning and the physical query plan."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tallymark.settings import get_parallelism

_SPLIT_COUNT_THRESHOLD = 16
_RANGE_BLOCK_SIZE = 16_384


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan with too few splits by a high-cardinality ``partition_col``.

    Large inputs are returned unchanged, so this never adds a shuffle at scale.
    """
    return (
        df.repartition(get_parallelism(df.sparkSession), partition_col)
        if is_underpartitioned(df)
        else df
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has few splits and would leave more than half of the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() < min(num_cores / 2, _SPLIT_COUNT_THRESHOLD)


def prevent_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that blocks predicate and projection pushdown into ``df``.

    A pushed-down filter re-evaluates the expressions it references, which doubles parsing cost.
    Branches that prune different columns from an aggregate also each scan its input, whereas with
    the barrier they reuse one shuffle.
    """
    return df.select(inline(array(struct(*df.columns))))


def sort_small_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small, fixed-size report in one partition. ``orderBy`` would compute it twice."""
    return report.repartition(1).sortWithinPartitions(*order_by)


def thin_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` shuffles every row, so all duplicates of a frequent row would land
    in one task. After this step only about one in ten thousand of them reaches the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def explode_range(
    rows: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, splitting long ranges across tasks."""
    block_start = col("_start")
    blocks = rows.withColumn(
        "_start", explode(sequence(first, last, lit(_RANGE_BLOCK_SIZE)))
    )
    repartitioned = blocks.repartition(
        get_parallelism(rows.sparkSession), *blocks.columns
    )
    block_values = sequence(
        block_start, least(block_start + _RANGE_BLOCK_SIZE - 1, last)
    )
    return repartitioned.withColumn(output_col, explode(block_values)).drop("_start")
