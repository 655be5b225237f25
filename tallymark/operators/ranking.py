"""Top-k rankings, running totals and exact medians that avoid a full sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallymark.sources.scratch import snapshot

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or per group, with a 1-based ``place``.

    Spark limits each task to ``k`` rows (per group) before the shuffle, so large groups are safe.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    candidates = df if group_cols else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return candidates.select(
        *group_cols, row_number.alias("place"), *other_cols
    ).filter(col("place") <= k)


def add_running_totals(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum for each of ``amounts``; summing 1 gives row numbers.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    summed within each partition, and offset by the group's total from the preceding partitions.
    ``order_by`` must be unique within a group, and ``group_cols`` must not contain nulls.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to disk before reading it twice.
    materialized = snapshot(partitioned).df
    partition_cols = ["_range", *group_cols]

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*partition_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_cols,
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
        )
        .dropna(how="all", subset=list(amounts))
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (F.sum(amount).over(running_window) + zeroifnull(name)).alias(name)
        for name, amount in amounts.items()
    )
    # Only a partition's first group can start earlier, so each partition has at most one offset row.
    return materialized.join(broadcast(offsets), partition_cols, "left").select(
        *df.columns, *totals
    )


def compute_exact_medians(
    counts: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's ``median`` and ``count`` from the frequency ``n`` of each distinct value.

    For an even count, the median is the mean of the two middle values. Groups may be of any size.
    """
    # Start each group at minus its count and add twice each value's frequency, so the running
    # total crosses zero at the median.
    initial_steps = counts.groupBy(*group_cols).agg((-F.sum("n")).alias("step"))
    value_steps = counts.select(*group_cols, value_col, (2 * col("n")).alias("step"))
    all_steps = value_steps.unionByName(initial_steps, allowMissingColumns=True)
    step, total = col("step"), col("total")
    is_middle = (total >= 0) & (total - step <= 0)
    return (
        add_running_totals(all_steps, [value_col], group_cols, total=step)
        .groupBy(*group_cols)
        .agg(
            avg(when(is_middle, col(value_col))).alias("median"),
            F.sum(step).alias("count"),
        )
    )
