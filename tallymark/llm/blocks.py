"""Similarity self-join over sorted blocks, pruning block pairs that provably cannot match.

Rows are sorted to colocate similar ones, then split into fixed-size blocks. Block summaries are
aggregated bottom-up into a tree, which is self-joined top-down: a node pair is expanded only if
its summaries allow a match. Each candidate block pair is then joined within a task, so a task
holds at most two blocks at a time, regardless of group size.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tallymark.settings import get_parallelism
from tallymark.sources.scratch import Snapshot, snapshot

# Statistic name -> (aggregate function, input column). The function must be able to re-aggregate
# its own partial results.
SummarySpec = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]
BlockPredicate = Callable[[Column, Column], Column]
BlockJoinFn = Callable[[pa.Table, range, range], pa.Table]

_FAN_OUT_BITS = 5
_PAIRS_PER_TASK = 4
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def join_blocks(
    df: DataFrame,
    sort_cols: Sequence[str],
    block_rows: int,
    summary: SummarySpec,
    may_match: BlockPredicate,
    join_fn: BlockJoinFn,
    schema: str,
    per: str = "group",
) -> DataFrame:
    """Self-join the rows of ``df`` that share the same non-null ``group``.

    ``may_match`` receives two structs of ``summary`` statistics. ``join_fn`` receives the rows of
    the groups shared by a block pair, sorted by group and ``sort_cols``, and the two row ranges to
    compare. The ranges are equal when a block is paired with itself; otherwise the first ends where
    the second begins. For each block pair, it is called once per value of ``per``: either the group
    column or a column that is constant over a range of groups.
    """
    if block_rows < 1:
        raise ValueError(f"block_rows must be positive, not {block_rows}")
    blocks_df = _with_position(df, ["group", *sort_cols]).withColumn(
        "block", floor(col("position") / block_rows)
    )
    summary = {
        "first_group": (F.min, "group"),
        "last_group": (F.max, "group"),
        **summary,
    }
    agg_exprs = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in summary.items()
    )
    block_stats = snapshot(blocks_df.groupBy("block").agg(*agg_exprs))
    block_pairs = snapshot(
        _candidate_block_pairs(block_stats, summary, may_match), replacing=block_stats
    )

    def join_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        left_range = range(pc.sum(pc.equal(table["block"], key[0])).as_py())
        right_range = (
            left_range if key[0] == key[1] else range(left_range.stop, len(table))
        )
        return join_fn(table.sort_by("position"), left_range, right_range)

    exploded_pairs_df = block_pairs.df.withColumn(
        "block", explode(array_distinct(array("a", "b")))
    )
    num_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(block_pairs.count / _PAIRS_PER_TASK)
    )
    return (
        blocks_df.join(exploded_pairs_df, "block")
        .filter(col("group").between(col("first_group"), col("last_group")))
        .drop("first_group", "last_group")
        .repartition(num_partitions, "a", "b", per)
        .groupBy("a", "b", per)
        .applyInArrow(join_block_pair, schema)
    )


def _with_position(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number ``position``, ordered by ``sort_cols``, in one shuffle."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    snapshot_df = snapshot(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    ).df
    partitioned_df = snapshot_df.withColumn(
        "range", shiftright("serial", _ROW_NUMBER_BITS)
    )
    # One row per shuffle partition: small enough for an unpartitioned window and a broadcast join.
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    position = col("before") + col("serial") % 2**_ROW_NUMBER_BITS
    joined_df = partitioned_df.join(broadcast(offsets_df), "range")
    return joined_df.select(*df.columns, position.alias("position"))


def _candidate_block_pairs(
    block_stats: Snapshot, summary: SummarySpec, may_match: BlockPredicate
) -> DataFrame:
    """Return candidate block pairs ``a`` <= ``b``, with the first and last group they share."""
    a, b = col("a"), col("b")
    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in summary.items()]
    pairs_df = block_stats.df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for shift in reversed(
        range(0, max(block_stats.count - 1, 1).bit_length(), _FAN_OUT_BITS)
    ):
        nodes_df = block_stats.df.groupBy(shiftright("block", shift).alias("node")).agg(
            *agg_exprs
        )
        children_df = nodes_df.groupBy(shiftright("node", _FAN_OUT_BITS)).agg(
            collect_list(struct(*nodes_df.columns))
        )
        pairs_df = (
            pairs_df.join(children_df.toDF("a", "below_a"), "a")
            .join(children_df.toDF("b", "below_b"), "b")
            .select(explode("below_a").alias("a"), "below_b")
            .select("a", explode("below_b").alias("b"))
            .filter((a["node"] <= b["node"]) & (b["first_group"] <= a["last_group"]))
            .filter(may_match(a, b))
            .select(a["node"], b["node"], b["first_group"], a["last_group"])
            .toDF("a", "b", "first_group", "last_group")
        )
    return pairs_df
