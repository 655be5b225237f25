"""Reverse adjacency lists: each user's followers as sorted chunks of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    sort_array,
    when,
)

from tallymark.operators.graph.adjacency import is_valid, get_edges_with_self_loops
from tallymark.operators.ranking import add_running_totals
from tallymark.operators.skew import find_hot_keys
from tallymark.sources.scratch import snapshot


def build_follower_lists(records: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return each user's distinct ``followers`` in ascending order, in chunks numbered from 0.

    A user without followers gets one empty chunk. Non-skewed keys need a single shuffle. Hot keys
    are ranked by range partition instead, so no single task has to sort all of a hub's followers.
    """
    if chunk_size < 1:
        raise ValueError(f"a chunk must hold at least one follower, not {chunk_size}")
    valid_records = snapshot(
        records.filter(is_valid()).select("status", "user_id", "follows")
    ).df
    pairs = get_edges_with_self_loops(valid_records).select(
        col("dst").alias("user_id"), when(col("listed"), col("src")).alias("follower")
    )
    hot_keys = snapshot(find_hot_keys(pairs, "user_id").select("user_id"))

    window = Window.partitionBy("user_id").orderBy("follower")
    rank = count("follower").over(window.rowsBetween(Window.unboundedPreceding, 0))
    cold_pairs = (
        pairs.join(broadcast(hot_keys.df), "user_id", "anti")
        .repartition("user_id")
        .distinct()
    )
    cold_chunks = _collect_chunks(cold_pairs.withColumn("place", rank), chunk_size)
    if not hot_keys.count:
        return cold_chunks

    hot_pairs = pairs.join(broadcast(hot_keys.df), "user_id", "semi").distinct()
    has_follower = isnotnull("follower").cast("int")
    ranked = add_running_totals(
        hot_pairs, ["follower"], ["user_id"], place=has_follower
    )
    return cold_chunks.union(_collect_chunks(ranked, chunk_size))


def _collect_chunks(ranked: DataFrame, chunk_size: int) -> DataFrame:
    chunk_no = expr(f"greatest(place - 1, 0) div {chunk_size}").cast("int")
    chunks = ranked.groupBy("user_id", chunk_no.alias("chunk_no"))
    return chunks.agg(sort_array(collect_list("follower")).alias("followers"))
