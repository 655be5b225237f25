"""Randomised contraction of a graph (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from tallymark.operators.graph.model import (
    join_endpoint_values,
    add_reverse_edges,
    to_undirected,
)
from tallymark.sources.scratch import Snapshot, snapshot


def contract(edges: DataFrame, edge_count: int) -> list[Snapshot]:
    """Contract each connected component to one node, and return the label mapping at each level.

    In each step, every node is labelled with the minimum of itself and its neighbours under a
    pseudo-random ordering. The graph shrinks by a constant factor regardless of topology, so even
    a long chain needs only O(log n) steps.
    """
    levels: list[Snapshot] = []
    contracted = None
    while edge_count:
        # Use each seed twice so that a hub can merge with the leaves ordered before it in two steps.
        level = snapshot(_label_by_min_neighbour(edges, order=len(levels) // 2))
        levels.append(level)
        endpoint_labels = join_endpoint_values(edges, level.df, level.count).select(
            "src_label", "dst_label"
        )
        cross_edges = endpoint_labels.toDF("src", "dst").filter(
            col("src") != col("dst")
        )
        contracted = snapshot(to_undirected(cross_edges), replacing=contracted)
        edges = contracted.df
        edge_count = contracted.count
    return levels


def _label_by_min_neighbour(edges: DataFrame, order: int) -> DataFrame:
    """Label each node with the lowest-hash id among itself and its neighbours, seeded by ``order``."""
    min_neighbour = min_by("dst", xxhash64(lit(order), "dst"))
    is_local_min = xxhash64(lit(order), "src") < xxhash64(lit(order), min_neighbour)
    label = when(is_local_min, col("src")).otherwise(min_neighbour)
    return add_reverse_edges(edges).groupBy("src").agg(label).toDF("user_id", "label")
