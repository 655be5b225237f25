"""Cluster records by the connected components of a similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallymark.operators.graph.contraction import contract
from tallymark.operators.graph.groups import resolve_labels
from tallymark.operators.graph.model import to_undirected
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot


class UnionFind:
    """Task-local union-find, so a task emits one edge per row regardless of the number of matches."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def with_component_min(
    df: DataFrame, edges_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value_col`` in each row's connected component.

    ``edges_df`` has ``src`` and ``dst`` node columns. Multiple rows may share a ``node``; a row with
    a null node is its own component. ``df`` is scanned twice, so it should be cheap to read.
    """
    undirected_edges = snapshot(to_undirected(edges_df))
    labeled_df = df.withColumn("label", col("node"))
    if levels := contract(undirected_edges.df, undirected_edges.count):
        labels = snapshot(resolve_labels(levels[0].df, levels).toDF("node", "label"))
        labeled_df = lookup_join(df, labels.df, "node", labels.count, "left")
        labeled_df = labeled_df.withColumn("label", coalesce("label", "node"))
    for table in (undirected_edges, *levels):
        table.release()

    components_df = labeled_df.groupBy("label").agg(
        F.min(value_col).alias(output_col), count("label").alias("n")
    )
    non_singletons = snapshot(components_df.filter(col("n") > 1).drop("n"))
    joined_df = lookup_join(
        labeled_df, non_singletons.df, "label", non_singletons.count, "left"
    )
    return joined_df.select(
        *df.columns, coalesce(output_col, value_col).alias(output_col)
    )
