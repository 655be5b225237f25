"""The follow graph as materialised tables of users and distinct edges, for multi-pass use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tallymark.operators.graph.adjacency import get_edges_with_self_loops
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot


@dataclass(frozen=True)
class Graph:
    """A directed graph without duplicate edges or self-loops.

    ``users`` has ``user_id``, ``out_degree``, ``in_degree`` and ``times_listed``; only the last
    includes duplicates and self-follows. ``edges`` has ``src`` and ``dst``. Joins use the exact
    row counts to decide whether a side is small enough to broadcast.
    """

    users: DataFrame
    edges: DataFrame
    user_count: int
    edge_count: int

    @classmethod
    def of_follows(cls, records: DataFrame) -> "Graph":
        """Build a graph with an edge from each record's user to every user it follows."""
        pairs = (
            get_edges_with_self_loops(records)
            .groupBy("src", "dst")
            .agg(count_if("listed").alias("times"))
        )
        return cls.of_pairs(snapshot(pairs).df)

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> "Graph":
        """Build from distinct ``src``, ``dst``, ``times`` rows; a self-loop adds only the user."""
        is_edge = col("src") != col("dst")
        is_src = col("end") == 0
        users = snapshot(
            pairs.select("*", posexplode(array("src", "dst")).alias("end", "user_id"))
            .groupBy("user_id")
            .agg(
                count_if(is_edge & is_src).alias("out_degree"),
                count_if(is_edge & ~is_src).alias("in_degree"),
                F.sum(when(is_src, 0).otherwise(col("times"))).alias("times_listed"),
            ),
            edges=F.sum("out_degree"),
        )
        edges = pairs.filter(is_edge).select("src", "dst")
        return cls(users.df, edges, users.count, users.metrics["edges"] or 0)


@dataclass(frozen=True)
class Neighbours:
    """An undirected graph in which two users are adjacent if either follows the other.

    ``users`` has ``user_id`` and ``degree``. ``pairs`` has each pair once, with ``src < dst``.
    """

    users: DataFrame
    pairs: DataFrame
    user_count: int
    pair_count: int

    @classmethod
    def of_follows(cls, records: DataFrame) -> "Neighbours":
        pairs = snapshot(to_undirected(get_edges_with_self_loops(records))).df
        is_edge = col("src") != col("dst")
        users = snapshot(
            add_reverse_edges(pairs)
            .groupBy(col("src").alias("user_id"))
            .agg(count_if(is_edge).alias("degree")),
            ends=F.sum("degree"),
        )
        return cls(
            users.df,
            pairs.filter(is_edge),
            users.count,
            (users.metrics["ends"] or 0) // 2,
        )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, with the smaller endpoint as ``src``."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.select(*endpoints).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` true for the original."""
    directions = (
        struct(
            col(src).alias("src"), col(dst).alias("dst"), lit(forward).alias("forward")
        )
        for src, dst, forward in (("src", "dst", True), ("dst", "src", False))
    )
    return edges.select(inline(array(*directions)))


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, value_count: int
) -> DataFrame:
    """Inner join ``values`` on both endpoints, adding its columns as ``src_*`` and ``dst_*``."""
    joined = edges
    for endpoint in ("src", "dst"):
        renamed = values.toDF(
            *(endpoint if c == "user_id" else f"{endpoint}_{c}" for c in values.columns)
        )
        joined = lookup_join(joined, renamed, endpoint, value_count, keys_from=edges)
    return joined
