"""Graph cohesion measures: triangle counts, local clustering coefficients and the k-core."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, zeroifnull

from tallymark.operators.graph.blocks import BlockGraph, Inbox, Message
from tallymark.operators.graph.model import (
    Neighbours,
    join_endpoint_values,
    add_reverse_edges,
)
from tallymark.operators.graph.pace import FrontierMonitor
from tallymark.operators.graph.regions import (
    Regions,
    fits_one_region,
    link_offsets,
    settle_rest,
)
from tallymark.operators.graph.runs import members, batch_runs
from tallymark.operators.skew import RepeatedJoin
from tallymark.operators.stats import union_by_name
from tallymark.settings import BUCKET_PATHS
from tallymark.sources.scratch import Snapshot, snapshot

# For block sizing: the cost of an edge that carries a list, relative to one that carries a scalar.
_LINK_WEIGHT = 2


def count_triangles(graph: Neighbours) -> DataFrame:
    """Compute each user's ``neighbours`` and ``triangles`` counts and ``clustering`` coefficient.

    Each edge is stored only in the adjacency list of its lower-degree endpoint. With M edges, this
    bounds every list by sqrt(2M) regardless of degree skew. Each triangle is found exactly once,
    by intersecting the adjacency lists of an edge's endpoints.
    """
    size = graph.user_count + graph.pair_count
    limit = BUCKET_PATHS.get(graph.pairs.sparkSession)
    with BlockGraph(graph.users, graph.pairs, size) as blocks:
        degrees = blocks.start(lambda inbox: inbox.tell(*inbox.get("users", 2)))
        oriented_edges = blocks.step(degrees, _orient_by_degree, "src long, dst long")
        oriented_graph = BlockGraph(graph.users, oriented_edges, _LINK_WEIGHT * size)
    with oriented_graph as blocks:
        ids = blocks.start(lambda inbox: inbox.tell(*inbox.get("users", 1)))
        neighbour_lists = blocks.step(ids, _send_neighbour_lists)
        count_in_block = partial(_count_block_triangles, limit)
        partial_counts = snapshot(
            blocks.step(neighbour_lists, count_in_block, "user_id long, found long")
        ).df

    degree = F.max("degree")
    triangle_count = zeroifnull(F.sum("found"))
    return (
        union_by_name(graph.users, partial_counts)
        .groupBy("user_id")
        .agg(
            degree.alias("neighbours"),
            triangle_count.alias("triangles"),
            zeroifnull(try_divide(triangle_count, degree * (degree - 1.0) / 2)).alias(
                "clustering"
            ),
        )
    )


def _orient_by_degree(inbox: Inbox) -> pa.Table:
    """Orient each edge from higher to lower degree, or from the larger id on a tie."""
    (ids, degrees), (src_ids, src_degrees) = inbox.get("users", 2), inbox.get("told", 2)
    src, dst = inbox.get("links", 2)
    src_is_higher = src_degrees[src] > degrees[dst]
    src = src_ids[src]
    dst = ids[dst]
    return pa.table(
        {
            "src": np.where(src_is_higher, src, dst),
            "dst": np.where(src_is_higher, dst, src),
        }
    )


def _send_neighbour_lists(inbox: Inbox) -> Iterator[Message]:
    """Send each user's list of higher-ranked neighbours to its lower-ranked neighbours."""
    (ids,), (higher_ids,) = inbox.get("users", 1), inbox.get("told", 1)
    src, dst = inbox.get("links", 2)
    yield Message(inbox.block, "higher", [higher_ids])
    yield from inbox.tell_lists(
        np.bincount(dst, minlength=len(ids)), higher_ids[src[np.argsort(dst)]]
    )


def _count_block_triangles(limit: int, inbox: Inbox) -> pa.Table:
    """Count, per user, the triangles whose lowest-ranked node is in this block, as ``found``."""
    (ids,), (higher_ids,) = inbox.get("users", 1), inbox.get("higher", 1)
    src, dst = (endpoint.astype(np.int64) for endpoint in inbox.get("links", 2))
    higher_index = pd.Index(higher_ids)
    edge_index = pd.Index(src << 32 | dst)
    counts = np.zeros(len(higher_ids) + len(ids), np.int64)
    src_offset = 0
    for _, (sizes, neighbours) in inbox.parcels("told"):
        edge_slice = slice(*np.searchsorted(src, [src_offset, src_offset + len(sizes)]))
        src_positions = src[edge_slice] - src_offset
        neighbours = higher_index.get_indexer(neighbours)
        src_offset += len(sizes)
        starts, sizes = (np.cumsum(sizes) - sizes)[src_positions], sizes[src_positions]
        for batch in batch_runs(sizes, limit):
            first, second = (
                np.repeat(endpoint[edge_slice][batch], sizes[batch])
                for endpoint in (dst, src)
            )
            third = neighbours[members(starts[batch], sizes[batch])]
            is_triangle = edge_index.get_indexer(third << 32 | first) >= 0
            for nodes in (len(higher_ids) + first, second, third):
                np.add.at(counts, nodes[is_triangle], 1)
    return pa.table({"user_id": np.append(higher_ids, ids), "found": counts}).filter(
        counts > 0
    )


def find_k_core(graph: Neighbours, k: int = 10) -> DataFrame:
    """Find the k-core: the largest set of users who all have at least ``k`` ``core_neighbours``.

    Users with degree below ``k`` are iteratively removed (peeled). Only newly removed users notify
    their neighbours, so each edge carries at most two messages over the whole run. If convergence
    is slow, each region is peeled to a local fixed point before regions exchange updates.
    """
    is_below_k = col("degree") < k
    below_k_count = count_if(is_below_k)

    def peel_once(candidates: Snapshot, neighbours: RepeatedJoin) -> Snapshot:
        removed = candidates.df.where(is_below_k).select(col("user_id").alias("src"))
        removed_edges = neighbours.join(removed, candidates.metrics["weak"]).toDF(
            "lost", "user_id"
        )
        updated_degrees = (
            union_by_name(candidates.df.where(~is_below_k), removed_edges)
            .groupBy("user_id")
            .agg((F.max("degree") - count("lost")).alias("degree"))
        )
        return snapshot(
            updated_degrees.dropna(), replacing=candidates, weak=below_k_count
        )

    spark = graph.pairs.sparkSession
    candidates, monitor = snapshot(graph.users, weak=below_k_count), FrontierMonitor(
        graph.user_count
    )
    monitor.record(candidates.metrics["weak"])
    is_small = fits_one_region(spark, 2 * graph.pair_count)
    peel_locally = partial(_peel_region, k)
    with RepeatedJoin(
        add_reverse_edges(graph.pairs).drop("forward"), "src"
    ) as neighbours:
        while candidates.metrics["weak"] and not monitor.has_stalled(is_small):
            candidates = peel_once(candidates, neighbours)
            monitor.record(candidates.metrics["weak"])
    if candidates.metrics["weak"]:
        remaining_pairs = snapshot(
            join_endpoint_values(
                graph.pairs, candidates.df.select("user_id"), candidates.count
            )
        )
        links = add_reverse_edges(remaining_pairs.df).drop("forward")
        link_count = 2 * remaining_pairs.count
        if fits_one_region(spark, link_count):
            candidates = snapshot(
                settle_rest(candidates.df, links, link_count, peel_locally),
                replacing=candidates,
            )
        else:
            regions = Regions.of(links)
            with RepeatedJoin(regions.outer, "src") as neighbours:
                while candidates.metrics["weak"]:
                    peeled = regions.settle(candidates.df, is_below_k, peel_locally)
                    candidates = peel_once(
                        snapshot(peeled, replacing=candidates, weak=below_k_count),
                        neighbours,
                    )
    return candidates.df.where(~is_below_k).withColumnRenamed(
        "degree", "core_neighbours"
    )


def _peel_region(k: int, users: pa.Table, links: pa.Table) -> pa.Table:
    """Iteratively peel users with degree below ``k`` in a region; return all updated degrees."""
    degrees = users["degree"].to_pylist()
    targets = links["dst"].to_numpy()
    offsets = link_offsets(links, len(users))
    removal_queue = [user for user, degree in enumerate(degrees) if degree < k]
    for user in removal_queue:
        for neighbour in targets[offsets[user] : offsets[user + 1]].tolist():
            degrees[neighbour] -= 1
            if degrees[neighbour] == k - 1:
                removal_queue.append(neighbour)
    return pa.table([users["user_id"], degrees], schema=users.schema)
