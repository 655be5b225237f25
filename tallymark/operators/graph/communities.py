"""Louvain community detection (Blondel et al., 2008) with synchronous node updates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallymark.operators.graph.blocks import BlockGraph, Inbox, Message, sum_metric
from tallymark.operators.graph.groups import resolve_labels, assign_group_ids
from tallymark.operators.graph.model import Neighbours
from tallymark.operators.graph.runs import hashed, find_run_starts, sum_by_key
from tallymark.sources.scratch import Snapshot, snapshot

_MAX_STALLS = 2


def detect_communities(graph: Neighbours, tolerance: float = 0.05) -> DataFrame:
    """Assign each user a ``community_id``, the smallest user id in its community.

    Nodes move to the neighbouring community with the highest modularity gain, then each community
    is collapsed into one node of a smaller graph. This repeats while the relative gain exceeds
    ``tolerance``. Moves only follow edges, so no community spans two connected components. The
    result is deterministic.
    """
    nodes = graph.users.where(col("degree") > 0)
    pairs = graph.pairs.select("src", "dst", lit(1).cast("long").alias("weight"))
    size = graph.user_count + 2 * graph.pair_count
    levels = []
    cumulative_gain = 0.0
    community_edges = None
    while graph.pair_count:
        with BlockGraph(
            nodes, pairs.union(pairs.select("dst", "src", "weight")), size
        ) as blocks:
            labels, gain = _move_nodes(
                blocks, 2 * graph.pair_count, cumulative_gain, tolerance
            )
            assignments = blocks.step(
                labels.df, _members, "user_id long, strength long, label long"
            )
            levels.append(snapshot(assignments))
            cumulative_gain += gain
            if gain <= tolerance * cumulative_gain:
                break
            community_edges = snapshot(
                _aggregate_community_edges(blocks, labels.df), replacing=community_edges
            )
            labels.release()
        communities = snapshot(
            levels[-1].df.groupBy("label").agg(F.sum("strength").alias("strength"))
        )
        nodes = communities.df.toDF("user_id", "strength")
        pairs = community_edges.df
        size = communities.count + 2 * community_edges.count
    return assign_group_ids(resolve_labels(graph.users, levels), "community").drop(
        "community_size"
    )


def _move_nodes(
    blocks: BlockGraph, total: int, cumulative_gain: float, tolerance: float
) -> tuple[Snapshot, float]:
    """Run the local moving phase; return the best labels and the modularity gain over singletons."""
    singletons = blocks.start(
        lambda inbox: _send_labels_and_strengths(inbox, inbox.get("users", 1)[0])
    )
    state = best_state = snapshot(singletons)
    best_gain, stalls, sweeps = 0.0, 0, 0
    while stalls < _MAX_STALLS:
        # The gain reported by a sweep is that of its input labels, not its output.
        next_state = snapshot(
            _run_sweep(state.df, blocks, total, sweeps),
            gain=sum_metric(0) / total,
            within_reach=2 * sum_metric(1) / total,
        )
        gain = next_state.metrics["gain"]
        min_improvement = tolerance * (cumulative_gain + max(gain, best_gain))
        if sweeps and gain <= best_gain + min_improvement:
            stalls += 1
        if gain > best_gain:
            best_state, state, best_gain = state, best_state, gain
        if state is not best_state:
            state.release()
        state, sweeps = next_state, sweeps + 1
        if next_state.metrics["within_reach"] <= min_improvement:
            break
    state.release()
    return best_state, best_gain


def _run_sweep(
    state: DataFrame, blocks: BlockGraph, total: int, sweep_index: int
) -> DataFrame:
    """Run one iteration in which each node keeps its community or moves to a neighbouring one."""
    single_row = state.sparkSession.range(1, numPartitions=1)
    seed = single_row.select(xxhash64(lit(str(sweep_index)))).first()[0]
    candidates = blocks.step(blocks.run(state, _sum_volumes), _offer)
    return blocks.step(candidates, partial(_choose_communities, total, seed))


def _send_labels_and_strengths(
    inbox: Inbox, labels: np.ndarray, *metrics: float
) -> Iterator[Message]:
    """Carry ``labels`` forward, and send each label's partial strength sum to its owning block."""
    yield Message(inbox.block, "labels", [labels], metrics)
    unique_labels, partial_volumes = sum_by_key(labels, inbox.get("users", 2)[1])
    yield from inbox.scatter("shares", unique_labels, unique_labels, partial_volumes)


def _sum_volumes(inbox: Inbox) -> Iterator[Message]:
    """Sum each community's volume (total member strength) and send it to contributing blocks."""
    yield Message(inbox.block, "labels", inbox.get("labels", 1))
    labels, volumes = sum_by_key(*inbox.get("shares", 2))
    for block, (requested_labels, _) in inbox.parcels("shares"):
        yield Message(
            block, "volumes", [volumes[np.searchsorted(labels, requested_labels)]]
        )


def _offer(inbox: Inbox) -> Iterator[Message]:
    """Send each node's community label and volume to its neighbours."""
    (labels,), (received_volumes,) = inbox.get("labels", 1), inbox.get("volumes", 1)
    unique_labels, codes = np.unique(labels, return_inverse=True)
    volumes = np.empty_like(received_volumes)
    volumes[np.argsort(inbox.block_of(unique_labels), kind="stable")] = received_volumes
    yield Message(inbox.block, "labels", [labels, volumes[codes]])
    yield from inbox.tell(labels, volumes[codes])


def _choose_communities(total: int, seed: int, inbox: Inbox) -> Iterator[Message]:
    """Choose each node's community, scoring candidates by actual minus expected edge weight."""
    (ids, strength), (src, dst, weight) = inbox.get("users", 2), inbox.get("links", 3)
    (label, volume), (src_labels, src_volumes) = inbox.get("labels", 2), inbox.get(
        "told", 2
    )
    codes, labels = pd.factorize(np.concatenate([src_labels, label]))
    volumes = np.empty_like(labels)
    volumes[codes] = np.concatenate([src_volumes, volume])

    # Add a zero-weight edge to each node's current community so that it is always a candidate.
    current_codes = codes[len(src_labels) :]
    neighbour_keys = dst.astype(np.int64) << 32 | codes[src]
    current_keys = np.arange(len(ids)) << 32 | current_codes
    candidate_keys, candidate_weight = sum_by_key(
        np.append(neighbour_keys, current_keys),
        np.append(weight, np.zeros_like(current_codes)),
    )
    node = candidate_keys >> 32
    code = candidate_keys & 0xFFFFFFFF
    is_current = code == current_codes[node]
    score = candidate_weight - strength[node] * (
        (volumes[code] - is_current * strength[node]) / total
    )

    # Break ties deterministically with a tiny jitter derived from the label's hash.
    jittered_score = score + (hashed(labels) * 1e-27)[code]
    best = np.flatnonzero(
        jittered_score
        == np.maximum.reduceat(jittered_score, find_run_starts(node))[node]
    )
    best = best[find_run_starts(node[best])]
    best_label = labels[code[best]]
    best_volume = volumes[code[best]]
    improvement = score[best] - score[is_current]

    # Restrict moves to avoid oscillation: if all were applied, neighbours would keep swapping.
    to_larger = (best_volume > volume) | (
        (best_volume == volume) & (best_label > label)
    )
    is_sampled = (volume > strength) & (hashed(ids, seed) < 0)
    new_labels = np.where(
        (improvement > 0) & (to_larger | is_sampled), best_label, label
    )
    return _send_labels_and_strengths(
        inbox, new_labels, score[is_current].sum(), improvement.sum()
    )


def _members(inbox: Inbox) -> pa.Table:
    columns = [*inbox.get("users", 2), *inbox.get("labels", 1)]
    return pa.table(columns, ["user_id", "strength", "label"])


def _aggregate_community_edges(blocks: BlockGraph, labels: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent communities, with the total ``weight`` between them."""

    def sum_edge_weights(
        src: np.ndarray, dst: np.ndarray, weight: np.ndarray
    ) -> list[np.ndarray]:
        codes, ids = pd.factorize(np.append(src, dst), sort=True)
        edge_keys, weight = sum_by_key(
            codes[: len(src)] << 32 | codes[len(src) :], weight
        )
        return [ids[edge_keys >> 32], ids[edge_keys & 0xFFFFFFFF], weight]

    def send_labels(inbox: Inbox) -> list[Message]:
        local_labels = inbox.get("labels", 1)
        return [
            Message(inbox.block, "labels", local_labels),
            *inbox.tell(*local_labels),
        ]

    def relabel_edges(inbox: Inbox) -> Iterator[Message]:
        src, dst, weight = inbox.get("links", 3)
        src, dst = inbox.get("told", 1)[0][src], inbox.get("labels", 1)[0][dst]
        src, dst, weight = sum_edge_weights(
            *(column[src < dst] for column in (src, dst, weight))
        )
        return inbox.scatter("pairs", src + dst, src, dst, weight)

    def merge_edges(inbox: Inbox) -> pa.Table:
        return pa.table(
            sum_edge_weights(*inbox.get("pairs", 3)), ["src", "dst", "weight"]
        )

    label_messages = blocks.step(labels, send_labels)
    return blocks.run(
        blocks.step(label_messages, relabel_edges),
        merge_edges,
        "src long, dst long, weight long",
    )
