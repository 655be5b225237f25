"""Hop distances and approximate reach in the follower graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from tallymark.operators.graph.blocks import BlockGraph, Inbox, Message
from tallymark.operators.graph.model import Graph
from tallymark.operators.graph.propagation import PropagationRule, propagate
from tallymark.operators.graph.runs import hashed, members, batch_runs, find_run_starts
from tallymark.sources.scratch import snapshot

# 2^10 HyperLogLog registers, for a standard error of 3.3%.
REACH_LOG2_REGISTERS = 10

# Sketches are sparse: each entry packs a register index, its rank, and a tag of extra hash bits.
# While few registers are in use, all distinct entries are kept to count small sets directly.
_RANK_BITS, _TAG_BITS, _FEW_REGISTERS = 6, 8, 32
_REGISTER_SHIFT = _RANK_BITS + _TAG_BITS
# Must differ from the partitioning seed, or hashes within a block would share their low bits.
_SEED = 7
# For block sizing: the cost of a link that sends a sketch, relative to one that sends a scalar.
_LINK_WEIGHT = 4
_MERGED_ENTRIES = 2_000_000


def find_most_followed_user(graph: Graph) -> int | None:
    """Return the most frequently listed user (smallest id on ties), or None for an empty graph."""
    top_row = graph.users.orderBy(desc("times_listed"), "user_id").first()
    return top_row and top_row["user_id"]


def compute_hop_distances(graph: Graph, origin: int | None) -> DataFrame:
    """Compute each user's shortest path length to ``origin`` as ``hops``, null if unreachable."""
    follower_rule = PropagationRule(
        values=("hops",),
        links=lambda edges: edges.select("dst", "src", lit(1)).toDF(
            "src", "dst", "hops_cost"
        ),
        final_up_to=graph.user_count,
    )
    initial_df = graph.users.select(
        "user_id", when(col("user_id") == origin, 0).alias("hops")
    )
    return propagate(initial_df, graph.edges, graph.edge_count, follower_rule).users


def approximate_reach(graph: Graph, steps: int = 3) -> DataFrame:
    """Compute ``reach_estimate``: the number of users within ``steps`` hops, self included.

    Each user sends a bounded sketch of its audience to the users it follows, so the cost scales
    with the edge count rather than audience size (HyperANF; Boldi, Rosa and Vigna, 2011).
    """
    if steps < 1:
        raise ValueError(f"at least one step is needed, not {steps}")
    size = _LINK_WEIGHT * (graph.user_count + graph.edge_count)
    with BlockGraph(graph.users.select("user_id"), graph.edges, size) as blocks:
        sketches = blocks.start(
            lambda inbox: _send_sketches(inbox, _init_sketches(inbox))
        )
        for _ in range(steps - 1):
            sketches = blocks.step(
                sketches,
                lambda inbox: _send_sketches(inbox, _merge_follower_sketches(inbox)),
            )
        return snapshot(
            blocks.step(
                sketches, _estimate_cardinalities, "user_id long, reach_estimate double"
            )
        ).df


def _init_sketches(inbox: Inbox) -> np.ndarray:
    """Build a singleton sketch per user, with its block-local index in the upper 32 bits."""
    hashes = hashed(inbox.get("users", 1)[0], _SEED)
    register = hashes >> _TAG_BITS & 2**REACH_LOG2_REGISTERS - 1
    tag = hashes & 2**_TAG_BITS - 1
    remaining_bits = hashes >> _TAG_BITS + REACH_LOG2_REGISTERS | 1 << 45
    rank = np.bitwise_count(remaining_bits ^ remaining_bits - 1).astype(np.int64)
    return (
        np.arange(len(hashes)) << 32
        | register << _REGISTER_SHIFT
        | rank << _TAG_BITS
        | tag
    )


def _send_sketches(inbox: Inbox, entries: np.ndarray) -> Iterator[Message]:
    yield Message(inbox.block, "held", [entries])
    sizes = np.bincount(entries >> 32, minlength=len(inbox.get("users", 1)[0]))
    yield from inbox.tell_lists(sizes, entries.astype(np.int32))


def _merge_follower_sketches(inbox: Inbox) -> np.ndarray:
    """Merge each user's sketch with its followers' sketches and return the resulting entries."""
    (merged,), (src, dst) = inbox.get("held", 1), inbox.get("links", 2)
    pending, pending_count, sender_offset = [], 0, 0
    for _, (sizes, entries) in inbox.parcels("told"):
        sender_bounds = np.array([sender_offset, sender_offset + len(sizes)], src.dtype)
        link_slice = slice(*np.searchsorted(src, sender_bounds))
        senders = src[link_slice] - sender_offset
        user_keys = dst[link_slice].astype(np.int64) << 32
        sender_offset += len(sizes)
        offsets = (np.cumsum(sizes) - sizes)[senders]
        sizes = sizes[senders]
        for batch in batch_runs(sizes, _MERGED_ENTRIES):
            received = entries[members(offsets[batch], sizes[batch])]
            pending.append(np.repeat(user_keys[batch], sizes[batch]) | received)
            pending_count += len(received)
            if pending_count > max(len(merged), _MERGED_ENTRIES):
                merged = _merge_entries([merged, *pending])
                pending = []
                pending_count = 0
    return _merge_entries([merged, *pending])


def _merge_entries(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(chunks)
    entries.sort()
    entries = entries[find_run_starts(entries)]
    is_max_rank = np.diff(entries >> _REGISTER_SHIFT, append=-1) != 0
    is_small = (np.bincount(entries[is_max_rank] >> 32) <= _FEW_REGISTERS)[
        entries >> 32
    ]
    entries[~is_small] &= -(2**_TAG_BITS)
    return entries[is_small | is_max_rank]


def _estimate_cardinalities(inbox: Inbox) -> pa.Table:
    """Estimate reach with the Ertl (2017) estimator, which needs no small-range correction."""
    (ids,), entries, num_registers = (
        inbox.get("users", 1),
        _merge_follower_sketches(inbox),
        2**REACH_LOG2_REGISTERS,
    )
    user_idx = entries >> 32
    rank = entries >> _TAG_BITS & 2**_RANK_BITS - 1
    used_registers = np.bincount(user_idx[find_run_starts(entries >> _REGISTER_SHIFT)])
    empty_ratio = 1 - used_registers / num_registers
    sigma = empty_ratio + sum(
        2.0 ** (k - 1) * empty_ratio**2**k for k in range(1, 2 * REACH_LOG2_REGISTERS)
    )
    estimate = (
        num_registers**2
        / math.log(4)
        / (num_registers * sigma + np.bincount(user_idx, 0.5**rank))
    )
    cardinalities = np.where(
        used_registers <= _FEW_REGISTERS, np.bincount(user_idx), estimate
    )
    return pa.table({"user_id": ids, "reach_estimate": cardinalities})
