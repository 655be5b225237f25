"""Propagate values along edges until every user converges to the minimum that can reach it."""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, lit, when

from tallymark.operators.graph.blocks import BlockGraph, Inbox, Message, sum_metric
from tallymark.operators.graph.model import join_endpoint_values
from tallymark.operators.graph.pace import FrontierMonitor
from tallymark.operators.graph.regions import (
    Regions,
    fits_one_region,
    link_offsets,
    settle_rest,
)
from tallymark.operators.skew import RepeatedJoin
from tallymark.operators.stats import union_by_name
from tallymark.sources.scratch import Snapshot, snapshot

# Null sentinel for NumPy arrays. As the maximum int64, it can never lower another value.
_NO_VALUE = 2**63 - 1


@dataclass(frozen=True)
class PropagationRule:
    """Defines how the columns in ``values`` are propagated.

    ``links`` maps each edge to ``links_per_edge`` links from sender ``src`` to receiver ``dst``.
    A link's ``<value>_cost`` column is added to that value, or is null if the link does not
    propagate it. A value of at most ``final_up_to`` cannot be lowered by a path with more edges.
    """

    values: Sequence[str]
    links: Callable[[DataFrame], DataFrame]
    final_up_to: int
    links_per_edge: int = 1


class PropagationResult(NamedTuple):
    """The converged ``users``, the remaining ``edges``, and whether the region fallback ran."""

    users: DataFrame
    edges: DataFrame
    is_deep: bool


def propagate(
    users: DataFrame,
    edges: DataFrame,
    edge_count: int,
    rule: PropagationRule,
    is_deep: bool = False,
) -> PropagationResult:
    """Propagate the values of ``users`` along ``edges`` (``edge_count`` rows) until convergence.

    Only users whose values just decreased send messages. Whenever most users are final, they and
    their edges are pruned so that later iterations process few rows. Falls back to processing by
    region once the frontier stops shrinking, or immediately if ``is_deep`` is set.
    """
    has_value = reduce(or_, map(isnotnull, rule.values))
    state = snapshot(users.withColumn("changed", has_value), **_progress_metrics(rule))
    finalized_dfs, monitor, link_count = (
        [],
        FrontierMonitor(state.count),
        rule.links_per_edge * edge_count,
    )
    monitor.record(state.metrics["changed"])

    def is_small() -> bool:
        return fits_one_region(users.sparkSession, link_count)

    def should_use_supersteps(progress: Snapshot) -> bool:
        return bool(progress.metrics["changed"]) and not (
            is_deep or monitor.has_stalled(is_small())
        )

    def should_continue(progress: Snapshot) -> bool:
        return (
            should_use_supersteps(progress)
            and 4 * progress.metrics["done"] <= 3 * state.count
        )

    while should_use_supersteps(state):
        if should_continue(state):
            state = _run_supersteps(
                state, rule.links(edges), link_count, rule, monitor, should_continue
            )
        if state.metrics["changed"] and state.metrics["done"]:
            finalized_dfs.append(state.df.filter(_is_done(rule)))
            state = snapshot(
                state.df.filter(~_is_done(rule)), **_progress_metrics(rule)
            )
            remaining_edges = snapshot(
                join_endpoint_values(edges, state.df.select("user_id"), state.count)
            )
            edges, link_count = (
                remaining_edges.df,
                rule.links_per_edge * remaining_edges.count,
            )

    needs_fallback = bool(state.metrics["changed"])
    if needs_fallback and is_small():
        converged_df = settle_rest(
            state.df, rule.links(edges), link_count, partial(_run_dijkstra, rule.values)
        )
        state = snapshot(converged_df, replacing=state)
    elif needs_fallback:
        state = _propagate_by_region(state, Regions.of(rule.links(edges)), rule)
    return PropagationResult(
        union_by_name(state.df, *finalized_dfs).drop("changed"), edges, needs_fallback
    )


def _run_supersteps(
    state: Snapshot,
    links: DataFrame,
    link_count: int,
    rule: PropagationRule,
    monitor: FrontierMonitor,
    should_continue: Callable[[Snapshot], bool],
) -> Snapshot:
    """Propagate updates one hop per superstep until ``should_continue`` returns false."""
    names, width = rule.values, len(rule.values)
    value_cols = (coalesce(name, lit(_NO_VALUE)).alias(name) for name in names)
    cost_cols = (coalesce(f"{name}_cost", lit(-1)).alias(name) for name in names)
    users = state.df.select("user_id", "changed", *value_cols)

    def init_state(inbox: Inbox) -> list[Message]:
        return [Message(inbox.block, "state", inbox.get("users", 2 + width)[1:])]

    def send_updates(inbox: Inbox) -> Iterator[Message]:
        changed, *current = inbox.get("state", 1 + width)
        yield Message(inbox.block, "held", current)
        updates = (np.where(changed, value, _NO_VALUE) for value in current)
        yield from inbox.tell(*updates, missing=_NO_VALUE)

    def to_arrow_table(inbox: Inbox) -> pa.Table:
        (ids,), (changed, *current) = inbox.get("users", 1), inbox.get(
            "state", 1 + width
        )
        nullable_values = (
            pa.array(value, mask=value == _NO_VALUE) for value in current
        )
        return pa.table(
            [ids, changed.astype(bool), *nullable_values],
            ["user_id", "changed", *names],
        )

    with BlockGraph(
        users, links.select("src", "dst", *cost_cols), state.count + link_count
    ) as blocks:
        checkpoint, apply_updates = None, partial(
            _apply_updates, width, rule.final_up_to
        )
        while not checkpoint or should_continue(checkpoint):
            messages_df = blocks.step(
                checkpoint.df if checkpoint else blocks.start(init_state), send_updates
            )
            updated_df = blocks.step(messages_df, apply_updates)
            checkpoint = snapshot(
                updated_df,
                replacing=checkpoint,
                changed=sum_metric(0),
                done=sum_metric(1),
            )
            monitor.record(int(checkpoint.metrics["changed"]))
        rows_df = blocks.step(
            checkpoint.df, to_arrow_table, users.schema.simpleString()
        )
        typed_df = rows_df.select(
            *(col(name).cast(dtype) for name, dtype in state.df.dtypes)
        )
        new_state = snapshot(typed_df, replacing=checkpoint, **_progress_metrics(rule))
    state.release()
    return new_state


def _apply_updates(width: int, final_up_to: int, inbox: Inbox) -> list[Message]:
    """Merge incoming values into a block by minimum, and count changed and finalized users."""
    current, (src, dst, *costs) = inbox.get("held", width), inbox.get(
        "links", 2 + width
    )
    updated = np.array(current)
    for value, received, cost in zip(updated, inbox.get("told", width), costs):
        src_values = received[src]
        is_propagated = (src_values != _NO_VALUE) & (cost >= 0)
        np.minimum.at(
            value, dst[is_propagated], src_values[is_propagated] + cost[is_propagated]
        )
    changed = (updated != current).any(axis=0)
    done = (updated <= final_up_to).all(axis=0) & ~changed
    return [
        Message(inbox.block, "state", [changed, *updated], [changed.sum(), done.sum()])
    ]


def _propagate_by_region(
    state: Snapshot, regions: Regions, rule: PropagationRule
) -> Snapshot:
    with RepeatedJoin(regions.outer, "src") as links:
        while state.metrics["changed"]:
            solved_df = regions.settle(
                state.df, col("changed"), partial(_run_dijkstra, rule.values)
            )
            state = snapshot(solved_df, replacing=state, **_progress_metrics(rule))
            state = snapshot(
                _run_superstep(state, links, rule),
                replacing=state,
                **_progress_metrics(rule),
            )
    return state


def _run_dijkstra(names: Sequence[str], users: pa.Table, links: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one region, starting from users whose values just changed."""
    state = users.to_pydict()
    targets = links["dst"].to_pylist()
    offsets = link_offsets(links, len(users))
    sources = [user for user, changed in enumerate(state["changed"]) if changed]
    for name in names:
        values, costs = state[name], links[f"{name}_cost"].to_pylist()
        queue = sorted(
            (values[user], user) for user in sources if values[user] is not None
        )
        while queue:
            value, user = heapq.heappop(queue)
            if value > values[user]:
                continue
            for link in range(offsets[user], offsets[user + 1]):
                target, cost = targets[link], costs[link]
                current = math.inf if values[target] is None else values[target]
                if cost is not None and value + cost < current:
                    values[target], state["changed"][target] = value + cost, True
                    heapq.heappush(queue, (value + cost, target))
    return pa.table(state, users.schema)


def _run_superstep(
    state: Snapshot, links: RepeatedJoin, rule: PropagationRule
) -> DataFrame:
    frontier_df = state.df.filter("changed").select(
        col("user_id").alias("src"), *rule.values
    )
    messages_df = links.join(frontier_df, state.metrics["changed"]).select(
        col("dst").alias("user_id"),
        *((col(name) + col(f"{name}_cost")).alias(name) for name in rule.values),
    )
    is_state_row = isnotnull("changed")
    decreased = (
        ~F.min(name).eqNullSafe(F.min(when(is_state_row, col(name))))
        for name in rule.values
    )
    return (
        union_by_name(state.df, messages_df)
        .groupBy("user_id")
        .agg(
            *(F.min(name).alias(name) for name in rule.values),
            when(bool_or(is_state_row), reduce(or_, decreased)).alias("changed"),
        )
        .filter(is_state_row)
    )


def _is_done(rule: PropagationRule) -> Column:
    is_final = reduce(and_, (col(name) <= rule.final_up_to for name in rule.values))
    return is_final.eqNullSafe(True) & ~col("changed")


def _progress_metrics(rule: PropagationRule) -> dict[str, Column]:
    return {"changed": count_if("changed"), "done": count_if(_is_done(rule))}
