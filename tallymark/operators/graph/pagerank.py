"""PageRank."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from tallymark.operators.graph.blocks import BlockGraph, Inbox, Message
from tallymark.operators.graph.model import Graph
from tallymark.sources.scratch import snapshot

# Maximum number of iterations recomputed after an executor is lost.
_CHECKPOINT_INTERVAL = 5


def pagerank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each user's ``score`` after a fixed number of iterations from uniform scores.

    Each user sends a ``damping`` fraction of its score to the users it follows. The remainder, and
    the full score of dangling users (who follow no one), is spread evenly, so the scores sum to 1.
    """
    count = graph.user_count
    if iterations < 1 or not graph.edge_count:
        return graph.users.select(
            "user_id", try_divide(lit(1), lit(count)).alias("score")
        )

    def build_result(inbox: Inbox) -> pa.Table:
        return pa.table(
            {
                "user_id": inbox.get("users", 1)[0],
                "score": _compute_scores(count, inbox),
            }
        )

    users = graph.users.select("user_id", "out_degree")
    send = partial(_send_contributions, damping)
    with BlockGraph(users, graph.edges, count + graph.edge_count) as blocks:
        messages, checkpoint = blocks.start(lambda inbox: send(inbox, 1 / count)), None
        for iteration in range(1, iterations):
            if iteration % _CHECKPOINT_INTERVAL == 0:
                checkpoint = snapshot(messages, replacing=checkpoint)
                messages = checkpoint.df
            messages = blocks.step(
                messages, lambda inbox: send(inbox, _compute_scores(count, inbox))
            )
        scores = blocks.step(messages, build_result, "user_id long, score double")
        return snapshot(scores, replacing=checkpoint).df


def _send_contributions(
    damping: float, inbox: Inbox, scores: np.ndarray | float
) -> Iterator[Message]:
    """Send each user's contribution along its outgoing edges, and the total to every block."""
    _, out_degree = inbox.get("users", 2)
    damped_scores = damping * scores * (out_degree > 0)
    yield from inbox.tell(damped_scores / np.maximum(out_degree, 1))
    total = damped_scores.sum(keepdims=True)
    yield from (Message(block, "passed", [total]) for block in range(inbox.count))


def _compute_scores(user_count: int, inbox: Inbox) -> np.ndarray:
    (ids,), (src, dst) = inbox.get("users", 1), inbox.get("links", 2)
    (contributions,), (block_totals,) = inbox.get("told", 1), inbox.get("passed", 1)
    return (
        np.bincount(dst, contributions[src], len(ids))
        + (1 - block_totals.sum()) / user_count
    )
