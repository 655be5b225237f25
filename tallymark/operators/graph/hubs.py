"""Count two-hop paths through hubs without enumerating them.

A *hub* has high in-degree and out-degree, and the number of paths through it is their product.
However, users who follow the same hubs get the same path counts from them, as do candidates
followed by the same hubs. Both hub sets are encoded as bitmasks. Each mask of followed hubs is
looked up in an inverted index of candidate equivalence *classes*, and only its top-ranked
candidates are materialised as rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tallymark.operators.graph.hub_index import HubIndex
from tallymark.operators.graph.model import Graph
from tallymark.operators.layout import explode_range
from tallymark.operators.ranking import add_running_totals
from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import union_by_name
from tallymark.settings import HUB_PATHS, get_parallelism
from tallymark.sources.scratch import snapshot

# Scores each candidate in a DataFrame with ``via_count``, ``in_degree`` and ``marks``; NaN excludes
# it. More intermediaries or flags must never lower a score, and adding the same number of
# intermediaries to two candidates must preserve their order.
ScoreFunction = Callable[[pd.DataFrame], pd.Series]

_WORD_BITS = 63
# Caps the size of the masks carried with each id. Paths through smaller hubs are enumerated.
_MAX_HUBS = 16 * _WORD_BITS
# Number of masks and candidates compared per task.
_TASK_MASKS, _TASK_CANDIDATES = 20_000, 2_000_000


@dataclass(frozen=True)
class Hubs:
    """The hub ``ids``, and the graph's ``users`` with two hub bitmasks, one column per word.

    The ``followed`` columns encode the hubs the user follows, and ``following`` the hubs that
    follow the user. ANDing a user's ``followed`` with a candidate's ``following`` gives the hubs
    between them.
    """

    ids: list[int]
    users: DataFrame
    followed: list[str]
    following: list[str]

    @classmethod
    def of(cls, graph: Graph) -> "Hubs":
        path_count = greatest("in_degree", lit(1.0)) * col("out_degree")
        hubs = graph.users.where(path_count > HUB_PATHS.get(graph.users.sparkSession))
        ids = [
            row["user_id"]
            for row in hubs.orderBy(path_count.desc(), "user_id").take(_MAX_HUBS)
        ]
        if not ids:
            return cls(ids, graph.users, [], [])

        words = range(math.ceil(len(ids) / _WORD_BITS))
        followed = [f"followed{word}" for word in words]
        following = [f"following{word}" for word in words]
        bits = (
            _bits(graph.edges, ids, "src", "dst", followed),
            _bits(graph.edges, ids, "dst", "src", following),
        )
        users = (
            union_by_name(graph.users, *bits)
            .groupBy("user_id")
            .agg(
                *(F.max(name).alias(name) for name in ("out_degree", "in_degree")),
                *(
                    zeroifnull(bit_or(name)).alias(name)
                    for name in followed + following
                ),
            )
        )
        return cls(ids, snapshot(users).df, followed, following)

    def shortlists(
        self, exclusion_counts: DataFrame, k: int, merit: ScoreFunction
    ) -> DataFrame:
        """Return the pairs that could reach a user's top ``k`` through hub paths alone.

        ``exclusion_counts`` has the ``count`` of ineligible candidates per ``user_id``. The result
        has ``src`` with the hubs it follows, and ``dst`` with its ``in_degree`` and the hubs
        following it.
        """
        # In the worst case, the user and all of its ineligible candidates rank first.
        limit = (col("count") + 1 + k).alias("need")
        followers = self.users.where(_any_bit_set(self.followed)).join(
            exclusion_counts, "user_id"
        )
        followers = followers.select(col("user_id").alias("src"), *self.followed, limit)
        masks = snapshot(
            followers.groupBy(*self.followed).agg(F.max("need").alias("need"))
        )
        candidates = self.users.where(_any_bit_set(self.following)).select(
            col("user_id").alias("dst"), "in_degree", *self.following
        )

        # Block cross join: cogroup every mask bucket with every candidate bucket.
        num_rows = max(
            masks.count // _TASK_MASKS + 1,
            min(masks.count, get_parallelism(followers.sparkSession)),
        )
        num_cols = candidates.count() // _TASK_CANDIDATES + 1
        mask_side = _partition_and_replicate(
            masks.df, "row", num_rows, "column", num_cols
        )
        candidate_side = _partition_and_replicate(
            candidates, "column", num_cols, "row", num_rows
        )
        fields = ", ".join(
            f"{name} long" for name in (*masks.df.columns, *candidates.columns)
        )
        select_top = partial(
            _top_candidates_per_mask, self.followed, self.following, merit
        )
        top = mask_side.groupBy("row", "column").cogroup(
            candidate_side.groupBy("row", "column")
        )
        top = snapshot(
            top.applyInArrow(lambda a, b: select_top(a, b), f"{fields}, merit double")
        ).df

        ranked = add_running_totals(
            top, [desc("merit"), "dst"], self.followed, place=lit(1)
        )
        join_key = struct(*self.followed, "place").alias("slot")
        rankings = snapshot(
            ranked.where("place <= need").select(join_key, *candidates.columns)
        )
        exploded = explode_range(followers, "place", lit(1), col("need"))
        requests = exploded.select("src", *self.followed, join_key)
        size_bytes = 8 * (len(self.followed) + 2) * rankings.count
        joined = lookup_join(
            requests, rankings.df, "slot", rankings.count, payload_bytes=size_bytes
        )
        return joined.drop("slot")


def _bits(
    edges: DataFrame, ids: list[int], user_col: str, hub_col: str, mask_cols: list[str]
) -> DataFrame:
    """For each edge with a hub in ``hub_col``, return the other endpoint and the hub's bit."""
    id_to_index = map_from_arrays(
        lit(ids).cast("array<long>"), lit(list(range(len(ids))))
    )
    indexed = edges.where(col(hub_col).isin(ids)).withColumn(
        "number", id_to_index[col(hub_col)]
    )
    word = f"number div {_WORD_BITS}"
    bit = f"shiftleft(1L, number % {_WORD_BITS})"
    mask_exprs = (
        f"if({word} = {i}, {bit}, 0) AS {name}" for i, name in enumerate(mask_cols)
    )
    return indexed.selectExpr(f"{user_col} AS user_id", *mask_exprs)


def _any_bit_set(mask_cols: list[str]) -> Column:
    return reduce(or_, (col(name) != 0 for name in mask_cols))


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row into a ``bucket_col`` bucket and replicate it per ``replica_col`` value."""
    bucketed = df.withColumn(bucket_col, pmod(F.hash(*df.columns), lit(num_buckets)))
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _top_candidates_per_mask(
    followed: list[str],
    following: list[str],
    merit: ScoreFunction,
    masks: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    """Return the top ``need`` candidates for each mask, with their ``merit`` scores."""
    masks = masks.select([*followed, "need"])
    candidates = candidates.select(["dst", "in_degree", *following]).sort_by("dst")
    classes, class_idx = np.unique(
        _words(candidates, following), axis=0, return_inverse=True
    )
    degrees, degree_idx = np.unique(
        candidates["in_degree"].to_numpy(), return_inverse=True
    )
    counts = np.arange(
        np.bitwise_count(classes).sum(axis=1, dtype=int).max(initial=1) + 1
    )
    grid = pd.MultiIndex.from_product(
        [counts, degrees], names=["via_count", "in_degree"]
    )
    scores = merit(grid.to_frame().assign(marks=0)).to_numpy(float)
    scores = scores.reshape(len(counts), len(degrees))
    ranks = np.unique(-scores, return_inverse=True)[1].reshape(scores.shape)

    by_class = np.lexsort((ranks[1, degree_idx], class_idx))
    sizes = np.bincount(class_idx)
    starts = np.cumsum(sizes) - sizes
    index = HubIndex(
        classes, ranks, degree_idx[by_class[starts]], by_class[starts], len(candidates)
    )
    results = [np.zeros((3, 0), int)]
    for i, (mask, limit) in enumerate(
        zip(_words(masks, followed), masks["need"].to_numpy())
    ):
        # Only the top classes, ranked by their best member, can contain a top candidate.
        top_classes, via_counts = index.best(mask, limit)
        lengths = np.minimum(sizes[top_classes], limit)
        offsets = np.repeat(starts[top_classes] - np.cumsum(lengths) + lengths, lengths)
        members = by_class[offsets + np.arange(len(offsets))]
        via_counts = np.repeat(via_counts, lengths)
        top = np.argsort(
            ranks[via_counts, degree_idx[members]] * len(candidates) + members
        )[:limit]
        results.append(np.stack([np.full(len(top), i), members[top], via_counts[top]]))

    mask, member, via_counts = np.concatenate(results, axis=1)
    columns = [*masks.take(mask).columns, *candidates.take(member).columns]
    names = [*masks.column_names, *candidates.column_names, "merit"]
    return pa.table([*columns, scores[via_counts, degree_idx[member]]], names)


def _words(table: pa.Table, mask_cols: list[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in mask_cols])
