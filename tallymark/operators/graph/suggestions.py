"""Follow recommendations based on two-hop (friend-of-friend) paths.

Two-hop paths far outnumber edges, so they are never materialized as rows. Users are partitioned
into blocks, and each user's adjacency list is sent once to every block containing a follower.
Each block counts candidates and keeps the top k, one bucket of users at a time. A *heavy* (skewed)
user, who could overflow a bucket alone, is partitioned by candidate. Lists that are too expensive
to traverse are handled by :mod:`~tallymark.operators.graph.hubs`. The result is exact.

Replicating the lists is the largest shuffle. More blocks mean more copies, up to one per edge,
so each message stores a candidate only once and includes in-degrees only when requested.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymark.operators.graph.blocks import Exchange, Inbox, Message
from tallymark.operators.graph.hubs import Hubs, ScoreFunction
from tallymark.operators.graph.model import Graph
from tallymark.operators.graph.runs import members, batch_runs, find_run_starts
from tallymark.operators.ranking import top_k
from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import union_by_name
from tallymark.settings import BUCKET_PATHS
from tallymark.sources.scratch import Snapshot, snapshot

# Bit flag for a pair that must not be suggested, such as an existing follow.
EXCLUDED = 1 << 29

# Bit flags: a follow edge, an edge still to be expanded, a single path, and a heavy user's pair.
_FOLLOWED, _WALKED, _PATH, _HEAVY = (1 << bit for bit in range(30, 34))
# When detecting heavy users, shorter adjacency lists are rounded up to this length.
_SHORT_LIST = 100
# Paths are expanded one bucket at a time, so this many count as one pair for block sizing.
_PATHS_PER_PAIR = 12
_LONG_COLUMNS = (
    "ranking",
    "user_id",
    "place",
    "suggested_id",
    "via_count",
    "in_degree",
    "marks",
)
_CANDIDATE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _LONG_COLUMNS), "merit double"]
)


def by_go_betweens(candidates: pd.DataFrame) -> pd.Series:
    """Score candidates by their number of intermediaries, NaN if none (a :data:`ScoreFunction`)."""
    return candidates["via_count"].where(candidates["via_count"] > 0)


def suggest(graph: Graph, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` candidates by ``via_count``."""
    top_df = rank_candidates(graph, k, [by_go_betweens], in_degrees=False)
    return top_df.select("user_id", "place", "suggested_id", "via_count")


def get_top_candidates(
    graph: Graph,
    k: int,
    score_fn: ScoreFunction,
    flagged_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` candidates by ``score_fn``, breaking ties by smallest id.

    ``flagged_pairs`` (``src``, ``dst`` and low-bit flags in ``marks``) are also candidates, unless
    they are flagged ``EXCLUDED``.
    """
    return rank_candidates(graph, k, [score_fn], flagged_pairs).drop("ranking")


def rank_candidates(
    graph: Graph,
    k: int,
    score_fns: Sequence[ScoreFunction],
    flagged_pairs: DataFrame | None = None,
    in_degrees: bool = True,
) -> DataFrame:
    """Compute :func:`get_top_candidates` for each of ``score_fns``, counting paths only once.

    The ``ranking`` column is the index of the score function. If ``in_degrees`` is false, the
    result has no ``in_degree`` column and no score function may depend on it.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    spark = graph.edges.sparkSession
    hubs = Hubs.of(graph)
    is_hub = col("user_id").isin(hubs.ids)
    traversal = _Walk(len(hubs.followed), BUCKET_PATHS.get(spark), k, score_fns)
    heavy_users = _find_heavy_users(graph, hubs, traversal.limit)
    pairs_df = _pairs(graph, hubs, heavy_users, traversal, flagged_pairs)

    path_count = zeroifnull(F.sum(col("in_degree") * col("out_degree")))
    size = graph.users.where(~is_hub).agg(path_count).first()[0] // _PATHS_PER_PAIR
    size += graph.user_count + graph.edge_count + heavy_users.metrics["load"]
    exchange = Exchange(
        spark, size + (0 if flagged_pairs is None else flagged_pairs.count())
    )
    in_degree = col("in_degree") if in_degrees else lit(0).cast("byte")
    users_df = hubs.users.select(
        "user_id", in_degree.alias("in_degree"), *hubs.following
    )
    partitioned_df = exchange.deal(users_df, "user_id", "users").union(
        exchange.deal(pairs_df, "dst", "pairs")
    )
    enriched_df = exchange.run(partitioned_df, traversal.describe)

    top_df = exchange.stream(
        exchange.run(enriched_df, traversal.send_lists),
        traversal.count,
        _CANDIDATE_SCHEMA,
    )
    if heavy_users.count:
        partial_df = exchange.stream(
            exchange.run(enriched_df, traversal.divide_heavy),
            traversal.count,
            _CANDIDATE_SCHEMA,
        )
        order = [desc("merit"), "suggested_id"]
        top_df = union_by_name(
            top_df, top_k(partial_df.drop("place"), k, order, ["ranking", "user_id"])
        )
    top_df = top_df.withColumn("place", col("place").cast("int"))
    return top_df if in_degrees else top_df.drop("in_degree")


def _find_heavy_users(graph: Graph, hubs: Hubs, max_load: int) -> Snapshot:
    """Find each ``src`` whose ``load``, a bound on paths and neighbours, exceeds ``max_load``."""
    user_id = col("user_id")
    out_degree = col("out_degree")
    long_lists = snapshot(
        graph.users.where((out_degree > _SHORT_LIST) & ~user_id.isin(hubs.ids)).select(
            user_id.alias("dst"), (out_degree - _SHORT_LIST).alias("load")
        ),
        load=zeroifnull(F.sum("load")),
    )
    base_load_df = hubs.users.withColumn(
        "load", (_SHORT_LIST + 1) * out_degree + col("in_degree")
    )
    base_load_df = base_load_df.where(
        col("load") + long_lists.metrics["load"] > max_load
    )
    excess_load_df = lookup_join(graph.edges, long_lists.df, "dst", long_lists.count)
    loads_df = (
        union_by_name(
            base_load_df.select(user_id.alias("src"), "load", *hubs.followed),
            excess_load_df,
        )
        .groupBy("src")
        .agg(
            F.sum("load").alias("load"),
            *(F.max(name).alias(name) for name in hubs.followed),
        )
    )
    total_load = zeroifnull(F.sum("load"))
    return snapshot(
        loads_df.where(col("load") > max_load), replacing=long_lists, load=total_load
    )


def _pairs(
    graph: Graph,
    hubs: Hubs,
    heavy_users: Snapshot,
    traversal: "_Walk",
    flagged_pairs: DataFrame | None,
) -> DataFrame:
    """Union the follow edges, ``flagged_pairs`` and the hub shortlists.

    Bitmasks of the hubs a user follows are attached to its shortlist pairs, and to every pair of
    a heavy user.
    """
    edge_flags = when(col("dst").isin(hubs.ids), _FOLLOWED).otherwise(
        _FOLLOWED | _WALKED
    )
    pair_dfs = [
        graph.edges.withColumn("marks", edge_flags),
        *([] if flagged_pairs is None else [flagged_pairs]),
    ]
    if hubs.ids:
        exclusions_df = graph.users.select("user_id", "out_degree")
        if flagged_pairs is not None:
            exclusions_df = exclusions_df.union(
                flagged_pairs.where(col("marks") >= EXCLUDED).select("src", lit(1))
            )
        excluded_counts = exclusions_df.groupBy("user_id").agg(
            F.sum("out_degree").alias("count")
        )
        pair_dfs += [
            snapshot(hubs.shortlists(excluded_counts, traversal.k, score_fn)).df
            for score_fn in traversal.merits
        ]

    heavy_df = heavy_users.df.select(
        "src", struct("load", *hubs.followed).alias("heavy")
    )
    joined_df = lookup_join(
        union_by_name(*pair_dfs), heavy_df, "src", heavy_users.count, "left"
    )
    flags = zeroifnull("marks") + when(isnull("heavy"), 0).otherwise(_HEAVY)
    masks = (
        coalesce(name, f"heavy.{name}", lit(0)).alias(name) for name in hubs.followed
    )
    return joined_df.select("src", flags.alias("marks"), *masks, "dst")


@dataclass(frozen=True)
class _Walk:
    """Per-block stages of the two-hop traversal, with one method per shuffle.

    Pairs are stored as parallel arrays: ``src``, ``marks`` and the bitmask ``words`` of the hubs it
    follows, then the *attributes*: ``dst``, its in-degree and the bitmask of the hubs following it.
    """

    words: int
    limit: int
    k: int
    merits: Sequence[ScoreFunction]

    @property
    def width(self) -> int:
        """The number of arrays for each endpoint of a pair."""
        return 2 + self.words

    def describe(self, inbox: Inbox) -> Iterator[Message]:
        """In the block of ``dst``, join its attributes and record which blocks need its list."""
        users, (*src_columns, dst) = inbox.get("users", self.width), inbox.get(
            "pairs", self.width + 1
        )
        dst_idx = pd.Index(users[0]).get_indexer(dst)
        matched = np.flatnonzero(dst_idx >= 0)
        matched = matched[np.argsort(src_columns[0][matched])]
        pairs = _take_rows(src_columns, matched) + _take_rows(users, dst_idx[matched])
        yield Message(inbox.block, "heavy", _take_rows(pairs, pairs[1] & _HEAVY != 0))

        # A heavy user's own block needs only its adjacency list.
        pairs = _take_rows(pairs, pairs[1] & (_HEAVY | _FOLLOWED) != _HEAVY)
        yield from inbox.scatter("pairs", pairs[0], *pairs)
        src, via = _take_rows(
            [pairs[0], pairs[self.width]], pairs[1] & (_HEAVY | _WALKED) == _WALKED
        )
        codes, ids = pd.factorize(via, sort=True)
        requests = np.sort(inbox.block_of(src).astype(np.int64) << 32 | codes)
        requests = requests[find_run_starts(requests)]
        yield Message(inbox.block, "wishes", [requests, ids])

    def send_lists(self, inbox: Inbox) -> Iterator[Message]:
        """In the block of ``src``, retain its pairs and send its list to the requesting blocks."""
        pairs = self._by_user(inbox)
        yield Message(inbox.block, "pairs", _take_rows(pairs, pairs[1] & _HEAVY == 0))
        adjacency, (requests, ids) = self._own_lists(pairs), inbox.get("wishes", 2)
        for block_requests in np.split(requests, find_run_starts(requests >> 32))[1:]:
            yield Message(
                block_requests[0] >> 32,
                "lists",
                adjacency.inverted(ids[block_requests & 0xFFFFFFFF]),
            )

    def divide_heavy(self, inbox: Inbox) -> Iterator[Message]:
        """Expand heavy users' paths using the local lists, then repartition them by candidate."""
        adjacency = self._own_lists(self._by_user(inbox))
        pairs = inbox.get("heavy", 2 * self.width)
        first_hops = _take_rows(pairs, pairs[1] & _WALKED != 0)
        pairs[1] &= ~_WALKED
        yield from inbox.scatter("pairs", pairs[0] + pairs[self.width], *pairs)
        first_hops[1][:] = _PATH
        offsets, sizes = adjacency.locate(first_hops[self.width])
        for batch in batch_runs(sizes, self.limit):
            paths = [
                np.repeat(column[batch], sizes[batch])
                for column in first_hops[: self.width]
            ]
            paths += _take_rows(adjacency.traits, members(offsets[batch], sizes[batch]))
            yield from inbox.scatter("pairs", paths[0] + paths[self.width], *paths)

    def count(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        """Count paths to a block's candidates, bucket by bucket, and keep each user's top ``k``."""
        pairs, (owners, sizes, *list_attrs) = self._by_user(inbox), self._sent_lists(
            inbox
        )
        (src, flags, *masks), pair_attrs = pairs[: self.width], pairs[self.width :]
        codes, ids = pd.factorize(np.append(list_attrs[0], pair_attrs[0]), sort=True)
        list_codes, pair_codes = np.split(codes, [len(list_attrs[0])])
        attrs = [np.empty_like(ids) for _ in pair_attrs[1:]]
        for attr, list_values, pair_values in zip(
            attrs, list_attrs[1:], pair_attrs[1:]
        ):
            attr[list_codes], attr[pair_codes] = list_values, pair_values
        in_degree, *candidate_masks = attrs

        offsets, sizes = _Lists(owners, sizes, list_attrs).locate(pair_attrs[0])
        sizes *= flags & _WALKED != 0
        starts = find_run_starts(src)
        bounds = np.append(starts, len(src))
        user_keys = np.repeat(np.arange(len(starts)) << 32, np.diff(bounds))
        user_masks = [np.bitwise_or.reduceat(mask, starts) for mask in masks]
        for bucket in batch_runs(np.add.reduceat(sizes + 1, starts), self.limit):
            rows = slice(bounds[bucket.start], bounds[bucket.stop])
            endpoints = list_codes[members(offsets[rows], sizes[rows])]
            path_keys = np.repeat(user_keys[rows], sizes[rows]) | endpoints
            keys, via_count, merged_flags = _aggregate_paths(
                path_keys, user_keys[rows] | pair_codes[rows], flags[rows]
            )
            user_idx = keys >> 32
            candidate_idx = keys & 0xFFFFFFFF
            for user_mask, candidate_mask in zip(user_masks, candidate_masks):
                via_count += np.bitwise_count(
                    user_mask[user_idx] & candidate_mask[candidate_idx]
                )
            endpoints = {"src": src[starts[user_idx]], "dst": ids[candidate_idx]}
            features = {
                "via_count": via_count,
                "in_degree": in_degree[candidate_idx],
                "marks": merged_flags,
            }
            yield from self._best(
                user_idx, pd.DataFrame(endpoints | features, copy=False)
            )

    def _best(
        self, user_idx: np.ndarray, candidates: pd.DataFrame
    ) -> Iterator[pa.RecordBatch]:
        """Yield each user's top ``k`` per score function. Input must be sorted by user and id."""
        columns = [candidates[name].to_numpy() for name in candidates]
        is_eligible = (columns[0] != columns[1]) & (
            candidates["marks"].to_numpy() < EXCLUDED
        )
        for ranking_idx, score_fn in enumerate(self.merits):
            scores = score_fn(candidates).to_numpy(float)
            valid_idx = np.flatnonzero(is_eligible & ~np.isnan(scores))
            rank, _ = pd.factorize(-scores[valid_idx], sort=True)
            valid_idx = valid_idx[
                np.argsort(user_idx[valid_idx] << 32 | rank, kind="stable")
            ]
            starts = find_run_starts(user_idx[valid_idx])
            sizes = np.minimum(np.diff(starts, append=len(valid_idx)), self.k)
            src, *other_columns = _take_rows(
                [*columns, scores], valid_idx[members(starts, sizes)]
            )
            place = members(np.ones_like(sizes), sizes)
            if len(src):
                ranking = np.full(len(src), ranking_idx)
                yield pa.record_batch(
                    [ranking, src, place, *other_columns], [*_LONG_COLUMNS, "merit"]
                )

    def _by_user(self, inbox: Inbox) -> list[np.ndarray]:
        pairs = inbox.get("pairs", 2 * self.width)
        return _take_rows(pairs, np.argsort(pairs[0]))

    def _sent_lists(self, inbox: Inbox) -> list[np.ndarray]:
        """Decode the received :meth:`~_Lists.inverted` lists into owners, sizes and attributes."""
        chunks = [
            [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.int8)] * (self.width - 1)
        ]
        for _, (owners, owner_idx, counts, *attrs) in inbox.parcels("lists"):
            entries = np.repeat(np.arange(len(counts)), counts)[
                np.argsort(owner_idx, kind="stable")
            ]
            sizes = np.bincount(owner_idx, minlength=len(owners))
            chunks.append([owners, sizes, *_take_rows(attrs, entries)])
        return [np.concatenate(arrays) for arrays in zip(*chunks)]

    def _own_lists(self, pairs: list[np.ndarray]) -> "_Lists":
        src, *attrs = _take_rows(
            [pairs[0], *pairs[self.width :]], pairs[1] & _FOLLOWED != 0
        )
        starts = find_run_starts(src)
        return _Lists(src[starts], np.diff(starts, append=len(src)), attrs)


class _Lists:
    """Adjacency lists of distinct ``owners``, concatenated in the parallel arrays ``traits``."""

    def __init__(
        self, owners: np.ndarray, sizes: np.ndarray, attrs: list[np.ndarray]
    ) -> None:
        self._owners = pd.Index(owners)
        self.traits = attrs
        self._firsts = np.append(0, np.cumsum(sizes))
        self._sizes = np.append(sizes, 0)

    def locate(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and size of each user's list. The size is 0 if it has no list."""
        indices = self._owners.get_indexer(users)
        return self._firsts[indices], self._sizes[indices]

    def inverted(self, users: np.ndarray) -> list[np.ndarray]:
        """Build an inverted index of the users' lists, sorted by candidate id for delta encoding.

        Returns ``users``, the indices of the users who follow each candidate, the number of such
        users per candidate, and the candidate attributes.
        """
        (codes, first_idx), (offsets, sizes) = self._candidates, self.locate(users)
        owner_idx = np.repeat(np.arange(len(users)), sizes)
        entries = np.sort(codes[members(offsets, sizes)] << 32 | owner_idx)
        starts = find_run_starts(entries >> 32)
        min_dtype = np.min_scalar_type(len(users))
        owner_idx = entries & 0xFFFFFFFF
        counts = np.diff(starts, append=len(entries))
        attrs = _take_rows(self.traits, first_idx[entries[starts] >> 32])
        return [users, owner_idx.astype(min_dtype), counts.astype(min_dtype), *attrs]

    @cached_property
    def _candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """The dense rank of each entry's id, and the index of each id's first occurrence."""
        _, first_idx, codes = np.unique(
            self.traits[0], return_index=True, return_inverse=True
        )
        return codes, first_idx


def _aggregate_paths(
    path_keys: np.ndarray, pair_keys: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct path and pair keys, with the path count and merged flags of each."""
    tagged_keys = np.sort(
        np.append(2 * path_keys + 1, 2 * pair_keys + (flags == _PATH))
    )
    starts = find_run_starts(tagged_keys >> 1)
    keys = tagged_keys[starts] >> 1
    merged_flags = np.zeros_like(keys)
    np.bitwise_or.at(
        merged_flags, np.searchsorted(keys, pair_keys), flags & (_WALKED - 1)
    )
    return keys, np.add.reduceat(tagged_keys & 1, starts), merged_flags


def _take_rows(columns: list[np.ndarray], indexer: np.ndarray) -> list[np.ndarray]:
    return [column[indexer] for column in columns]
