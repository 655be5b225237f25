"""A Hamming-distance self-join on a Gray-order hierarchical index (Tang et al., EDBT 2015).

Adjacent codes in Gray order share most of their leading bits. The index is a tree over that order.
Each node stores the bits common to all its descendants that no ancestor already stores. A search
accumulates the distance as it descends and prunes a subtree once it exceeds ``max_distance``.

Pruning alone still visits every subtree with a close enough prefix, which at scale compares each
block with a hundred others. The index is therefore built for ``max_distance + 1`` bit rotations.
Two codes within ``max_distance`` have the same leading band in at least one rotation, so the search
can require an exact match on that band and only join blocks that share a band value.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from tallymark.llm.blocks import join_blocks
from tallymark.llm.clusters import UnionFind

_BITS = 64
_FAN_OUT = 4
_FRONTIER_ROWS = 2**16


def spanning_links(
    codes_df: DataFrame, max_distance: int, block_rows: int = 2**16
) -> DataFrame:
    """Return ``src``/``dst`` edges that connect codes within ``max_distance`` of each other.

    The edges give the same connected components as the full set of matching pairs.
    ``codes_df`` must have a single column of distinct 64-bit codes.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, not {max_distance}"
        )
    band_bits = _BITS // (max_distance + 1)
    band_mask = -1 << (_BITS - band_bits)

    def may_match(a: Column, b: Column) -> Column:
        only_a = a["all_have"].bitwiseAND(bitwise_not(b["any_has"]))
        only_b = b["all_have"].bitwiseAND(bitwise_not(a["any_has"]))
        diff_bits = only_a.bitwiseOR(only_b)
        return (bit_count(diff_bits) <= max_distance) & (
            diff_bits.bitwiseAND(band_mask) == 0
        )

    rotations = (
        _rotate_left(col("node"), i * band_bits) for i in range(max_distance + 1)
    )
    df = codes_df.toDF("node").select(
        "*", posexplode(array(*rotations)).alias("turn", "code")
    )
    # Two codes share a leading band if and only if their Gray ranks do.
    rotation_offset = shiftleft(col("turn").cast("long"), band_bits)
    group_key = rotation_offset + shiftright("rank", _BITS - band_bits)
    return join_blocks(
        with_gray_rank(df).withColumn("group", group_key),
        ["rank"],
        block_rows,
        {"all_have": (bit_and, "code"), "any_has": (bit_or, "code")},
        may_match,
        partial(_join_runs, max_distance, band_mask % 2**_BITS),
        "src long, dst long",
        per="turn",
    )


def with_gray_rank(rows: DataFrame) -> DataFrame:
    """Add the ``rank`` of ``code`` in the reflected Gray sequence, starting at the minimum long."""
    rank = col("rank")
    df = rows.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift)))
    return df.withColumn("rank", rank.bitwiseXOR(-(2 ** (_BITS - 1))))


class GrayIndex:
    """A search tree over one block of unsigned codes sorted in Gray order."""

    def __init__(self, codes: np.ndarray) -> None:
        levels, and_bits, or_bits = [], codes, codes
        while len(and_bits) > 1:
            pattern = and_bits
            shared_mask = ~(and_bits ^ or_bits)
            group_starts = np.arange(0, len(pattern), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            varies_in_parent = np.repeat(and_bits ^ or_bits, _FAN_OUT)[: len(pattern)]
            levels.append((shared_mask & varies_in_parent, pattern))
        self._levels = [(~(and_bits ^ or_bits), and_bits), *reversed(levels)]

    def search(
        self, queries: np.ndarray, max_distance: int, exact_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and code indices of pairs within ``max_distance``.

        Pairs must also agree on every bit in ``exact_mask``. The search runs depth-first in
        batches, so memory use does not grow with the number of matches.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros)]
        while stack:
            depth, query_idx, node_idx, distance = stack.pop()
            mask, pattern = self._levels[depth]
            diff_bits = (queries[query_idx] ^ pattern[node_idx]) & mask[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distance <= max_distance) & ((diff_bits & exact_mask) == 0)
            )
            if depth + 1 == len(self._levels):
                yield query_idx[matches], node_idx[matches]
                continue
            for start in range(0, len(matches), _FRONTIER_ROWS):
                parent = np.repeat(matches[start : start + _FRONTIER_ROWS], _FAN_OUT)
                child = node_idx[parent] * _FAN_OUT + np.arange(len(parent)) % _FAN_OUT
                in_bounds = child < len(self._levels[depth + 1][0])
                parent = parent[in_bounds]
                stack.append(
                    (depth + 1, query_idx[parent], child[in_bounds], distance[parent])
                )


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(
        shiftrightunsigned(code, (_BITS - bits) % _BITS)
    )


def _join_runs(
    max_distance: int, band: int, rows: pa.Table, first: range, second: range
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    codes = rows["code"].to_numpy().view(np.uint64)
    index = GrayIndex(codes[second.start : second.stop])
    union_find = UnionFind(len(rows))
    for query_idx, match_idx in index.search(
        codes[first.start : first.stop], max_distance, band
    ):
        union_find.link(first.start + query_idx, second.start + match_idx)
    roots = nodes[union_find.root]
    return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)
