"""Deep-shallow suffix sorting (Manzini and Ferragina 2004), vectorized over many suffix arrays.

Suffixes are bucketed by their first two bytes. Multikey quicksort (Bentley and Sedgewick 1997)
sorts each bucket to a shallow depth. Suffixes that are still tied are inserted into a blind trie,
which locates each suffix with a single comparison of its remaining bytes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymark.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tallymark.llm.parcels import run_offsets

_BUCKET_BYTES = 2
# Number of bytes that quicksort compares as a single key.
_KEY_BYTES = 8
SHALLOW_DEPTH = _BUCKET_BYTES + 2 * _KEY_BYTES
# The few suffixes still unsorted in this round are permuted to randomize the pivots.
_UNSHUFFLED_ROUNDS = 4


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the rank of each suffix, ordered by group and then by its first ``depth`` bytes.

    Tied suffixes share their lowest rank, so ``argsort`` gives the suffix array. Each suffix must
    have at least ``depth`` bytes in ``data``, and groups are numbered from 0.
    """
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    ranks = _multikey_quicksort(padded, starts, groups, min(shallow_depth, depth))
    is_tied = np.bincount(ranks, minlength=1) > 1
    if depth > shallow_depth and len(tied := np.flatnonzero(is_tied[ranks])):
        tails = sliding_window_view(padded, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(
            tails, lengths_to_offsets(is_tied)[ranks[tied]]
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning, advancing one key where they equal the pivot."""
    words = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    prefixes = (words[starts] >> 8 * (_KEY_BYTES - min(max_depth, _BUCKET_BYTES))).view(
        np.int64
    )
    buckets = groups.astype(np.int64) << 8 * _BUCKET_BYTES | prefixes
    suffix_ids = np.argsort(buckets)
    bounds = run_offsets(buckets[suffix_ids])
    base_ranks, sizes = bounds[:-1], np.diff(bounds)
    partition_ids = parent_indices(sizes)
    depths = np.full(len(sizes), _BUCKET_BYTES)
    ranks, rounds = np.zeros(len(starts), np.int64), 0
    while len(suffix_ids):
        ranks[suffix_ids] = base_ranks[partition_ids]
        is_unsorted = (sizes > 1) & (depths < max_depth)
        active = np.flatnonzero(is_unsorted[partition_ids])
        if (rounds := rounds + 1) == _UNSHUFFLED_ROUNDS:
            active = active[_shuffled_indices(len(active))]
        suffix_ids = suffix_ids[active]
        partition_ids = lengths_to_offsets(is_unsorted)[partition_ids[active]]
        base_ranks = base_ranks[is_unsorted]
        depths = depths[is_unsorted]

        excess_bits = (8 * (depths + _KEY_BYTES - max_depth).clip(0)).view(np.uint64)
        keys = (
            words[starts[suffix_ids] + depths[partition_ids]]
            >> excess_bits[partition_ids]
        )
        pivots = _pick_one_per_group(partition_ids, keys, len(base_ranks))[
            partition_ids
        ]
        partition_ids += len(base_ranks) * (
            (keys >= pivots).view(np.int8) + (keys > pivots)
        ).astype(np.int64)
        sizes = np.bincount(partition_ids, minlength=3 * len(base_ranks))
        less, equal, _ = sizes.reshape(3, -1)
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + less, base_ranks + less + equal]
        )
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])
    return ranks


class _BlindTries:
    """One binary Patricia trie per group of the equal-length strings in ``rows``.

    A node stores only the index of the bit on which its two subtrees differ. ``_slots`` holds the
    children of node ``n`` at ``2n`` and ``2n + 1``, with the roots at the end. The leaf for row
    ``r`` is encoded as ``~r``. Identical strings share a leaf.
    """

    def __init__(self, rows: np.ndarray, groups: np.ndarray) -> None:
        self._rows = rows
        self._groups = groups
        row_count = len(rows)
        root_rows = _pick_one_per_group(groups, np.arange(row_count), groups.max() + 1)
        self._bits = np.zeros(row_count, np.int64)
        self._node_count = 0
        self._slots = np.append(np.zeros(2 * row_count, np.int64), ~root_rows)
        self._leaf_of = np.arange(row_count)
        pending = self._insert(np.delete(self._leaf_of, root_rows))
        pending = pending[_shuffled_indices(len(pending))]
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the number of smaller rows in each row's group, by traversing the leaves in order."""
        level = self._slots[2 * len(self._rows) :]
        while (is_internal := level >= 0).any():
            level = level[parent_indices(is_internal + 1)]
            side = concat_ranges(0, is_internal + 1)
            level = np.where(level >= 0, self._slots[2 * level.clip(0) + side], level)
        leaf_ranks = np.zeros(len(self._rows), np.int64)
        leaf_ranks[~level] = lengths_to_offsets(np.bincount(self._leaf_of)[~level])[:-1]
        return (
            leaf_ranks[self._leaf_of]
            - lengths_to_offsets(np.bincount(self._groups))[self._groups]
        )

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Insert ``rows``, at most one per edge, and return the rows that were deferred."""
        leaves = ~self._slots[
            self._descend(rows, np.full(len(rows), 8 * self._rows.shape[1]))
        ]
        differences = self._rows.take(rows, axis=0) ^ self._rows.take(leaves, axis=0)
        diff_offsets = (differences != 0).argmax(axis=1)
        diff_bytes = differences[np.arange(len(rows)), diff_offsets]
        is_new = diff_bytes != 0
        self._leaf_of[rows[~is_new]] = leaves[~is_new]

        rows = rows[is_new]
        bit_lengths = np.frexp(diff_bytes[is_new].astype(float))[1]
        bits = 8 * diff_offsets[is_new] + 8 - bit_lengths
        slots, selected = np.unique(self._descend(rows, bits), return_index=True)
        nodes = self._node_count + np.arange(len(slots))
        sides = self._bit(rows[selected], bits[selected])
        self._slots[2 * nodes + sides] = ~rows[selected]
        self._slots[2 * nodes + 1 - sides] = self._slots[slots]
        self._slots[slots], self._bits[nodes] = nodes, bits[selected]
        self._node_count += len(nodes)
        return np.delete(rows, selected)

    def _descend(self, rows: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Follow each row's bits to a leaf or a node at or past its bit limit, and return the slot."""
        slots = 2 * len(self._rows) + self._groups[rows]
        active = np.arange(len(rows))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(rows[active], self._bits[nodes])
        return slots

    def _bit(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._rows[rows, bits >> 3] >> (7 - (bits & 7)) & 1


def _shuffled_indices(count: int) -> np.ndarray:
    """Return a seeded permutation, to avoid bad pivots and trie insert conflicts on sorted input."""
    return np.random.default_rng(0).permutation(count)


def _pick_one_per_group(
    groups: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    selected = np.zeros(group_count, values.dtype)
    selected[groups] = values
    return selected
