"""NumPy helpers for ids and for ragged lists stored as contiguous runs in a flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def hashed(ids: np.ndarray, seed: int = 42) -> np.ndarray:
    """Hash each 64-bit id, matching Spark's ``xxhash64``."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    value = ids.astype(np.uint64) * prime2
    value = (value << 31 | value >> 33) * prime1 ^ (seed + prime5 + 8) % 2**64
    value = (value << 27 | value >> 37) * prime1 + prime4
    value = (value ^ value >> 33) * prime2
    value = (value ^ value >> 29) * prime3
    return (value ^ value >> 32).view(np.int64)


def find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values`` (ascending), or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def members(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand runs, given by their start ``offsets`` and ``sizes``, into a flat array of indices."""
    return np.repeat(offsets - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order and the sum of ``values`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def batch_runs(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Group runs into batches of under ``batch_size`` entries, excluding each batch's last run."""
    batch_starts = find_run_starts((np.cumsum(sizes) - sizes) // batch_size).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(sizes)]))
