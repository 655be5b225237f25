"""Vectorized XXH64 (Collet 2014) for many short byte spans, batched by span length."""

from itertools import pairwise

import numpy as np
import xxhash

from tallymark.llm.arrays import lengths_to_offsets

# The five primes of the published XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# XXH64 uses stripes for spans of at least this length, which justify the cost of a library call.
_STRIPE_BYTES = 32


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span in ``data``."""
    hashes = np.empty(len(starts), np.uint64)
    padded = data.tobytes() + bytes(8)
    # lanes[i] holds the eight bytes starting at offset i.
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    for length, (first, last) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(lengths)))
    ):
        indices = order[first:last]
        if length < _STRIPE_BYTES:
            hashes[indices] = _hash_short_spans(lanes, starts[indices], length, seed)
        else:
            spans = (
                padded[start:end]
                for start, end in zip(starts[indices].data, ends[indices].data)
            )
            digests = (xxhash.xxh64_intdigest(span, seed) for span in spans)
            hashes[indices] = np.fromiter(digests, np.uint64, len(indices))
    return hashes


def _hash_short_spans(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        mixed = _rotate_left(lanes[starts + offset] * _P2, 31) * _P1
        state = _rotate_left(state ^ mixed, 27) * _P1 + _P4
    tail = lanes[starts + length // 8 * 8]
    if length & 4:
        state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
        tail = tail >> 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
        tail = tail >> 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
