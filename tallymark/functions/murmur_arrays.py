"""Vectorized NumPy MurmurHash3 for a batch of keys and multiple seeds.

Block mixing is independent of the seed, so it runs once per key. The remaining steps operate on
(keys x seeds) tiles sized to fit in the CPU cache.
"""

from collections.abc import Iterator

import numpy as np

from tallymark.functions.murmur import (
    BLOCK_FACTORS,
    BLOCK_ROTATION,
    FINAL_FACTORS,
    FINAL_SHIFTS,
    HASH_BITS,
    STIR_FACTOR,
    STIR_OFFSET,
    STIR_ROTATION,
)

_TILE_CELLS = 2**15


def hash_tiles(keys: list[bytes], seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield tiles of uint32 hashes, one row per key and one column per seed, longest keys first."""
    keys = sorted(keys, key=len, reverse=True)
    lengths = np.fromiter(map(len, keys), np.uint32, len(keys))
    full_block_counts = lengths.astype(np.int64) // 4
    tail_offsets = np.cumsum(full_block_counts + 1) - 1
    start_offsets = tail_offsets - full_block_counts
    padded = b"".join(key + bytes(4 - len(key) % 4) for key in keys)
    blocks = np.frombuffer(padded, "<u4") * BLOCK_FACTORS[0]
    _rotate_left(blocks, BLOCK_ROTATION)
    blocks *= BLOCK_FACTORS[1]

    rows_per_tile = max(1, _TILE_CELLS // len(seeds))
    for tile_start in range(0, len(keys), rows_per_tile):
        rows = slice(tile_start, tile_start + rows_per_tile)
        state = np.repeat(seeds[None, :], len(lengths[rows]), axis=0)
        for block_idx in range(full_block_counts[tile_start]):
            active_state = state[
                : np.count_nonzero(full_block_counts[rows] > block_idx)
            ]
            active_state ^= blocks[
                start_offsets[tile_start : tile_start + len(active_state)] + block_idx,
                None,
            ]
            _rotate_left(active_state, STIR_ROTATION)
            active_state *= STIR_FACTOR
            active_state += STIR_OFFSET
        state ^= (blocks[tail_offsets[rows]] ^ lengths[rows])[:, None]
        for shift, factor in zip(FINAL_SHIFTS, FINAL_FACTORS):
            state ^= state >> shift
            state *= factor
        state ^= state >> FINAL_SHIFTS[-1]
        yield state


def _rotate_left(values: np.ndarray, bits: int) -> None:
    high_bits = values >> (HASH_BITS - bits)
    values <<= bits
    values |= high_bits
