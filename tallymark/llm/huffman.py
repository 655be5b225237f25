"""A canonical, length-limited Huffman code for token ids."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from tallymark.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
)

# A codeword must fit in a 32-bit window that starts up to seven bits before it.
_MAX_CODE_BITS = 25
# A decoding table entry stores the code length in its low bits and the token id in the rest.
_LENGTH_BITS = 5


class HuffmanCode:
    """A Huffman code that encodes id ``i`` in ``lengths[i]`` bits.

    Ids with length 0 cannot be encoded. Codewords are assigned in ascending order of length, then
    id, and are written most significant bit first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self._width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._order = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - self.lengths[self._order])
        padded_codes = lengths_to_offsets(self._spans)[:-1].astype(np.uint64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._order] = padded_codes << (64 - self._width)

    @classmethod
    def of_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build the optimal code with codewords of at most ``max_bits`` bits.

        Uses the package-merge algorithm (Larmore and Hirschberg 1990).
        """
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= _MAX_CODE_BITS or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"cannot code {len(used_ids)} ids within {max_bits} of {_MAX_CODE_BITS} bits"
            )
        if len(used_ids) < 2:
            return cls(counts > 0)
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaves = counts[ids_by_count]
        levels, packages = [], leaves[:0]
        for _ in range(max_bits):
            items = np.concatenate([leaves, packages])
            order = np.argsort(items, kind="stable")
            levels.append(order < len(leaves))
            packages = items[order[:-1:2]] + items[order[1::2]]

        lengths = np.zeros(len(counts), np.int64)
        n_selected = 2 * len(leaves) - 2
        for is_leaf in reversed(levels):
            n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
            lengths[ids_by_count[:n_selected_leaves]] += 1
            n_selected = 2 * (n_selected - n_selected_leaves)
        return cls(lengths)

    def encode(
        self, ids: np.ndarray, counts: np.ndarray, block_size: int
    ) -> tuple[pa.Array, pa.Array]:
        """Encode concatenated sequences of ``ids`` whose lengths are given by ``counts``.

        Returns each sequence's bitstream, zero-padded to a byte boundary, and its checkpoints: the
        starting bit offset of each block of ``block_size`` ids.
        """
        ids = ids.astype(np.intp)
        offsets = lengths_to_offsets(counts)
        unpadded_offsets = lengths_to_offsets(self.lengths.take(ids))
        seq_starts = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(seq_starts) + 7) // 8)
        bit_pos = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - seq_starts)[:-1], counts
        )

        # Write each codeword into the 64-bit window starting at its 32-bit word; windows overlap.
        # An unpickled array has its own copy of the dtype, which slows add.at without the view.
        shifted_codes = self._left_aligned.take(ids).view(np.uint64)
        shifted_codes >>= (bit_pos & 31).view(np.uint64)
        windows = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(windows, bit_pos >> 5, shifted_codes)
        words = windows >> 32
        words[1:] |= windows[:-1] & 0xFFFFFFFF

        n_blocks = -(-counts // block_size)
        block_starts = unpadded_offsets[
            concat_ranges(offsets[:-1], n_blocks, block_size)
        ]
        checkpoints = list_array(
            block_starts - np.repeat(seq_starts[:-1], n_blocks),
            lengths_to_offsets(n_blocks),
        )
        return (
            binary_array(words.astype(">u4").view(np.uint8), byte_offsets),
            checkpoints,
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, counts: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``counts`` ids from each sequence, starting at its first supplied checkpoint.

        Blocks are independent, so each step decodes one id per block in a vectorised table lookup.
        """
        data, byte_offsets = raw_bytes(bits)
        block_starts, block_offsets = flatten_lists(checkpoints)
        n_blocks = np.diff(block_offsets)
        seq_idx = parent_indices(n_blocks)
        sizes = np.minimum(
            counts[seq_idx] - concat_ranges(0, n_blocks, block_size), block_size
        )
        bit_pos = block_starts + 8 * byte_offsets[seq_idx]

        # Short blocks are read past their end; the extra decoded ids are discarded.
        padded = np.append(data, np.zeros(4 * block_size + 4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((sizes.max(initial=0), len(bit_pos)), np.uint32)
        for step_entries in entries:
            lookahead = windows[bit_pos >> 3] >> (32 - self._width - (bit_pos & 7))
            step_entries[:] = self._table[lookahead & (2**self._width - 1)]
            bit_pos += step_entries & (2**_LENGTH_BITS - 1)
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> _LENGTH_BITS

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to the next codeword's id and length."""
        entries = (self._order << _LENGTH_BITS) | self.lengths[self._order]
        table = np.zeros(2**self._width, np.uint32)
        table[: self._spans.sum()] = np.repeat(entries, self._spans)
        return table
