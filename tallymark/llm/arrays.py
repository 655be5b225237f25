"""NumPy and Arrow helpers for executor-side code.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

import pickle
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2**20
_ROW_BYTES = 64
_SPACE_AFTER_WORD = re.compile(rb"(?<=[^ ]) ")
_ALL_BITS = 2**64 - 1
_HASH_BASE = 0x9E3779B97F4A7C15


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _SLICE_BYTES
) -> Batches:
    """Rebatch whole rows to about ``target_bytes`` of ``column`` per batch, to bound memory use."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def chunk_strings(
    strings: pa.Array, target_bytes: int = _SLICE_BYTES
) -> list[pa.Array]:
    """Split ``strings`` into one or more consecutive chunks of about ``target_bytes`` each."""
    batches = rebatch_by_size(
        [pa.record_batch({"value": strings})], "value", target_bytes
    )
    return [batch["value"] for batch in batches] or [strings]


def split_long_texts(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, breaking before the first word-ending space after ``target_bytes``.

    Returns the chunks and each text's offset into the chunk array.
    """
    data, offsets = raw_bytes(texts)
    split_rows, split_offsets = [], []
    for row in np.flatnonzero(np.diff(offsets) > target_bytes):
        start = offsets[row]
        while match := _SPACE_AFTER_WORD.search(
            data.data, start + target_bytes, offsets[row + 1]
        ):
            start = match.start()
            split_rows.append(row)
            split_offsets.append(start)
    chunks = binary_array(
        data, np.insert(offsets, np.array(split_rows, int) + 1, split_offsets)
    )
    return chunks.view(pa.string()), lengths_to_offsets(
        np.bincount(split_rows, minlength=len(texts)) + 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into a flat array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each flattened element, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts`` and have ``lengths`` elements."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array that has no nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (inverse of :func:`raw_bytes`); ``offsets`` are in ``data`` elements."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets (inverse of :func:`list_array`); null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array that has no nulls."""
    utf32_bytes = str(raw_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``distinct`` values, plus a ``word`` and ``row`` index per token."""

    distinct: pa.Array
    word: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on whitespace and dictionary-encode, so each distinct word is processed once per batch."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def mix64(value: np.ndarray | int) -> np.ndarray | int:
    """Apply the standard SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & _ALL_BITS
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & _ALL_BITS
    return value ^ (value >> 31)


class RollingHash:
    """Constant-time Rabin-Karp hashing of any span in a sequence of unsigned integers."""

    def __init__(self, values: np.ndarray) -> None:
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * self._powers(_HASH_BASE, len(values)), out=self._prefixes[1:]
        )
        self._inverses = self._powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))
