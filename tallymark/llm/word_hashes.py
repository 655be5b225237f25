"""Compute 64-bit hashes of normalized words, so common variants of a text hash identically.

A word is a run of letters, digits and vowel signs, or a single Chinese character, since Chinese is
written without spaces. Case, accents, full-width forms and invisible characters are normalized away.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymark.llm.arrays import (
    RollingHash,
    code_points,
    split_long_texts,
    mix64,
    lengths_to_offsets,
    chunk_strings,
)

_CHUNK_BYTES = 2**18
# Folding table sentinels for non-word characters, and a flag bit above the code point range.
_SEPARATOR, _IGNORED, _STANDS_ALONE = 0, 1, 2**24


@cache
def folding_table() -> np.ndarray:
    """Build the table mapping each code point to its normalized value for :func:`hash_words`."""
    return np.array(
        [
            _normalize_character(chr(codepoint))
            for codepoint in range(sys.maxunicode + 1)
        ],
        np.uint32,
    )


def hash_words(
    texts: pa.Array, folding_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the per-text offsets into it."""
    segments, segment_offsets = split_long_texts(texts, _CHUNK_BYTES)
    hashes, counts = [], []
    for chunk in chunk_strings(segments, _CHUNK_BYTES):
        chars, offsets = code_points(pc.binary_join_element_wise(chunk, "", " "))
        normalized = folding_map.take(chars)
        if len(ignored := np.flatnonzero(normalized == _IGNORED)):
            normalized = np.delete(normalized, ignored)
            offsets = offsets - ignored.searchsorted(offsets)
        starts, ends = _find_word_spans(normalized)
        hashes.append(mix64(RollingHash(normalized).of(starts, ends)))
        counts.append(np.diff(starts.searchsorted(offsets)))
    return (
        np.concatenate(hashes),
        lengths_to_offsets(np.concatenate(counts))[segment_offsets],
    )


def _find_word_spans(normalized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = normalized != _SEPARATOR
    can_join = in_word & (normalized < _STANDS_ALONE)
    is_boundary = np.ones(len(normalized) + 1, bool)
    is_boundary[1:-1] = ~(can_join[:-1] & can_join[1:])
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return _IGNORED if category == "Cf" else _SEPARATOR
    name = unicodedata.name(character, "")
    decomposed = unicodedata.normalize("NFKD", character)
    normalized = "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).casefold()
    if not normalized or "VARIATION SELECTOR" in name:
        return _IGNORED
    codepoint = ord(normalized if len(normalized) == 1 else character.lower()[0])
    return codepoint | _STANDS_ALONE if name.startswith("CJK") else codepoint
