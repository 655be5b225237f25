"""Greedy string tiling with running Karp-Rabin matching (Wise 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import RollingHash, lengths_to_offsets, concat_ranges


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def find_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_length`` tokens.

    Tokens are unsigned 64-bit integers. Each belongs to at most one tile, and tiles may appear in
    any order. Ties in length are broken by earliest position in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match_length(
        pattern_seq, text_seq, min_length, max_length
    ):
        text_starts, text_hashes = text_seq.windows(length)
        starts, hashes = pattern_seq.windows(length)
        has_match = np.isin(hashes, text_hashes)
        for start, window_hash in zip(starts[has_match].tolist(), hashes[has_match]):
            pattern_span = slice(start, start + length)
            if pattern_seq.marked[pattern_span].any():
                continue
            for text_start in text_starts[text_hashes == window_hash]:
                text_span = slice(text_start, text_start + length)
                if not text_seq.marked[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                    tiles.append(Tile(start, int(text_start), length))
                    break
        max_length = min(length - 1, np.count_nonzero(~pattern_seq.marked))
    return tiles


class SeedIndex:
    """An index that prunes a text to candidate tile regions, at a cost that depends on the pattern.

    Candidate regions are occurrences of the pattern's seeds, its n-grams of ``seed_length`` tokens.
    A tile uses the first unmarked occurrence of its token sequence, and earlier tiles can block at
    most ``2 * len(pattern)`` occurrences, so any beyond that limit are dropped.
    """

    def __init__(
        self, tokens: np.ndarray, places: np.ndarray, seed_length: int
    ) -> None:
        self._text, self._places = _insert_gap_sentinels(tokens, places)
        self._seed_length = seed_length
        seeds = _TokenSequence(self._text).windows(seed_length)[1]
        self._starts = np.argsort(seeds, kind="stable")
        self._seeds = seeds[self._starts]
        self._continuations: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def excerpt(self, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and positions of an excerpt with the same tiles as the full text."""
        seeds = _TokenSequence(pattern).windows(self._seed_length)[1]
        max_hits = 2 * len(pattern)
        offsets = self._seeds.searchsorted(seeds)
        counts = self._seeds.searchsorted(seeds, "right") - offsets
        distinct = np.unique(seeds, return_index=True)[1]
        rare = distinct[counts[distinct] <= max_hits]
        starts = self._starts[concat_ranges(offsets[rare], counts[rare])]
        spans, visited = [(starts, starts + self._seed_length)], set()
        for i in np.flatnonzero(counts > max_hits):
            starts = self._starts[offsets[i] : offsets[i] + counts[i]]
            spans += self._follow(pattern[i:], starts, max_hits, visited)
        # Sorting starts and ends independently preserves the covered positions.
        starts, ends = (np.sort(np.concatenate(edges)) for edges in zip(*spans))
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        indices = concat_ranges(starts, ends - starts)
        return _insert_gap_sentinels(self._text[indices], self._places[indices])

    def _follow(
        self, suffix: np.ndarray, starts: np.ndarray, max_hits: int, visited: set
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend a frequent seed along ``suffix``; yield the first ``max_hits`` spans per length."""
        for length in range(self._seed_length, len(suffix) + 1):
            if length > self._seed_length:
                starts = self._continued(
                    starts, length - 1, suffix[length - 1], max_hits
                )
            if not len(starts):
                return
            if (key := (starts.item(0), length)) not in visited:
                visited.add(key)
                yield starts[:max_hits], starts[:max_hits] + length

    def _continued(
        self, starts: np.ndarray, length: int, token: int, scan_limit: int
    ) -> np.ndarray:
        """Filter ``starts``, all occurrences of one n-gram, to those followed by ``token``.

        Lists longer than ``scan_limit`` are sorted once and cached.
        """
        if len(starts) <= scan_limit:
            return starts[self._text[starts + length] == token]
        if (key := (starts.item(0), length)) not in self._continuations:
            sorted_starts = starts[
                np.argsort(self._text[starts + length], kind="stable")
            ]
            self._continuations[key] = self._text[sorted_starts + length], sorted_starts
        tokens, sorted_starts = self._continuations[key]
        return sorted_starts[
            tokens.searchsorted(token) : tokens.searchsorted(token, "right")
        ]


def _insert_gap_sentinels(
    tokens: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a zero sentinel (never a valid token) at each gap in ``places`` and at the end."""
    gaps = np.append(np.flatnonzero(np.diff(places) > 1) + 1, len(places))
    return np.insert(tokens, gaps, 0), np.insert(places, gaps, 0)


class _TokenSequence:
    def __init__(self, tokens: np.ndarray) -> None:
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``length`` unmarked tokens."""
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.of(starts, starts + length)


def _longest_match_length(
    left: _TokenSequence, right: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the greatest length at which two unmarked windows have equal hashes, or 0 if none do.

    Binary search on the length, rather than extending each match, stays fast on repetitive texts.
    """
    best, length = 0, max_length
    while min_length <= max_length:
        if np.isin(left.windows(length)[1], right.windows(length)[1]).any():
            best, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best
