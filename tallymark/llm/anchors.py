"""Minimizers (Roberts et al. 2004) as grouping keys for sliding byte windows.

A window's *anchor* is its minimizer: the minimum hash over its substrings of half the window
length. Identical windows have the same anchor. A *segment* is a run of consecutive windows that
share an anchor and can be processed together. On average it contains ``length / 4`` windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import mix64, parent_indices, concat_ranges

# Number of windows hashed per chunk, chosen to keep the arrays in the CPU cache.
_STEP = 2**15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorSegments(NamedTuple):
    """Per-segment arrays: first window offset (``start``), window count and ``anchor`` hash."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def max_segment_windows(length: int) -> int:
    """Return the maximum number of windows in a segment."""
    return length // 2 + 1


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorSegments:
    """Group all ``length``-byte windows into segments, skipping those that cross text ``offsets``."""
    max_windows = max_segment_windows(length)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    chunk_runs = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for chunk_start in range(0, len(data) - length + 1, _STEP):
        chunk = data[chunk_start : chunk_start + _STEP + length - 1].astype(np.uint64)
        hashes = (
            _rolling_reduce(chunk, length - max_windows + 1, _combine_hashes)
            * _MULTIPLIER
        )
        anchors = _rolling_reduce(hashes, max_windows, np.minimum)
        is_run_start = (
            np.append(True, anchors[1:] != anchors[:-1])
            | is_boundary[chunk_start:][: len(anchors)]
        )
        starts = np.flatnonzero(is_run_start)
        chunk_runs.append(
            (
                chunk_start + starts,
                np.diff(starts, append=len(anchors)),
                mix64(anchors[starts]),
            )
        )

    starts, window_counts, anchors = map(np.concatenate, zip(*chunk_runs))
    in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    # Split runs longer than max_windows, which only occur in text with short-period repeats.
    segment_counts = np.where(in_bounds, (window_counts - 1) // max_windows + 1, 0)
    run_idx = parent_indices(segment_counts)
    offset_in_run = concat_ranges(0, segment_counts, max_windows)
    return AnchorSegments(
        starts[run_idx] + offset_in_run,
        (window_counts[run_idx] - offset_in_run).clip(1, max_windows),
        anchors[run_idx],
    )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeatedly doubling the span."""
    span = 1
    while step := min(span, window_size - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * _MULTIPLIER + right
