"""Align two tokenizations of the same bytes by divide and conquer at their shared boundaries.

Each tokenization is given as the ascending end offsets of its tokens, in bytes. A *shared cut* is a
token boundary present in both. The tokens between two consecutive shared cuts form a *group*, and
a pair of tokens whose byte ranges overlap is a *link*.
"""

import numpy as np

from tallymark.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Link flags indicate which of the two tokens end at that link. Both do at the end of a group.
ENDS_A, ENDS_B, ENDS_GROUP = 1, 2, 3


def leaf_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's last token index in A and in B; both must end at the same offset.

    Intervals are split recursively at a shared cut near their midpoint. An interval with no shared
    cut is a group. Each recursion level is vectorized across all of its intervals.
    """
    a_to_b = np.full(len(a_ends), -1)
    a_to_b[-1:] = len(b_ends) - 1
    a_first, a_last, b_first, b_last = np.array(
        [[0], [len(a_ends) - 1], [0], [len(b_ends) - 1]]
    )
    while len(active := np.flatnonzero((a_first < a_last) & (b_first < b_last))):
        a_cut, b_cut = _cuts_near_middle(
            a_ends, b_ends, a_first[active], a_last[active]
        )
        splittable = np.flatnonzero(a_cut >= 0)
        active = active[splittable]
        a_cut = a_cut[splittable]
        b_cut = b_cut[splittable]
        a_to_b[a_cut] = b_cut
        a_first = _interleave(a_first[active], a_cut + 1)
        a_last = _interleave(a_cut, a_last[active])
        b_first = _interleave(b_first[active], b_cut + 1)
        b_last = _interleave(b_cut, b_last[active])
    last_indices = np.flatnonzero(a_to_b >= 0)
    return last_indices, a_to_b[last_indices]


def link_flags(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the flags of all links in order. A group of m and n tokens has m + n - 1 links."""
    a_last, b_last = leaf_groups(a_ends, b_ends)
    flags = np.full(len(a_ends) + len(b_ends) - len(a_last), ENDS_B, np.uint8)
    flags[a_last + b_last - np.arange(len(a_last))] = ENDS_GROUP
    inner_ends = np.delete(a_ends, a_last)
    flags[np.arange(len(inner_ends)) + np.searchsorted(b_ends, inner_ends)] = ENDS_A
    return flags


def linked_token_indices(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's token index in A and in B."""
    return (
        lengths_to_offsets(flags != ENDS_B)[:-1],
        lengths_to_offsets(flags != ENDS_A)[:-1],
    )


def _cuts_near_middle(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find, per interval, an A token before ``last`` and a B token with the same end offset.

    The A index is -1 if there is no such pair. A's end offsets are looked up in B by binary search,
    starting at the midpoint and expanding the search radius exponentially.
    """
    middle = (first + last - 1) // 2
    b_cut = np.searchsorted(b_ends, a_ends[middle])
    a_cut = np.where(b_ends[b_cut] == a_ends[middle], middle, -1)
    pending = np.flatnonzero((a_cut < 0) & (last - first > 1))
    radius = 1
    while len(pending):
        low = np.maximum(middle[pending] - radius, first[pending])
        widths = np.minimum(middle[pending] + radius + 1, last[pending]) - low
        a_indices = concat_ranges(low, widths)
        interval = pending[parent_indices(widths)]
        b_indices = np.searchsorted(b_ends, a_ends[a_indices])
        is_shared = b_ends[b_indices] == a_ends[a_indices]
        a_cut[interval[is_shared]] = a_indices[is_shared]
        b_cut[interval[is_shared]] = b_indices[is_shared]
        pending = pending[
            (a_cut[pending] < 0) & (widths < last[pending] - first[pending])
        ]
        radius *= 4
    return a_cut, b_cut


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()
