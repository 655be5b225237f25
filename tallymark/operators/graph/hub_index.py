"""An inverted index from hub sets to the candidate classes followed by every hub in the set."""

import numpy as np

# Posting lists up to this length are scanned in full; also the minimum cost of a search step.
_SHORT_LIST = 256
_MAX_CACHE_ENTRIES = 2**25


class HubIndex:
    """Finds the top candidate classes for a hub bitmask without a full scan.

    ``classes`` holds bitmasks as arrays of words. Each class is ranked by its leader (its best
    candidate, an index below ``candidate_count``): by ``ranks[shared hubs, leader's level]``
    ascending, with ties broken by index.

    Posting lists are sorted by leader. A class that shares exactly a given hub set with a mask is
    outranked by every earlier class in that set's posting list, so only the head of each list
    matters. A branch-and-bound search extends the sets one hub at a time, and prunes a branch when
    the remaining hubs cannot bring a class into the top results.
    """

    def __init__(
        self,
        classes: np.ndarray,
        ranks: np.ndarray,
        levels: np.ndarray,
        leaders: np.ndarray,
        candidate_count: int,
    ) -> None:
        self._classes = classes
        self._levels = levels
        self._leaders = leaders
        self._places = ranks * candidate_count
        self._highest = self._places.min(
            axis=1, initial=np.iinfo(np.int64).max
        ).tolist()
        self._lists = {
            (): np.argsort(self._places[1, levels] + leaders).astype(np.int32)
        }
        self._entries = 0
        self.comparisons = 0

    def best(self, mask: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` classes that overlap ``mask``, and their shared hub counts."""
        hubs = np.flatnonzero(
            np.unpackbits(mask.view(np.uint8), bitorder="little")
        ).tolist()
        hubs.sort(key=lambda hub: len(self._list((hub,))))
        top_ids, stack = np.zeros(0, np.int32), [((), 0)]
        max_comparisons = self.comparisons + len(self._classes)
        threshold = np.inf
        while stack:
            hub_set, next_idx = stack.pop()
            max_shared = min(len(hub_set) + len(hubs) - next_idx, len(self._places) - 1)
            if self._highest[max_shared] > threshold:
                continue
            if self.comparisons > max_comparisons:
                # Fall back to a full scan: a dense mask has more subsets than there are classes.
                postings, stack = self._lists[()], []
            elif len(postings := self._list(hub_set)) > max(count, _SHORT_LIST):
                postings = postings[:count]
                remaining = reversed(range(next_idx, len(hubs)))
                stack += (((*hub_set, hubs[i]), i + 1) for i in remaining)
            self.comparisons += max(len(postings), _SHORT_LIST)
            top_ids, via_counts, sort_keys = self._ranked(
                np.union1d(top_ids, postings), mask, count
            )
            threshold = sort_keys[-1] if len(top_ids) == count else np.inf
        return top_ids, via_counts

    def _ranked(
        self, class_ids: np.ndarray, mask: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        via_counts = np.bitwise_count(self._classes[class_ids] & mask).sum(
            axis=1, dtype=int
        )
        class_ids = class_ids[via_counts > 0]
        via_counts = via_counts[via_counts > 0]
        sort_keys = (
            self._places[via_counts, self._levels[class_ids]] + self._leaders[class_ids]
        )
        order = np.argsort(sort_keys)[:count]
        return class_ids[order], via_counts[order], sort_keys[order]

    def _list(self, hubs: tuple[int, ...]) -> np.ndarray:
        """Return the classes followed by all ``hubs``, cached because masks share hub subsets."""
        if hubs in self._lists:
            return self._lists[hubs]
        parent_postings, (word, bit) = self._list(hubs[:-1]), divmod(hubs[-1], 64)
        postings = parent_postings[self._classes[parent_postings, word] >> bit & 1 == 1]
        if len(hubs) == 1 or self._entries < _MAX_CACHE_ENTRIES:
            self._lists[hubs] = postings
            self._entries += len(postings) + _SHORT_LIST
        return postings
