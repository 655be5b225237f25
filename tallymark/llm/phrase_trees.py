"""A depth-limited, word-level suffix tree, partitioned as in ERA (Mansour et al. 2011).

A *suffix* is the word sequence from a position to the end of its text segment, truncated to the
maximum depth. Prefixes are extended until the suffixes under each fit a memory budget, and are then
bin-packed into *groups*. Each group's subtrees are built independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymark.llm.arrays import (
    RollingHash,
    binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)
from tallymark.llm.parcels import assign_buckets, run_offsets

_SPACE, _BREAK = b" \n"
# Lowercases ASCII letters, and maps tabs to spaces and segment delimiters to newlines.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + b"\n" * 9).lower()
_PORTION_WORDS = 2**19
_LENGTHENED, _UNLISTED = -1, -2


class Suffixes(NamedTuple):
    """A batch of suffixes from texts in one language; suffix ``i`` starts at word ``i``.

    ``word`` holds indices into ``vocabulary``, whose entries have a trailing space. ``hashes`` has
    each entry's hash, salted with the language, and ``length`` has each suffix's word count.
    """

    vocabulary: pa.Array
    hashes: np.ndarray
    word: np.ndarray
    length: np.ndarray

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one position and the occurrence count of each distinct suffix, in tree order."""
        positions = np.arange(len(self.length))
        base = len(self.vocabulary) + 1
        sort_keys = self.word[positions].astype(np.int64)
        for step in range(1, self.length.max()):
            # Pack the words as digits of one integer key; replace keys with ranks before overflow.
            if sort_keys.max() >= 2**63 // base:
                sort_keys = np.unique(sort_keys, return_inverse=True)[1]
            digits = np.where(
                step < self.length, self.word.take(positions + step, mode="clip") + 1, 0
            )
            sort_keys = sort_keys * base + digits
        order = np.argsort(sort_keys)
        bounds = run_offsets(sort_keys[order])
        return order[bounds[:-1]], np.diff(bounds)

    def spelled(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes and offsets of the suffixes starting at ``places``."""
        lengths = self.length[places]
        data, offsets = raw_bytes(
            self.vocabulary.take(self.word[concat_ranges(places, lengths)])
        )
        return data, offsets[lengths_to_offsets(lengths)]


def iter_suffixes(texts: pa.Array, language: str, max_depth: int) -> Iterator[Suffixes]:
    """Yield all suffixes of ``texts`` in batches of bounded size."""
    words, words_remaining = _tokenize(texts)
    salt = np.uint64(xxhash.xxh64_intdigest(language.encode()))
    for start in range(0, len(words), _PORTION_WORDS):
        lengths = np.minimum(words_remaining[start : start + _PORTION_WORDS], max_depth)
        encoded = words[start : start + _PORTION_WORDS + max_depth].dictionary_encode()
        vocab_bytes, offsets = raw_bytes(encoded.dictionary)
        hashes = mix64(RollingHash(vocab_bytes).of(offsets[:-1], offsets[1:]) ^ salt)
        yield Suffixes(encoded.dictionary, hashes, encoded.indices.to_numpy(), lengths)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return space-terminated words and the word count from each to the end of its segment."""
    terminated = raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )[0]
    data = np.frombuffer(
        bytearray(terminated).translate(_NORMALIZATION_TABLE), np.uint8
    )
    delimiters = np.flatnonzero((data == _SPACE) | (data == _BREAK))
    is_word_end = np.diff(delimiters, prepend=-1) > 1
    breaks = np.flatnonzero(data[delimiters] == _BREAK)
    data[delimiters[breaks]] = _SPACE
    words = binary_array(data, np.append(0, delimiters + 1)).filter(is_word_end)
    segment_ends = np.cumsum(is_word_end)[breaks]
    return words, np.repeat(segment_ends, np.diff(segment_ends, prepend=0)) - np.arange(
        len(words)
    )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Maps frequent ``prefixes`` to ``groups`` and hash-partitions the rest into ``hashed`` groups.

    Prefixes are identified by hash. Colliding prefixes are treated the same, which is harmless.
    """

    prefixes: pd.Index
    groups: np.ndarray
    hashed: int = 1

    @classmethod
    def of_lengthened(cls, prefixes: np.ndarray) -> Self:
        """Create a partitioner that only records which prefixes are frequent enough to extend."""
        return cls(pd.Index(prefixes), np.full(len(prefixes), _LENGTHENED))

    def packed(
        self, prefixes: np.ndarray, sizes: np.ndarray, budget: int, hashed: int
    ) -> Self:
        """Bin-pack prefixes into new groups: the largest remaining, plus the smallest that fit."""
        order = np.argsort(sizes)
        sizes, groups = sizes[order].tolist(), np.zeros(len(sizes), np.int64)
        smallest = 0
        largest = len(sizes) - 1
        group = hashed
        while smallest <= largest:
            capacity, groups[largest] = budget - sizes[largest], group
            while smallest < largest and sizes[smallest] <= capacity:
                capacity, groups[smallest], smallest = (
                    capacity - sizes[smallest],
                    group,
                    smallest + 1,
                )
            largest, group = largest - 1, group + 1
        all_prefixes = self.prefixes.append(pd.Index(prefixes[order]))
        groups = [*self.groups, *groups]
        is_first = ~all_prefixes.duplicated()
        groups = np.array(groups, np.int64)[is_first]
        return replace(
            self, prefixes=all_prefixes[is_first], groups=groups, hashed=hashed
        )

    @property
    def group_count(self) -> int:
        return max(self.hashed, int(self.groups.max(initial=0)) + 1)

    def continuations(
        self, suffixes: Suffixes, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and counts of the ``length``-word prefixes whose parent was extended."""
        first_words = suffixes.word[: len(suffixes.length)]
        if length == 1:
            return suffixes.hashes, np.bincount(
                first_words, minlength=len(suffixes.hashes)
            )
        is_known = self.prefixes.get_indexer(suffixes.hashes) >= 0
        positions = np.flatnonzero(is_known[first_words] & (suffixes.length >= length))
        prefixes, _, shared_depths = self.locate(suffixes, positions)
        return np.unique(prefixes[shared_depths == length - 1], return_counts=True)

    def locate(
        self, suffixes: Suffixes, places: np.ndarray, salt: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix hash, group and depth above the subtree for each suffix at ``places``.

        A suffix that ends within an extended prefix can go to any group, so ``salt`` selects one.
        """
        prefixes = np.zeros(len(places), np.uint64)
        shared_depths = np.zeros(len(places), np.int8)
        groups = np.full(len(places), _UNLISTED)
        group_lookup = np.append(self.groups, _UNLISTED)
        active = np.arange(len(places))
        while len(active):
            words = suffixes.word[places[active] + shared_depths[active]]
            prefixes[active] = mix64(prefixes[active]) + suffixes.hashes[words]
            groups[active] = group_lookup[self.prefixes.get_indexer(prefixes[active])]
            active = active[groups[active] == _LENGTHENED]
            shared_depths[active] += 1
            active = active[shared_depths[active] < suffixes.length[places[active]]]
        salted = mix64(prefixes + (groups == _LENGTHENED) * np.uint64(salt))
        return (
            prefixes,
            np.where(groups < 0, assign_buckets(salted, self.hashed), groups),
            shared_depths,
        )


def subtree_totals(
    data: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    above: np.ndarray,
    min_count: int,
) -> Iterator[pa.Table]:
    """Build the subtrees over a group's leaves and yield each node's ``phrase`` and ``count``.

    At each level, the leaves under a node are sorted by their next word. Each run of equal words
    becomes a child whose count is the sum over its leaves. Nodes with a count below ``min_count``
    are pruned with their descendants. The root and the other nodes ``above`` the subtrees are
    always emitted, since other groups also contribute to their counts.
    """
    words = _split_terminated_words(data)
    starts = lengths_to_offsets(lengths)[:-1]
    leaves = np.arange(len(lengths))
    node_ids = np.zeros(len(lengths), np.int64)
    yield pa.table({"phrase": pa.array([b""]), "count": [counts.sum()]})
    for depth in range(1, lengths.max() + 1):
        reaches_depth = lengths[leaves] >= depth
        leaves = leaves[reaches_depth]
        node_ids = node_ids[reaches_depth]
        if not len(leaves):
            return
        edges = (
            words.take(starts[leaves] + depth - 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        child_keys = node_ids << 32 | edges
        order = np.argsort(child_keys)
        leaves = leaves[order]
        bounds = run_offsets(child_keys[order])
        totals = np.add.reduceat(counts[leaves], bounds[:-1])
        first_leaves = leaves[bounds[:-1]]
        retained_nodes = np.flatnonzero(
            (totals >= min_count) | (above[first_leaves] >= depth)
        )

        paths = concat_ranges(
            starts[first_leaves[retained_nodes]], np.full(len(retained_nodes), depth)
        )
        phrase_bytes, offsets = raw_bytes(words.take(paths))
        yield pa.table(
            {
                "phrase": binary_array(phrase_bytes, offsets[::depth]),
                "count": totals[retained_nodes],
            }
        )
        sizes = np.diff(bounds)[retained_nodes]
        leaves = leaves[concat_ranges(bounds[retained_nodes], sizes)]
        node_ids = np.repeat(retained_nodes, sizes)


def _split_terminated_words(data: np.ndarray) -> pa.Array:
    """Split a byte buffer of words that each end in one space, keeping the trailing spaces."""
    return binary_array(data, np.append(0, np.flatnonzero(data == _SPACE) + 1))
