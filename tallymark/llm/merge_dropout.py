"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al. 2020), and decoding.

Each text is first split into characters. A priority queue holds the adjacent pairs that the
vocabulary can merge, highest score first, with ties going to the leftmost. A popped merge is
dropped if its keyed hash falls below the dropout rate. Otherwise it is applied, and merges with its
two new neighbours are enqueued. Without dropout, the ids match those of the SentencePiece library.
"""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallymark.llm.arrays import (
    Batches,
    binary_array,
    code_points,
    split_long_texts,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.llm.vocabulary import PieceVocabulary

DROPOUT = 0.1

_SLICE_BYTES = 2**18
_LONGEST_SHORT_RUN = 64
# Two values are packed into a 64-bit integer: a pair of ids, or a merge's rank and position.
_HALF_BITS = 32
_NO_MERGE_RANK = 2**30
_ABSENT = -1


def encode(
    docs: DataFrame,
    model_file: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and a ``round_trip`` flag.

    The dropout hash is keyed by ``seed``, the document id and the position in the text. A word's
    segmentation therefore varies by position and seed, but is deterministic across reruns and
    duplicate rows. Null and empty texts produce no ids. Texts are not normalised, and
    out-of-vocabulary characters, including the whitespace marker U+2581, use byte fallback, so the
    ids always decode to the input and ``round_trip`` is true. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must be between 0 and 1, not {dropout}")
    codec = broadcast_model(
        docs.sparkSession, PieceCodec(PieceVocabulary.load(model_file))
    )

    def encode_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            keys = batch["key"].to_numpy().view(np.uint64)
            ids = codec.value.encode(batch["text"], keys, dropout)
            round_trips = pc.equal(
                codec.value.decode(ids), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    ids,
                    pc.list_value_length(ids).cast(pa.int64()),
                    round_trips,
                ],
                ["doc_id", "ids", "n_tokens", "round_trip"],
            )

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    return docs.select(doc_id(), sanitized_text(), key.alias("key")).mapInArrow(
        encode_texts, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Control ids, nulls and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. A null list decodes to an empty string. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    codec = broadcast_model(
        encoded.sparkSession, PieceCodec(PieceVocabulary.load(model_file))
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    text = make_valid_utf8(decode_ids(array_compact("ids")).cast("string"))
    return encoded.select(doc_id(), text.alias("text"))


class PieceCodec:
    """Encodes and decodes texts in batches."""

    def __init__(self, vocab: PieceVocabulary) -> None:
        self._spellings = pa.array([*vocab.spellings, b""], pa.binary())
        self._byte_ids = np.array(vocab.byte_ids, np.int32)
        ids_by_code_point = {
            ord(text): i for text, i in vocab.ids.items() if len(text) == 1
        }
        self._character_ids = np.full(max(ids_by_code_point) + 2, _ABSENT, np.int32)
        self._character_ids[list(ids_by_code_point)] = list(ids_by_code_point.values())
        self._rules = _MergeRules(vocab)
        # Encode long texts in chunks to bound memory, unless a piece can span a word boundary.
        spans_words = any(" " in text.lstrip(" ") for text in vocab.ids)
        self._part_bytes = 2**31 if spans_words else _SLICE_BYTES

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text with a space prepended, using the text's key to seed dropout."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        chunks, first_chunks = split_long_texts(prefixed, self._part_bytes)
        chunk_counts = np.diff(first_chunks)
        chunk_starts = raw_bytes(chunks)[1][:-1]
        positions = chunk_starts - np.repeat(
            chunk_starts[first_chunks[:-1]], chunk_counts
        )
        keys = np.repeat(keys, chunk_counts) + positions.view(np.uint64)

        encoded = []
        for batch in rebatch_by_size(
            [pa.record_batch({"text": chunks, "key": keys})], "text", _SLICE_BYTES
        ):
            symbols, offsets, positions = self._single_characters(batch["text"])
            salts = mix64(
                np.repeat(batch["key"].to_numpy(), np.diff(offsets)) + positions
            )
            symbols = _MergeState(self._rules, symbols, offsets, salts, dropout).run()
            remaining = np.flatnonzero(symbols != _ABSENT)
            encoded.append(
                list_array(
                    symbols[remaining].astype(np.int32),
                    np.searchsorted(remaining, offsets),
                )
            )
        ids, offsets = flatten_lists(pa.concat_arrays(encoded))
        return list_array(ids, offsets[first_chunks])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes and strip the leading space."""
        flat_ids, offsets = flatten_lists(ids)
        empty_id = len(self._spellings) - 1
        valid_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        data, piece_offsets = raw_bytes(self._spellings.take(valid_ids))
        decoded = binary_array(data, piece_offsets[offsets])
        trimmed = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)

    def _single_characters(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial symbols, their per-text offsets, and each symbol's byte position."""
        data, offsets = raw_bytes(texts)
        is_lead_byte = (data & 0xC0) != 0x80
        ids = self._character_ids.take(code_points(texts)[0], mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = ids == _ABSENT
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        is_symbol = is_lead_byte | is_unknown
        positions = concat_ranges(0, np.diff(offsets)).view(np.uint64)
        return (
            ids[is_symbol],
            lengths_to_offsets(is_symbol)[offsets],
            positions[is_symbol],
        )


class _MergeRules:
    """A lookup table from pairs of ids to their merge ``rank`` and ``merged`` id.

    Characters that are adjacent in some piece but do not merge directly get a placeholder rule that
    is never applied. No piece can therefore span a character pair without a rule, so texts can be
    split into independent runs at such pairs.
    """

    def __init__(self, vocab: PieceVocabulary) -> None:
        ids = vocab.ids
        _, ranks = np.unique(np.negative(vocab.scores), return_inverse=True)
        rules = {
            pair: (_NO_MERGE_RANK, _ABSENT) for text in ids for pair in pairwise(text)
        }
        for text, i in ids.items():
            rules |= {
                (text[:split], text[split:]): (ranks[i], i)
                for split in range(1, len(text))
            }
        valid_rules = {
            (ids[left] << _HALF_BITS) | ids[right]: rule
            for (left, right), rule in rules.items()
            if left in ids and right in ids
        }
        self.pairs = pd.Index(list(valid_rules))
        # The last entry is a sentinel for index -1, which a pair without a rule maps to.
        self.rank, self.merged = np.array(
            [*valid_rules.values(), (_NO_MERGE_RANK, _ABSENT)]
        ).T.copy()

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """The rank and rule index for each packed pair, excluding placeholder rules."""
        rules = enumerate(zip(self.pairs.tolist(), self.rank.tolist()))
        return {
            pair: (rank, rule) for rule, (pair, rank) in rules if rank != _NO_MERGE_RANK
        }


class _MergeState:
    """A batch's symbols as doubly linked lists, one per run, that share a terminal sentinel."""

    def __init__(
        self,
        rules: _MergeRules,
        symbols: np.ndarray,
        offsets: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ) -> None:
        self._rules = rules
        self._skip_below = int(dropout * 2**63)
        self._salts, end = salts, len(symbols)
        self._symbols = np.append(symbols, _ABSENT).astype(np.int64)
        positions = np.arange(end + 1)
        self._before = positions - 1
        self._after = positions + 1
        self._rule = np.full(end + 1, -1)
        self._agenda = np.full(end + 1, _NO_MERGE_RANK << _HALF_BITS)
        self._offer(positions[:-1])

        is_run_end = self._rule < 0
        is_run_end[offsets - 1] = True
        self._bounds = np.append(0, np.flatnonzero(is_run_end[:-1]) + 1)
        self._agenda[is_run_end] = _NO_MERGE_RANK << _HALF_BITS
        self._after[is_run_end] = self._before[self._bounds] = end

    def run(self) -> np.ndarray:
        """Process all merges; symbols merged into their left neighbour become ``_ABSENT``."""
        for run in np.flatnonzero(np.diff(self._bounds) > _LONGEST_SHORT_RUN):
            self._merge_long_run(slice(*self._bounds[run : run + 2]))
        self._merge_short_runs(self._bounds[:-1])
        return self._symbols[:-1]

    def _merge_short_runs(self, starts: np.ndarray) -> None:
        """Process the best merge of every run in one vectorised step, until no merges remain."""
        while len(starts):
            best = np.minimum.reduceat(self._agenda, starts)
            has_merge = best < _NO_MERGE_RANK << _HALF_BITS
            starts = starts[has_merge]
            left = best[has_merge] & (2**_HALF_BITS - 1)
            self._agenda[left] = _NO_MERGE_RANK << _HALF_BITS
            left = left[
                ~self._is_skipped(self._salts[left], self._pairs(left).view(np.uint64))
            ]

            right = self._after[left]
            self._symbols[left] = self._rules.merged[self._rule[left]]
            self._symbols[right], self._agenda[right] = (
                _ABSENT,
                _NO_MERGE_RANK << _HALF_BITS,
            )
            self._after[left] = successor = self._after[right]
            self._before[successor] = left
            self._offer(left)
            self._offer(self._before[left])

    def _merge_long_run(self, run: slice) -> None:
        """Merge a long run using a heap, since rescanning it for each merge would be quadratic."""
        symbols = [*self._symbols[run].tolist(), _ABSENT]
        salts = self._salts[run]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def pair_at(left: int) -> int:
            return (symbols[left] << _HALF_BITS) | symbols[next_idx[left]]

        def get_candidate(left: int) -> tuple[int, int, int] | None:
            ranked_rule = self._rules.by_pair.get(pair_at(left))
            return ranked_rule and (ranked_rule[0], left, ranked_rule[1])

        def push_candidate(left: int) -> None:
            if left >= 0 and (entry := get_candidate(left)):
                heapq.heappush(heap, entry)

        for left in range(len(salts)):
            push_candidate(left)
        while heap:
            _, left, rule = entry = heapq.heappop(heap)
            if entry != get_candidate(left) or self._is_skipped(
                salts.item(left), pair_at(left)
            ):
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = self._rules.merged.item(rule), _ABSENT
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(left)
            push_candidate(prev_idx[left])
        self._symbols[run], self._agenda[run] = (
            symbols[:-1],
            _NO_MERGE_RANK << _HALF_BITS,
        )

    def _offer(self, left: np.ndarray) -> None:
        """Enqueue the merge of each symbol at ``left`` with its right neighbour."""
        self._rule[left] = rule = self._rules.pairs.get_indexer(self._pairs(left))
        self._agenda[left] = (self._rules.rank[rule] << _HALF_BITS) | left

    def _pairs(self, left: np.ndarray) -> np.ndarray:
        return (self._symbols[left] << _HALF_BITS) | self._symbols[self._after[left]]

    def _is_skipped(
        self, salt: np.ndarray | int, pair: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(salt ^ pair) >> 1 < self._skip_below
