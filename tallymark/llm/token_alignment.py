"""Align tokens across two vocabularies, to transfer labels or logits from one to the other.

Side A is a byte-level BPE vocabulary and side B is a SentencePiece model. Both encode the text with
one leading space, add no special tokens and treat special token strings as plain text. Groups and
links are defined in :mod:`tallymark.llm.shared_cuts`. An *alignment* is the DataFrame returned by
:func:`align_tokens`; it can be persisted and is the input to the other functions.
"""

from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    zeroifnull,
)

from tallymark.llm.arrays import (
    Batches,
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_strings,
    concat_ranges,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.llm.shared_cuts import (
    ENDS_B,
    ENDS_GROUP,
    link_flags,
    linked_token_indices,
)
from tallymark.llm.tokenizing import WordTokenizer
from tallymark.llm.vocabulary import (
    BYTE_BPE_FILE,
    PIECE_FILE,
    PieceVocabulary,
    resolve_vocabulary_path,
)
from tallymark.operators.skew import lookup_join
from tallymark.settings import BROADCAST_BYTES
from tallymark.sources.scratch import Snapshot, snapshot
from tallymark.sources.tables import column_names

_TOKENIZED_BYTES = 4 * 2**20
_CHUNK_BYTES = 2**18
_PAIR_BYTES = 24
# A pair of ids is packed into one long, with the A id in the upper 32 bits.
_HALF_BITS = 32
_ALIGNMENT_COUNTS_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long"
)
_SUM_COLUMNS = ("n_best", "count_sum")


def align_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document with both vocabularies and align the tokens.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``.
    ``a_ids`` and ``b_ids`` hold the ids packed as little-endian uint16, or uint32 if the vocabulary
    requires it, and ``flags`` holds one byte per link.

    Null or empty text yields no tokens. Neither does text that fails to round-trip through B, such
    as text containing U+2581, which SentencePiece treats as a space. Duplicate rows are preserved,
    long texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    tokenizer_json = resolve_vocabulary_path(tokenizer_file, BYTE_BPE_FILE).read_text(
        encoding="utf-8"
    )
    tokenizers = WordTokenizer(tokenizer_json, 0, plain_text=True), PieceTokenizer(
        model_file
    )
    tokenizers_bc = broadcast_model(docs.sparkSession, tokenizers)

    def align_batches(batches: Batches) -> Batches:
        a_tokenizer, b_tokenizer = tokenizers_bc.value
        for batch in rebatch_by_size(batches, "text", _TOKENIZED_BYTES):
            b_ids, b_offsets = b_tokenizer.encode(batch["text"])
            prefixed_texts = pc.binary_join_element_wise("", batch["text"], " ")
            a_ids, a_offsets = a_tokenizer.encode(
                pc.if_else(np.diff(b_offsets) > 0, prefixed_texts, "")
            )
            a_ids = np.delete(a_ids, a_offsets[1:] - 1)
            a_offsets -= np.arange(len(a_offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "n_a": np.diff(a_offsets),
                "n_b": np.diff(b_offsets),
                "a_ids": binary_array(a_ids, a_offsets),
                "b_ids": binary_array(b_ids, b_offsets),
            }
            for chunk in rebatch_by_size(
                [pa.record_batch(columns)], "a_ids", _CHUNK_BYTES
            ):
                yield _add_alignment_links(
                    chunk, a_tokenizer.token_bytes, b_tokenizer.token_bytes
                )

    schema = f"{_ALIGNMENT_COUNTS_SCHEMA}, a_ids binary, b_ids binary, flags binary"
    return docs.select(doc_id(), sanitized_text()).mapInArrow(align_batches, schema)


def links(alignment: DataFrame) -> DataFrame:
    """Explode an alignment into one row per link.

    Returns ``doc_id``, ``group``, ``a_place``, ``b_place``, ``a_id`` and ``b_id``. Group numbers
    and token positions are zero-based within each document.
    """

    def explode_links(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "flags", _CHUNK_BYTES):
            flags, offsets = raw_bytes(batch["flags"])
            row_idx, (a_idx, b_idx) = parent_indices(
                np.diff(offsets)
            ), linked_token_indices(flags)
            batch_indices = {
                "group": lengths_to_offsets(flags == ENDS_GROUP)[:-1],
                "a_place": a_idx,
                "b_place": b_idx,
            }
            doc_indices = {
                name: values - values[offsets[row_idx]]
                for name, values in batch_indices.items()
            }
            ids = {"a_id": _ids(batch, "a")[a_idx], "b_id": _ids(batch, "b")[b_idx]}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row_idx)} | doc_indices | ids
            )

    schema = "doc_id long, group long, a_place long, b_place long, a_id long, b_id long"
    return alignment.mapInArrow(explode_links, schema)


def count_token_pairs(alignment: DataFrame) -> DataFrame:
    """Build a token translation table with the ``count`` of links per ``a_id`` and ``b_id``.

    ``is_best`` marks the most frequent pair for each B id, including ties.
    """

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "flags", _TOKENIZED_BYTES // 2):
            yield pa.record_batch(
                pc.value_counts(_pairs(batch)).flatten(), ["pair", "count"]
            )

    pair, count = col("pair"), col("count")
    a_id = shiftright(pair, _HALF_BITS).alias("a_id")
    b_id = (pair % 2**_HALF_BITS).alias("b_id")
    grouped = alignment.mapInArrow(count_batches, "pair long, count long").groupBy(
        a_id, b_id
    )
    # After aggregation, each window partition is bounded by the size of A's vocabulary.
    max_count = F.max(count).over(Window.partitionBy("b_id"))
    return grouped.agg(F.sum(count).alias("count")).withColumn(
        "is_best", count == max_count
    )


def build_alignment_report(
    alignment: DataFrame, shorten: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Report each row's ``doc_id``, counts, ``groups`` and corpus-wide link frequencies.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3`` and is transformed by ``shorten`` if given.
    ``n_best`` counts the row's links whose pair is marked ``is_best`` by :func:`count_token_pairs`,
    and ``count_sum`` sums the pair counts over all of its links. A row without tokens gets an empty
    string and zeros. Duplicate rows are counted separately.

    The most frequent pairs, up to the broadcast size limit, are looked up map-side. Only links with
    the remaining rare pairs require a join.
    """
    alignment_df = snapshot(alignment).df
    pair = shiftleft("a_id", _HALF_BITS) + col("b_id")
    counts_df = count_token_pairs(alignment_df).select(
        pair, col("is_best").cast("long"), "count"
    )
    pairs = snapshot(counts_df.toDF("pair", *_SUM_COLUMNS))
    max_broadcast_pairs = max(
        BROADCAST_BYTES.get(alignment.sparkSession) // _PAIR_BYTES, 0
    )
    fits_broadcast = pairs.count <= max_broadcast_pairs
    frequent_df = (
        pairs.df
        if fits_broadcast
        else pairs.df.orderBy(desc("count_sum")).limit(max_broadcast_pairs)
    )
    report_df = _sum_frequent_pairs(alignment_df, frequent_df.toArrow())
    if shorten:
        report_df = report_df.withColumn("groups", shorten(col("groups")))
    return (
        report_df if fits_broadcast else _add_rare_pair_counts(report_df, pairs)
    ).drop("rare")


class PieceTokenizer:
    """SentencePiece tokenizer that encodes each distinct word only once per batch."""

    def __init__(self, model_file: str | None) -> None:
        vocab = PieceVocabulary.load(model_file)
        self._model = resolve_vocabulary_path(model_file, PIECE_FILE).read_bytes()
        self._spellings = pa.array(vocab.spellings, pa.binary())
        self._spans_words = any(" " in text.lstrip(" ") for text in vocab.ids)
        self._id_type = np.dtype("<u2" if len(vocab.spellings) <= 2**16 else "<u4")
        self.token_bytes = np.array([len(piece) for piece in vocab.spellings])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets; texts that do not round-trip get no ids."""
        data, offsets = raw_bytes(pc.binary_join_element_wise("", texts, " "))
        is_split = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_split[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        # SentencePiece cannot encode a lone space, so keep a trailing space with its word.
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = binary_array(data, splits).dictionary_encode()
        text_offsets = np.searchsorted(splits, offsets)

        ids, is_lossy = zip(
            *map(self._ask, chunk_strings(words.dictionary, _CHUNK_BYTES))
        )
        word_indices = words.indices.to_numpy()
        is_lossless = (
            np.diff(
                lengths_to_offsets(np.concatenate(is_lossy)[word_indices])[text_offsets]
            )
            == 0
        )
        word_counts = np.diff(text_offsets) * is_lossless
        valid_indices = word_indices[concat_ranges(text_offsets[:-1], word_counts)]
        flat_ids, word_offsets = flatten_lists(
            pa.concat_arrays(ids).take(valid_indices)
        )
        return flat_ids, word_offsets[lengths_to_offsets(word_counts)]

    def _ask(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Encode words and flag round-trip failures. SentencePiece adds the leading space."""
        stripped_words = (
            pc.binary_replace_slice(words, 0, 1, b"").cast(pa.string()).to_pylist()
        )
        encodings = self._library.encode(stripped_words, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encodings), self._id_type)
        offsets = lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
        decoded, piece_offsets = raw_bytes(self._spellings.take(ids))
        is_lossy = pc.not_equal(binary_array(decoded, piece_offsets[offsets]), words)
        return list_array(ids, offsets), is_lossy.to_numpy(zero_copy_only=False)

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)


def _add_alignment_links(
    batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray
) -> pa.RecordBatch:
    """Align the concatenated texts; each ends on a shared boundary, so no group spans two."""
    flags = link_flags(
        a_sizes[_ids(batch, "a")].cumsum(), b_sizes[_ids(batch, "b")].cumsum()
    )
    a_link_offsets = np.append(0, np.flatnonzero(flags != ENDS_B) + 1)
    offsets = a_link_offsets[lengths_to_offsets(batch["n_a"].to_numpy())]
    n_links = np.diff(offsets)
    return (
        batch.add_column(
            3, "n_groups", pc.subtract(pc.add(batch["n_a"], batch["n_b"]), n_links)
        )
        .add_column(4, "n_links", pa.array(n_links))
        .append_column("flags", binary_array(flags, offsets))
    )


def _sum_frequent_pairs(alignment: DataFrame, frequent_pairs: pa.Table) -> DataFrame:
    """Build the report with sums over ``frequent_pairs``, listing unmatched pairs in ``rare``."""
    # Append a zero sentinel, which is selected by the index -1 returned for rare pairs.
    metrics = {
        name: np.append(frequent_pairs[name].to_numpy(), 0) for name in _SUM_COLUMNS
    }
    lookup_bc = broadcast_model(
        alignment.sparkSession, (pd.Index(frequent_pairs["pair"].to_numpy()), metrics)
    )

    def sum_batches(batches: Batches) -> Batches:
        (pair_index, metrics), formatter = lookup_bc.value, _GroupFormatter()
        for batch in rebatch_by_size(batches, "flags", _CHUNK_BYTES):
            pairs = _pairs(batch)
            offsets = lengths_to_offsets(batch["n_links"].to_numpy())
            positions = pair_index.get_indexer(pairs)
            columns = {
                name: batch[name] for name in column_names(_ALIGNMENT_COUNTS_SCHEMA)
            }
            for name, values in metrics.items():
                columns[name] = np.diff(lengths_to_offsets(values[positions])[offsets])
            rare_indices = np.flatnonzero(positions < 0)
            rare_pairs = list_array(
                pairs[rare_indices], rare_indices.searchsorted(offsets)
            )
            yield pa.record_batch(
                columns | {"groups": formatter.groups(batch), "rare": rare_pairs}
            )

    schema = f"{_ALIGNMENT_COUNTS_SCHEMA}, n_best long, count_sum long, groups string, rare array<long>"
    return alignment.mapInArrow(sum_batches, schema)


def _add_rare_pair_counts(report_df: DataFrame, pairs: Snapshot) -> DataFrame:
    indexed_df = snapshot(report_df.withColumn("row", monotonically_increasing_id())).df
    rare_links_df = indexed_df.select("row", posexplode("rare").alias("place", "pair"))
    sum_exprs = (F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    rare_sums_df = (
        lookup_join(rare_links_df, pairs.df, "pair", pairs.count)
        .groupBy("row")
        .agg(*sum_exprs)
    )
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return (
        indexed_df.join(rare_sums_df, "row", "left")
        .withColumns(totals)
        .select(report_df.columns)
    )


class _GroupFormatter:
    """Formats groups as strings using a lookup table of every id and delimiter combination."""

    _MARKS = (",", "|", ";", "")

    def __init__(self) -> None:
        self._names = pa.array([], pa.string())

    def groups(self, batch: pa.RecordBatch) -> pa.Array:
        flags = raw_bytes(batch["flags"])[0]
        a_ends, b_ends = (
            indices[flags == ENDS_GROUP] + 1 for indices in linked_token_indices(flags)
        )
        a_sizes = np.diff(a_ends, prepend=0)
        b_sizes = np.diff(b_ends, prepend=0)
        run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_sizes)), run_lengths)
        lookup_indices = np.zeros(len(is_a), np.int64)
        lookup_indices[is_a], lookup_indices[~is_a] = _ids(batch, "a"), _ids(batch, "b")

        offsets = lengths_to_offsets(pc.add(batch["n_a"], batch["n_b"]).to_numpy())
        lookup_indices *= len(self._MARKS)
        lookup_indices[a_ends + b_ends - b_sizes - 1] += self._MARKS.index("|")
        lookup_indices[a_ends + b_ends - 1] += self._MARKS.index(";")
        lookup_indices[np.unique(offsets[offsets > 0]) - 1] += 1
        if (max_index := lookup_indices.max(initial=0)) >= len(self._names):
            ids = range(2 * max_index // len(self._MARKS) + 1)
            self._names = pa.array(
                [f"{i}{delimiter}" for i in ids for delimiter in self._MARKS]
            )
        data, byte_offsets = raw_bytes(self._names.take(lookup_indices))
        return binary_array(data, byte_offsets[offsets]).view(pa.string())


def _ids(batch: pa.RecordBatch, side: str) -> np.ndarray:
    data = raw_bytes(batch[f"{side}_ids"])[0]
    count = pc.sum(batch[f"n_{side}"]).as_py()
    return data.view(f"<u{len(data) // count if count else 1}").astype(np.int64)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Return the packed id pair for each link."""
    a_idx, b_idx = linked_token_indices(raw_bytes(batch["flags"])[0])
    return _ids(batch, "a")[a_idx] << _HALF_BITS | _ids(batch, "b")[b_idx]
