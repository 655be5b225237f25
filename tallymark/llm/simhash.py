"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and a Gray-order index."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, lpad, min_by, struct, to_json

from tallymark.llm import gray_index
from tallymark.llm.arrays import (
    Batches,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    rebatch_by_size,
)
from tallymark.llm.clusters import with_component_min
from tallymark.llm.documents import KEY_FIELD, filter_by_keys, row_key, sanitized_text
from tallymark.llm.span_hashes import xxh64_spans
from tallymark.sources.scratch import snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SPACE = ord(" ")
# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)
_LOWEST_BITS = 0x0101010101010101
_RUN_HASHES = 255


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``fingerprint`` as 16 hex digits, and ``component_id``, the
    smallest id in its connected component. Null and blank texts have a zero fingerprint and are
    clustered normally. Duplicate rows are preserved. A null id is clustered normally but ignored
    when choosing the component id. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    members = snapshot(
        _fingerprint_documents(docs, shingle_words).select("key.doc_id", "node")
    ).df
    clustered = with_component_min(
        members, _build_edges(members, max_distance), "doc_id", "component_id"
    )
    fingerprint = lower(lpad(F.hex("node"), 16, "0"))
    return clustered.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicates` cluster.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    sort_key = struct(col("key.doc_id").isNull().alias("is_unnamed"), "key")
    members = snapshot(fingerprints.select(sort_key.alias("claim"), "node")).df
    clustered = with_component_min(
        members, _build_edges(members, max_distance), "claim", "winner"
    )
    is_canonical = col("wins")
    duplicate_keys = snapshot(
        clustered.groupBy("claim.key", (col("claim") == col("winner")).alias("wins"))
        .count()
        .filter(~is_canonical | (col("count") > 1)),
        repeated=count_if(is_canonical),
    )
    unique_docs = filter_by_keys(docs, duplicate_keys.df, duplicate_keys.count, "anti")
    if not duplicate_keys.metrics["repeated"]:
        return unique_docs
    canonical_copies = filter_by_keys(
        docs,
        duplicate_keys.df.filter(is_canonical),
        duplicate_keys.metrics["repeated"],
        "semi",
    )
    rows = canonical_copies.select(row_key(), struct("*").alias("row"))
    deduplicated = rows.groupBy("key").agg(min_by("row", to_json("row")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if there are fewer. Every occurrence of a
    repeated shingle is counted.
    """
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = _NORMALIZATION_TABLE[data]
    in_word = data != _SPACE
    is_word_end = ~in_word & np.roll(in_word, 1)
    normalized = data[in_word | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalized == _SPACE) + 1)
    doc_word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)

    word_counts = np.diff(doc_word_offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    n_shingles = word_counts - widths + 1
    first_words = concat_ranges(doc_word_offsets[:-1], n_shingles)
    rows = parent_indices(n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths[rows]] - 1
    return _majority_bits(xxh64_spans(normalized, starts, ends, _SEED), n_shingles)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of ``hashes``, with group sizes in ``counts``.

    Each addition updates eight packed one-byte counters, in chunks small enough to avoid overflow.
    """
    result = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    n_chunks = (counts[non_empty] - 1) // _RUN_HASHES + 1
    chunk_starts = concat_ranges(
        lengths_to_offsets(counts)[non_empty], n_chunks, _RUN_HASHES
    )
    sums = [
        np.add.reduceat(hashes >> bit & _LOWEST_BITS, chunk_starts) for bit in range(8)
    ]
    chunk_votes = np.column_stack([packed.view(np.uint8) for packed in sums]).reshape(
        -1, 64
    )
    votes = np.add.reduceat(
        chunk_votes, lengths_to_offsets(n_chunks)[:-1], dtype=np.int64
    )
    result[non_empty] = np.packbits(
        2 * votes > counts[non_empty, None], bitorder="little"
    ).view("<u8")
    return result


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key``, and its fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            nodes = compute_fingerprints(batch["text"], shingle_words).view(np.int64)
            yield pa.record_batch({"key": batch["key"], "node": nodes})

    texts = docs.select(row_key(), sanitized_text())
    return texts.mapInArrow(fingerprint_batches, f"{KEY_FIELD}, node long")


def _build_edges(members: DataFrame, max_distance: int) -> DataFrame:
    return gray_index.spanning_links(members.select("node").distinct(), max_distance)
