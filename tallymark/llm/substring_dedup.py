"""Exact substring deduplication across documents (Lee et al. 2022), using suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Equal windows are adjacent in a suffix
array and have the same anchor (:mod:`tallymark.llm.anchors`), so a small suffix array per anchor
can replace a corpus-wide one:

1. Store the texts in compressed *blocks*, and count anchors across all blocks.
2. Group the suffixes of each repeated anchor and sort them with :mod:`tallymark.llm.deep_shallow`.
   Among equal windows, keep only those with the smallest document id.
3. Salt frequent anchors into shards (the ``shares`` column) that are sorted independently. Compare
   the windows retained in each shard with a join.
4. Shuffle the duplicate spans back to their blocks and remove them.

Hashes are only used to group suffixes; duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    zeroifnull,
)

from tallymark.llm import anchors
from tallymark.llm.arrays import (
    Batches,
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    rebatch_by_size,
)
from tallymark.llm.deep_shallow import suffix_ranks
from tallymark.llm.documents import doc_id
from tallymark.llm.parcels import (
    bucket_count,
    assign_buckets,
    group_by_bucket,
    pack,
    run_offsets,
    task_count,
    unpack,
)
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import Snapshot, snapshot

MIN_LENGTH = 50

# These sizes limit per-task memory usage. They do not affect results.
_BLOCK_BYTES = 4 * 2**20
_BUCKET_ANCHORS = 2**20
_BUCKET_BYTES = 16 * 2**20
_SORTED_BYTES = 2**22

_MAX_DOC_ID = 2**63 - 1
_LOOKUP_OVERHEAD = 16
_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, packed binary"
_SEGMENTS_SCHEMA = (
    "bucket long, tag array<int>, doc_id array<long>, start array<int>, windows array<int>, "
    "is_shared array<tinyint>, block long, packed binary"
)
_SPANS_SCHEMA = (
    "block long, start array<int>, end array<int>, window binary, doc_id long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed ``spans``
    (``start`` and ``end`` as zero-based byte offsets), ``n_removed``, and the remaining bytes as
    ``kept``. ``text`` is ``kept`` decoded, with U+FFFD replacing characters split by a span.

    Substrings are matched against the original input and never cross document boundaries. Null
    texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Repeats within
    one id are kept, so duplicate rows are all returned and are not deduplicated against each other.
    A null id is treated as the largest possible id. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, not {min_length}")
    blocks = _materialize_blocks(docs)
    repeated = _find_repeated_anchors(blocks, min_length)
    duplicate_spans = _find_duplicate_spans(blocks, repeated, min_length)
    deduplicated = _apply_per_block(
        blocks, duplicate_spans, _remove_spans, _RESULT_SCHEMA
    )
    kept_bytes = col("kept")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length(kept_bytes)).alias("n_removed"),
        "spans",
        kept_bytes,
        make_valid_utf8(kept_bytes.cast("string")).alias("text"),
    )


def _materialize_blocks(docs: DataFrame) -> Snapshot:
    def compress_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            data, offsets = raw_bytes(batch["text"])
            bounds = np.array([0, len(batch)])
            lists = [
                list_array(values, bounds)
                for values in (batch["doc_id"], np.diff(offsets))
            ]
            yield pa.record_batch(
                [*lists, _compress([data])], ["doc_ids", "sizes", "packed"]
            )

    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    blocks = docs.select(doc_id(), text.alias("text")).mapInArrow(
        compress_batches, _BLOCK_SCHEMA
    )
    block_bytes = aggregate("sizes", lit(0).cast("long"), lambda acc, x: acc + x)
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    return snapshot(blocks_with_id, size=zeroifnull(F.sum(block_bytes)))


def _find_repeated_anchors(blocks: Snapshot, length: int) -> Snapshot:
    """Find, for each ``block``, the anchors that occur more than once in the corpus.

    ``place`` is an anchor's index among the block's sorted anchors; ``shares`` is its shard count.
    """
    expected_anchors = (
        2 * blocks.metrics["size"] // (anchors.max_segment_windows(length) + 1)
    )
    buckets = bucket_count(blocks.df.sparkSession, expected_anchors, _BUCKET_ANCHORS)
    shard_size = _SORTED_BYTES // (length * anchors.max_segment_windows(length)) + 1

    def count_block_anchors(batches: Batches) -> Batches:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for block in map(pa.table, rows):
            hashes = anchors.stretches(*_texts(block), length).anchor
            hashes, counts = np.unique(hashes, return_counts=True)
            fields = {"tag": hashes.astype(np.int32), "count": counts.astype(np.int32)}
            columns = pack("bucket", assign_buckets(hashes, buckets), **fields)
            starts = columns["tag"].offsets[:-1]
            yield pa.record_batch(
                columns
                | {"first": starts, "block": _repeat_block_id(block, len(starts))}
            )

    schema = "bucket long, tag array<int>, count array<int>, first int, block long"
    grouped_counts = group_by_bucket(
        blocks.df.mapInArrow(count_block_anchors, schema), "bucket", buckets
    )
    repeated = grouped_counts.applyInArrow(
        lambda bucket_rows: _aggregate_anchor_counts(bucket_rows, shard_size),
        "block long, place array<int>, shares array<int>, stretches long",
    )
    return snapshot(repeated, stretches=zeroifnull(F.sum("stretches")))


def _aggregate_anchor_counts(bucket_rows: pa.Table, shard_size: int) -> pa.Table:
    (tags, offsets), (counts, _) = unpack(bucket_rows, "tag"), unpack(
        bucket_rows, "count"
    )
    anchor_ids = pa.array(tags).dictionary_encode().indices.to_numpy()
    totals = np.bincount(anchor_ids, counts)[anchor_ids]
    repeated = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated, offsets)
    positions = repeated + np.repeat(
        bucket_rows["first"].to_numpy() - offsets[:-1], np.diff(bounds)
    )
    columns = {
        "block": bucket_rows["block"],
        "place": list_array(positions.astype(np.int32), bounds),
        "shares": list_array(
            np.ceil(totals[repeated] / shard_size).astype(np.int32), bounds
        ),
        "stretches": np.diff(lengths_to_offsets(counts[repeated])[bounds]),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _find_duplicate_spans(
    blocks: Snapshot, repeated: Snapshot, length: int
) -> DataFrame:
    """Return the ``block``, ``start`` and ``end`` of the spans to remove. Spans may overlap."""
    size = repeated.metrics["stretches"] * (
        length + anchors.max_segment_windows(length)
    )
    buckets = bucket_count(blocks.df.sparkSession, size, _BUCKET_BYTES)
    extract_segments = partial(_extract_segments, length, buckets)
    segments = _apply_per_block(blocks, repeated.df, extract_segments, _SEGMENTS_SCHEMA)
    spans = group_by_bucket(segments, "bucket", buckets).applyInArrow(
        lambda bucket_rows: _find_bucket_duplicates(bucket_rows, length), _SPANS_SCHEMA
    )
    stored = snapshot(spans, replacing=repeated, undecided=F.count("window"))
    duplicates = stored.df.filter(isnull("window"))
    candidates = stored.df.filter(isnotnull("window"))
    if count := stored.metrics["undecided"]:
        min_doc_ids = candidates.groupBy("window").agg(F.min("doc_id").alias("first"))
        size = count * (length + _LOOKUP_OVERHEAD)
        joined = lookup_join(
            candidates, min_doc_ids, "window", count, payload_bytes=size
        )
        duplicates = duplicates.unionByName(
            joined.filter("doc_id > first").drop("first")
        )
    return duplicates.select("block", "start", "end")


def _extract_segments(
    length: int, buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Extract the block's segments with repeated anchors and their bytes, one row per bucket."""
    data, offsets = _texts(block)
    start, windows, anchor = anchors.stretches(data, offsets, length)
    n_shards = np.zeros(len(anchor), np.uint64)
    n_shards[unpack(answers, "place")[0]] = unpack(answers, "shares")[0]
    n_shards = n_shards[np.unique(anchor, return_inverse=True)[1]]
    # Give nearby segments the same salt so that repetitive text produces few spans.
    salt = mix64(_repeat_block_id(block, len(start)).view(np.uint64)) + (
        start // 2**10
    ).view(np.uint64)
    keys = mix64(anchor + mix64(salt) % n_shards.clip(1))
    selected = np.flatnonzero(n_shards)
    selected = selected[
        np.argsort(assign_buckets(keys[selected], buckets), kind="stable")
    ]

    start, windows, keys = start[selected], windows[selected], keys[selected]
    doc_ids = block["doc_ids"][0].values.fill_null(_MAX_DOC_ID).to_numpy()
    columns = pack(
        "bucket",
        assign_buckets(keys, buckets),
        tag=keys.astype(np.int32),
        doc_id=doc_ids[np.searchsorted(offsets, start, "right") - 1],
        start=start.astype(np.int32),
        windows=windows.astype(np.int32),
        is_shared=(n_shards[selected] > 1).astype(np.int8),
    )
    width = length + anchors.max_segment_windows(length)
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    compressed = _compress(
        rows[start[first:last]][
            np.arange(width) < windows[first:last, None] + length - 1
        ]
        for first, last in pairwise(columns["tag"].offsets.to_pylist())
    )
    return pa.table(
        columns
        | {"block": _repeat_block_id(block, len(compressed)), "packed": compressed}
    )


def _find_bucket_duplicates(bucket_rows: pa.Table, length: int) -> pa.Table:
    """Sort a bucket's suffixes in batches of anchors and return the duplicate spans.

    Rows with a non-null ``window`` are candidates that still need comparing across shards.
    """
    tag, offsets = unpack(bucket_rows, "tag")
    doc_ids, start, windows, is_sharded = (
        unpack(bucket_rows, name)[0]
        for name in ("doc_id", "start", "windows", "is_shared")
    )
    block = np.repeat(bucket_rows["block"].to_numpy(), np.diff(offsets))
    byte_offsets = lengths_to_offsets(windows + length - 1)
    texts = binary_array(
        _decompress(bucket_rows["packed"], np.diff(byte_offsets[offsets])), byte_offsets
    )

    order = np.argsort(tag)
    bounds = run_offsets(tag[order])
    anchor_ids = parent_indices(np.diff(bounds))
    batch_bounds = run_offsets(
        lengths_to_offsets(windows[order])[bounds[:-1]] * length // _SORTED_BYTES
    )
    duplicates, candidates = [], []
    for first, last in pairwise(bounds[batch_bounds]):
        counts = windows[order[first:last]]
        segment = np.repeat(order[first:last], counts)
        shift = concat_ranges(0, counts)
        data, byte_offsets = raw_bytes(texts.take(order[first:last]))
        suffix_starts = concat_ranges(byte_offsets[:-1], counts)
        groups = np.repeat(anchor_ids[first:last], counts)
        ranks = suffix_ranks(data, suffix_starts, groups, length)
        min_doc_ids = np.full(len(suffix_starts), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, ranks, doc_ids[segment])
        is_duplicate = doc_ids[segment] > min_doc_ids[ranks]
        position = start[segment] + shift

        heads, ends = _merge_overlapping_windows(
            np.flatnonzero(is_duplicate), position, length, segment
        )
        duplicates.append((block[segment[heads]], position[heads], ends))
        if len(unresolved := np.flatnonzero(~is_duplicate & (is_sharded[segment] > 0))):
            keys = position[unresolved], block[segment[unresolved]], ranks[unresolved]
            unresolved = unresolved[np.lexsort(keys)]
            heads, ends = _merge_overlapping_windows(
                unresolved, position, length, ranks, block[segment]
            )
            row_offsets = np.arange(len(heads) + 1)
            window = binary_array(
                sliding_window_view(data, length)[suffix_starts[heads]],
                row_offsets * length,
            )
            spans = _build_span_rows(
                block[segment[heads]], position[heads], ends, row_offsets
            )
            candidates.append(
                pa.table(spans | {"window": window, "doc_id": doc_ids[segment[heads]]})
            )

    block, start, end = map(np.concatenate, zip(*duplicates))
    order = np.lexsort((start, block))
    bounds = run_offsets(block[order])
    duplicate_spans = _build_span_rows(block[order], start[order], end[order], bounds)
    null_columns = {"window": pa.binary(), "doc_id": pa.int64()}
    duplicate_spans |= {
        name: pa.nulls(len(bounds) - 1, dtype) for name, dtype in null_columns.items()
    }
    return pa.concat_tables([pa.table(duplicate_spans), *candidates])


def _merge_overlapping_windows(
    indices: np.ndarray, position: np.ndarray, length: int, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the windows at ``indices`` that overlap and have equal ``keys``.

    Returns the first window index and the end offset of each merged span.
    """
    starts = position[indices]
    run_ids = np.cumsum(np.diff(starts, prepend=0) >= length)
    bounds = run_offsets(run_ids, *(key[indices] for key in keys))
    return indices[bounds[:-1]], starts[bounds[1:] - 1] + length


def _build_span_rows(
    block: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray
) -> dict:
    start, end = (
        list_array(values.astype(np.int32), offsets) for values in (start, end)
    )
    return {"block": block[offsets[:-1]], "start": start, "end": end}


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = _texts(block)
    # Sorting starts and ends independently preserves where the spans overlap.
    start, end = (
        np.sort(unpack(spans, name)[0]).astype(np.int64) for name in ("start", "end")
    )
    row = np.searchsorted(offsets, start, "right") - 1
    bounds = run_offsets(row, np.cumsum(start > np.roll(end, 1)))
    row = row[bounds[:-1]]
    start = start[bounds[:-1]]
    end = end[bounds[1:] - 1]

    edges = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    doc_spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_bytes": np.diff(offsets),
            "spans": list_array(doc_spans, span_offsets),
            "kept": binary_array(
                data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
            ),
        }
    )


def _apply_per_block(
    blocks: Snapshot, rows: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup ``blocks`` and ``rows`` by block id and apply ``func`` to each group."""
    n_partitions = task_count(rows.sparkSession, blocks.count)
    left, right = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks.df, rows)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, block_rows: func(block, block_rows), schema
    )


def _texts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(unpack(block, "sizes")[0])
    return _decompress(block["packed"], offsets[-1:]), offsets


def _repeat_block_id(block: pa.Table, count: int) -> np.ndarray:
    return np.repeat(block["block"].to_numpy(), count)


def _compress(parts: Iterable[np.ndarray]) -> pa.Array:
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.compress(part, asbytes=True) for part in parts], pa.binary())


def _decompress(packed: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    parts = map(pa.Codec("zstd").decompress, packed.to_pylist(), sizes.tolist())
    return np.frombuffer(b"".join(parts), np.uint8)
