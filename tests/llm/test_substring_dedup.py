"""Test deep-shallow suffix sorting and substring deduplication against brute-force references."""

import bisect
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import anchors, jobs, jobs_sql, substring_dedup
from tallymark.llm.arrays import lengths_to_offsets
from tallymark.llm.deep_shallow import suffix_ranks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    random_text,
)
from tests.support import assert_same_rows, rows

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"a" * 30, b"ab" * 20, b"the same words "]
)
BYTES = st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join)


def brute_force_dedup(docs, length):
    encoded_docs = [
        (2**63 - 1 if i is None else i, (text or "").encode()) for i, text in docs
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_docs):
        for pos in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[pos : pos + length], doc_id)
    for (original_id, _), (doc_id, data) in zip(docs, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if min_id_by_window[data[pos : pos + length]] < doc_id:
                duplicate_mask[pos : pos + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield original_id, len(data), len(data) - len(deduplicated), spans, deduplicated


def assert_equals_brute_force(spark, docs, length):
    actual = rows(
        substring_dedup.deduplicate_substrings(make_documents_df(spark, docs), length)
    )
    actual = [(*row[:3], list(map(tuple, row[3])), bytes(row[4])) for row in actual]
    assert_same_rows(actual, brute_force_dedup(docs, length))


def make_overlapping_texts(count):
    """Generate documents that share passages of varying length, some in many different contexts."""
    rng = random.Random(count)
    passages = [random_text(n, rng.randint(1, 25)) for n in range(12)] + [
        "é" * 40,
        "ab" * 300,
    ]
    texts = [" ".join(rng.choices(passages, k=rng.randint(0, 6))) for _ in range(count)]
    return [(rng.randrange(-count, count), text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(BYTES, st.integers(1, 70), st.integers(1, 20), st.integers(1, 3))
def test_suffix_ranks_match_builtin_sort(data, depth, shallow_depth, group_count):
    starts = np.arange(max(len(data) - depth + 1, 0))
    keys = [(pos % group_count, data[pos : pos + depth]) for pos in starts.tolist()]
    sorted_keys = sorted(keys)
    text = np.frombuffer(data, np.uint8)
    ranks = suffix_ranks(text, starts, starts % group_count, depth, shallow_depth)
    assert ranks.tolist() == [bisect.bisect_left(sorted_keys, key) for key in keys]


@settings(deadline=None)
@given(st.lists(BYTES, min_size=1, max_size=4), st.integers(1, 60))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length
):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_STEP", 37)
        segments = anchors.stretches(np.frombuffer(data, np.uint8), offsets, length)
    covered_windows = [
        (pos + n, anchor)
        for pos, n_windows, anchor in zip(*segments)
        for n in range(n_windows)
    ]
    expected_starts = [
        pos
        for start, end in pairwise(offsets)
        for pos in range(start, end - length + 1)
    ]
    assert [pos for pos, _ in covered_windows] == expected_starts
    window_anchor_pairs = {
        (data[pos : pos + length], anchor) for pos, anchor in covered_windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))
    assert segments.windows.max(initial=0) <= anchors.max_segment_windows(length)


@pytest.mark.parametrize("length", [1, 7, 50, 120])
def test_deduplication_matches_brute_force(spark, length):
    assert_equals_brute_force(spark, make_overlapping_texts(60), length)


def test_sorting_skewed_anchors_in_chunks_matches_brute_force(
    spark, as_if_huge, monkeypatch
):
    limits = {"_BLOCK_BYTES": 3000, "_BUCKET_ANCHORS": 500, "_SORTED_BYTES": 10_000}
    for name, limit in limits.items():
        monkeypatch.setattr(substring_dedup, name, limit)
    duplicate_docs = [(n // 3, random_text(77)) for n in range(90)]
    assert_equals_brute_force(spark, make_overlapping_texts(150) + duplicate_docs, 50)


def test_handles_edge_case_documents(spark):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (11, "a" * 49),
        (12, "a" * 50),
        (13, random_text(8)),
        (14, random_text(0, 99)),
    ]
    assert_equals_brute_force(spark, docs, 50)


def test_matches_use_original_text_and_respect_document_boundaries(spark):
    docs = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "abcdx"),
        (5, "bcdxy"),
        (6, "éabcè"),
    ]
    result_df = substring_dedup.deduplicate_substrings(
        make_documents_df(spark, [*docs, (7, "abcé")]).coalesce(1), 4
    )
    expected = ["abcd", "efgh", "cdef", "x", "y", "éabcè", "�"]
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_handles_empty_input_no_duplicates_and_invalid_min_length(spark):
    assert (
        rows(substring_dedup.deduplicate_substrings(make_documents_df(spark, []))) == []
    )
    assert_equals_brute_force(spark, [(1, None), (2, random_text(2))], 50)
    with pytest.raises(ValueError, match="min_length"):
        substring_dedup.deduplicate_substrings(make_documents_df(spark, []), 0)


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.repeated_passages(spark, sample_dir)
    assert result_df.filter("n_removed > 0 AND n_removed < n_bytes").count() > 0
    assert_matches_sql(result_df, sample_dir, "documents", jobs_sql.REPEATED_PASSAGES)
