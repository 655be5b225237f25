"""Test SimHash fingerprints and the Gray-order index against pure-Python references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallymark.llm import gray_index, jobs, simhash
from tallymark.llm.span_hashes import xxh64_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    min_component_ids,
    read_table_rows,
)
from tests.support import assert_same_rows, rows


def reference_simhash(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(b' '.join(s), 42):064b}" for s in shingles]
    votes = [2 * bits.count("1") > len(hashes) for bits in zip(*hashes)]
    return sum(vote << bit for bit, vote in enumerate(reversed(votes)))


def brute_force_dedup(docs):
    ids = [doc[0] for doc in docs]
    fingerprints = [reference_simhash(doc[1]) for doc in docs]
    component_ids = min_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (i, f"{fingerprint:016x}", component_id)
        for i, fingerprint, component_id in zip(ids, fingerprints, component_ids)
    ]


def make_similar_hashes(count):
    """Generate 64-bit hashes by random walks that flip a few bits per step.

    Some of the hashes share their upper 32 bits.
    """
    rng = random.Random(3)
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < count:
        base_code = rng.choice([rng.getrandbits(64), rng.getrandbits(32), *codes[-4:]])
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        codes.append(base_code ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(codes))


@given(
    st.lists(st.text("abAÉé \t\n\x0b\x1c\xa0\U0001f30d"), min_size=1), st.integers(1, 4)
)
def test_fingerprints_match_reference(texts, width):
    fingerprints = simhash.compute_fingerprints(pa.array(texts), width)
    assert fingerprints.tolist() == [reference_simhash(text, width) for text in texts]


@given(st.binary(max_size=80), st.integers(0, 2**64 - 1))
def test_span_hashes_match_xxhash(data, seed):
    data *= 2
    starts, ends = np.triu_indices(len(data) + 1)
    hashes = xxh64_spans(np.frombuffer(data, np.uint8), starts, ends, seed)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[a:b], seed) for a, b in zip(starts, ends)
    ]


def test_vote_counts_above_255_do_not_overflow():
    texts = [
        "a " * n + "b " * m for n in (0, 254, 255, 256, 511) for m in (0, 255, 256, 510)
    ]
    fingerprints = simhash.compute_fingerprints(pa.array(texts), 1)
    assert fingerprints.tolist() == [reference_simhash(text, 1) for text in texts]


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_index_search_matches_brute_force_hamming_search(limit):
    codes = np.array(make_similar_hashes(700), np.uint64)
    actual = {
        pair
        for batch in gray_index.GrayIndex(codes).search(codes, limit)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= limit))
    )


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes_df = spark.range(16).selectExpr("shiftleft(id, 60) AS code")
    sorted_codes = [
        row.code % 2**64
        for row in gray_index.with_gray_rank(codes_df).orderBy("rank").collect()
    ]
    assert sorted_codes == [(n ^ (n >> 1)) << 60 for n in range(16)]


@pytest.mark.parametrize(("limit", "block_rows"), [(2, 13), (3, 1000)])
def test_spanning_links_preserve_connected_components(spark, limit, block_rows):
    codes = np.array(make_similar_hashes(400), np.uint64).view(np.int64).tolist()
    codes_df = spark.createDataFrame(zip(codes), "code long")
    edges = {
        frozenset(edge)
        for edge in rows(gray_index.spanning_links(codes_df, limit, block_rows))
    }
    assert min_component_ids(codes, lambda a, b: {codes[a], codes[b]} in edges) == (
        min_component_ids(
            codes, lambda a, b: ((codes[a] ^ codes[b]) % 2**64).bit_count() <= limit
        )
    )


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(medium_dir, "documents")
        ]
    )
    assert_same_rows(rows(jobs.simhash_duplicates(spark, medium_dir)), expected)


def test_handles_edge_case_documents_and_large_duplicate_group(spark, as_if_huge):
    docs = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"{random_text(1, 1500)} {n % 20}") for n in range(60)
    ]
    assert_same_rows(
        rows(simhash.near_duplicates(make_documents_df(spark, docs))),
        brute_force_dedup(docs),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {doc for doc in EDGE_CASE_DOCUMENTS if doc[0] not in (2, 3, 5)} - {
        (None, None)
    }
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.near_duplicates(make_documents_df(spark, []))) == []
