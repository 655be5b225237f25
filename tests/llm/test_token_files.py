"""Test tokenization against the reference library, and Huffman code and token file round trips."""

import heapq
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymark.llm import jobs, token_files, tokenizing
from tallymark.llm.huffman import HuffmanCode
from tallymark.llm.vocabulary import BYTE_BPE_FILE, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, read_table_rows
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(None, BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def by_words(library):
    return tokenizing.WordTokenizer(library.to_str(), 0)


def reference_token_ids(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


TEXT_FRAGMENTS = [
    *"ab1'.s \n\t\x1c\x85\xa0\u2003\u3000é日\U0001f30d",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_word_tokenizer_matches_reference_ids(library, by_words, texts):
    ids, offsets = by_words.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(library, text) for text in texts]


def test_plain_text_mode_prevents_special_token_injection(spark, library):
    text = "a <|endoftext|> b<|endoftext|>"
    special_id = library.token_to_id("<|endoftext|>")
    row = tokenizing.tokenize_documents(
        make_documents_df(spark, [(1, text)]), plain_text=True
    ).first()
    *ids, end_id = np.frombuffer(row.ids, "<u2").tolist()
    assert special_id in reference_token_ids(library, text) and special_id not in ids
    assert (library.decode(ids), end_id) == (text, 0)


def test_word_cache_eviction_preserves_ids(library, by_words, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 50)
    for text in ("one two three four five six", "six five seven one", "two eight one"):
        assert by_words.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            library, text
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.tokenize_documents(
            make_documents_df(spark, []),
            str(resolve_vocabulary_path(None, "word_bpe_49k.json")),
        )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_loose_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert HuffmanCode.of_counts(np.array(counts), 20).lengths @ counts == cost


@pytest.mark.parametrize("max_bits", [3, 4])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 3, 5, 8, 130])
    candidate_lengths = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_cost = (
        candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts
    ).min()
    lengths = HuffmanCode.of_counts(counts, max_bits).lengths
    assert (lengths.max(), (0.5**lengths).sum(), lengths @ counts) == (
        max_bits,
        1,
        min_cost,
    )
    with pytest.raises(ValueError, match="cannot code 7 ids"):
        HuffmanCode.of_counts(counts, 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3]))
    bits, checkpoints = code.encode(np.array([0, 1, 3, 4, 0]), np.array([5]), 2)
    assert bits.to_pylist() == [bytes([0b10_0_110_11, 0b1_10_00000])]
    assert checkpoints.to_pylist() == [[0, 3, 9]]
    assert code.decode(bits, pa.array([[3]]), np.array([2]), 2).tolist() == [3, 4]


@given(
    st.lists(st.lists(st.integers(0, 40), max_size=30), min_size=1), st.integers(1, 9)
)
def test_code_round_trip(sequences, ids_per_block):
    ids = np.array([i for sequence in sequences for i in sequence], int)
    counts = np.array([len(sequence) for sequence in sequences])
    code = HuffmanCode.of_counts(np.bincount(ids, minlength=1), 6)
    bits, checkpoints = code.encode(ids, counts, ids_per_block)
    assert (
        code.decode(bits, checkpoints, counts, ids_per_block).tolist() == ids.tolist()
    )


def test_edge_case_documents_round_trip_through_sorted_files(spark, library, tmp_path):
    tokens_df = tokenizing.tokenize_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    token_files.write(tokens_df, str(tmp_path), max_bits=11, block_ids=7, file_ids=100)
    actual = sorted(
        rows(token_files.read(spark, str(tmp_path))), key=lambda row: row[1]
    )
    expected = [
        (doc_id, packed(reference_token_ids(library, text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row[0], bytes(row[3])) for row in actual], expected)

    doc_ids, starts, counts, _ = zip(*actual)
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert starts == (0, *itertools.accumulate(counts[:-1]))
    starts_by_file = [
        pq.read_table(path)["start"]
        for path in sorted(tmp_path.glob("documents/part-*"))
    ]
    assert (
        len(starts_by_file) > 3
        and tuple(start.as_py() for column in starts_by_file for start in column)
        == starts
    )
    assert rows(token_files.read(spark, str(tmp_path), starts[2], starts[2])) == [
        actual[2]
    ]


def test_job_report_matches_reference_ids(spark, library, sample_dir, tmp_path):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(library, row["text"])
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(
        rows(jobs.huffman_token_files(spark, sample_dir, str(tmp_path))), expected
    )
    assert 8 * pq.read_table(tmp_path / "documents")["bits"].nbytes < 10 * start


def test_empty_input_round_trip(spark, tmp_path):
    token_files.write(
        tokenizing.tokenize_documents(make_documents_df(spark, [])), str(tmp_path)
    )
    assert rows(token_files.read(spark, str(tmp_path))) == []
