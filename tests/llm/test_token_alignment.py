"""Test token alignment against both tokenizer libraries and a brute-force byte range comparison."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymark.llm import jobs, shared_cuts, token_alignment
from tallymark.llm.vocabulary import BYTE_BPE_FILE, PIECE_FILE, resolve_vocabulary_path
from tallymark.settings import BROADCAST_BYTES
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, read_table_rows
from tests.support import assert_same_rows, configured, rows

END_OFFSETS = st.sets(st.integers(1, 99)).map(lambda ends: sorted(ends | {100}))
EDGE_CASE_TEXTS = [
    " ",
    "  ",
    "a ",
    "a  ",
    "  a   b \n c",
    "<s> <unk> </s><|endoftext|>",
]
EDGE_CASE_TEXTS += ["日本語 \U0001f30d\x00"]


@pytest.fixture(scope="module")
def tokenize():
    """Return a function that encodes a text with both tokenizers as (ID, byte length) pairs."""
    bpe_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, BYTE_BPE_FILE))
    )
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, PIECE_FILE))
    )

    def piece_to_bytes(piece_id):
        piece = sp_tokenizer.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize_text(text):
        piece_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, piece_ids)) != f" {text}".encode():
            return [], []
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        sizes = map(len, encoding.tokens)
        return list(zip(encoding.ids, sizes)), [
            (i, len(piece_to_bytes(i))) for i in piece_ids
        ]

    return tokenize_text


def brute_force_overlaps(a_ends, b_ends):
    """Return each link's group and token indices by finding the tokens that contain each byte."""
    shared_ends = sorted(set(a_ends) & set(b_ends))
    byte_offsets = np.arange(a_ends[-1] if a_ends else 0)
    indices = (
        np.searchsorted(ends, byte_offsets, "right").tolist()
        for ends in (shared_ends, a_ends, b_ends)
    )
    return sorted(set(zip(*indices)))


def expected_links(a_tokens, b_tokens):
    ends = (
        list(accumulate(size for _, size in tokens)) for tokens in (a_tokens, b_tokens)
    )
    return [
        (group, i, j, a_tokens[i][0], b_tokens[j][0])
        for group, i, j in brute_force_overlaps(*ends)
    ]


def expected_reports(documents, tokenize):
    tokens_by_doc = [tokenize(text) for _, text in documents]
    links_by_doc = [expected_links(*tokenizations) for tokenizations in tokens_by_doc]
    pair_counts = Counter(link[3:] for links in links_by_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a_tokens, b_tokens), links in zip(
        documents, tokens_by_doc, links_by_doc
    ):
        groups = {}
        for group, i, j, a_id, b_id in links:
            left, right = groups.setdefault(group, ({}, {}))
            left[i], right[j] = str(a_id), str(b_id)
        serialized_groups = (
            "|".join(",".join(side.values()) for side in sides)
            for sides in groups.values()
        )
        n_best = sum(pair_counts[link[3:]] == max_counts[link[4]] for link in links)
        total = sum(pair_counts[link[3:]] for link in links)
        yield doc_id, len(a_tokens), len(b_tokens), len(groups), len(
            links
        ), n_best, total, ";".join(serialized_groups)


@given(END_OFFSETS, END_OFFSETS)
def test_links_match_overlapping_tokens(a_ends, b_ends):
    flags = shared_cuts.link_flags(np.array(a_ends), np.array(b_ends))
    groups = np.cumsum(flags == shared_cuts.ENDS_GROUP) - (
        flags == shared_cuts.ENDS_GROUP
    )
    assert list(
        zip(groups, *shared_cuts.linked_token_indices(flags))
    ) == brute_force_overlaps(a_ends, b_ends)


def test_finds_single_shared_boundary_far_from_midpoint():
    a_ends = np.arange(2, 10**6 + 1, 2)
    b_ends = np.union1d(np.arange(1, 10**6, 2), [6, 10**6])
    a_last_indices, b_last_indices = shared_cuts.leaf_groups(a_ends, b_ends)
    assert (
        a_ends[a_last_indices].tolist() == b_ends[b_last_indices].tolist() == [6, 10**6]
    )


def test_report_matches_brute_force_on_edge_cases(spark, tokenize):
    rng = random.Random(1)
    fragments = [*"ab'é日1.\n\t\xa0    ", "'s", "the", "\U0001f30d", "<s>"]
    random_texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(900)]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS + random_texts)]
    report_df = token_alignment.build_alignment_report(
        token_alignment.align_tokens(make_documents_df(spark, documents))
    )
    assert_same_rows(rows(report_df), expected_reports(documents, tokenize))


@pytest.mark.parametrize("room", [0, 500])
def test_joins_pairs_that_exceed_broadcast_limit(spark, as_if_huge, tokenize, room):
    documents = [*EDGE_CASE_DOCUMENTS[:12], *enumerate(EDGE_CASE_TEXTS)]
    with configured(spark, {BROADCAST_BYTES.key: room}):
        report_df = token_alignment.build_alignment_report(
            token_alignment.align_tokens(make_documents_df(spark, documents))
        )
    assert_same_rows(rows(report_df), expected_reports(documents, tokenize))


def test_links_and_pair_counts(spark, tokenize):
    documents = [*EDGE_CASE_DOCUMENTS[:8], *enumerate(EDGE_CASE_TEXTS)]
    alignment = token_alignment.align_tokens(make_documents_df(spark, documents))
    expected = [
        (doc_id, *link)
        for doc_id, text in documents
        for link in expected_links(*tokenize(text))
    ]
    assert_same_rows(rows(token_alignment.links(alignment)), expected)
    pair_counts = {
        row[:2]: row[2] for row in rows(token_alignment.count_token_pairs(alignment))
    }
    assert pair_counts == Counter(link[4:] for link in expected)


def test_handles_empty_input_and_documents_without_tokens(spark):
    for documents in ([], [(1, None), (2, ""), (3, "a▁b")]):
        report_df = token_alignment.build_alignment_report(
            token_alignment.align_tokens(make_documents_df(spark, documents))
        )
        assert_same_rows(
            rows(report_df), [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in documents]
        )


def test_job_matches_brute_force(spark, tokenize, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            *fields,
            serialized_groups
            and hashlib.sha256(serialized_groups.encode()).hexdigest(),
        )
        for *fields, serialized_groups in expected_reports(documents, tokenize)
    ]
    assert_same_rows(rows(jobs.tokenizer_alignment(spark, sample_dir)), expected)
