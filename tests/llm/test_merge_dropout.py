"""Test merge-dropout encoding against SentencePiece and verify lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymark.llm import jobs, merge_dropout
from tallymark.llm.arrays import mix64
from tallymark.llm.vocabulary import (
    PIECE_FILE,
    PieceVocabulary,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, rows

TEXT_FRAGMENTS = [
    *"aeht =-1\n\r\té日\U0001f30d\x00",
    "the",
    "tion",
    "a" * 70,
    " " * 70,
    "<s>",
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, PIECE_FILE))
    )


@pytest.fixture(scope="module")
def codec():
    return merge_dropout.PieceCodec(PieceVocabulary.load())


def encode_texts(codec, texts, dropout, key=1):
    return codec.encode(pa.array(texts), np.full(len(texts), key, np.uint64), dropout)


@settings(deadline=None)
@given(TEXTS)
def test_zero_dropout_matches_sentencepiece(library, codec, texts):
    assert encode_texts(codec, texts, 0).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None)
@given(TEXTS | st.lists(st.text(), min_size=1), st.sampled_from([0.1, 0.5, 1]))
def test_round_trips_at_any_dropout_rate(library, codec, texts, dropout):
    ids = encode_texts(codec, texts, dropout)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [library.decode(token_ids) for token_ids in ids.to_pylist()] == texts


@settings(deadline=None)
@given(TEXTS)
def test_heap_and_batch_paths_skip_same_merges(codec, texts):
    expected = encode_texts(codec, texts, 0.3).to_pylist()
    for threshold in (0, 10_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(merge_dropout, "_LONGEST_SHORT_RUN", threshold)
            assert [
                encode_texts(codec, [text], 0.3)[0].as_py() for text in texts
            ] == expected


def reference_encode(vocab, text, dropout, key=1):
    """Encode by repeatedly scanning all adjacent pairs and applying the best non-dropped merge."""
    symbols, offset = [], 0
    for character in text and f" {text}":
        data = character.encode()
        if character in vocab.ids:
            symbols.append((vocab.ids[character], character, offset))
        else:
            symbols += [(vocab.byte_ids[byte], None, offset) for byte in data]
        offset += len(data)
    while merges := [
        (-vocab.scores[vocab.ids[left + right]], index, left + right, offset)
        for index, ((left_id, left, offset), (right_id, right, _)) in enumerate(
            zip(symbols, symbols[1:])
        )
        if left and right and left + right in vocab.ids
        if mix64(mix64(key + offset) ^ (left_id << 32 | right_id)) >= dropout * 2**64
    ]:
        _, index, piece, offset = min(merges)
        symbols[index : index + 2] = [(vocab.ids[piece], piece, offset)]
    return [symbol[0] for symbol in symbols]


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary.load()


@settings(deadline=None, max_examples=40)
@given(TEXTS, st.sampled_from([0.1, 0.5]))
def test_dropout_matches_reference_encoder(pieces, codec, texts, dropout):
    expected = [reference_encode(pieces, text, dropout) for text in texts]
    assert encode_texts(codec, texts, dropout).to_pylist() == expected


def test_chunk_size_does_not_affect_token_ids(codec, monkeypatch):
    texts = ["é 日 the", LONG_TEXT[:400_000].replace("ba", "bé\U0001f30d")]
    results = []
    for part_bytes in (3, 1000, 2**18, 2**30):
        monkeypatch.setattr(codec, "_part_bytes", part_bytes)
        results.append(encode_texts(codec, texts, 0.1))
    assert all(result == results[0] for result in results)


def test_merges_are_skipped_at_the_dropout_rate(codec):
    # Each word needs exactly one merge, of the space and the letter.
    text = " ".join("a" * 20_000)
    assert len(encode_texts(codec, [text], 0.1)[0]) == pytest.approx(22_000, abs=150)
    assert len(encode_texts(codec, [text], 1)[0]) == 40_000


def test_segmentation_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, random_text(1)) for n in range(6)])
    baseline, coalesced, reseeded = (
        dict(rows(merge_dropout.encode(df, seed=seed).select("doc_id", "ids")))
        for df, seed in ((docs_df, 1), (docs_df.coalesce(1), 1), (docs_df, 2))
    )
    assert baseline == coalesced
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 12


def test_edge_case_documents_round_trip(spark):
    encoded_df = merge_dropout.encode(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    assert_same_rows(
        rows(merge_dropout.decode(encoded_df)),
        [(i, text or "") for i, text in EDGE_CASE_DOCUMENTS],
    )


def test_decode_handles_control_ids_nulls_and_invalid_bytes(spark, library):
    word_id = library.piece_to_id("\u2581the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    records = [
        (1, [library.bos_id(), word_id, None, library.eos_id()]),
        (2, None),
        (3, [invalid_byte_id]),
    ]
    records += [(4, [-1, word_id, 10**6])] * 2
    encoded_df = spark.createDataFrame(records, "doc_id long, ids array<int>")
    expected = [(1, "the"), (2, ""), (3, "\ufffd"), (4, "the"), (4, "the")]
    assert rows(merge_dropout.decode(with_conflicting_columns(encoded_df))) == expected
    assert rows(merge_dropout.decode(encoded_df.limit(0))) == []


def test_job_output_decodes_with_sentencepiece(spark, library, sample_dir):
    decoded = {
        row[0]: library.decode(row[1])
        for row in rows(jobs.dropout_pieces(spark, sample_dir))
    }
    assert decoded == {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


def test_empty_input_returns_no_rows_without_shuffle(spark):
    encoded_df = merge_dropout.encode(make_documents_df(spark, []))
    assert rows(encoded_df) == [] and "Exchange" not in get_executed_plan(encoded_df)


def test_chunked_encoding_matches_sentencepiece(library, codec):
    texts = ["", LONG_TEXT.replace("a ", "a   "), "the end"]
    assert encode_texts(codec, texts, 0).to_pylist() == library.encode(
        texts, num_threads=1
    )
