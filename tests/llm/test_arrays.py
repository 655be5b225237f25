"""Test that the helpers that limit task memory preserve all data and its order."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallymark.llm import arrays

TEXTS = st.lists(st.text("aé \n", max_size=200))


@given(st.lists(TEXTS), st.integers(1, 500))
def test_rebatch_preserves_rows_and_splits_at_target_size(text_batches, size):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    actual = [
        batch["text"].to_pylist()
        for batch in arrays.rebatch_by_size(batches, "text", size)
    ]
    assert sum(actual, []) == sum(text_batches, [])
    assert all(len("".join(texts[:-1]).encode()) < size for texts in actual)


@given(TEXTS, st.integers(1, 20))
def test_long_texts_split_only_between_word_and_space(texts, size):
    all_chunks, offsets = arrays.split_long_texts(pa.array(texts, pa.string()), size)
    chunks_per_text = [
        all_chunks[start:stop].to_pylist() for start, stop in pairwise(offsets)
    ]
    assert ["".join(chunks) for chunks in chunks_per_text] == texts
    assert all(
        a[-1] != " " == b[0] for chunks in chunks_per_text for a, b in pairwise(chunks)
    )
