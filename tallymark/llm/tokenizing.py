"""Tokenize documents with a byte-level BPE vocabulary from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymark.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    chunk_strings,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.llm.vocabulary import BYTE_BPE_FILE, resolve_vocabulary_path

_SLICE_BYTES = 8 * 2**20
# The tokenizers library is fastest on phrases of a few dozen words.
_WORDS_PER_PHRASE = 24
_BYTES_PER_CALL = 2**16
_REMEMBERED_BYTES = 64 * 2**20
# Mask of the UTF-8 bytes that cannot start a whitespace character.
_IS_WORD_START = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    plain_text: bool = False,
) -> DataFrame:
    """Tokenize each text and append ``end_id``, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Ids are packed as little-endian uint16, or uint32 if the vocabulary requires it. Null or empty
    text yields only ``end_id``. Duplicate rows are preserved, long texts are not truncated, other
    columns are ignored, and empty input yields no rows.

    As in the library, a special token string such as ``<|endoftext|>`` maps to that token's id.
    With ``plain_text`` it is encoded as ordinary text, so documents cannot inject control tokens.
    """
    tokenizer_json = resolve_vocabulary_path(tokenizer_file, BYTE_BPE_FILE).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = broadcast_model(
        docs.sparkSession, WordTokenizer(tokenizer_json, end_id, plain_text)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            ids, offsets = tokenizer_bc.value.encode(batch["text"])
            columns = [batch["doc_id"], np.diff(offsets), binary_array(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    texts = docs.select(doc_id(), sanitized_text())
    return texts.mapInArrow(encode_batches, "doc_id long, n_tokens long, ids binary")


class WordTokenizer:
    """Tokenizer with a per-worker word cache that produces the same ids as ``tokenizers``.

    The byte-level pre-tokenizer always splits before a space followed by a word, so the resulting
    segments can be encoded independently and cached. This is several times faster.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, plain_text: bool = False
    ) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            config["normalizer"]
            or not required.items() <= ({"use_regex": True} | pre_tokenizer).items()
        ):
            raise ValueError(
                "the tokenizer must be byte-level, with the standard split pattern"
            )
        # Each character of a regular token represents one byte.
        sizes = {i: len(token) for token, i in config["model"]["vocab"].items()}
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self.token_bytes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self._id_type = np.dtype("<u2" if max(*sizes, end_id) < 2**16 else "<u4")
        self._definition = tokenizer_json
        self._end_id = end_id
        self._plain_text = plain_text
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with the end id appended to each text."""
        data, offsets = raw_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        words = binary_array(data, splits).dictionary_encode()
        packed_ids, word_offsets = raw_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        id_offsets = (
            word_offsets[np.searchsorted(splits, offsets)] // self._id_type.itemsize
        )
        ids = np.insert(packed_ids.view(self._id_type), id_offsets[1:], self._end_id)
        return ids, id_offsets + np.arange(len(id_offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        self._ids = pa.concat_arrays(
            [self._ids, *map(self._ask, chunk_strings(misses, _BYTES_PER_CALL))]
        )
        self._words = pa.concat_arrays([self._words, misses])
        # Otherwise the memory pool retains the old buffers, which are too small to be reused.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        data, word_offsets = raw_bytes(words)
        # A word can continue a phrase only if its own first two bytes form a safe split point.
        is_phrase_start = ~_find_safe_split_points(data)[word_offsets]
        is_phrase_start[:-1] |= np.diff(word_offsets) < 2
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        phrases = (
            binary_array(data, word_offsets[is_phrase_start])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._library.encode_batch_fast(phrases, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
        token_offsets = lengths_to_offsets(self.token_bytes[ids])
        return binary_array(ids, np.searchsorted(token_offsets, word_offsets))

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included), true at spaces that precede a word."""
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = _IS_WORD_START[data[spaces + 1]]
    return is_split
