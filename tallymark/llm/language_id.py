"""Language identification using unigram subword models that sum over all segmentations.

Each language has a probability distribution over a shared, fixed vocabulary of pieces. A word's
probability is the product of its piece probabilities, summed over all segmentations. The forward
algorithm computes this in linear time. Training uses expectation-maximisation (Kudo 2018).
"""

import zlib
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from tallymark.llm.arrays import (
    Batches,
    EncodedWords,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_strings,
    concat_ranges,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
    split_words,
)
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.llm.vocabulary import PieceVocabulary
from tallymark.sources.scratch import snapshot

UNDETERMINED = "und"

_SMOOTHING = 1e-3
# With this smoothing, the probability of this many bytes cannot underflow a double. Longer segments
# continue in log space, where addition is slower.
_PLAIN_STEPS = 32
# Limits the size of the broadcast model, which stores one probability per language and piece.
_MAX_LANGUAGES = 1000
_SLICE_BYTES = 2 * 2**20
_LATTICE_BYTES = 2**18
_DRAWS = 2**53


class PieceTrie:
    """A byte trie of vocabulary pieces. Node 0 is the dead state and node 1 is the root."""

    def __init__(self, vocab: PieceVocabulary) -> None:
        self.size = len(vocab.spellings)
        self.checksum = zlib.crc32(b"\n".join(vocab.spellings))
        # If a byte piece and a regular piece have the same bytes, use the higher id for both.
        ids = {piece: i for i, piece in enumerate(vocab.spellings) if piece}
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        self._longest = max(map(len, ids))
        self._piece = np.array([-1, *(ids.get(prefix, -1) for prefix in prefixes)])
        self._edges = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, end offset and id of every piece found within a word."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.ones(len(data), np.intp)
        results = []
        for length in range(1, self._longest + 1):
            nodes = self._children[256 * nodes + data[starts + length - 1]].astype(
                np.intp
            )
            pieces = self._piece[nodes]
            matched = np.flatnonzero(pieces >= 0)
            results.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*results)))

    @cached_property
    def _children(self) -> np.ndarray:
        children = np.zeros(
            256 * len(self._piece), np.min_scalar_type(len(self._piece))
        )
        children[self._edges] = np.arange(2, len(self._piece))
        return children


class Lattice:
    """A segmentation lattice for a batch of words, laid out for vectorised processing.

    Words are split into segments at boundaries that no piece spans. Every segmentation shares these
    boundaries, so a word's probability is exactly the product of its segment probabilities. A
    segment has a node (slot) at each byte boundary, and each piece is an arc between two nodes.
    Step ``n`` contains the arcs that end ``n`` bytes into their segment.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = raw_bytes(words)
        starts, ends, pieces = trie.matches(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.intp)
        np.maximum.at(max_ends, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        self._word_count = len(words)
        self._owners = parent_indices(np.diff(np.searchsorted(boundaries, offsets)))
        slots = boundaries + np.arange(len(boundaries))
        self._first_slots = slots[:-1]
        self._last_slots = slots[1:] - 1

        segment_idx = parent_indices(np.diff(boundaries))[starts]
        steps = ends - boundaries[segment_idx]
        # NumPy sorts narrow integers in linear time.
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        self._sources = (starts + segment_idx)[order]
        self._targets = (ends + segment_idx)[order]
        self._pieces = pieces[order]
        self._steps = lengths_to_offsets(np.bincount(steps)[1:])

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations."""
        totals = self._log_forward(probabilities)[self._last_slots]
        return np.bincount(self._owners, totals, self._word_count)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        forward = self._log_forward(probabilities)
        weights = np.log(probabilities)[self._pieces]
        backward = np.full_like(forward, -np.inf)
        backward[self._last_slots] = (
            np.log(word_counts[self._owners]) - forward[self._last_slots]
        )
        for arcs in map(slice, self._steps[-2::-1], self._steps[::-1]):
            outgoing = backward[self._targets[arcs]] + weights[arcs]
            np.logaddexp.at(backward, self._sources[arcs], outgoing)
        arc_counts = np.exp(forward[self._sources] + weights + backward[self._targets])
        return np.bincount(self._pieces, arc_counts, len(probabilities))

    def _log_forward(self, probabilities: np.ndarray) -> np.ndarray:
        steps = map(slice, self._steps, self._steps[1:])
        forward = np.zeros(self._last_slots.max(initial=0) + 1)
        forward[self._first_slots] = 1
        for arcs in islice(steps, _PLAIN_STEPS):
            incoming = forward[self._sources[arcs]] * probabilities[self._pieces[arcs]]
            np.add.at(forward, self._targets[arcs], incoming)
        with np.errstate(divide="ignore"):
            forward, weights = np.log(forward), np.log(probabilities)
        for arcs in steps:
            incoming = forward[self._sources[arcs]] + weights[self._pieces[arcs]]
            np.logaddexp.at(forward, self._targets[arcs], incoming)
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one prior and one row of piece probabilities per language."""

    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie

    @classmethod
    def from_table(cls, df: DataFrame, model_file: str | None = None) -> Self:
        """Load a model from :meth:`to_table`; ``model_file`` must be its training vocabulary."""
        rows = df.toArrow().sort_by("lang")
        trie = PieceTrie(PieceVocabulary.load(model_file))
        if set(rows["vocabulary"].to_pylist()) - {trie.checksum}:
            raise ValueError("the language model was trained with another vocabulary")
        probs = flatten_lists(rows["probabilities"].combine_chunks())[0].reshape(
            -1, trie.size
        )
        return cls(rows["lang"].to_pylist(), rows["prior"].to_numpy(), probs, trie)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the model for reuse as one row per ``lang``, with a ``vocabulary`` checksum."""
        n_languages, vocab_size = self.probabilities.shape
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "prior": self.priors,
            "vocabulary": np.full(n_languages, self.trie.checksum),
            "probabilities": list_array(
                self.probabilities.ravel(), np.arange(n_languages + 1) * vocab_size
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its length-normalised posterior probability.

        Log scores are divided by the word count. Otherwise the probability would saturate at 1 for
        any long text, even a mixed-language one.
        """
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _words_with_letters(texts)
        lattices = (
            Lattice(self.trie, chunk)
            for chunk in chunk_strings(words.distinct, _LATTICE_BYTES)
        )
        word_log_probs = np.hstack(
            [
                [lattice.log_likelihoods(row) for row in self.probabilities]
                for lattice in lattices
            ]
        )
        log_joint = np.column_stack(
            [
                np.bincount(words.row, values[words.word], len(texts))
                for values in word_log_probs
            ]
        ) + np.log(self.priors)
        n_words = np.bincount(words.row, minlength=len(texts))
        logits = (log_joint - log_joint.max(axis=1, keepdims=True)) / np.maximum(
            n_words, 1
        )[:, None]
        scores = 1 / np.exp(logits).sum(axis=1)
        has_letters = n_words > 0
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pc.if_else(has_letters, predictions, UNDETERMINED), scores * has_letters


def train(
    docs_df: DataFrame,
    model_file: str | None = None,
    docs_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the documents with non-null ``text`` and ``lang``.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by
    hashing ``doc_id``. Texts are not truncated and rows are not deduplicated.
    """
    labelled_df = docs_df.select("doc_id", "text", col("lang").cast("string"))
    labelled_df = labelled_df.dropna(subset=["text", "lang"])
    rows = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    languages = [row[0] for row in rows]
    counts = np.array([row[1] for row in rows])
    trie = PieceTrie(PieceVocabulary.load(model_file))
    uniform = np.full((len(languages), trie.size), 1 / trie.size)
    model = LanguageModel(languages, counts / max(counts.sum(), 1), uniform, trie)
    if not languages:
        return model

    lang_idx = array_position(lit(languages), col("lang")).cast("int") - 1
    sample_key = pmod(xxhash64("doc_id"), lit(_DRAWS)) / _DRAWS
    sample_df = labelled_df.filter(
        sample_key < get(lit((docs_per_language / counts).tolist()), lang_idx)
    )
    word_counts = snapshot(
        _word_counts(sample_df.select(lang_idx.alias("language"), sanitized_text()))
    )
    for _ in range(iterations):
        expected = _expected_counts(word_counts.df, model) + uniform
        fitted = expected / expected.sum(axis=1, keepdims=True)
        model = replace(
            model, probabilities=(1 - _SMOOTHING) * fitted + _SMOOTHING * uniform
        )
    word_counts.release()
    return model


def predict(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its text alone.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language sort order. Duplicate rows are preserved, texts are
    not truncated, other columns are ignored, and empty input produces no rows.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)

    def predict_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            columns = [batch["doc_id"], *model_broadcast.value.identify(batch["text"])]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts_df = docs_df.select(doc_id(), sanitized_text())
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _words_with_letters(texts: pa.Array) -> EncodedWords:
    """Extract words containing a letter, lowercased and space-prefixed to match the vocabulary."""
    distinct, word_idx, row_idx = split_words(texts.cast(pa.string()))
    has_letter = pc.match_substring_regex(distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    prefixed = pc.binary_join_element_wise(
        "", pc.utf8_lower(distinct.filter(has_letter)), " "
    )
    mask = has_letter[word_idx]
    return EncodedWords(
        prefixed, lengths_to_offsets(has_letter)[word_idx[mask]], row_idx[mask]
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            words = _words_with_letters(batch["text"])
            pairs = pa.table(
                {"language": batch["language"].take(words.row), "word": words.word}
            )
            groups = pairs.group_by(["language", "word"], use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            word_strings = words.distinct.take(counts["word"])
            columns = [counts["language"], word_strings, counts["count_all"]]
            yield from pa.table(columns, ["language", "word", "n"]).to_batches()

    partial_counts_df = sample_df.mapInArrow(
        count_words, "language int, word string, n long"
    )
    return partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step: compute the expected piece counts for each language under ``model``."""
    model_broadcast = broadcast_model(words.sparkSession, model)

    def accumulate_counts(batches: Batches) -> Batches:
        trie = model_broadcast.value.trie
        probabilities = model_broadcast.value.probabilities
        expected = np.zeros_like(probabilities)
        for batch in rebatch_by_size(batches, "word", _LATTICE_BYTES):
            for lang_idx in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_idx))
                lattice = Lattice(trie, lang_batch["word"])
                counts = lang_batch["n"].to_numpy()
                expected[lang_idx] += lattice.expected_counts(
                    probabilities[lang_idx], counts
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "n": expected[expected > 0]}
        )

    partial_sums_df = words.mapInArrow(accumulate_counts, "cell long, n double")
    flat_idx, values = partial_sums_df.groupBy("cell").sum("n").toArrow().columns
    model_broadcast.destroy()
    expected = np.zeros_like(model.probabilities)
    expected.flat[flat_idx.to_numpy()] = values.to_numpy()
    return expected
