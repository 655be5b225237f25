"""Detect the licence notices in a single text.

Passages are compared with templates by cosine similarity over sparse TF-IDF vectors of unigrams and
bigrams. IDF weights are fitted on the templates only, so results do not depend on corpus size.

A text is split into *segments* at line and sentence boundaries. A candidate passage is any span of
consecutive segments that contains a licence keyword, so it can cover several paragraphs. A sliding
window over the segments keeps running term counts. Its maximum length is that of the longest
template padded with as much unrelated text as the threshold allows. Cosines are computed only where
an upper bound reaches the threshold. The full text is always a candidate too.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallymark.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tallymark.llm.license_templates import RIGHTS_RESERVED, UNRECOGNISED

# Only passages with one of these keywords can be notices; every template must contain one.
LICENSE_HINT = re.compile(
    r"(?i)licen[sc]e|copyright|rights\W+reserved|permission"
    r"|(?:released|distributed|available)\W+(?:under|into)"
)
_SPDX_NAME = r"\(*[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?\)*"
_SPDX_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?: +(?:AND|OR|WITH) +{_SPDX_NAME})*+)"
)
_NEGATION = re.compile(
    r"(?i)(?:\b(?:not|cannot|never|no\W+longer|formerly|previously)|n['’]t)\W+(?:(?!only)\w+\W+)?"
    r"(?:licen[sc]ed|released|distributed|available)\W+under\b"
)
_LINE_END = re.compile(r"[\n-\r\x1c-\x1e\x85\u2028\u2029]")
_SENTENCE_END = re.compile(r"[.!?;]\s+(?=\D)| [-–—|] |\n[^\w\n]*\n")
_VERSION_PREFIX = re.compile(r"(?:\b|(?<=[gme]pl)|(?<=fdl))v\.? ?(?=\d)")
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d]+")
_VERSION = re.compile(r"\d(?:\.\d+)*")
_MAX_TEMPLATE_CHARACTERS = 32 * 2**20
_DECIMALS = 9
# Consecutive templates are grouped into a family while they total at most this many distinct terms.
_FAMILY_TERMS = 80


class LicenseNotice(NamedTuple):
    """A ``license`` detected between the character offsets ``start`` and ``end`` of a text."""

    start: int
    end: int
    license: str
    similarity: float


class _Template(NamedTuple):
    """Constraints that a passage must satisfy, in addition to similarity, to match a template.

    The passage must contain one of ``names``, the words shared with the fewest other licences. If
    it specifies a version, that must be in ``versions``. It must not negate the grant, unless the
    template does too.
    """

    license: str
    names: frozenset[str]
    versions: frozenset[str]
    has_denial: bool


class TemplateIndex:
    """An inverted index of the templates' L2-normalised TF-IDF vectors.

    ``envelopes`` holds each term's maximum weight in each template family. The dot product with an
    envelope is an upper bound for every template in the family, and is cheaper to compute because
    there are far fewer families than templates.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        if not 0 < sum(len(text) for _, text in templates) <= _MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates must hold from 1 to {_MAX_TEMPLATE_CHARACTERS} characters"
            )
        if invalid := [
            name for name, text in templates if not LICENSE_HINT.search(text)
        ]:
            raise ValueError(
                f"the template of {invalid[0]} does not read like a licence notice"
            )
        template_words = [tokenize(text) for _, text in templates]
        self.templates = _build_template_constraints(templates, template_words)
        self.longest = max(map(len, template_words))

        term_counts = [_terms(words) for words in template_words]
        doc_freqs = Counter(term for counter in term_counts for term in counter)
        self._numbers = {term: term_id for term_id, term in enumerate(doc_freqs)}
        counts = np.array(list(doc_freqs.values()))
        idf = 1 + np.log(len(term_counts) / counts)
        # The last entry is shared by all out-of-vocabulary terms. It gets the average weight so
        # that names and years do not outweigh the surrounding text.
        self.idf = np.append(idf, np.average(idf, weights=counts))
        self._uses = np.append(counts, 0)
        self._firsts = lengths_to_offsets(counts)
        term_ids, weights = zip(*map(self.vector, term_counts))
        order = np.argsort(np.concatenate(term_ids), kind="stable")
        self._holders = np.repeat(
            np.arange(len(term_counts)), list(map(len, term_counts))
        )[order]
        self._weights = np.concatenate([vec / np.linalg.norm(vec) for vec in weights])[
            order
        ]
        families = _assign_families(term_ids)
        self.envelopes = np.zeros((len(self.idf), families[-1] + 1))
        np.maximum.at(
            self.envelopes,
            (parent_indices(counts), families[self._holders]),
            self._weights,
        )

    def vector(self, term_counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Return term ids and their TF-IDF weights, using sublinear term frequency."""
        term_ids = np.array(
            [self._numbers.get(term, len(self._numbers)) for term in term_counts],
            np.int64,
        )
        return (
            term_ids,
            _sublinear_tf(np.array(list(term_counts.values()))) * self.idf[term_ids],
        )

    def dot_products(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of a sparse vector with each template."""
        postings = concat_ranges(self._firsts[term_ids], self._uses[term_ids])
        products = self._weights[postings] * np.repeat(weights, self._uses[term_ids])
        return np.bincount(self._holders[postings], products, len(self.templates))

    def cosines(self, words: list[str]) -> np.ndarray:
        """Return the cosine similarity of a passage to each template."""
        term_ids, weights = self.vector(_terms(words))
        return (self.dot_products(term_ids, weights) / np.linalg.norm(weights)).round(
            _DECIMALS
        )

    def nearest(self, passage: str) -> tuple[str, float]:
        """Return the licence and cosine of the most similar template, taking the first on a tie."""
        cosines = self.cosines(tokenize(passage))
        return self.templates[cosines.argmax()].license, cosines.max().item()

    def notices(self, text: str, min_similarity: float) -> list[LicenseNotice]:
        """Return the notices in ``text`` in order, resolving overlaps by similarity, then length.

        SPDX tags are exact matches and are returned verbatim, including ``AND``, ``OR`` or
        ``WITH``. A known licence in a version that has no template is reported as ``NOASSERTION``.
        """
        tags = [
            LicenseNotice(*tag.span(), tag[1], 1.0) for tag in _SPDX_TAG.finditer(text)
        ]
        matches = PassageSearch(self, text, min_similarity).matches()
        ranked = sorted(matches, key=lambda m: (-m.similarity, m.start - m.end, m))
        candidates = [
            m for m in (*tags, *ranked) if m.license != RIGHTS_RESERVED
        ] or ranked

        selected, covered = [], np.zeros(len(text), bool)
        for notice in candidates:
            if not (span_mask := covered[notice.start : notice.end]).any():
                span_mask[:] = True
                selected.append(notice)
        return sorted(selected)


class PassageSearch:
    """Searches a single text for passages that match a template."""

    def __init__(self, index: TemplateIndex, text: str, min_similarity: float) -> None:
        self._index = index
        self._min_similarity = min_similarity
        self._sentence_ends = [
            *(m.end() for m in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        boundaries = sorted(
            {0, *self._sentence_ends, *(m.end() for m in _LINE_END.finditer(text))}
        )
        segments = [
            (start, end, tokenize(text[start:end]))
            for start, end in pairwise(boundaries)
        ]
        segments = [(start, end, words) for start, end, words in segments if words]
        self._starts, self._ends, segment_words = (
            zip(*segments) if segments else ((), (), ())
        )
        self.words = [word for words in segment_words for word in words]
        self.offsets = lengths_to_offsets(
            [len(words) for words in segment_words]
        ).tolist()
        self.cues = sorted(
            {self._segment_at(hint.start()) for hint in LICENSE_HINT.finditer(text)}
        )
        is_negated = np.zeros(len(segments), bool)
        for negation in _NEGATION.finditer(text):
            stop = self._sentence_stop(self._segment_at(negation.end() - 1))
            is_negated[self._segment_at(negation.start()) : stop] = True
        self._denied_before = lengths_to_offsets(is_negated)

    def matches(self) -> list[LicenseNotice]:
        """Return a notice for each span that meets the threshold and a template's constraints.

        An unversioned match is dropped if another match specifies a version of the same licence.
        """
        candidates = []
        for first, stop, cosines in self.runs():
            similar_ids = np.flatnonzero(cosines >= self._min_similarity)
            ranked_ids = similar_ids[
                np.argsort(-cosines[similar_ids], kind="stable")
            ].tolist()
            if ranked_ids and (resolved := self._named(first, stop, ranked_ids)):
                name, template_id, lacks_version = resolved
                span = self._starts[first], self._ends[stop - 1]
                candidates.append(
                    (
                        LicenseNotice(*span, name, cosines.item(template_id)),
                        lacks_version,
                    )
                )
        versioned = {
            _strip_version(notice.license)
            for notice, lacks_version in candidates
            if not lacks_version
        }
        return [
            notice
            for notice, lacks_version in candidates
            if not (lacks_version and _strip_version(notice.license) in versioned)
        ]

    def runs(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the candidate segment spans that contain a licence keyword, with their cosines."""
        if not self.cues:
            return
        window = _Window(self._index, self.words, self._min_similarity)
        offsets = self.offsets
        yield 0, len(self._starts), self._index.cosines(self.words)
        max_words = self._index.longest / self._min_similarity**2
        for prev_cue, cue in pairwise([-1, *self.cues]):
            earliest = bisect_left(offsets, offsets[cue + 1] - max_words)
            for first in range(max(earliest, prev_cue + 1), cue + 1):
                stops = offsets[
                    cue + 1 : bisect_right(offsets, offsets[first] + max_words)
                ]
                for stop_idx, cosines in window.promising(offsets[first], stops):
                    yield first, cue + 1 + stop_idx, cosines

    def _named(
        self, first: int, stop: int, template_ids: list[int]
    ) -> tuple[str, int, bool] | None:
        """Return a span's licence, its first matching template, and whether it lacks a version."""
        start = self.offsets[first]
        words = set(self.words[start : self.offsets[stop]])
        # A version may follow on the next line.
        lookahead_stop = min(stop + 1, self._sentence_stop(stop - 1))
        versions = _extract_versions(self.words[start : self.offsets[lookahead_stop]])
        is_negated = self._denied_before[stop] > self._denied_before[first]
        eligible = [
            (template_id, template)
            for template_id in template_ids
            if (template := self._index.templates[template_id]).names & words
            and (template.has_denial or not is_negated)
        ]
        for template_id, template in eligible:
            if not (versions and template.versions) or versions & template.versions:
                return (
                    template.license,
                    template_id,
                    bool(template.versions and not versions),
                )
        return (UNRECOGNISED, eligible[0][0], False) if eligible else None

    def _segment_at(self, char_offset: int) -> int:
        return bisect_left(self._ends, char_offset + 1)

    def _sentence_stop(self, segment: int) -> int:
        """Return the index of the first segment after the sentence containing ``segment``."""
        end = self._sentence_ends[bisect_left(self._sentence_ends, self._ends[segment])]
        return bisect_left(self._starts, end)


class _Window:
    """A sliding window that computes cosine similarities incrementally from running term counts."""

    def __init__(
        self, index: TemplateIndex, words: list[str], min_similarity: float
    ) -> None:
        term_counts = _terms(words)
        local_ids = {term: local_id for local_id, term in enumerate(term_counts)}
        # Unigrams and bigrams are interleaved: word ``i`` is at ``2i``, its bigram at ``2i + 1``.
        self._entries = np.zeros(2 * len(words) - 1, np.int64)
        self._entries[::2] = [local_ids[word] for word in words]
        self._entries[1::2] = [local_ids[bigram] for bigram in pairwise(words)]
        self._earlier = np.zeros(len(self._entries), np.int64)
        self._earlier[self._entries.argsort(kind="stable")] = concat_ranges(
            0, np.bincount(self._entries)
        )
        self._before_start = np.zeros(len(term_counts), np.int64)
        self._index = index
        self._terms = index.vector(term_counts)[0]
        self._least = min_similarity - 10**-_DECIMALS

    def promising(
        self, start: int, stops: list[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ``stops`` index and cosines of each candidate span from word ``start``."""
        if not stops:
            return
        ends = 2 * (np.array(stops) - start) - 1
        window = slice(2 * start, 2 * start + ends[-1])
        entries = self._entries[window]
        prior_counts = self._earlier[window]
        self._before_start[entries] = len(self._entries)
        np.minimum.at(self._before_start, entries, prior_counts)
        counts, term_ids = (
            prior_counts - self._before_start[entries],
            self._terms[entries],
        )
        old, new = (
            _sublinear_tf(tf) * self._index.idf[term_ids] for tf in (counts, counts + 1)
        )

        norms = np.sqrt(np.cumsum(new**2 - old**2)[ends - 1])
        deltas = new - old
        in_vocab = np.flatnonzero(term_ids < len(self._index.idf) - 1)
        term_ids, deltas, ends = (
            term_ids[in_vocab],
            deltas[in_vocab],
            in_vocab.searchsorted(ends),
        )
        span_masks = np.arange(len(in_vocab)) < ends[:, None]
        upper_bounds = ((span_masks * deltas) @ self._index.envelopes[term_ids]).max(
            axis=1
        )
        products, prev_end = 0, 0
        for stop_idx in np.flatnonzero(upper_bounds >= self._least * norms):
            added = slice(prev_end, ends[stop_idx])
            prev_end = ends[stop_idx]
            unique_ids, inverse = np.unique(term_ids[added], return_inverse=True)
            products += self._index.dot_products(
                unique_ids, np.bincount(inverse, deltas[added])
            )
            yield stop_idx, (products / norms[stop_idx]).round(_DECIMALS)


def tokenize(text: str) -> list[str]:
    """Split text into words and numbers, normalising ``v2`` and ``v. 2.0`` to ``version 2``."""
    normalized = _VERSION_PREFIX.sub(
        " version ", text.lower().replace("licence", "license")
    )
    return [word.removesuffix(".0") for word in _WORD.findall(normalized)]


def _build_template_constraints(
    templates: Sequence[tuple[str, str]], template_words: list[list[str]]
) -> list[_Template]:
    licenses_by_word = defaultdict(set)
    for (name, _), words in zip(templates, template_words):
        for word in filter(str.isalpha, words):
            licenses_by_word[word].add(name)
    constraints = []
    for (name, text), words in zip(templates, template_words):
        license_counts = {
            word: len(licenses_by_word[word])
            for word in words
            if word in licenses_by_word
        }
        min_count = min(license_counts.values())
        rarest_words = frozenset(
            word for word, count in license_counts.items() if count == min_count
        )
        versions = _extract_versions(words) & _extract_versions(tokenize(name))
        constraints.append(
            _Template(name, rarest_words, versions, bool(_NEGATION.search(text)))
        )
    return constraints


def _assign_families(template_terms: Sequence[np.ndarray]) -> np.ndarray:
    """Return the family id of each template."""
    families, family_terms = [0], template_terms[0]
    for terms in template_terms[1:]:
        combined = np.union1d(family_terms, terms)
        fits = len(combined) <= _FAMILY_TERMS
        families.append(families[-1] + (not fits))
        family_terms = combined if fits else terms
    return np.array(families)


def _extract_versions(words: list[str]) -> frozenset[str]:
    return frozenset(filter(_VERSION.fullmatch, set(words)))


def _strip_version(name: str) -> str:
    return re.sub(r"-\d.*", "", name)


def _terms(words: list[str]) -> Counter:
    return Counter([*words, *pairwise(words)])


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(counts, 1)) + (counts > 0)
