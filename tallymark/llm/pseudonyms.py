"""Format-preserving PII pseudonymization using native Spark expressions, with no shuffle.

A value that matches a PII pattern and passes its format's validation is mapped by a keyed Feistel
permutation to another valid value of that format. Equal values get equal pseudonyms across
documents, regardless of punctuation. The mapping is collision-free and reversible with the key.

Text is split into *pieces* at every position where a value may start, even inside another
candidate. Overlaps are resolved after validation, so an invalid candidate cannot mask a valid one.
A high-confidence (``is_certain``) match takes precedence over a low-confidence match that it starts
within; otherwise the leftmost match is used.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    greatest,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substr,
    when,
    zeroifnull,
    zip_with,
)

from tallymark.llm.documents import doc_id
from tallymark.llm.expressions import let, matches, scan_left
from tallymark.llm.feistel import permute
from tallymark.llm.personal_data import CANDIDATE_PATTERN, FORMATS, PiiFormat

_UNBOUNDED = 2**40


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and replacement counts.

    ``n_replaced`` is the total; ``n_email``, ``n_card`` and so on count each of ``FORMATS``. All
    other text is unchanged, so null and empty texts pass through with counts of 0. Duplicate rows
    are preserved. The hashed key appears in the query plan, so protect plans and event logs like
    the key itself. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    pieces_df = docs.select(doc_id(), "text", _pieces(col("text"), key).alias("found"))

    def count_matches(predicate: Callable[[Column], Column]) -> Column:
        return zeroifnull(array_size(F.filter("found.kind", predicate))).cast("long")

    return pieces_df.select(
        "doc_id",
        _rebuild_text(col("text"), col("found")).alias("text"),
        count_matches(lambda kind: kind.isNotNull()).alias("n_replaced"),
        *(
            count_matches(lambda kind: kind == fmt.name).alias(f"n_{fmt.name}")
            for fmt in FORMATS
        ),
    )


def pseudonymize_text(text: Column, key: str, inverse: bool = False) -> Column:
    """Pseudonymize ``text`` as in :func:`pseudonymize`; ``inverse`` restores the originals."""
    return let(_pieces(text, key, inverse), partial(_rebuild_text, text))


def _pieces(text: Column, key: str, inverse: bool = False) -> Column:
    """Return each piece's rewritten ``text`` and the ``kind`` of PII it starts with, if any."""
    if not key:
        raise ValueError("the key must not be empty")
    hashed_key = hashlib.sha256(key.encode()).hexdigest()
    # Prepend a space so the text before the first candidate gets a piece even when it is empty.
    padded = concat(lit(" "), text)

    def build_candidate(piece: Column, lookahead: Column) -> Column:
        def match_format(fmt: PiiFormat) -> Column:
            keyed = partial(permute, key=hashed_key, tweak=fmt.name, inverse=inverse)

            def build_match(original: Column, pseudonym: Column) -> Column:
                metadata = {"kind": lit(fmt.name), "is_certain": lit(fmt.is_certain)}
                fields = metadata | {"length": length(original), "new": pseudonym}
                return when(
                    pseudonym.isNotNull(),
                    struct(*(v.alias(n) for n, v in fields.items())),
                )

            def pseudonymize_match(original: Column) -> Column:
                return when(
                    original != "",
                    let(fmt.pseudonym(original, keyed), partial(build_match, original)),
                )

            return let(
                regexp_extract(lookahead, f"^(?:{fmt.shape})", 0), pseudonymize_match
            )

        value = coalesce(*map(match_format, FORMATS))
        return struct(
            piece.alias("piece"), length(piece).alias("size"), value.alias("value")
        )

    def resolve_candidates(lookaheads: Column) -> Column:
        candidates = zip_with(
            split(padded, CANDIDATE_PATTERN),
            array_prepend(lookaheads, ""),
            build_candidate,
        )
        return when(
            size(lookaheads) > 0,
            let(
                let(candidates, _suppress_uncertain_overlaps), _replace_leftmost_matches
            ),
        )

    return when(
        text.rlike("[0-9@]"),
        let(matches(padded, CANDIDATE_PATTERN, 1), resolve_candidates),
    )


def _suppress_uncertain_overlaps(candidates: Column) -> Column:
    """Null out low-confidence matches that contain the start of a high-confidence match."""

    def update_distance(distance: Column, candidate: Column) -> Column:
        return when(candidate["value"]["is_certain"], 0).otherwise(
            distance + candidate["size"]
        )

    def suppress_overlap(candidate: Column, distance: Column) -> Column:
        value = candidate["value"]
        should_keep = value["is_certain"] | (value["length"] <= distance)
        return candidate.withField("value", when(should_keep, value))

    distances = let(
        reverse(candidates),
        lambda items: scan_left(items, lit(_UNBOUNDED), update_distance),
    )
    return zip_with(
        candidates, F.slice(reverse(distances), 1, size(candidates)), suppress_overlap
    )


def _replace_leftmost_matches(candidates: Column) -> Column:
    """Replace matches from left to right, skipping any that overlap an earlier replacement."""

    def update_overlap(overlap: Column, candidate: Column) -> Column:
        consumed = when(overlap > 0, overlap).otherwise(candidate["value"]["length"])
        return greatest(consumed - candidate["size"], lit(0))

    def rewrite_piece(candidate: Column, overlap: Column) -> Column:
        value = when(overlap == 0, candidate["value"])
        remainder = substr(candidate["piece"], coalesce(value["length"], overlap) + 1)
        text = concat_ws("", value["new"], remainder)
        return struct(value["kind"].alias("kind"), text.alias("text"))

    return zip_with(
        candidates, scan_left(candidates, lit(0), update_overlap), rewrite_piece
    )


def _rebuild_text(text: Column, pieces: Column) -> Column:
    has_pii = exists(pieces, lambda piece: piece["kind"].isNotNull())
    return when(has_pii, substr(array_join(pieces["text"], ""), lit(2))).otherwise(text)
