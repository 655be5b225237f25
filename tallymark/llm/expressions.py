"""Helpers for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would recompute it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def scan_left(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return every intermediate state of a left fold over ``values``, starting with ``initial``.

    Appending to an array copies it, so the states are accumulated in small chunks.
    """

    def last(states: Column) -> Column:
        return element_at(states, -1)

    def append_chunk(chunks: Column, start: Column) -> Column:
        states = aggregate(
            F.slice(values, start, _CHUNK_SIZE),
            array(last(last(chunks))),
            lambda acc, value: array_append(acc, merge(last(acc), value)),
        )
        return array_append(chunks, F.slice(states, 2, _CHUNK_SIZE))

    starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
    return flatten(aggregate(starts, array(array(initial)), append_chunk))


def replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding item of ``values``."""
    parts = zip_with(
        split(text, pattern), values, lambda gap, new: concat_ws("", gap, new)
    )
    return array_join(parts, "")


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all matches of ``pattern`` in ``text``, or the given capture ``group`` of each."""
    return regexp_extract_all(text, lit(pattern), group)


def int_array_literal(values: list[int]) -> Column:
    """Build an integer array literal, avoiding the per-element JVM call that ``lit`` makes."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
