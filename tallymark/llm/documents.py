"""Column expressions and filters shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallymark.operators.skew import lookup_join

# DDL for the row key field, and the key's size in a lookup table, excluding its slot.
KEY_FIELD = "key struct<doc_id: long, text_hash: long>"
KEY_BYTES = 24


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a join ``key`` that works even when ids are null or shared by different texts."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``keys`` on :func:`row_key`, preserving all columns."""
    keyed = docs.select(row_key(), struct("*").alias("row"))
    filtered = lookup_join(
        keyed, keys.select("key"), "key", key_count, how, key_count * KEY_BYTES
    )
    return filtered.select("row.*")


def in_fold(fold_count: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``fold_count`` is ``fold``; false for a null id."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % fold_count
    return remainder.eqNullSafe(fold)
