"""Lookup joins that handle skewed join keys.

Rows are joined to a *lookup* table, which has at most a few rows per key. A lookup that is known
to be small is broadcast. Otherwise each hot key is salted to spread its rows across several tasks,
and its lookup rows are replicated for every salt value.
"""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallymark.settings import BROADCAST_BYTES, HOT_KEY_ROWS, get_parallelism
from tallymark.sources.scratch import Snapshot, snapshot

# Caps the broadcast list of hot keys. Any excluded key accounts for under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
_ROW_BYTES, _VALUE_BYTES = 16, 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    max_lookup_rows: int,
    how: str = "inner",
    payload_bytes: int = 0,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join distinct ``rows`` to ``lookup`` on ``key``; ``how`` is inner, left, semi or anti.

    ``max_lookup_rows`` is an upper bound on the lookup's row count, and ``payload_bytes`` on the
    total size of its arrays and binary values. ``keys_from`` is a cheaper table to scan for hot
    keys, useful when ``rows`` is itself the result of a join.
    """
    if _is_broadcastable(lookup, max_lookup_rows, payload_bytes):
        return rows.join(broadcast(lookup), key, how)
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, key)
    return _join_salted(_salted(rows, hot_keys, key), lookup, hot_keys, key, how)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return up to 10,000 hot keys, each with its number of salt buckets in ``_salts``."""
    threshold = HOT_KEY_ROWS.get(rows.sparkSession)
    key_counts = rows.groupBy(key).count().filter(col("count") > threshold)
    salt_count = least(ceil(col("count") / threshold), lit(_MAX_SALTS))
    hot_keys = key_counts.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS)
    return hot_keys.select(key, salt_count.alias("_salts"))


class RepeatedJoin:
    """A :func:`lookup_join` that joins the same rows to a new lookup on each iteration.

    For large lookups the rows are salted, partitioned and sorted once and then cached, so each
    iteration shuffles only its lookup. Lost cache blocks are recomputed from ``rows``.

    If every lookup covers all keys, set ``grouped_by`` to the downstream grouping column. For small
    lookups the rows are then partitioned by that column and cached, so the aggregation needs no
    shuffle; no group can be larger than the lookup. Use this class as a context manager.
    """

    def __init__(
        self, rows: DataFrame, key: str, grouped_by: str | None = None
    ) -> None:
        self._rows = rows
        self._key = key
        self._grouped_by = grouped_by
        self._grouped: DataFrame | None = None
        self._salted: DataFrame | None = None
        self._hot: Snapshot | None = None

    def join(self, lookup: DataFrame, max_lookup_rows: int) -> DataFrame:
        key = self._key
        if _is_broadcastable(lookup, max_lookup_rows):
            if self._grouped_by and not self._grouped:
                repartitioned = self._rows.repartition(
                    get_parallelism(lookup.sparkSession), self._grouped_by
                )
                self._grouped = repartitioned.sortWithinPartitions(
                    self._grouped_by
                ).persist()
            return (self._grouped or self._rows).join(broadcast(lookup), key)
        if not self._salted:
            self._hot = snapshot(find_hot_keys(self._rows, key))
            repartitioned = _salted(self._rows, self._hot.df, key).repartition(
                key, "_salt"
            )
            self._salted = repartitioned.sortWithinPartitions(key, "_salt").persist()
        return _join_salted(self._salted, lookup, self._hot.df, key, "inner")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._grouped:
            self._grouped.unpersist()
        if self._salted:
            self._salted.unpersist()
            self._hot.release()


def _is_broadcastable(
    lookup: DataFrame, max_lookup_rows: int, payload_bytes: int = 0
) -> bool:
    estimated_bytes = (
        max_lookup_rows * (_ROW_BYTES + len(lookup.columns) * _VALUE_BYTES)
        + payload_bytes
    )
    return estimated_bytes <= BROADCAST_BYTES.get(lookup.sparkSession)


def _add_salt_count(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    # Null keys never match the lookup, but they are still shuffled and can also cause skew.
    salt_counts = broadcast(hot_keys.withColumnRenamed(key, "_hot"))
    joined = df.join(salt_counts, col(key).eqNullSafe(col("_hot")), "left")
    return joined.drop("_hot").fillna({"_salts": 1})


def _salted(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    # Derive the salt from the row's values so partitioning is deterministic across task retries.
    salt = pmod(xxhash64(*(_to_hashable(*column) for column in rows.dtypes)), "_salts")
    return _add_salt_count(rows, hot_keys, key).withColumn("_salt", salt).drop("_salts")


def _to_hashable(name: str, dtype: str) -> Column:
    """Cast columns containing maps or variants to strings, as Spark cannot hash them directly."""
    return (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
    )


def _join_salted(
    salted: DataFrame, lookup: DataFrame, hot_keys: DataFrame, key: str, how: str
) -> DataFrame:
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    replicated_lookup = (
        _add_salt_count(lookup, hot_keys, key)
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
