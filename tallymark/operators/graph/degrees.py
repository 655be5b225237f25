"""Follower and follow counts, computed from the parsed ``records`` of the follow graph.

These aggregations need no join, so even a user followed by everyone costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    posexplode_outer,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from tallymark.operators.graph.adjacency import is_valid, get_edges_with_self_loops
from tallymark.operators.layout import prevent_pushdown
from tallymark.operators.ranking import top_k
from tallymark.operators.stats import quantiles


def compute_user_degrees(records: DataFrame) -> DataFrame:
    """Return ``followers``, ``follows`` and ``line_count`` per user, counting duplicates."""
    ids = posexplode(array_prepend("follows", col("user_id"))).alias(
        "position", "user_id"
    )
    is_owner = col("position") == 0
    return (
        records.filter(is_valid())
        .select("out_degree", ids)
        .groupBy("user_id")
        .agg(
            count_if(~is_owner).alias("followers"),
            F.sum(when(is_owner, col("out_degree")).otherwise(0)).alias("follows"),
            count_if(is_owner).alias("line_count"),
        )
    )


def count_followers(records: DataFrame, *keys: str) -> DataFrame:
    """Count how often each user is listed, as ``followers``, for batch or streaming input.

    Invalid lines are counted in ``n`` under a null ``user_id``, grouped by ``keys``.
    """
    ids = posexplode_outer(array_prepend("follows", col("user_id")))
    users = records.select(*keys, ids.alias("position", "user_id")).groupBy(
        "user_id", *keys
    )
    return users.agg(
        count_if(col("position") > 0).alias("followers"), count("*").alias("n")
    )


def out_degree_histogram(records: DataFrame, *keys: str) -> DataFrame:
    """Return the line count ``n`` and minimum ``user_id`` for each number of ``follows``."""
    grouped = records.groupBy(col("out_degree").alias("follows"), *keys)
    return grouped.agg(count("*").alias("n"), F.min("user_id").alias("user_id"))


def in_degree_histogram(records: DataFrame, *keys: str) -> DataFrame:
    """Return the user count ``n`` and minimum ``user_id`` for each number of ``followers``."""
    is_user = isnotnull("user_id")
    in_degree = when(is_user, col("followers")).alias("followers")
    n = F.sum(when(is_user, 1).otherwise(col("n"))).alias("n")
    users = count_followers(records, *keys)
    return users.groupBy(in_degree, *keys).agg(n, F.min("user_id").alias("user_id"))


def summarise_follows(histogram: DataFrame) -> DataFrame:
    """Summarise all lines: the user with the most follows, the mean and the count with none."""
    return _summarise_histogram(histogram, "follows", "line_count")


def summarise_followers(histogram: DataFrame) -> DataFrame:
    """Summarise all users: the user with the most followers, the mean and the count with none."""
    return _summarise_histogram(histogram, "followers", "user_count")


def compute_distribution(degrees: DataFrame) -> DataFrame:
    """For each direction and degree, count the users with exactly and at least that degree."""
    grouped = _unpivot_by_direction(degrees).groupBy("direction", "degree")
    counts = grouped.agg(count("*").alias("user_count"))
    # E edges allow at most sqrt(2E) distinct degrees, so the window partitions are small.
    window = Window.partitionBy("direction").orderBy(desc("degree"))
    return counts.withColumn("users_at_least", F.sum("user_count").over(window))


def compute_percentiles(
    degrees: DataFrame, pcts: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the degree at each percentile ``pct`` for each direction."""
    values = quantiles("degree", [pct / 100 for pct in pcts])
    return (
        _unpivot_by_direction(degrees)
        .groupBy("direction")
        .agg(map_from_arrays(lit(list(pcts)), values).alias("by_pct"))
        .select("direction", explode("by_pct").alias("pct", "degree"))
    )


def get_most_followed(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most listed users, with distinct follower count and share of all follows."""
    edge_count = col("times")
    users = prevent_pushdown(
        get_edges_with_self_loops(records)
        .groupBy("src", "dst")
        .agg(count_if("listed").alias("times"))
        .groupBy(col("dst").alias("user_id"))
        .agg(
            F.sum(edge_count).alias("followers"),
            count_if(edge_count > 0).alias("distinct_followers"),
        )
    )
    total = users.agg(F.sum("followers")).scalar()
    top_users = top_k(users, k, [desc("followers"), "user_id"])
    return top_users.withColumn("share", try_divide("followers", total))


def count_mutual_follows(records: DataFrame) -> DataFrame:
    """Count each user's distinct follows, followers and mutual follows, excluding self-follows."""
    src, dst = col("src"), col("dst")
    # Both directions of a pair share a grouping key, which avoids a self-join.
    pairs = (
        get_edges_with_self_loops(records)
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(bool_or(src < dst).alias("up"), bool_or(src > dst).alias("down"))
    )
    endpoints = stack(lit(2), "low", "up", "down", "high", "down", "up")
    return (
        pairs.select(endpoints.alias("user_id", "gives", "gets"))
        .groupBy("user_id")
        .agg(
            count_if("gives").alias("follows"),
            count_if("gets").alias("followers"),
            count_if(col("gives") & col("gets")).alias("mutual"),
        )
        .withColumn("reciprocity", try_divide("mutual", "follows"))
    )


def _summarise_histogram(
    histogram: DataFrame, degree_col: str, count_alias: str
) -> DataFrame:
    n = col("n")
    return histogram.filter(isnotnull(degree_col)).agg(
        zeroifnull(F.sum(n)).alias(count_alias),
        max_by("user_id", degree_col).alias("max_user_id"),
        F.max(degree_col).alias(f"max_{degree_col}"),
        (F.sum(col(degree_col) * n) / F.sum(n)).alias(f"mean_{degree_col}"),
        zeroifnull(F.sum(when(col(degree_col) == 0, n))).alias("zero_count"),
    )


def _unpivot_by_direction(degrees: DataFrame) -> DataFrame:
    renamed = degrees.select(col("followers").alias("in"), col("follows").alias("out"))
    return renamed.unpivot([], None, "direction", "degree")
