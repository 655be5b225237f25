"""Daily growth metrics for a follow graph, computed from timestamped follow events.

Daily graphs are never materialised. Each metric is a running total of daily deltas, which are all
derived from two aggregations: one by user pair and one by user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    posexplode,
    row_number,
    struct,
    when,
)


def compute_daily_growth(events: DataFrame) -> DataFrame:
    """Return cumulative end-of-day graph metrics for each day with a new follow.

    ``events`` has ``follower_id``, ``followed_id`` and ``followed_at``. Self-follows and rows with
    nulls are dropped, and duplicate follows keep their earliest date. If several users tie for the
    most followers, ``max_user_id`` is the smallest id.
    """
    deltas = _compute_metric_deltas(_aggregate_user_days(_deduplicate_follows(events)))
    delta_cols = [
        "new_follows",
        "user_count",
        "with_followers",
        "with_follows",
        "mutual_pairs",
    ]
    daily_deltas = deltas.groupBy("follow_day").agg(
        *(F.sum(name).alias(name) for name in delta_cols),
        F.max("leader").alias("leader")
    )
    # There is one row per calendar day, so an unpartitioned window stays small.
    window = Window.orderBy("follow_day")
    follows, users, followed, following, mutual = (
        F.sum(name).over(window) for name in delta_cols
    )
    # Follower counts never decrease, so the running maximum is also the current maximum.
    top_user = F.max("leader").over(window)
    return daily_deltas.select(
        "follow_day",
        "new_follows",
        users.alias("user_count"),
        follows.alias("follow_count"),
        (follows / users).alias("mean_followers"),
        bitwise_not(top_user["inverse_id"]).alias("max_user_id"),
        top_user["followers"].alias("max_followers"),
        (users - followed).alias("without_followers"),
        (users - following).alias("without_follows"),
        mutual.alias("mutual_pairs"),
    )


def _deduplicate_follows(events: DataFrame) -> DataFrame:
    """Return each distinct follow with its first day and whether it ``completes`` a mutual pair."""
    src = col("follower_id")
    dst = col("followed_id")
    day = col("followed_at").cast("date")
    pairs = (
        events.filter((src != dst) & isnotnull(day))
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(
            F.min(when(src < dst, day)).alias("up"),
            F.min(when(src > dst, day)).alias("down"),
        )
    )

    def build_edge(
        src_col: str, dst_col: str, day_col: str, completes_pair: Column
    ) -> Column:
        columns = {"src": col(src_col), "dst": col(dst_col), "follow_day": col(day_col)}
        fields = columns | {"completes": completes_pair.eqNullSafe(True)}
        return struct(*(column.alias(name) for name, column in fields.items()))

    up, down = col("up"), col("down")
    edges = build_edge("low", "high", "up", up >= down), build_edge(
        "high", "low", "down", down > up
    )
    return pairs.select(inline(array(*edges))).filter(isnotnull("follow_day"))


def _aggregate_user_days(follows: DataFrame) -> DataFrame:
    """Count new followers (``gained``) and follow-backs (``returned``) per user and day.

    Only a user's first outgoing follow affects a metric. It gets an extra row with ``gained`` = 0.
    """
    endpoints = follows.select(
        "*", posexplode(array("src", "dst")).alias("end", "user_id")
    )
    is_followed = col("end") == 1
    day = col("follow_day")
    return (
        endpoints.groupBy("user_id", when(is_followed, day).alias("gained_on"))
        .agg(
            F.min(when(~is_followed, day)).alias("first_follow"),
            count_if(is_followed).alias("gained"),
            count_if(is_followed & col("completes")).alias("returned"),
        )
        .withColumn("follow_day", coalesce("gained_on", "first_follow"))
        .select("user_id", "follow_day", "gained", "returned")
    )


def _compute_metric_deltas(user_days: DataFrame) -> DataFrame:
    """Compute each row's metric deltas. Rows per user are bounded by the number of days."""
    # These rows compress well, so partitions coalesced by shuffle size would be expensive to sort.
    num_partitions = int(
        user_days.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    by_user = user_days.repartition(num_partitions, "user_id")
    window = Window.partitionBy("user_id").orderBy("follow_day")
    gained = col("gained")
    followers = col("followers")
    # Add the window columns in a separate step to keep the derived columns out of the shuffle.
    window_cols = {
        "followers": F.sum(gained).over(window),
        "place": row_number().over(window),
    }
    return by_user.withColumns(window_cols).select(
        "follow_day",
        gained.alias("new_follows"),
        (col("place") == 1).cast("long").alias("user_count"),
        ((gained > 0) & (followers == gained)).cast("long").alias("with_followers"),
        (gained == 0).cast("long").alias("with_follows"),
        col("returned").alias("mutual_pairs"),
        struct(followers, bitwise_not("user_id").alias("inverse_id")).alias("leader"),
    )
