"""Test daily follow graph growth metrics for correctness on dirty data and for shuffle size."""

import random
from datetime import datetime

from pyspark.sql.functions import col, date_from_unix_date, floor

from tallymark.operators.graph import growth
from tallymark.plans import follows, follows_sql
from tests.support import assert_matches_sql, rows, write_tables


def test_growth_with_nulls_duplicates_ties_and_same_day_follows(spark, tmp_path):
    rng = random.Random(3)
    users = [None, -(2**63), 2**63 - 1, *range(25)]
    timestamps = [
        None,
        *(datetime(2025, 3, day, hour) for day in range(1, 20, 2) for hour in (0, 23)),
    ]
    events = [(n, *rng.choices(users, k=2), rng.choice(timestamps)) for n in range(200)]
    # Add an isolated same-day mutual follow, a source-only user and a destination-only user.
    events += [
        (200, 50, 51, timestamps[3]),
        (201, 51, 50, timestamps[4]),
        (202, 52, 53, timestamps[5]),
    ]
    data_dir = write_tables(tmp_path, follow_events=events + events[::3])
    growth_df = follows.follow_graph_growth(spark, data_dir)
    assert_matches_sql(growth_df, data_dir, follows_sql.FOLLOW_GRAPH_GROWTH)


def test_followers_are_not_reshuffled_per_active_day(spark, shuffled):
    # 2,000 users each follow one new account per day for 50 days.
    day = floor(col("id") / 2000).cast("int")
    events_df = spark.range(100_000).select(
        (col("id") % 2000).alias("follower_id"),
        (day + 2000).cast("long").alias("followed_id"),
        date_from_unix_date(day).alias("followed_at"),
    )
    daily_rows, shuffle_bytes = shuffled(
        lambda: rows(growth.compute_daily_growth(events_df))
    )
    _, baseline_shuffle_bytes = shuffled(events_df.distinct().count)
    assert len(daily_rows) == 50
    assert 0 < shuffle_bytes < 2 * baseline_shuffle_bytes
