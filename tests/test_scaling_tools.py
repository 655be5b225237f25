"""Tests for the skew-handling operators that keep a hot key from overloading one task."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    pmod,
    rand,
    spark_partition_id,
    when,
)

from tallymark.operators.layout import explode_range, thin_copies
from tallymark.operators.ranking import add_running_totals, top_k
from tallymark.operators.skew import RepeatedJoin, lookup_join
from tallymark.operators.stats import slope
from tests.support import assert_same_rows, configured, get_executed_plan, rows

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, about 80% of which have key 0."""
    key = when(col("id") % 5 > 0, 0).otherwise(col("id") % 97)
    return spark.range(3000).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(50).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def test_running_totals_accumulate_across_range_partitions(spark, skewed):
    with configured(spark, NO_COALESCING_CONF | {"spark.sql.shuffle.partitions": 9}):
        totals_df = add_running_totals(
            skewed, [desc("id")], ["key"], place=lit(1), sum=col("id")
        )
    expected = []
    for key, group in itertools.groupby(
        sorted(rows(skewed), reverse=True), lambda row: row[0]
    ):
        ids = [row_id for _, row_id in group]
        expected += zip(
            itertools.repeat(key), ids, itertools.count(1), itertools.accumulate(ids)
        )
    assert_same_rows(rows(totals_df), expected)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_df = top_k(skewed, 2, [desc("id")], ["key"])
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[1]
    assert rows(top_df.filter("key = 0")) == [(0, 1, 2999), (0, 2, 2998)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", 50, how)
    assert_same_rows(rows(joined_df), rows(skewed.join(lookup, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, skewed, lookup
):
    with configured(spark, NO_COALESCING_CONF), RepeatedJoin(
        skewed, "key"
    ) as repeated_join:
        for joined_df in (
            lookup_join(skewed, lookup, "key", 50),
            repeated_join.join(lookup, 50),
        ):
            partition_sizes = [
                n for _, n in rows(joined_df.groupBy(spark_partition_id()).count())
            ]
            assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_lookup_is_broadcast_only_when_known_to_be_small(skewed, lookup):
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(skewed, lookup, "key", 50)
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(skewed, lookup, "key", 10**9)
    )
    large_payload_df = lookup_join(skewed, lookup, "key", 50, payload_bytes=10**9)
    assert "SortMergeJoin" in get_executed_plan(large_payload_df)


def test_explode_range_emits_each_number_once(spark):
    ranges_df = spark.createDataFrame([(5, 5), (-3, 40_000)], "first long, last long")
    exploded_df = explode_range(ranges_df, "n", col("first"), col("last"))
    assert sorted(n for _, _, n in rows(exploded_df)) == sorted([5, *range(-3, 40_001)])


def test_deduplicates_within_partitions_before_shuffle(skewed):
    keys_df = skewed.select(nullif("key", lit(1)).alias("key"))
    deduplicated = rows(thin_copies(keys_df))
    assert set(deduplicated) == set(rows(keys_df))
    assert deduplicated.count((0,)) == keys_df.rdd.getNumPartitions()


def test_slope_is_null_for_constant_x_after_merging_partial_aggregates(spark):
    group = pmod(F.hash("id"), lit(500))
    points_df = (
        spark.range(0, 200_000, numPartitions=7)
        .select(group, rand(1))
        .toDF("group", "y")
    )
    slopes_df = points_df.groupBy("group").agg(
        slope(col("y"), col("group") + 2451545).alias("slope")
    )
    assert slopes_df.filter("slope is not null").count() == 0


def test_null_join_keys_are_spread_across_partitions(spark, as_if_huge):
    df = spark.range(2000).selectExpr("id", "if(id < 10, id, NULL) AS key")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key long, name string"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, "key", 2, "left")
        actual = rows(joined_df.select("id", "name", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, "one" if n == 1 else None) for n in range(2000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("tags", ["map('id', id)", "parse_json(string(id))"])
def test_salted_join_supports_map_and_variant_types(spark, as_if_huge, tags):
    df = spark.range(50).selectExpr(
        "id % 2 AS key", f"struct(id, {tags} AS tags) AS about"
    )
    unmatched_df = lookup_join(df, spark.range(1).toDF("key"), "key", 1, "anti")
    assert sorted(row.about.id for row in unmatched_df.collect()) == list(
        range(1, 50, 2)
    )
