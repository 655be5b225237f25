"""Distribution metrics for a seeded hash over ``keys``, a DataFrame with a ``key_text`` column.

All metrics are derived from bucket sizes, which avoids a self-join on the keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallymark.functions.hyperloglog import bucket
from tallymark.functions.murmur import Seed, check_size, hex32, parse_seed, with_hashes
from tallymark.operators.stats import pair_count, union_by_name


def hash_keys(keys: DataFrame, seed: Seed = 0) -> DataFrame:
    """Add each key's ``hash_value`` and its hexadecimal representation, ``hash_hex``."""
    hashed_df = with_hashes(keys, "key_text", [seed]).drop("seed")
    return hashed_df.withColumn("hash_hex", hex32("hash_value"))


def bucket_histogram(keys: DataFrame, seed: Seed, m: int) -> DataFrame:
    """Count keys (``frequency``) in each of ``m`` buckets (``hash_value``), even empty ones."""
    check_size(m)
    bucketed_df = with_hashes(keys, "key_text", [seed]).select(
        bucket(col("hash_value"), m).alias("hash_value"), lit(1).alias("key")
    )
    all_buckets_df = keys.sparkSession.range(m).toDF("hash_value")
    return (
        union_by_name(bucketed_df, all_buckets_df)
        .groupBy("hash_value")
        .agg(count("key").alias("frequency"))
    )


def compute_quality_metrics(histogram: DataFrame) -> DataFrame:
    """Compute bucket index statistics and the collision probability from a bucket histogram."""
    index = col("hash_value").cast("double")
    frequency = col("frequency")
    n, m = F.sum(frequency), count("*")
    mean = try_divide(F.sum(index * frequency), n)
    variance = try_divide(F.sum(index * index * frequency), n) - mean * mean
    colliding_pairs = F.sum(pair_count(frequency))
    probability = try_divide(
        colliding_pairs.cast("double"), pair_count(n).cast("double")
    )
    return histogram.agg(
        n.alias("key_count"),
        mean.alias("mean_bucket"),
        sqrt(F.abs(variance)).alias("stddev_bucket"),
        (n / m).alias("keys_per_bucket"),
        colliding_pairs.alias("colliding_pairs"),
        pair_count(n).alias("key_pairs"),
        zeroifnull(probability).alias("collision_probability"),
        (1 / m).alias("ideal_probability"),
    )


def count_collisions_by_width(
    keys: DataFrame, seed: Seed, widths: Sequence[int]
) -> DataFrame:
    """Compute actual and expected collisions among distinct keys using only the low ``bits``."""
    load, n = col("load"), F.sum("load")
    return (
        _compute_bucket_loads(keys, [seed], [2**bits for bits in widths])
        .groupBy("m")
        .agg(
            bit_count(col("m") - 1).alias("bits"),
            n.alias("key_count"),
            count_if(load > 0).alias("used_buckets"),
            F.max(load).alias("max_load"),
            F.sum(when(load > 1, pair_count(load)).otherwise(0)).alias(
                "colliding_pairs"
            ),
            (pair_count(n).cast("double") / col("m")).alias("expected_pairs"),
        )
        .drop("m")
    )


def compare_seeds(
    keys: DataFrame, seeds: Sequence[Seed], sizes: Sequence[int]
) -> DataFrame:
    """Measure how uniformly each seed distributes the distinct keys for each bucket count ``m``."""
    load, m = col("load"), col("m")
    # Pearson's statistic is (m * sum(c^2) - n^2) / n. Decimals keep the difference exact.
    decimal_load = load.cast("decimal(19,0)")
    numerator = m * F.sum(decimal_load * decimal_load) - F.sum(decimal_load) * F.sum(
        decimal_load
    )
    return (
        _compute_bucket_loads(keys, seeds, sizes)
        .groupBy("seed", "m")
        .agg(
            (m - count_if(load > 0)).alias("empty_buckets"),
            F.max(load).alias("max_load"),
            try_divide(numerator.cast("double"), F.sum(load)).alias("chi_square"),
        )
        .withColumn("seed", hex32("seed"))
    )


def _compute_bucket_loads(
    keys: DataFrame, seeds: Sequence[Seed], sizes: Sequence[int]
) -> DataFrame:
    """Count distinct keys per non-empty bucket, adding a zero ``load`` per ``seed`` and ``m``."""
    sizes = sorted(set(map(check_size, sizes)))
    loads_df = (
        with_hashes(keys.select("key_text").distinct(), "key_text", seeds)
        .withColumn("m", explode(lit(sizes).cast("array<long>")))
        .groupBy("seed", "m", bucket(col("hash_value"), col("m")))
        .agg(count("*").alias("load"))
    )
    values_sql = ", ".join(
        f"({parse_seed(seed)}L, {m}L, 0L)" for seed in seeds for m in sizes
    )
    zero_loads_df = keys.sparkSession.sql(
        f"VALUES {values_sql} AS settings(seed, m, load)"
    )
    return loads_df.select(*zero_loads_df.columns).unionByName(zero_loads_df)
