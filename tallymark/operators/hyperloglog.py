"""Seeded HyperLogLog sketches represented as rows, so they can be stored, merged and compared.

A ``registers`` DataFrame has any grouping columns followed by ``seed``, ``m``, ``j`` and ``r``.
A register is empty if it has no row or if ``r`` = 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tallymark.functions import hyperloglog as hll
from tallymark.functions.murmur import Seed, check_size, hex32, parse_seed, with_hashes
from tallymark.operators.layout import prevent_pushdown


def add_register_and_rank(
    keys: DataFrame, key: str, seeds: Sequence[Seed], m: int
) -> DataFrame:
    """Add each key's register index ``j`` and two rank columns for every seed.

    ``r`` uses all 32 hash bits; ``r_sketch`` excludes the bits that select the register.
    """
    check_size(m)
    h = col("hash_value")
    return with_hashes(keys, key, seeds).select(
        *keys.columns,
        hex32("seed").alias("seed"),
        hll.bucket(h, m).alias("j"),
        hll.rank(h).alias("r"),
        hll.rank(h, m).alias("r_sketch"),
    )


def build_registers(
    keys: DataFrame,
    key: str,
    seeds: Sequence[Seed],
    sizes: Sequence[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the registers of one sketch per group, seed and size in a single pass over the keys.

    Each task shuffles about one row per register, regardless of how many keys it reads. With a
    single size, ``keys`` may be a streaming DataFrame.
    """
    sizes = sorted(set(map(check_size, sizes)))
    h, m = col("hash_value"), col("m")
    # A register's maximum rank comes from its smallest hash >= m, so only that hash is kept.
    hashed_df = with_hashes(keys, key, seeds)
    if len(sizes) > 1:
        finest_buckets = hashed_df.groupBy(
            *group_cols, "seed", hll.bucket(h, sizes[-1]), h < sizes[-1]
        )
        hashed_df = finest_buckets.agg(F.min(h).alias("hash_value"))
    return (
        hashed_df.withColumn("m", explode(lit(sizes).cast("array<long>")))
        .groupBy(*group_cols, "seed", "m", hll.bucket(h, m).alias("j"))
        .agg(hll.rank(F.min(when(h >= m, h)), m).alias("r"))
        .withColumn("seed", hex32("seed"))
    )


def filled(registers: DataFrame) -> DataFrame:
    """Return the non-empty registers."""
    return registers.filter(col("r") > 0)


def merge(registers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches with the same seed and size, grouped by ``group_cols``."""
    return registers.groupBy(*group_cols, "seed", "m", "j").agg(F.max("r").alias("r"))


def estimate(registers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each sketch's cardinality ``estimate``, with its raw estimate and correction type."""
    m, r = col("m"), col("r")
    raw_estimate = col("raw_estimate")
    zero_registers = col("zero_registers")
    inverse_power_sum = F.sum(F.pow(0.5, r)) + (m - count("*"))
    return (
        registers.groupBy(*group_cols, "seed", "m")
        .agg(
            (m - count_if(r > 0)).alias("zero_registers"),
            hll.raw_estimate(m, inverse_power_sum).alias("raw_estimate"),
        )
        .withColumn("correction", hll.correction_type(raw_estimate, m, zero_registers))
        .withColumn("estimate", hll.corrected_estimate(raw_estimate, m, zero_registers))
    )


def estimate_single_sketch(registers: DataFrame, seed: Seed, m: int) -> DataFrame:
    """Return one row with a single sketch's ``estimate``, which is 0 if ``registers`` is empty."""
    return estimate(registers).agg(
        hex32(lit(parse_seed(seed)).cast("long")).alias("seed"),
        lit(m).cast("long").alias("m"),
        when(count("*") == 0, 0.0).otherwise(F.max("estimate")).alias("estimate"),
    )


def compute_accuracy_grid(
    distinct_keys: DataFrame,
    key: str,
    seeds: Sequence[Seed],
    sizes: Sequence[int],
    group_col: str,
) -> DataFrame:
    """Return each group's exact count, ``true_n``, and its estimate for every seed and size."""
    distinct_keys = prevent_pushdown(distinct_keys)
    exact_counts_df = distinct_keys.groupBy(group_col).agg(count("*").alias("true_n"))
    estimates_df = estimate(
        build_registers(distinct_keys, key, seeds, sizes, [group_col]), [group_col]
    )
    return estimates_df.join(exact_counts_df, group_col).select(
        group_col, "seed", "m", "true_n", F.round("estimate", 1).alias("estimate")
    )
