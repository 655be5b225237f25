"""Measure HyperLogLog estimation error by sketching the same keys with many seeds.

An ``estimates`` table has one row per seed, so its size is independent of the input size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    zeroifnull,
)

from tallymark.functions.hyperloglog import STANDARD_ERROR_FACTOR, bucket, rank
from tallymark.functions.murmur import (
    HASH_BITS,
    HASH_RANGE,
    Seed,
    check_size,
    hex32,
    parse_seed,
)
from tallymark.functions.murmur_arrays import hash_tiles
from tallymark.operators import hyperloglog
from tallymark.settings import get_parallelism

# Maximum number of registers, across all seeds, that a task holds in one dense array (128 MB).
DENSE_REGISTERS = 2**25

_TILES_PER_CEILING = 128


def sweep(
    distinct_keys: DataFrame, key: str, base_seed: Seed, seed_count: int, m: int
) -> DataFrame:
    """Estimate cardinality, to one decimal, for ``seed_count`` consecutive seeds from ``base_seed``.

    The keys are scanned once for all seeds. Duplicate keys would affect only the runtime.
    """
    if seed_count < 1:
        raise ValueError(f"at least one seed is needed, not {seed_count}")
    base = parse_seed(base_seed)
    seeds = [parse_seed(base + index) for index in range(seed_count)]
    if seed_count * check_size(m) <= DENSE_REGISTERS:
        registers = build_dense_registers(distinct_keys, key, seeds, m)
    else:
        registers = hyperloglog.build_registers(distinct_keys, key, seeds, [m])

    index = col("id")
    all_seeds = distinct_keys.sparkSession.range(seed_count, numPartitions=1).select(
        index.cast("int").alias("seed_index"),
        hex32((index + base) % HASH_RANGE).alias("seed"),
    )
    return all_seeds.join(hyperloglog.estimate(registers), "seed", "left").select(
        "seed_index", "seed", F.round(zeroifnull("estimate"), 1).alias("estimate")
    )


def build_dense_registers(
    keys: DataFrame, key: str, seeds: list[int], m: int
) -> DataFrame:
    """Build the same non-empty registers as :func:`hyperloglog.build_registers`, using dense arrays.

    This is much faster for many seeds. Keys are sketched without being shuffled: each task fills a
    register array for all seeds and shuffles one row per seed, with only the data needed for ranks.
    """
    num_partitions = get_parallelism(keys.sparkSession)
    hash_value = col("hash_value")
    return (
        keys.select(col(key).cast("binary").alias("key"))
        .coalesce(num_partitions)
        .mapInArrow(
            partial(_sketch_partition, seeds, m), "seed string, top_bits array<tinyint>"
        )
        .repartition(num_partitions, "seed")
        .mapInArrow(partial(_merge_partition, m), "seed string, hashes array<long>")
        .select(
            "seed",
            lit(m).cast("long").alias("m"),
            explode("hashes").alias("hash_value"),
        )
        .select(
            "seed",
            "m",
            bucket(hash_value, m).alias("j"),
            rank(hash_value, m).alias("r"),
        )
    )


def summarise_errors(estimates: DataFrame, *per: str) -> DataFrame:
    """Compute the estimates' mean, stddev, and fraction within 1, 2 and 3 standard errors.

    Each input row must include the true cardinality ``true_n`` and the sketch size ``m``.
    """
    estimate = col("estimate")
    true_n = col("true_n")
    sigma = STANDARD_ERROR_FACTOR / sqrt("m")
    bound_checks = {
        f"within_{k}": estimate.between(
            true_n * (1 - k * sigma), true_n * (1 + k * sigma)
        )
        for k in (1, 2, 3)
    }
    return estimates.groupBy(*per, "m", "true_n").agg(
        count("*").alias("estimate_count"),
        avg(estimate).alias("mean_estimate"),
        stddev_pop(estimate).alias("stddev_estimate"),
        sigma.alias("sigma"),
        *(
            avg(in_bounds.cast("double")).alias(name)
            for name, in_bounds in bound_checks.items()
        ),
    )


def histogram(
    estimates: DataFrame, num_bins: int = 40, per: Sequence[str] = ()
) -> DataFrame:
    """Count estimates in equal-width bins over their range, or in one bin if all are equal."""
    # Use integer tenths so floating-point error cannot put a boundary value in the wrong bin.
    tenths = F.round(col("estimate") * 10).cast("long")
    scaled_estimates = estimates.select(*per, tenths.alias("tenths")).dropna()
    group_window = Window.partitionBy(*per)
    low = col("low")
    span = col("span")
    bin_index = col("bin")
    unclamped_bin = expr(f"{num_bins} * (tenths - low) div greatest(span, 1)")
    binned = (
        scaled_estimates.withColumn("low", F.min("tenths").over(group_window))
        .withColumn("span", F.max("tenths").over(group_window) - low)
        .withColumn("bin", least(unclamped_bin, lit(num_bins - 1)))
    )
    counts = array(*(count_if(bin_index == i) for i in range(num_bins)))
    return (
        binned.groupBy(*per, "low", "span")
        .agg(counts.alias("counts"))
        .select(*per, "low", "span", posexplode("counts").alias("bin", "frequency"))
        .filter((span > 0) | (bin_index == 0))
        .select(
            *per,
            "bin",
            ((low + bin_index * span / num_bins) / 10).alias("bin_low"),
            ((low + (bin_index + 1) * span / num_bins) / 10).alias("bin_high"),
            "frequency",
        )
    )


def _sketch_partition(
    seeds: list[int], m: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the highest set bit position of the minimum hash per seed and register; 32 if empty.

    ``m`` is subtracted from hashes before comparing them. This preserves the register index bits
    and wraps hashes below ``m``, which have no rank, to the top of the range, where they are
    treated like an empty register.
    """
    min_hashes = np.full((len(seeds), m), HASH_RANGE - 1, np.uint32)
    seed_array = np.array(seeds, np.uint32)
    tiles = (
        tile
        for batch in batches
        for tile in hash_tiles(batch["key"].to_pylist(), seed_array)
    )
    for tile_index, hashes in enumerate(tiles):
        # Nearly all hashes soon exceed every register minimum for their seed and need no lookup.
        if tile_index % _TILES_PER_CEILING == 0:
            upper_bounds = min_hashes.max(axis=1)
        hashes -= m
        indices = np.flatnonzero(hashes < upper_bounds)
        candidates = hashes.ravel()[indices]
        np.minimum.at(
            min_hashes.ravel(),
            indices % len(seeds) * m + (candidates & (m - 1)),
            candidates,
        )
    top_bits = np.zeros(min_hashes.shape, np.int8)
    for bit_position in range(1, HASH_BITS + 1):
        top_bits += min_hashes >= max(2**bit_position - m, 0)
    hex_seeds = [f"{seed:#010x}" for seed in seeds]
    yield pa.record_batch({"seed": hex_seeds, "top_bits": list(top_bits)})


def _merge_partition(
    m: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial sketches by seed.

    Each non-empty register yields its minimum hash, reduced to the highest set bit and index bits.
    """
    merged: dict[str, np.ndarray] = {}
    for batch in batches:
        for seed, row in zip(batch["seed"].to_pylist(), batch["top_bits"]):
            top_bits = row.values.to_numpy()
            merged[seed] = np.minimum(top_bits, merged.get(seed, top_bits))
    hashes = []
    for top_bits in merged.values():
        filled_indices = np.flatnonzero(top_bits < HASH_BITS)
        hashes.append((1 << top_bits[filled_indices].astype(np.int64)) + filled_indices)
    if merged:
        hash_lists = pa.array(hashes, pa.list_(pa.int64()))
        yield pa.record_batch({"seed": list(merged), "hashes": hash_lists})
