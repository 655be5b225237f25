"""Key hashing and hash uniformity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.murmur import Seed
from tallymark.operators import hashing, hyperloglog
from tallymark.plans import inputs
from tallymark.sources import sinks
from tallymark.sources.delimited import read_lines
from tallymark.sources.scratch import resolve_output_folder

# Default seeds and bucket count for the hash analysis jobs.
SEED = 0xEE418B6C
NUM_BUCKETS = 128
COORDINATE_SEEDS = (0x00000000, 0x9747B28C)
COMPARED_SEEDS = (0x00000000, 0x9747B28C, 0xC40376F3, 0xEE418B6C)


def hash_keys(
    spark: SparkSession, data_dir: str, seed: Seed = 0, out_dir: str | None = None
) -> DataFrame:
    """Hash every key.

    Writes the table ``keys``, then exports its hex hashes and keys to ``hashes``, tab-separated.
    """
    output_path = resolve_output_folder(spark, out_dir, "key-hashes")
    hashed_keys = sinks.write_table(
        hashing.hash_keys(inputs.keys(spark, data_dir), seed), f"{output_path}/keys"
    )
    sinks.write_lines(
        hashed_keys.select("hash_hex", "key_text"), f"{output_path}/hashes"
    )
    return hashed_keys


def hash_bucket_histogram(
    spark: SparkSession,
    data_dir: str,
    seed: Seed = SEED,
    m: int = NUM_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the keys in each of ``m`` hash buckets.

    Writes the CSV ``frequencies``.
    """
    histogram = hashing.bucket_histogram(inputs.keys(spark, data_dir), seed, m)
    output_path = resolve_output_folder(spark, out_dir, "buckets")
    return sinks.write_csv(histogram, f"{output_path}/frequencies", "hash_value")


def hash_quality_report(
    spark: SparkSession,
    keys_path: str,
    seed: Seed = SEED,
    m: int = NUM_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Measure hash uniformity across ``m`` buckets for a text file with one key per line.

    Writes the CSV ``frequencies`` and the text ``summary``.
    """
    histogram = hashing.bucket_histogram(
        read_lines(spark, keys_path, "key_text"), seed, m
    )
    output_path = resolve_output_folder(spark, out_dir, "hash-quality")
    summary = hashing.compute_quality_metrics(
        sinks.write_csv(histogram, f"{output_path}/frequencies", "hash_value")
    )
    sinks.write_summary(summary, f"{output_path}/summary")
    return summary


def hash_collisions_by_width(
    spark: SparkSession,
    data_dir: str,
    seed: Seed = SEED,
    widths: Sequence[int] = (8, 16, 24, 32),
) -> DataFrame:
    """Count hash collisions between distinct keys at each bit width."""
    return hashing.count_collisions_by_width(inputs.keys(spark, data_dir), seed, widths)


def hash_seed_comparison(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[Seed] = COMPARED_SEEDS,
    sizes: Sequence[int] = (16, 128, 1024, 32768),
) -> DataFrame:
    """Compare hash uniformity over the distinct keys for each seed and bucket count."""
    return hashing.compare_seeds(inputs.keys(spark, data_dir), seeds, sizes)


def hll_coordinates(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[Seed] = COORDINATE_SEEDS,
    m: int = NUM_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the HyperLogLog register index and rank for each key and seed.

    Writes the CSV ``coordinates``.
    """
    register_ranks = hyperloglog.add_register_and_rank(
        inputs.keys(spark, data_dir), "key_text", seeds, m
    )
    output_path = resolve_output_folder(spark, out_dir, "coordinates")
    return sinks.write_csv(
        register_ranks.drop("key_text"), f"{output_path}/coordinates"
    )
