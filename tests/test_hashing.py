"""Test seeded MurmurHash3 and the hash quality reports."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymark.functions.murmur import check_size, parse_seed, with_hashes
from tallymark.functions.murmur_arrays import hash_tiles
from tallymark.operators import hashing
from tallymark.operators.stats import pair_count
from tallymark.plans import keys
from tests.support import rows, write_files, write_tables, read_output_lines

# Well-known test vectors of MurmurHash3 (x86, 32-bit): key, seed, hash.
TEST_VECTORS = [
    ("", 0x00000000, 0x00000000),
    ("", 0x00000001, 0x514E28B7),
    ("", 0xFFFFFFFF, 0x81F16F39),
    ("a", 0x9747B28C, 0x7FA09EA6),
    ("ab", 0x9747B28C, 0x74875592),
    ("abc", 0x9747B28C, 0xC84A62DD),
    ("abcd", 0x9747B28C, 0xF0478627),
    ("test", 0x00000000, 0xBA6BD213),
    ("test", 0x9747B28C, 0x704B81DC),
    ("ππππππππ", 0x9747B28C, 0xD58063C1),
    ("Hello, world!", 0x9747B28C, 0x24884CBA),
    ("The quick brown fox jumps over the lazy dog", 0x00000000, 0x2E4FF723),
]


def hashes(spark, texts, seeds):
    df = spark.createDataFrame([(text,) for text in texts], "key string")
    return {
        (key, seed): value for key, seed, value in rows(with_hashes(df, "key", seeds))
    }


def test_known_vectors(spark):
    actual = hashes(
        spark,
        {key for key, _, _ in TEST_VECTORS},
        [seed for _, seed, _ in TEST_VECTORS],
    )
    assert [
        (key, seed, actual[key, seed]) for key, seed, _ in TEST_VECTORS
    ] == TEST_VECTORS


def test_null_key_has_null_hash(spark):
    assert hashes(spark, [None], [0]) == {(None, 0): None}


def test_spark_and_numpy_implementations_match(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("a\0 é語🌍", k=length)) for length in [*range(70), 3000]
    ]
    seeds = [rng.getrandbits(32) for _ in range(40)]
    expected = hashes(spark, texts, seeds)
    encoded = [text.encode() for text in texts]
    tiles = np.vstack(list(hash_tiles(encoded, np.array(seeds, np.uint32))))
    assert sorted(tiles.tolist()) == sorted(
        [expected[t, seed] for seed in seeds] for t in texts
    )


@pytest.mark.parametrize(
    ("written", "seed"), [("010", 10), ("0x1F", 31), (-1, 2**32 - 1), ("4294967297", 1)]
)
def test_parse_seed_accepts_decimal_or_hex_and_wraps_to_32_bits(written, seed):
    assert parse_seed(written) == seed


@pytest.mark.parametrize("m", [0, -4, 3, 100, 2**33])
def test_sizes_must_be_powers_of_two(m):
    with pytest.raises(ValueError, match="power of two"):
        check_size(m)


def test_pair_counts_stay_exact_beyond_64_bits(spark):
    sizes = [0, 1, 2, 3, 10**13 + 1, 2**63 - 1]
    counts_df = spark.createDataFrame([(n,) for n in sizes], "n long").select(
        pair_count(col("n"))
    )
    assert rows(counts_df) == [(Decimal(n * (n - 1) // 2),) for n in sizes]


def test_quality_metrics_with_large_frequencies(spark):
    n = 10**12
    histogram_df = spark.createDataFrame(
        [(0, n), (1, n)], "hash_value long, frequency long"
    )
    summary = hashing.compute_quality_metrics(histogram_df).first()
    assert (summary.mean_bucket, summary.stddev_bucket) == (0.5, 0.5)
    assert (summary.colliding_pairs, summary.key_pairs) == (
        n * (n - 1),
        n * (2 * n - 1),
    )


def test_hash_keys_writes_tab_separated_hash_and_key(spark, tmp_path):
    data_dir = write_tables(tmp_path, key_lines=[(1, "test\r\n"), (2, "a")])
    keys.hash_keys(spark, data_dir, "0x9747b28c", str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out/hashes")) == [
        "0x704b81dc\ttest",
        "0x7fa09ea6\ta",
    ]


def test_quality_report_keeps_blank_lines_and_writes_output_files(spark, tmp_path):
    write_files(tmp_path, {"keys": "test\r\n\n\ntest"})
    report_df = keys.hash_quality_report(
        spark, str(tmp_path / "keys"), 0, 4, str(tmp_path / "out")
    )
    assert rows(report_df) == [(4, 1.5, 1.5, 1.0, 2, 6, pytest.approx(1 / 3), 0.25)]
    assert set(read_output_lines(tmp_path / "out/frequencies")) == {
        "hash_value,frequency",
        "0,2",
        "1,0",
        "2,0",
        "3,2",
    }
    assert read_output_lines(tmp_path / "out/summary")[:2] == [
        "key_count: 4",
        "mean_bucket: 1.5",
    ]


def test_quality_report_without_keys(spark, tmp_path):
    write_files(tmp_path, {"keys": ""})
    report_df = keys.hash_quality_report(spark, str(tmp_path / "keys"), m=2)
    assert rows(report_df) == [(0, None, None, 0.0, 0, 0, 0.0, 0.5)]
