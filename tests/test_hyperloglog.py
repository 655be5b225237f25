"""Test seeded HyperLogLog sketches: ranks, merging, range corrections and seed sweeps."""

import math

import pytest
from pyspark.sql.functions import col

from tallymark.functions import hyperloglog as hll
from tallymark.operators import hyperloglog, seed_sweep
from tallymark.plans import sketches
from tests.support import (
    assert_same_rows,
    configured,
    rows,
    write_files,
    read_output_lines,
)


def make_keys_df(spark, start, end):
    return spark.range(start, end).select(col("id").cast("string").alias("key"))


def estimate_from_ranks(spark, m, ranks):
    registers = [("0x0", m, j, r) for j, r in enumerate(ranks)]
    registers_df = spark.createDataFrame(
        registers, "seed string, m long, j long, r int"
    )
    return tuple(
        hyperloglog.estimate(registers_df).select("correction", "estimate").first()
    )


def test_rank_variants_differ_only_for_hashes_below_m(spark):
    h = col("h")
    hashes_df = spark.createDataFrame(
        [(0,), (5,), (1024,), (0x70FFEC73,), (2**32 - 1,)], "h long"
    )
    assert rows(
        hashes_df.select(hll.bucket(h, 1024), hll.rank(h), hll.rank(h, 1024))
    ) == [
        (0, 0, 0),
        (5, 30, 0),
        (0, 22, 22),
        (115, 2, 2),
        (1023, 1, 1),
    ]


@pytest.mark.parametrize(
    ("m", "ranks", "correction", "estimate"),
    [
        (16, [0], "small", 0.0),
        (16, [1], "small", 16 * math.log(16 / 15)),
        (16, [1] * 16, "none", 0.673 * 32),
        (16, [5] * 16, "none", 344.576),
        (4, [5] * 4, "none", 0.7213 / (1 + 1.079 / 4) * 128),
        (16, [25] * 16, "large", 377421911.1),
        (1, [32], "large", -(2**32) * math.log(1 - 0.7213 / 2.079)),
        (16, [30] * 16, "large", None),
        (2**32, [1, 1], "small", 2.0),
    ],
)
def test_estimator_range_corrections(spark, m, ranks, correction, estimate):
    assert estimate_from_ranks(spark, m, ranks) == (correction, pytest.approx(estimate))


def test_merged_sketches_equal_sketch_of_union(spark):
    def build_sketch(start, end):
        return hyperloglog.build_registers(
            make_keys_df(spark, start, end), "key", [1, 2], [16, 256]
        )

    first_df = build_sketch(0, 700)
    merged_df = hyperloglog.merge(
        first_df.union(build_sketch(500, 1500)).union(first_df)
    )
    assert_same_rows(rows(merged_df), rows(build_sketch(0, 1500)))


@pytest.mark.parametrize(("count", "m"), [(60_000, 16), (3000, 1), (3000, 2**21)])
def test_dense_registers_match_sparse_registers(spark, count, m):
    keys_df = make_keys_df(spark, 0, count)
    seeds = [2**32 - 1, *range(3)]
    expected_df = hyperloglog.filled(
        hyperloglog.build_registers(keys_df, "key", seeds, [m])
    )
    assert_same_rows(
        rows(seed_sweep.build_dense_registers(keys_df, "key", seeds, m)),
        rows(expected_df),
    )


def test_dense_registers_ignore_duplicates_and_empty_partitions(spark):
    keys_df = spark.createDataFrame([("",), ("é",), ("é",), ("four",)], "key string")
    expected_df = hyperloglog.filled(
        hyperloglog.build_registers(keys_df, "key", [0, 1], [16])
    )
    dense_df = seed_sweep.build_dense_registers(
        keys_df.repartition(9, "key"), "key", [0, 1], 16
    )
    assert_same_rows(rows(dense_df), rows(expected_df))
    assert rows(seed_sweep.sweep(keys_df.limit(0), "key", 0, 1, 16)) == [
        (0, "0x00000000", 0.0)
    ]


def test_sweep_shuffles_no_keys_and_under_one_byte_per_register(spark, shuffled):
    keys_df = make_keys_df(spark, 0, 100_000)
    seed_count = 100
    m = 1024
    estimates, shuffle_bytes = shuffled(
        lambda: rows(seed_sweep.sweep(keys_df, "key", 0, seed_count, m))
    )
    assert len(estimates) == seed_count
    assert 0 < shuffle_bytes < keys_df.rdd.getNumPartitions() * seed_count * m


def test_small_datasets_are_sketched_with_fewer_partitions(
    spark, tmp_path, monkeypatch
):
    texts = {
        "large/1.txt": " ".join(map(str, range(5000))),
        "small/1.txt": "p q",
        "none/1.txt": "",
    }
    root = write_files(tmp_path, texts)
    partition_counts = []
    original_sweep = seed_sweep.sweep

    def sweep_spy(keys_df, *args):
        partition_counts.append(keys_df.rdd.getNumPartitions())
        return original_sweep(keys_df, *args)

    monkeypatch.setattr(seed_sweep, "sweep", sweep_spy)
    input_dirs = [f"{root}/{name}" for name in ("large", "small", "none")]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        study_df = sketches.hll_folder_study(spark, input_dirs, seed_count=2)
    assert set(rows(study_df.select("dataset", "true_n"))) == {
        ("large", 5000),
        ("small", 2),
    }
    assert partition_counts == [4, 2, 2]


def test_folder_study_with_empty_input(spark, tmp_path):
    assert rows(sketches.hll_folder_study(spark, [str(tmp_path)], seed_count=2)) == []


@pytest.mark.parametrize("m", [2**12, 2**26])
def test_sweep_wraps_around_after_max_seed(spark, m):
    estimates = sorted(
        rows(seed_sweep.sweep(make_keys_df(spark, 0, 500), "key", "0xffffffff", 2, m))
    )
    assert estimates == [
        (0, "0xffffffff", pytest.approx(500, rel=0.05)),
        (1, "0x00000000", pytest.approx(500, rel=0.05)),
    ]


def test_histogram_bin_edges_are_exact(spark):
    estimates_df = spark.createDataFrame(
        [(0.1,), (0.3,), (0.3,), (0.9,)], "estimate double"
    )
    expected = [(0, 0.1, 0.3, 1), (1, 0.3, 0.5, 2), (2, 0.5, 0.7, 0), (3, 0.7, 0.9, 1)]
    assert_same_rows(rows(seed_sweep.histogram(estimates_df, 4)), expected)


def test_error_report_matches_theoretical_error_and_writes_files(
    spark, medium_dir, tmp_path
):
    report = sketches.hll_error_report(
        spark, medium_dir, 7, 300, 256, str(tmp_path)
    ).first()
    assert report.mean_estimate == pytest.approx(report.true_n, rel=0.02)
    assert report.stddev_estimate / report.true_n == pytest.approx(
        report.sigma, rel=0.2
    )
    assert 0.6 < report.within_1 < 0.77 and 0.9 < report.within_2 <= report.within_3
    assert read_output_lines(tmp_path / "estimates")[0] == "seed_index,seed,estimate"
    assert read_output_lines(tmp_path / "summary")[1] == "estimate_count: 300"
    assert len(read_output_lines(tmp_path / "histogram")) == 1 + 40


def test_accuracy_grid_for_selected_datasets(spark, awkward_dir):
    grid_df = sketches.hll_accuracy_grid(
        spark, awkward_dir, ["flat", "blank"], [5], [1024]
    )
    assert rows(grid_df) == [("flat", "0x00000005", 1024, 3, 3.0)]


def test_distinct_words_in_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.txt": "x y x", "sub/b.txt": "z x", "c.md": "w"}
    )
    estimate_df = sketches.hll_distinct_words(spark, input_dir, 1024, "0x10")
    assert rows(estimate_df) == [
        ("0x00000010", 1024, pytest.approx(1024 * math.log(1024 / 1021)))
    ]


def test_distinct_words_in_empty_directory(spark, tmp_path):
    assert rows(sketches.hll_distinct_words(spark, str(tmp_path), 1)) == [
        ("0x00000000", 1, 0.0)
    ]
    with pytest.raises(ValueError, match="power of two"):
        sketches.hll_distinct_words(spark, str(tmp_path), 1000)
