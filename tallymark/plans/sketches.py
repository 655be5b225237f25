"""Seeded HyperLogLog sketches of the corpus's words, and studies of their accuracy."""

import math
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit

from tallymark.functions.murmur import Seed, check_size
from tallymark.operators import hyperloglog, seed_sweep, words
from tallymark.operators.stats import union_by_name
from tallymark.plans import inputs
from tallymark.sources import sinks
from tallymark.sources.folders import qualify_path
from tallymark.sources.scratch import resolve_output_folder, snapshot
from tallymark.sources.text_tree import read_text_tree

# Default seeds and sketch sizes for the accuracy studies.
SEED = 0x9747B28C
NUM_REGISTERS = 1024
GRID_SEEDS = (0x9747B28C, 0xC40376F3)
GRID_SIZES = (16, 256, 32768)
SWEEP_SEED_COUNT = 1000


def hll_distinct_words(
    spark: SparkSession, folder: str, m: int, seed: Seed = 0, strict: bool = False
) -> DataFrame:
    """Estimate the distinct word count of the text files under a folder, using ``m`` registers."""
    check_size(m)
    tokens = words.tokenize(read_text_tree(spark, folder, strict=strict).texts)
    return hyperloglog.estimate_single_sketch(
        hyperloglog.build_registers(tokens, "word", [seed], [m]), seed, m
    )


def hll_registers(
    spark: SparkSession, data_dir: str, seed: Seed = SEED, m: int = NUM_REGISTERS
) -> DataFrame:
    """Build the corpus's sketch as a table of registers."""
    tokens = words.tokenize(inputs.texts(spark, data_dir))
    return hyperloglog.filled(hyperloglog.build_registers(tokens, "word", [seed], [m]))


def hll_merge(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[Seed] = GRID_SEEDS,
    sizes: Sequence[int] = GRID_SIZES,
    out_dir: str | None = None,
) -> DataFrame:
    """Store each dataset's sketches, then merge them into corpus-wide sketches.

    Writes ``datasets`` and ``merged``.
    """
    out = resolve_output_folder(spark, out_dir, "merged-sketches")
    dataset_sketches = _write_dataset_sketches(spark, data_dir, seeds, sizes, out)
    return sinks.write_table(
        hyperloglog.filled(hyperloglog.merge(dataset_sketches)), f"{out}/merged"
    )


def hll_estimate(
    spark: SparkSession,
    data_dir: str,
    seed: Seed = 0,
    sizes: Sequence[int] = (16, 32, 64, 1024, 32768),
    out_dir: str | None = None,
) -> DataFrame:
    """Store each dataset's sketches in several sizes, then estimate cardinality from them.

    Writes ``datasets``.
    """
    out = resolve_output_folder(spark, out_dir, "sketches")
    dataset_sketches = _write_dataset_sketches(spark, data_dir, [seed], sizes, out)
    return hyperloglog.estimate(dataset_sketches, ["dataset"]).drop("seed")


def hll_accuracy_grid(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = (),
    seeds: Sequence[Seed] = GRID_SEEDS,
    sizes: Sequence[int] = GRID_SIZES,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare estimated and exact distinct word counts for the given datasets (all by default).

    Writes the CSV ``grid``.
    """
    texts = inputs.texts(spark, data_dir)
    selected_texts = texts.filter(col("dataset").isin(*datasets)) if datasets else texts
    vocabularies = words.vocabulary(selected_texts, "dataset")
    grid = hyperloglog.compute_accuracy_grid(
        vocabularies, "word", seeds, sizes, "dataset"
    )
    out = resolve_output_folder(spark, out_dir, "accuracy-grid")
    return sinks.write_csv(grid, f"{out}/grid", "dataset", "seed", "m")


def hll_seed_sweep(
    spark: SparkSession,
    data_dir: str,
    base_seed: Seed = SEED,
    seed_count: int = SWEEP_SEED_COUNT,
    m: int = NUM_REGISTERS,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the corpus's distinct word count for each of ``seed_count`` seeds.

    Writes the CSV ``estimates``.
    """
    vocabulary = words.vocabulary(inputs.texts(spark, data_dir))
    estimates = seed_sweep.sweep(vocabulary, "word", base_seed, seed_count, m)
    out = resolve_output_folder(spark, out_dir, "seed-sweep")
    return sinks.write_csv(estimates, f"{out}/estimates", "seed_index")


def hll_estimate_histogram(
    spark: SparkSession,
    data_dir: str,
    base_seed: Seed = SEED,
    seed_count: int = SWEEP_SEED_COUNT,
    m: int = NUM_REGISTERS,
    bins: int = 40,
) -> DataFrame:
    """Build an equal-width histogram of the estimates from a seed sweep."""
    vocabulary = words.vocabulary(inputs.texts(spark, data_dir))
    estimates = seed_sweep.sweep(vocabulary, "word", base_seed, seed_count, m)
    return seed_sweep.histogram(estimates, bins)


def hll_error_report(
    spark: SparkSession,
    data_dir: str,
    base_seed: Seed = SEED,
    seed_count: int = SWEEP_SEED_COUNT,
    m: int = NUM_REGISTERS,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize the estimation error of a seed sweep against the exact distinct word count.

    Writes the CSVs ``estimates`` and ``histogram``, and the text ``summary``.
    """
    check_size(m)
    out = resolve_output_folder(spark, out_dir, "error-report")
    vocabulary = snapshot(words.vocabulary(inputs.texts(spark, data_dir)))
    sweep_results = seed_sweep.sweep(vocabulary.df, "word", base_seed, seed_count, m)
    estimates = sinks.write_csv(sweep_results, f"{out}/estimates", "seed_index")
    vocabulary.release()

    ground_truth_columns = {"m": lit(m), "true_n": lit(vocabulary.count).cast("long")}
    summary = seed_sweep.summarise_errors(
        estimates.withColumns(ground_truth_columns)
    ).drop("m")
    sinks.write_summary(summary, f"{out}/summary")
    sinks.write_csv(seed_sweep.histogram(estimates), f"{out}/histogram")
    return summary


def hll_folder_study(
    spark: SparkSession,
    folders: Sequence[str],
    base_seed: Seed = SEED,
    seed_count: int = SWEEP_SEED_COUNT,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the accuracy grid and the seed sweep directly on folders of text files.

    Each folder becomes a dataset with the same name. Returns error statistics per dataset and
    sketch size. Writes the CSV ``grid``, plus the CSVs ``estimates``, ``summary`` and
    ``histogram`` for the per-dataset seed sweeps.
    """
    datasets = {
        PurePosixPath(qualify_path(spark, folder)).name: folder for folder in folders
    }
    if not 0 < len(folders) == len(datasets):
        raise ValueError(
            "at least one folder is needed, and no two may have the same name"
        )
    out = resolve_output_folder(spark, out_dir, "folder-study")
    dataset = col("dataset")

    def union_datasets(get_df: Callable[[str], DataFrame]) -> DataFrame:
        return union_by_name(
            *(get_df(name).select(lit(name).alias("dataset"), "*") for name in datasets)
        )

    def sweep_dataset(name: str) -> DataFrame:
        return seed_sweep.sweep(
            words_by_dataset[name], "word", base_seed, seed_count, NUM_REGISTERS
        )

    texts = union_datasets(
        lambda name: read_text_tree(spark, datasets[name], strict=strict).texts
    )
    vocabularies = snapshot(
        words.vocabulary(texts, "dataset").sortWithinPartitions(dataset),
        sizes=array(*(count_if(dataset == name) for name in datasets)),
    )
    words_by_dataset = _split_by_dataset(
        vocabularies.df, dict(zip(datasets, vocabularies.metrics["sizes"]))
    )
    grid = hyperloglog.compute_accuracy_grid(
        union_datasets(words_by_dataset.get), "word", GRID_SEEDS, GRID_SIZES, "dataset"
    )
    grid = sinks.write_csv(grid, f"{out}/grid", "dataset", "seed", "m")
    estimates = sinks.write_csv(
        union_datasets(sweep_dataset), f"{out}/estimates", "dataset", "seed_index"
    )
    vocabularies.release()

    ground_truth = grid.select(
        dataset, lit(NUM_REGISTERS).cast("long").alias("m"), "true_n"
    ).distinct()
    sweep_summaries = seed_sweep.summarise_errors(
        estimates.join(ground_truth, "dataset"), "dataset"
    )
    sweep_summaries = sinks.write_csv(sweep_summaries, f"{out}/summary", "dataset")
    histograms = seed_sweep.histogram(estimates, per=["dataset"])
    sinks.write_csv(histograms, f"{out}/histogram", "dataset", "bin")
    return union_by_name(seed_sweep.summarise_errors(grid, "dataset"), sweep_summaries)


def _split_by_dataset(
    vocabularies: DataFrame, sizes: dict[str, int]
) -> dict[str, DataFrame]:
    """Return each dataset's words, with a partition count proportional to its vocabulary size.

    A task shuffles full sketches for every dataset it reads, even if it only has a few of its words.
    """
    scan_partitions = vocabularies.rdd.getNumPartitions()
    total_words = max(sum(sizes.values()), 1)

    def select_dataset(name: str) -> DataFrame:
        # Use at least two partitions, since Spark runs a union of single partitions as one task.
        num_partitions = max(math.ceil(scan_partitions * sizes[name] / total_words), 2)
        return (
            vocabularies.filter(col("dataset") == name)
            .select("word")
            .coalesce(num_partitions)
        )

    return {name: select_dataset(name) for name in sizes}


def _write_dataset_sketches(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[Seed],
    sizes: Sequence[int],
    out: str,
) -> DataFrame:
    tokens = words.tokenize(inputs.texts(spark, data_dir), "dataset")
    registers = hyperloglog.build_registers(tokens, "word", seeds, sizes, ["dataset"])
    return sinks.write_table(registers, f"{out}/datasets")
