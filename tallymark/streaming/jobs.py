"""Streaming jobs that consume new files from an input table or a directory.

Each call processes the files added since the last call with the same ``out_dir``, ``batch`` files
at a time. It then returns, unless ``every`` sets an interval at which to poll for more.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.murmur import Seed
from tallymark.plans.sketches import NUM_REGISTERS, SEED
from tallymark.sources.scratch import resolve_output_folder
from tallymark.streaming import ingest, running
from tallymark.streaming.arrivals import FILES_PER_BATCH, WatchedTree, read_table_stream


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain running word counts as text files arrive."""
    files_df = read_table_stream(spark, data_dir, "corpus_files", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-words")
    return running.word_counts(files_df, output_path, every)


def stream_folder_word_counts(
    spark: SparkSession,
    folder: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Maintain running word counts for raw text files arriving under a directory.

    In strict mode, a file that is not valid UTF-8 fails the job; fix or remove it and rerun.
    """
    output_path = resolve_output_folder(spark, out_dir, "running-words")
    source = WatchedTree(spark, folder, f"{output_path}/arrivals", batch, strict)
    return ingest.word_counts(source, output_path, every)


def stream_follow_ingest(
    spark: SparkSession,
    folder: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest follow graph files arriving under a directory and report line counts per file.

    Appends to the stored tables ``edges`` and ``rejected``. In strict mode, a malformed line fails
    the job; fix or remove its file and rerun.
    """
    output_path = resolve_output_folder(spark, out_dir, "follow-ingest")
    source = WatchedTree(
        spark, folder, f"{output_path}/arrivals", batch, strict, of_lines=True
    )
    return ingest.ingest_follow_edges(source, output_path, every)


def stream_planet_ingest(
    spark: SparkSession,
    folder: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest planet CSV files arriving under a directory and report control totals per file.

    Appends to the stored tables ``records`` and ``rejected``. In strict mode, a malformed line fails
    the job; fix or remove its file and rerun.
    """
    output_path = resolve_output_folder(spark, out_dir, "planet-ingest")
    source = WatchedTree(
        spark, folder, f"{output_path}/arrivals", batch, strict, of_lines=True
    )
    return ingest.ingest_planet_records(source, output_path, every)


def stream_hll_registers(
    spark: SparkSession,
    data_dir: str,
    seed: Seed = SEED,
    m: int = NUM_REGISTERS,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a fixed-size HyperLogLog sketch of distinct words as text files arrive."""
    files_df = read_table_stream(spark, data_dir, "corpus_files", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-sketch")
    return running.hll_registers(files_df, seed, m, output_path, every)


def stream_daily_distinct_words(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct words per day as text files arrive, including late-arriving files."""
    files_df = read_table_stream(spark, data_dir, "corpus_files", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-days")
    return running.daily_distinct_words(files_df, output_path, every)


def stream_follower_counts(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each user's follower count as lines arrive."""
    lines_df = read_table_stream(spark, data_dir, "follow_lines", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-followers")
    return running.follower_counts(lines_df, output_path, every)


def stream_top_star_systems(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the top ``k`` star systems by total value as lines arrive."""
    lines_df = read_table_stream(spark, data_dir, "planet_lines", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-systems")
    return running.top_star_systems(lines_df, k, output_path, every)


def stream_reading_ingest(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean incoming weather readings and append them to a stored table."""
    raw_df = read_table_stream(spark, data_dir, "station_readings", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-readings")
    return running.reading_ingest(raw_df, output_path, every)


def stream_trend_slopes(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each station's temperature trend incrementally, without rereading its history."""
    raw_df = read_table_stream(spark, data_dir, "station_readings", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-slopes")
    return running.trend_slopes(raw_df, output_path, every)


def stream_rental_daily_totals(
    spark: SparkSession,
    data_dir: str,
    batch: int = FILES_PER_BATCH,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain daily rental totals per site, handling late and duplicate records."""
    rentals_df = read_table_stream(spark, data_dir, "hourly_rentals", batch)
    output_path = resolve_output_folder(spark, out_dir, "running-rentals")
    return running.rental_daily_totals(rentals_df, output_path, every)
