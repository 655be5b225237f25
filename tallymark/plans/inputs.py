"""Readers that load and prepare job inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.text import strip_line_end
from tallymark.operators import planets, readings, words
from tallymark.operators.graph import adjacency
from tallymark.operators.layout import repartition_small_scan
from tallymark.sources.delimited import read_lines
from tallymark.sources.stored_corpus import StoredCorpus
from tallymark.sources.tables import HIGH_CARDINALITY_COLUMNS, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, name), HIGH_CARDINALITY_COLUMNS[name]
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``raw_line`` column, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_lines(spark, path), "raw_line")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text files from the synced corpus if it exists, otherwise from ``corpus_files``."""
    if (synced_corpus := StoredCorpus(spark, data_dir)).exists:
        return words.filter_text_files(synced_corpus.texts())
    return words.filter_text_files(table(spark, data_dir, "corpus_files"))


def keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key list and strip line endings."""
    lines = table(spark, data_dir, "key_lines")
    return lines.withColumn("key_text", strip_line_end("key_text"))


def read_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly rental records."""
    return read_table(spark, data_dir, "hourly_rentals")


def read_follow_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read and parse the follow graph's adjacency lists."""
    lines = table(spark, data_dir, "follow_lines").select(*extra_columns, "raw_line")
    return adjacency.parse_lines(lines)


def read_planet_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read and parse the planet CSV lines."""
    lines = table(spark, data_dir, "planet_lines").select(*extra_columns, "raw_line")
    return planets.parse_lines(lines)


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather readings."""
    return table(spark, data_dir, "station_readings")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the weather observations."""
    return readings.clean(read_raw_readings(spark, data_dir))
