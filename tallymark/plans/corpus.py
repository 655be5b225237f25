"""Batch jobs that compute word frequencies and vocabulary sizes for a corpus of text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, xxhash64

from tallymark.operators import word_sketches, words
from tallymark.operators.frequent_words import find_frequent_words
from tallymark.operators.layout import sort_small_report
from tallymark.plans import inputs
from tallymark.sources import folders, sinks
from tallymark.sources.scratch import resolve_output_folder, snapshot
from tallymark.sources.stored_corpus import StoredCorpus
from tallymark.sources.stored_table import StoredTable
from tallymark.sources.text_tree import read_text_tree


def word_frequency_report(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the number of text files under a folder, their checksum and their top words.

    Writes the checksum and the top words as ``word: count`` lines to ``report``.
    """
    tree = read_text_tree(spark, folder, strict=strict)
    report = snapshot(
        words.build_frequency_report(tree.files, words.count_words(tree.texts), k)
    ).df
    lines = sort_small_report(report.filter(col("metric") != "file_count"), "place")
    out_path = resolve_output_folder(spark, out_dir, "word-frequency")
    labelled = lines.select(
        coalesce("word", "metric").alias("word"), col("amount").alias("n")
    )
    sinks.write_word_counts(labelled, f"{out_path}/report")
    return report


def corpus_file_stats(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count the characters, lines and words in each text file under a folder."""
    return words.compute_file_stats(read_text_tree(spark, folder, strict=strict).texts)


def word_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of each word in the corpus.

    Writes ``word: count`` lines to ``counts``.
    """
    out_path = resolve_output_folder(spark, out_dir, "word-counts")
    return sinks.write_word_counts(_counts(spark, data_dir), f"{out_path}/counts")


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the most frequent words in the corpus."""
    return words.top_words(_counts(spark, data_dir), k)


def word_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the lengths of all word occurrences, as a checksum for comparing runs."""
    return words.checksum(_counts(spark, data_dir))


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per file."""
    return words.count_words_per_file(inputs.texts(spark, data_dir))


def merge_word_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compare_texts: bool = False,
) -> DataFrame:
    """Store word counts per dataset and incrementally merge them into a totals table.

    Writes the versioned tables ``tables`` and ``total``. A rerun reads only the texts of datasets
    that are new or whose file list has changed, never double-counts, and drops stale counts. With
    ``compare_texts``, all texts are hashed to detect changes that left the timestamp unchanged.
    """
    out_path = resolve_output_folder(spark, out_dir, "merged-counts")
    texts = inputs.texts(spark, data_dir)
    fingerprints = _compute_dataset_fingerprints(texts, compare_texts)
    schema = "word string, n long, edition string"
    counts_table = StoredTable(
        spark, f"{out_path}/tables", schema, lambda df: df, (), ["edition"]
    )
    if uncounted := {
        dataset: key
        for dataset, key in fingerprints.items()
        if key not in counts_table.loads
    }:
        counts = words.count_words(
            texts.filter(col("dataset").isin(*uncounted)), "dataset"
        )
        keyed_counts = counts.replace(uncounted, subset="dataset").withColumnRenamed(
            "dataset", "edition"
        )
        counts_table.merge(keyed_counts, uncounted.values())

    def read_counts(keys: set[str]) -> DataFrame:
        return counts_table.read().filter(col("edition").isin(*keys))

    totals_table = _get_totals_table(spark, f"{out_path}/total")
    current_keys = set(fingerprints.values())
    if counts_table.loads - current_keys:
        counts_table.replace(read_counts(current_keys), current_keys)
    if totals_table.loads - current_keys:
        totals_table.replace(
            _sum_source_counts(read_counts(current_keys)), current_keys
        )
    elif pending := current_keys - totals_table.loads:
        totals_table.merge(_sum_source_counts(read_counts(pending)), pending)
    return totals_table.read()


def merge_count_tables(
    spark: SparkSession, tables: Sequence[str], total_dir: str
) -> DataFrame:
    """Merge Parquet tables of ``word`` and ``n`` into a totals table; idempotent per input path."""
    totals_table = _get_totals_table(spark, total_dir)
    if pending := sorted(
        {folders.qualify_path(spark, path) for path in tables} - totals_table.loads
    ):
        totals_table.merge(
            _sum_source_counts(
                spark.read.schema("word string, n long").parquet(*pending)
            ),
            pending,
        )
    return totals_table.read()


def dataset_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dataset's file count, word count, vocabulary and checksum."""
    return words.summarise_datasets(inputs.texts(spark, data_dir))


def top_words_per_dataset(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the most frequent words in each dataset."""
    return words.get_top_words_per_dataset(inputs.texts(spark, data_dir), k)


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return words.compute_rank_coverage(_counts(spark, data_dir))


def word_file_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency and the file where it occurs most often."""
    return words.compute_document_frequency(inputs.texts(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cumulative number of distinct words by day."""
    return words.compute_vocabulary_growth(inputs.texts(spark, data_dir))


def word_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each dataset's word frequencies."""
    return words.fit_zipf(_counts(spark, data_dir, "dataset"), "dataset")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per dataset and overall, shuffling only sketches."""
    sketches = word_sketches.sketch_words(inputs.texts(spark, data_dir), "dataset")
    return word_sketches.estimate_distinct_words(sketches)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Find words with a relative frequency above ``support``, without counting every word."""
    return find_frequent_words(inputs.texts(spark, data_dir), support)


def approx_vocabulary_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the vocabulary overlap between each pair of datasets.

    Writes one sketch per dataset to ``sketches`` and computes the result from those alone.
    """
    return word_sketches.estimate_vocabulary_overlap(
        _write_sketches(spark, data_dir, "dataset", out_dir)
    )


def approx_rolling_vocabulary(
    spark: SparkSession, data_dir: str, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct word count over a trailing window of ``days`` days.

    Writes one sketch per day to ``sketches`` and computes the result from those alone.
    """
    sketches = _write_sketches(spark, data_dir, "file_day", out_dir)
    return word_sketches.estimate_rolling_vocabulary(sketches, days)


def _counts(spark: SparkSession, data_dir: str, *per: str) -> DataFrame:
    if not per and (stored_corpus := StoredCorpus(spark, data_dir)).exists:
        return stored_corpus.counts()
    return words.count_words(inputs.texts(spark, data_dir), *per)


def _compute_dataset_fingerprints(
    texts: DataFrame, compare_texts: bool
) -> dict[str, str]:
    """Map each dataset to a fingerprint of its file paths, timestamps and any digests."""
    hash_cols = [
        name for name in ("file_path", "modified_at", "digest") if name in texts.columns
    ]
    if compare_texts and "digest" not in hash_cols:
        hash_cols.append("body")
    hash_sum = F.sum(xxhash64(*hash_cols).cast("decimal(38,0)"))
    fingerprint = md5(concat_ws(":", "dataset", hash_sum))
    return dict(texts.groupBy("dataset").agg(fingerprint).collect())


def _get_totals_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, "word string, n long, source_count long", words.add_counts
    )


def _sum_source_counts(counts: DataFrame) -> DataFrame:
    return words.add_counts(counts.withColumn("source_count", lit(1)))


def _write_sketches(
    spark: SparkSession, data_dir: str, per: str, out_dir: str | None
) -> DataFrame:
    sketches = word_sketches.sketch_words(inputs.texts(spark, data_dir), per)
    return sinks.write_table(
        sketches, f"{resolve_output_folder(spark, out_dir, 'word-sketches')}/sketches"
    )
