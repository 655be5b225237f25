"""Exact word statistics.

``texts`` is a table with the text in ``body``, and ``counts`` a table of ``word`` and ``n``. A
file has one row, unless the table has the columns ``is_divided`` and ``starts_file``: then a large
file has a row for each piece, cut between words. Words are counted in each task before any shuffle,
so a very common word costs one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnull,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallymark.functions.text import line_end_count, words
from tallymark.operators.layout import (
    explode_range,
    prevent_pushdown,
    sort_small_report,
)
from tallymark.operators.ranking import add_running_totals, top_k
from tallymark.operators.stats import union_by_name
from tallymark.sources.listing import TEXT_SUFFIX

COUNTS_SCHEMA = "word string, n long"


def filter_text_files(files: DataFrame) -> DataFrame:
    """The rows of a file table that are text files, with the ``file_day`` of each."""
    is_text = col("file_path").endswith(TEXT_SUFFIX)
    return files.filter(is_text).withColumn("file_day", col("modified_at").cast("date"))


def starts_file(texts: DataFrame) -> Column:
    """Whether a row is the first or only one of its file."""
    return col("starts_file") if "starts_file" in texts.columns else lit(True)


def tokenize(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per occurrence of a ``word``, beside the columns ``keep``."""
    return texts.select(*keep, explode(words("body")).alias("word"))


def vocabulary(texts: DataFrame, *per: str) -> DataFrame:
    """Each ``word`` once, overall or ``per`` group."""
    return tokenize(texts, *per).distinct()


def count_words(texts: DataFrame, *per: str) -> DataFrame:
    """The occurrences ``n`` of each ``word``, overall or ``per`` group."""
    return tokenize(texts, *per).groupBy(*per, "word").agg(count("*").alias("n"))


def count_words_per_file(texts: DataFrame) -> DataFrame:
    """The occurrences ``n`` of each ``word`` in each file, found in the file's sorted words.

    Grouping by file and word would shuffle more bytes than the corpus has. This shuffles only the
    counts of the divided files.
    """
    if "is_divided" not in texts.columns:
        return _count_words_per_row(texts)
    whole = _count_words_per_row(texts.filter(~col("is_divided")))
    return whole.union(count_words(texts.filter("is_divided"), "file_path"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Unite count tables by adding ``n`` and ``source_count`` for equal words."""
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("n", "source_count"))
    )


def net_counts(changes: DataFrame) -> DataFrame:
    """Add up ``n`` for equal words, where it may be negative; a word that comes to zero is gone."""
    return changes.groupBy("word").agg(F.sum("n").alias("n")).filter(col("n") != 0)


def checksum(counts: DataFrame) -> DataFrame:
    """The summed length of all word occurrences in code points, to compare runs by."""
    return counts.agg(zeroifnull(F.sum(F.length("word") * col("n"))).alias("checksum"))


def top_words(counts: DataFrame, k: int = 10, *per: str) -> DataFrame:
    """The ``k`` most frequent words; ties go to the smaller word."""
    return top_k(counts, k, [desc("n"), "word"], per)


def build_frequency_report(
    files: DataFrame, counts: DataFrame, k: int = 10
) -> DataFrame:
    """The number of ``files``, the checksum and the top words, one ``metric`` per row."""
    counts = prevent_pushdown(counts)
    report = union_by_name(
        count_files(files).unpivot([], None, "metric", "amount"),
        checksum(counts).unpivot([], None, "metric", "amount"),
        top_words(counts, k).withColumns(
            {"metric": lit("top_word"), "amount": col("n")}
        ),
    )
    rows = report.select("metric", zeroifnull("place").alias("place"), "word", "amount")
    return sort_small_report(rows, "place", "metric")


def compute_file_stats(pieces: DataFrame) -> DataFrame:
    """The characters, lines, words, distinct words and checksum of each file.

    ``pieces`` may divide a file between words; ``starts_file`` and ``ends_file`` mark its first and
    last. Only the distinct words of divided files are shuffled; other files cost one row each.
    """
    body = coalesce("body", lit(""))
    is_whole = col("starts_file") & col("ends_file")
    open_line = col("ends_file") & ~right(body, lit(1)).isin("", "\n", "\r")
    sizes = {
        "char_count": F.length(body),
        "line_count": line_end_count(body) + open_line.cast("int"),
        "word_count": size("words"),
        "distinct_words": when(is_whole, size(array_distinct("words"))).otherwise(0),
        "checksum": F.length(array_join("words", "")),
    }
    shared = when(is_whole, array()).otherwise(array_distinct("words")).alias("shared")
    measured = pieces.withColumn("words", words(body)).withColumns(sizes)
    # A piece's own figures ride on one extra null word, so that the text is read only once.
    tokens = prevent_pushdown(measured.select("file_path", *sizes, shared)).withColumn(
        "word", explode(array_append("shared", None))
    )
    per_word = tokens.groupBy("file_path", "word").agg(
        *(F.sum(when(isnull("word"), col(name))).alias(name) for name in sizes)
    )
    counted = per_word.fillna({"distinct_words": 1})
    return counted.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in sizes)
    )


def count_files(texts: DataFrame, *per: str) -> DataFrame:
    """The ``file_count``, empty files included. On Parquet this reads no text."""
    return texts.groupBy(*per).agg(count_if(starts_file(texts)).alias("file_count"))


def summarise_datasets(texts: DataFrame) -> DataFrame:
    """Each dataset's size and vocabulary, with the words that occur once and that only it has."""
    n = col("n")
    # After counting, a word has one row per dataset however common it is.
    holders = count("*").over(Window.partitionBy("word"))
    figures = (
        count_words(texts, "dataset")
        .withColumn("holders", holders)
        .groupBy("dataset")
        .agg(
            F.sum(n).alias("word_count"),
            count("*").alias("distinct_words"),
            count_if(n == 1).alias("once_words"),
            count_if(col("holders") == 1).alias("own_words"),
            F.sum(F.length("word") * n).alias("checksum"),
        )
    )
    return count_files(texts, "dataset").join(figures, "dataset", "left").fillna(0)


def get_top_words_per_dataset(texts: DataFrame, k: int = 10) -> DataFrame:
    """Each dataset's ``k`` most frequent words, with their ``share`` of its text."""
    counts = prevent_pushdown(count_words(texts, "dataset"))
    totals = counts.groupBy("dataset").agg(F.sum("n").alias("total"))
    top = top_words(counts, k, "dataset").join(totals, "dataset")
    return top.withColumn("share", col("n") / col("total")).drop("total")


def compute_rank_coverage(counts: DataFrame) -> DataFrame:
    """Each word's ``place`` by frequency, and the share of the text covered down to that place."""
    ranked = add_running_totals(
        counts, [desc("n"), "word"], place=lit(1), cumulative_n=col("n")
    )
    total = ranked.agg(F.sum("n")).scalar()
    return ranked.withColumn("coverage", col("cumulative_n") / total)


def compute_document_frequency(texts: DataFrame) -> DataFrame:
    """For each word, the files that hold it and the one that holds it most (the first on a tie)."""
    n = col("n")
    favourite = F.min(struct(-n, "file_path"))["file_path"]
    return (
        count_words_per_file(texts)
        .groupBy("word")
        .agg(
            F.sum(n).alias("n"),
            count("*").alias("file_count"),
            favourite.alias("top_file"),
            F.max(n).alias("top_file_n"),
        )
    )


def compute_vocabulary_growth(texts: DataFrame) -> DataFrame:
    """For each day, the words first seen on it and the vocabulary's size at its end."""
    debuts = (
        tokenize(texts, "file_day")
        .groupBy("word")
        .agg(F.min("file_day").alias("file_day"))
    )
    new_words = debuts.groupBy("file_day").agg(count("*").alias("new_words"))
    days = count_files(texts, "file_day").join(new_words, "file_day", "left").fillna(0)
    # One row per calendar day, so a single window is small.
    return days.withColumn(
        "total_words", F.sum("new_words").over(Window.orderBy("file_day"))
    )


def fit_zipf(counts: DataFrame, *per: str) -> DataFrame:
    """The least-squares fit ln(n) = intercept - exponent * ln(rank), given at least two words.

    Words with equal counts take a run of successive ranks in any order, so the vocabulary is
    never sorted. Only the different counts are, and N words can have at most sqrt(2N) of those.
    """
    ties = counts.groupBy(*per, "n").agg(count("*").alias("words"))
    downwards = Window.partitionBy(*per).orderBy(desc("n"))
    runs = ties.withColumn("last", F.sum("words").over(downwards))
    last = col("last")
    y, x = log("n"), log("rank")
    return (
        explode_range(runs, "rank", last - col("words") + 1, last)
        .groupBy(*per)
        .agg(
            count("*").alias("distinct_words"),
            regr_intercept(y, x).alias("intercept"),
            (0.0 - regr_slope(y, x)).alias("exponent"),
            when(F.min("n") < F.max("n"), regr_r2(y, x)).alias("r_squared"),
        )
        .filter(col("distinct_words") > 1)
    )


def _count_words_per_row(texts: DataFrame) -> DataFrame:
    ordered = col("ordered")
    bounds = col("bounds")

    def is_boundary(at: Column) -> Column:
        return ~get(ordered, at - 1).eqNullSafe(get(ordered, at))

    def run(end: Column, number: Column) -> Column:
        length = (end - bounds[number]).cast("long")
        return struct(ordered[end - 1].alias("word"), length.alias("n"))

    return (
        texts.select("file_path", sort_array(words("body")).alias("ordered"))
        .withColumn("bounds", F.filter(sequence(lit(0), size(ordered)), is_boundary))
        .select("file_path", inline(transform(array_remove(bounds, 0), run)))
    )
