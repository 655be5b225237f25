"""Approximate vocabulary sizes from Spark's built-in, mergeable HyperLogLog sketches.

Use these when only the estimate is needed. See :mod:`tallymark.operators.hyperloglog` for a seeded
sketch whose registers can be inspected and reproduced.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    zeroifnull,
)

from tallymark.functions.text import words
from tallymark.operators.layout import explode_range, prevent_pushdown
from tallymark.operators.stats import union_by_name
from tallymark.operators.words import starts_file

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
LOG2_REGISTERS = 14


def sketch_words(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Build a word ``sketch`` per group, with the exact ``file_count`` and ``word_count``."""
    exploded_words = posexplode_outer(words("body")).alias("position", "word")
    tokens = texts.select(
        *group_cols, starts_file(texts).alias("starts_file"), exploded_words
    )
    return tokens.groupBy(*group_cols).agg(
        count_if(col("starts_file") & (zeroifnull("position") == 0)).alias(
            "file_count"
        ),
        count("word").alias("word_count"),
        hll_sketch_agg("word", LOG2_REGISTERS).alias("sketch"),
    )


def estimate(sketch: Column | str) -> Column:
    """Return a sketch's estimated distinct count as a double."""
    return hll_sketch_estimate(sketch).cast("double")


def estimate_distinct_words(sketches: DataFrame) -> DataFrame:
    """Estimate the vocabulary size per dataset and overall, from one sketch per dataset."""
    sketches = prevent_pushdown(sketches).filter(col("word_count") > 0)
    dataset_cols = [
        lit("dataset").alias("grain"),
        "dataset",
        estimate("sketch").alias("estimate"),
    ]
    overall_cols = [
        lit("all").alias("grain"),
        estimate(hll_union_agg("sketch")).alias("estimate"),
    ]
    return union_by_name(sketches.select(*dataset_cols), sketches.agg(*overall_cols))


def estimate_vocabulary_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate pairwise vocabulary union and intersection sizes, from one sketch per dataset."""
    datasets = sketches.filter(col("word_count") > 0).select("dataset")
    dataset_indices = datasets.withColumn(
        "number", row_number().over(Window.orderBy("dataset"))
    )
    indexed_sketches = dataset_indices.join(
        sketches.select("dataset", "sketch"), "dataset"
    )
    a = indexed_sketches.toDF("dataset_a", "number_a", "sketch_a")
    b = indexed_sketches.toDF("dataset_b", "number_b", "sketch_b").filter(
        col("number_b") > 1
    )
    pairs = explode_range(b, "number_a", lit(1), col("number_b") - 1).join(
        a, "number_a"
    )

    union = col("union_estimate")
    raw_intersection = estimate("sketch_a") + estimate("sketch_b") - union
    intersection = least(greatest(raw_intersection, lit(0)), union)
    return (
        pairs.withColumn("union_estimate", estimate(hll_union("sketch_a", "sketch_b")))
        .select("dataset_a", "dataset_b", union, intersection.alias("shared_estimate"))
        .withColumn("overlap", col("shared_estimate") / union)
    )


def estimate_rolling_vocabulary(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches into a rolling file count and vocabulary estimate per ``file_day``."""
    if days < 1:
        raise ValueError(f"a span needs at least one day, not {days}")
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    return (
        exploded_sketches.groupBy(date_add("file_day", "age").alias("file_day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("file_count").alias("file_count"),
            estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
