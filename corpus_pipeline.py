"""Training data pipeline: filter, deduplicate, decontaminate, pseudonymize and tokenize documents.

Each stage consumes the full output of the previous one. All but the last return exactly the
``documents`` columns and drop any extra columns, regardless of name. Texts are never truncated,
and empty input produces empty output. Nulls in ``lang``, ``source`` and ``n_chars`` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tallymark.llm import (
    decontamination,
    inputs,
    merge_dropout,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
)
from tallymark.llm.inputs import DOCUMENT_COLUMNS
from tallymark.sources.scratch import snapshot


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labeled documents in ``sf_dir`` and drop rejected rows.

    Each row is scored on its own text, with null treated as empty. All rows are kept unless the
    labels include both classes.
    """
    model = quality.train(
        inputs.read_documents(spark, sf_dir), inputs.read_training_labels(spark, sf_dir)
    )
    return quality.drop_rejected(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each near-duplicate cluster.

    Null and blank texts form one cluster. One copy of duplicate rows is kept, and null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain at least half of a benchmark item.

    Each row is checked on its own text, regardless of ID. Null and empty texts are kept.
    """
    benchmark = inputs.table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, pseudonymize PII, and recompute ``n_chars`` for rows whose text changed.

    The secret scan treats each document as a repository and its source as the owner. No rows are
    dropped, and null or empty texts are left unchanged.
    """
    hashed_df = docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("original"))
    redacted_df = secret_scan.redact(hashed_df, owner="source", repository="doc_id")
    pseudonymized_text = pseudonyms.pseudonymize_text(
        col("text"), inputs.get_pseudonym_key(spark)
    )
    has_changed = xxhash64("text") != col("original")
    n_chars = when(has_changed, length("text")).otherwise(col("n_chars"))
    return (
        redacted_df.withColumn("text", pseudonymized_text)
        .withColumn("n_chars", n_chars)
        .drop("original")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs with merge-dropout; null or empty text yields no IDs."""
    return merge_dropout.encode(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", pseudonymize),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is written as Parquet to the shared scratch directory, replacing the
    previous stage's snapshot.
    """
    docs = inputs.read_documents(spark, sf_dir)
    stage_snapshot = None
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        stage_snapshot = snapshot(stage(spark, docs, sf_dir), replacing=stage_snapshot)
        docs = stage_snapshot.df
    return final_stage(spark, docs, sf_dir)
