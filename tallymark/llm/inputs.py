"""Input readers, holdout splits and settings shared by the jobs and the corpus pipeline."""

import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession

from tallymark.llm.documents import in_fold
from tallymark.operators.layout import repartition_small_scan
from tallymark.settings import is_local
from tallymark.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.tallymark.pseudonymSecret"
DEV_PSEUDONYM_KEY = "a public key for trial runs"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(table(spark, data_dir, "documents"), "doc_id")


def is_language_holdout() -> Column:
    """Return whether a document is in the language identifier's 20% holdout set."""
    return in_fold(5, 0)


def is_quality_holdout() -> Column:
    """Return whether a document is in the quality classifier's 25% holdout set."""
    return in_fold(4, 2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout set."""
    return table(spark, data_dir, "labels").filter(~is_quality_holdout())


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key.

    If none is configured, only local sessions fall back to the publicly known development key.
    Cluster sessions generate a random key and reuse it for the rest of the session.
    """
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    if not is_local(spark):
        spark.conf.set(PSEUDONYM_KEY_SETTING, key := secrets.token_hex(32))
        message = (
            f"{PSEUDONYM_KEY_SETTING} is not set, so a random key is used; "
            "no other session can reverse these pseudonyms or link its own to them"
        )
        warnings.warn(message, stacklevel=2)
        return key
    message = (
        f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms"
    )
    warnings.warn(message, stacklevel=2)
    return DEV_PSEUDONYM_KEY
