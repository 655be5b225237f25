"""Find frequent words in one pass and bounded memory, using mergeable Misra-Gries summaries.

See Agarwal et al., "Mergeable summaries" (2012).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from tallymark.functions.text import words
from tallymark.operators.layout import prevent_pushdown


def find_frequent_words(texts: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every word with a relative frequency of at least ``support``, and its ``estimated_n``.

    Each task keeps 4 / ``support`` counters, so counts are underestimated by less than a quarter
    of the threshold, and no word below three quarters of the threshold is reported.
    """
    if not 0 < support <= 1:
        raise ValueError(f"support must be above 0 and at most 1, not {support}")
    summaries = texts.select(words("body").alias("words")).mapInArrow(
        partial(_summarise_partition, math.ceil(4 / support)), "word string, n long"
    )
    merged = prevent_pushdown(
        summaries.groupBy("word").agg(F.sum("n").alias("estimated_n"))
    )
    total_words = merged.filter(isnull("word")).select("estimated_n").scalar()
    return merged.filter(
        isnotnull("word") & (col("estimated_n") >= 0.75 * support * total_words)
    )


def _summarise_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's summary, then a row with a null word holding its total word count."""
    summary = pa.table(
        {"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
    )
    total_words = 0
    for batch in batches:
        tokens = batch["words"].flatten()
        total_words += len(tokens)
        counts = pa.table(pc.value_counts(tokens).flatten(), schema=summary.schema)
        grouped = pa.concat_tables([summary, counts]).group_by(
            "word", use_threads=False
        )
        summary = _prune_counters(
            grouped.aggregate([("n", "sum")]).rename_columns(["word", "n"]), counters
        )
    yield from summary.to_batches()
    yield pa.RecordBatch.from_pylist([{"word": None, "n": total_words}], summary.schema)


def _prune_counters(summary: pa.Table, counters: int) -> pa.Table:
    """Decrement all counts equally until at most ``counters`` are positive, and drop the rest."""
    if len(summary) <= counters:
        return summary
    counts = summary["n"].to_numpy()
    decremented = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return pa.table({"word": summary["word"], "n": decremented}).filter(decremented > 0)
