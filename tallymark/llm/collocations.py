"""Collocation mining using the suffix trees from :mod:`tallymark.llm.phrase_trees`.

ASCII letters are lowercased. Text is split into *segments* on ``. , ; : ! ?`` and U+000A to U+000D,
and segments are split into words on spaces and tabs. A phrase never spans two segments. Counts are
computed per ``lang``, and a null language is treated as ``und``.

A few initial passes count prefix hashes to partition the tree into groups that fit in a task. A
final pass shuffles the leaves to their groups, pre-aggregating identical leaves on the map side.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    when,
    zeroifnull,
)

from tallymark.llm.arrays import (
    Batches,
    binary_array,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.documents import sanitized_text
from tallymark.llm.parcels import bucket_count, group_by_bucket, pack, unpack
from tallymark.llm.phrase_trees import (
    PrefixPartitioner,
    Suffixes,
    subtree_totals,
    iter_suffixes,
)
from tallymark.operators.ranking import top_k
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot

MAX_WORDS = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
SUBSUMPTION_PERCENT = 80
SUFFIXES_PER_GROUP = 2**20

_SLICE_BYTES = 4 * 2**20
_MAX_TREE_DEPTH = 100
_SCORE_SCALE = 1_000_000
# Prefixes above this fraction of a group's budget are bin-packed; the rest are hash-partitioned.
_PACKED_FRACTION = 1 / 16
# Maximum number of frequent prefixes collected per length. Any prefix beyond the limit covers under
# a millionth of the suffixes and is hash-partitioned, which does not affect the counts.
_MAX_LISTED = 2**20
_LEAVES_SCHEMA = (
    "group long, length array<tinyint>, count array<int>, above array<tinyint>, "
    "lang string, words binary"
)


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations for each ``lang``.

    Candidates have two to ``max_words`` words and a ``count`` of at least ``min_count``. Each
    ``phrase`` is split in two at every word boundary, and its ``score`` is the lowest Dice
    coefficient of any split, in integer millionths. ``left_count`` and ``right_count`` are the
    counts of that split's two parts, with ties going to the first split. A phrase is dropped if a
    longer candidate containing it has at least ``subsumption_percent`` percent of its count.
    ``word_count`` is the total number of words in the language. ``rank`` orders by score
    descending, then count descending, then the phrase's bytes.

    Null and empty texts contribute no words, and duplicate rows are each counted. Long texts are
    not truncated and other columns are ignored. Empty input and languages without candidates
    produce no rows.
    """
    counts = phrase_counts(docs, max_words, min_count, group_suffixes)
    size_bytes = zeroifnull(F.sum(octet_length(concat("lang", "phrase")) + 48))
    counts_snapshot = snapshot(counts, size=size_bytes)
    words = col("words")
    count = col("count").cast("decimal(25,0)")

    def subphrase_key(start: Column | int, length: Column | int) -> Column:
        return struct(
            "lang", array_join(F.slice(words, start, length), " ").alias("phrase")
        )

    def with_count(
        df: DataFrame, count_col: str, key: Column, key_source: DataFrame
    ) -> DataFrame:
        lookup = counts_snapshot.df.select(struct("lang", "phrase"), "count").toDF(
            "key", count_col
        )
        keyed, keys = (table.withColumn("key", key) for table in (df, key_source))
        size_bytes = counts_snapshot.metrics["size"]
        return lookup_join(
            keyed, lookup, "key", counts_snapshot.count, "inner", size_bytes, keys
        ).drop("key")

    candidates = counts_snapshot.df.withColumn("words", split("phrase", " ")).filter(
        size(words) > 1
    )
    split_pos, length = col("cut"), size(words)
    splits = candidates.withColumn("cut", explode(sequence(lit(1), length - 1)))
    split_counts = with_count(splits, "left_count", subphrase_key(1, split_pos), splits)
    split_counts = with_count(
        split_counts, "right_count", subphrase_key(split_pos + 1, length), splits
    )
    denominator = col("left_count").cast("decimal(25,0)") + col("right_count")
    score = call_function("div", 2 * _SCORE_SCALE * count, denominator).alias("score")
    split_stats = struct(score, split_pos, "left_count", "right_count").alias("weakest")
    scored = split_counts.select("lang", "phrase", "count", split_stats)
    # A candidate's split positions also enumerate the lengths of its subphrases.
    subphrases = (
        splits.filter(split_pos > 1)
        .withColumn("start", explode(sequence(lit(1), length - split_pos + 1)))
        .select(
            inline(array(subphrase_key(col("start"), split_pos))), count.alias("longer")
        )
    )
    phrases = (
        scored.unionByName(subphrases, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.max("count"), F.min("weakest"), zeroifnull(F.max("longer")))
        .toDF("lang", "phrase", "count", "weakest", "longer")
        .filter(100 * col("longer") < subsumption_percent * count)
        .select("lang", "phrase", "count", "weakest.*")
    )
    top_phrases = snapshot(
        top_k(phrases, top, [desc("score"), desc("count"), "phrase"], ["lang"])
    ).df
    root_key = struct("lang", lit("").alias("phrase"))
    return with_count(top_phrases, "word_count", root_key, top_phrases).select(
        "lang",
        col("place").cast("long").alias("rank"),
        *("phrase", "count", "left_count", "right_count", "word_count", "score"),
    )


def phrase_counts(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return the exact ``count`` per ``lang`` of each ``phrase`` seen at least ``min_count`` times.

    A phrase has up to ``max_words`` words, joined by spaces, and its occurrences may overlap. The
    empty phrase holds the total word count of each language that has words. ``group_suffixes`` sets
    the per-task memory budget and does not affect the result. Edge cases are handled as in
    :func:`mine_collocations`.
    """
    if not 1 <= max_words <= _MAX_TREE_DEPTH or min(min_count, group_suffixes) < 1:
        raise ValueError(
            f"max_words must be from 1 to {_MAX_TREE_DEPTH}, and the counts positive"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit("und")))
    texts = docs.select(lang.alias("lang"), sanitized_text())
    partitioner = _vertical_partition(texts, max_words, group_suffixes)
    partitioner_bc = broadcast_model(docs.sparkSession, partitioner)

    def emit_leaves(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            for language, suffixes in _iter_batch_suffixes(batch, max_words):
                yield _build_leaf_batch(
                    language, suffixes, partitioner_bc.value, batch["task"][0].as_py()
                )

    leaves = texts.withColumn("task", spark_partition_id()).mapInArrow(
        emit_leaves, _LEAVES_SCHEMA
    )
    nodes = group_by_bucket(leaves, "group", partitioner.group_count).applyInArrow(
        lambda group: _count_subtree_nodes(group, min_count),
        "phrase binary, count long, lang string",
    )
    phrase = rtrim(col("phrase").cast("string")).alias("phrase")
    totals = nodes.groupBy("lang", phrase).agg(F.sum("count").alias("count"))
    return totals.filter((col("count") >= min_count) | (col("phrase") == ""))


def _vertical_partition(texts: DataFrame, depth: int, budget: int) -> PrefixPartitioner:
    """Build a partitioner, extending over-budget prefixes one word per pass and grouping the rest."""
    extended = np.zeros(0, np.uint64)
    packable = []
    sizes = []
    unpacked_count = 0
    for length in range(1, depth + 1):
        prefix_counts = _prefix_counts(
            texts, PrefixPartitioner.of_lengthened(extended), length
        )
        is_frequent = col("count") > budget * _PACKED_FRACTION
        # Collapse all infrequent prefixes into a single row with a null prefix.
        grouped = prefix_counts.groupBy(
            when(is_frequent, col("prefix")).alias("prefix")
        )
        counts_snapshot = snapshot(
            grouped.agg(F.sum("count").alias("count")), total=F.sum("count")
        )
        frequent = (
            counts_snapshot.df.dropna()
            .orderBy(desc("count"))
            .limit(_MAX_LISTED)
            .toArrow()
        )
        counts_snapshot.release()

        prefixes = frequent["prefix"].to_numpy().view(np.uint64)
        counts = frequent["count"].to_numpy()
        unpacked_count += (counts_snapshot.metrics["total"] or 0) - int(counts.sum())
        within_budget = counts <= budget
        packable.append(prefixes[within_budget])
        sizes.append(counts[within_budget])
        extended = np.union1d(extended, prefixes[~within_budget])
        if within_budget.all():
            break
    # Hash partitioning fills groups unevenly, so leave half of each group as headroom.
    hash_group_count = bucket_count(texts.sparkSession, 2 * unpacked_count, budget)
    partitioner = PrefixPartitioner.of_lengthened(extended)
    return partitioner.packed(
        np.concatenate(packable), np.concatenate(sizes), budget, hash_group_count
    )


def _prefix_counts(
    texts: DataFrame, partitioner: PrefixPartitioner, length: int
) -> DataFrame:
    """Return the ``count`` of each ``length``-word ``prefix`` that extends an over-budget prefix."""
    partitioner_bc = broadcast_model(texts.sparkSession, partitioner)

    def count_prefixes(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _SLICE_BYTES):
            for _, suffixes in _iter_batch_suffixes(batch, length):
                prefixes, counts = partitioner_bc.value.continuations(suffixes, length)
                yield pa.record_batch(
                    {"prefix": prefixes.view(np.int64), "count": counts}
                )

    partial_counts = texts.mapInArrow(count_prefixes, "prefix long, count long")
    return partial_counts.groupBy("prefix").agg(F.sum("count").alias("count"))


def _iter_batch_suffixes(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[str, Suffixes]]:
    for language, rows in _group_by_language(pa.table(batch)):
        for suffixes in iter_suffixes(rows["text"].combine_chunks(), language, depth):
            yield language, suffixes


def _build_leaf_batch(
    language: str, suffixes: Suffixes, partitioner: PrefixPartitioner, task_id: int
) -> pa.RecordBatch:
    positions, counts = suffixes.leaves()
    _, groups, shared_depths = partitioner.locate(suffixes, positions, task_id)
    # Preserve tree order within each group: adjacent leaves with a common prefix compress well.
    order = np.sort(groups << 32 | np.arange(len(positions))) % 2**32
    positions = positions[order]
    packed = pack(
        "group",
        groups[order],
        length=suffixes.length[positions].astype(np.int8),
        count=counts[order].astype(np.int32),
        above=shared_depths[order],
    )
    data, offsets = suffixes.spelled(positions)
    words = binary_array(data, offsets[packed["count"].offsets.to_numpy()])
    return pa.record_batch(
        packed | {"lang": pa.repeat(language, len(words)), "words": words}
    )


def _count_subtree_nodes(group: pa.Table, min_count: int) -> pa.Table:
    node_tables = []
    for language, packed in _group_by_language(group):
        lengths, counts, shared_depths = (
            unpack(packed, name)[0].astype(np.int64)
            for name in ("length", "count", "above")
        )
        data = raw_bytes(packed["words"].combine_chunks())[0]
        nodes = pa.concat_tables(
            subtree_totals(data, lengths, counts, shared_depths, min_count)
        )
        node_tables.append(nodes.append_column("lang", pa.repeat(language, len(nodes))))
    return pa.concat_tables(node_tables)


def _group_by_language(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for language in rows["lang"].unique():
        yield language.as_py(), rows.filter(pc.equal(rows["lang"], language))
