"""Detect documents that contain benchmark items, even when fragmented or reordered.

A *seed* is an n-gram of ``min_match`` words. Documents and items that share enough seeds are
compared by greedy string tiling, and a document is contaminated if the tiles cover enough of an
item's words. Matching ignores case and accents, using hashes from :mod:`tallymark.llm.word_hashes`.

Full document texts are never shuffled. A fixed-size Bloom filter reduces each to an *excerpt*: the
words of the seeds that may occur in the benchmark. Every tile lies within the excerpt, so there are
no false negatives. The excerpt is filtered again per item, and documents that match many items are
split across several tasks, so the cost scales only with the amount of matching text.
"""

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallymark.llm.arrays import (
    Batches,
    RollingHash,
    flatten_lists,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.documents import (
    KEY_BYTES,
    KEY_FIELD,
    filter_by_keys,
    row_key,
    sanitized_text,
)
from tallymark.llm.tiling import SeedIndex, find_tiles
from tallymark.llm.word_hashes import folding_table, hash_words
from tallymark.operators.skew import lookup_join
from tallymark.settings import get_parallelism
from tallymark.sources.scratch import Snapshot, snapshot

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# The Bloom filter has one 64-bit word per seed, within these bounds. Overfilling only adds false positives.
_FILTER_WORDS = (2**16, 2**22)
_FILTER_SHIFTS = (40, 46, 52)
# Target number of item words that one task tiles against a document. Each chunk of items needs a
# copy of the excerpt, so chunk size scales with excerpt size to keep copying proportional to the items.
_PART_WORDS, _COPIED_PER_ITEM_WORD = 4096, 32
_WORDS_PER_TASK = 2**20
_TILING_SCHEMA = (
    f"{KEY_FIELD}, item_id long, coverage double, "
    "tiles array<struct<item_start: long, doc_start: long, length: long>>"
)
_TILE_TYPE = pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int64()))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` pairs whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Each pair includes its
    ``coverage`` and ``tiles`` (zero-based word offsets and lengths), and appears once even if input
    rows are duplicated. Documents and items whose text is null or shorter than ``min_match`` words
    never match. Items that have words but are too short trigger a warning and can be listed with
    :func:`find_unmatchable_items`.
    """
    matches = _compute_contamination(docs, benchmark, min_match, min_coverage).df
    return matches.select("key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and match statistics.

    ``n_items`` is the number of items matched by :func:`find_contamination`. ``item_id``,
    ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties going to the
    smallest id; for clean rows they are null, 0 and 0. Duplicate rows and rows with a null id are
    all returned, each evaluated on its own text. Long texts are not truncated, other columns are
    ignored, and empty input produces no rows.
    """
    matches = _compute_contamination(docs, benchmark, min_match, min_coverage)
    sort_key = struct(
        (-col("coverage")).alias("lack"), "item_id", F.size("tiles").alias("n_tiles")
    )
    match_stats = matches.df.groupBy("key").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    size_bytes = 3 * KEY_BYTES * matches.count
    return lookup_join(
        docs.select(row_key()), match_stats, "key", matches.count, "left", size_bytes
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull(-col("best.lack")).alias("coverage"),
        zeroifnull("best.n_tiles").alias("n_tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contaminated`, preserving all columns."""
    matches = _compute_contamination(docs, benchmark, min_match, min_coverage)
    return filter_by_keys(docs, matches.df, matches.count, "anti")


def find_unmatchable_items(
    benchmark: DataFrame, min_match: int = MIN_MATCH
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that have words but are too short to match."""
    items = _prepare_benchmark_items(benchmark, min_match).filter(
        _is_too_short(min_match)
    )
    return items.select("item_id", F.size("pattern").alias("n_words"))


def _is_too_short(min_match: int) -> Column:
    return F.size("pattern").between(1, min_match - 1)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> Snapshot:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = snapshot(
        _prepare_benchmark_items(benchmark, min_match),
        words=zeroifnull(F.sum(F.size("pattern"))),
        short=count_if(_is_too_short(min_match)),
    )
    if short_count := items.metrics["short"]:
        message = f"{short_count} benchmark items have under {min_match} words and cannot be found"
        warnings.warn(message, stacklevel=3)
    item_word_count = items.metrics["words"]
    seeds = items.df.select(
        "item",
        F.size("pattern").alias("words"),
        posexplode("seeds").alias("place", "seed"),
    )
    probes = snapshot(
        _select_probe_seeds(seeds, item_word_count, min_match, min_coverage)
    )
    excerpts = snapshot(
        _extract_candidate_excerpts(
            docs, _build_bloom_filter(seeds, item_word_count), min_match
        )
    )

    size = F.size("text").alias("size")
    doc_seeds = excerpts.df.select(
        "row", size, explode(array_distinct("seeds")).alias("seed")
    )
    coverage_upper_bound = (col("spared") + col("count") * min_match) / col("words")
    candidates = snapshot(
        lookup_join(doc_seeds, probes.df, "seed", probes.count)
        .groupBy("row", "size", "item", "words", "spared")
        .count()
        .filter(coverage_upper_bound >= min_coverage)
        .select("row", "size", "item", "words"),
        words=zeroifnull(F.sum("words")),
    )
    num_partitions = max(
        get_parallelism(docs.sparkSession),
        candidates.metrics["words"] // _WORDS_PER_TASK,
    )
    tilings = (
        _parts(candidates.df, items)
        .join(excerpts.df.drop("seeds"), "row")
        .repartition(num_partitions, "row", "part")
        .mapInArrow(partial(_compute_tilings, min_match), _TILING_SCHEMA)
    )
    matches = snapshot(tilings.filter(col("coverage") >= min_coverage).distinct())
    for intermediate in (items, probes, excerpts, candidates):
        intermediate.release()
    return matches


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items and add a surrogate key (``item``), word hashes (``pattern``) and ``seeds``."""
    folding_bc = broadcast_model(benchmark.sparkSession, folding_table())

    def hash_items(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            words, offsets = hash_words(batch["text"], folding_bc.value)
            starts, seeds = _seeds(words, offsets, min_match)
            patterns = list_array(words.view(np.int64), offsets)
            seed_lists = list_array(seeds, np.searchsorted(starts, offsets))
            yield pa.record_batch(
                {"item_id": batch["item_id"], "pattern": patterns, "seeds": seed_lists}
            )

    return (
        benchmark.select(col("item_id").cast("long"), sanitized_text())
        .distinct()
        .mapInArrow(hash_items, "item_id long, pattern array<long>, seeds array<long>")
        .withColumn("item", monotonically_increasing_id())
    )


def _select_probe_seeds(
    seeds: DataFrame, seed_count: int, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's seeds to use as join keys, excluding those most common in the benchmark.

    Boilerplate shared by many items would pair each of them with every document that contains it.
    Such seeds are excluded as long as the words they cover (``spared``) cannot reach
    ``min_coverage`` on their own.
    """

    def count_covered_words(seed_list: Column) -> Column:
        spans = transform(
            seed_list, lambda s: sequence(s["place"], s["place"] + min_match - 1)
        )
        return F.size(array_distinct(flatten(spans)))

    def frequent_seeds(threshold: Column) -> Column:
        return F.filter("seeds", lambda seed: seed["count"] > threshold)

    seeds_with_counts = lookup_join(
        seeds, seeds.groupBy("seed").count(), "seed", seed_count
    )
    valid_thresholds = F.filter(
        array_union(array(lit(1).cast("long")), "seeds.count"),
        lambda threshold: count_covered_words(frequent_seeds(threshold)) / col("words")
        < min_coverage,
    )
    return (
        seeds_with_counts.groupBy("item", "words")
        .agg(collect_list(struct("seed", "place", "count")).alias("seeds"))
        .withColumn("limit", array_min(valid_thresholds))
        .withColumn("spared", count_covered_words(frequent_seeds(col("limit"))))
        .select("item", "words", "spared", "limit", inline("seeds"))
        .filter(col("count") <= col("limit"))
        .select("seed", "item", "words", "spared")
    )


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits pick a word, its high bits three bits to set."""
    size = int(np.clip(2 ** seed_count.bit_length(), *_FILTER_WORDS))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    filter_words = seeds.groupBy(col("seed").bitwiseAND(size - 1)).agg(
        bit_or(expr(mask_sql))
    )
    indices, values = filter_words.toArrow().columns
    bloom = np.zeros(size, np.int64)
    bloom[indices.to_numpy()] = values.to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    filter_words = bloom[seeds & (len(bloom) - 1)]
    return np.logical_and.reduce(
        [(filter_words >> ((seeds >> shift) & 63)) & 1 for shift in _FILTER_SHIFTS]
    )


def _extract_candidate_excerpts(
    docs: DataFrame, bloom: np.ndarray, min_match: int
) -> DataFrame:
    """Return rows with Bloom filter hits: the ``seeds``, their words and word positions (``places``)."""
    model_bc = broadcast_model(docs.sparkSession, (bloom, folding_table()))

    def extract_excerpts(batches: Batches) -> Batches:
        bloom, folding = model_bc.value
        for batch in rebatch_by_size(batches, "text"):
            words, offsets = hash_words(batch["text"], folding)
            starts, seeds = _seeds(words, offsets, min_match)
            is_hit = _might_contain(bloom, seeds)
            starts, seeds = starts[is_hit], seeds[is_hit]
            word_indices = np.unique(starts[:, None] + np.arange(min_match))
            bounds = np.searchsorted(word_indices, offsets)
            excerpts = {
                "key": batch["key"],
                "seeds": list_array(seeds, np.searchsorted(starts, offsets)),
                "text": list_array(words[word_indices].view(np.int64), bounds),
                "places": list_array(
                    word_indices - offsets[parent_indices(np.diff(bounds))], bounds
                ),
            }
            yield pa.record_batch(excerpts).filter(np.diff(bounds) > 0)

    return (
        docs.select(row_key(), sanitized_text())
        .mapInArrow(
            extract_excerpts,
            f"{KEY_FIELD}, seeds array<long>, text array<long>, places array<long>",
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _parts(candidates: DataFrame, items: Snapshot) -> DataFrame:
    """Group the candidate ``items`` of each ``row`` into chunks for tiling, numbered by ``part``."""
    chunk_words = greatest(col("size") / _COPIED_PER_ITEM_WORD, lit(_PART_WORDS))
    chunk_count = ceil(F.sum("words") / chunk_words).alias("parts")
    split_rows = snapshot(
        candidates.groupBy("row", "size")
        .agg(chunk_count)
        .filter("parts > 1")
        .drop("size")
    )
    pairs = lookup_join(
        candidates, split_rows.df, "row", split_rows.count, "left"
    ).fillna({"parts": 1})
    patterns = items.df.drop("seeds")
    size_bytes = 8 * items.metrics["words"]
    return (
        lookup_join(
            pairs, patterns, "item", items.count, "inner", size_bytes, candidates
        )
        .groupBy("row", pmod(xxhash64("item"), "parts").alias("part"))
        .agg(collect_list(struct("item_id", "pattern")).alias("items"))
    )


def _compute_tilings(min_match: int, batches: Batches) -> Batches:
    def to_arrays(lists: pa.Array) -> list[np.ndarray]:
        values, offsets = flatten_lists(lists)
        return np.split(values.view(np.uint64), offsets[1:])[:-1]

    for batch in batches:
        coverages, tilings, tile_cache = [], [], {}
        for items, text, positions in zip(
            batch["items"], to_arrays(batch["text"]), to_arrays(batch["places"])
        ):
            index = SeedIndex(text, positions.view(np.int64), min_match)
            for pattern in to_arrays(items.values.field("pattern")):
                excerpt, doc_positions = index.excerpt(pattern)
                # Reuse the tiling for duplicate texts and texts that contain the same passage.
                if (
                    cache_key := (pattern.tobytes(), excerpt.tobytes())
                ) not in tile_cache:
                    tile_cache[cache_key] = find_tiles(pattern, excerpt, min_match)
                tiles = tile_cache[cache_key]
                coverages.append(sum(tile.length for tile in tiles) / len(pattern))
                tilings.append(
                    [
                        (start, doc_positions.item(offset), size)
                        for start, offset, size in tiles
                    ]
                )
        columns = {
            "key": batch["key"].take(batch["items"].value_parent_indices()),
            "item_id": batch["items"].flatten().field("item_id"),
            "coverage": pa.array(coverages, pa.float64()),
            "tiles": pa.array(tilings, pa.list_(_TILE_TYPE)),
        }
        yield pa.record_batch(columns)


def _seeds(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of ``length`` words within each text."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    return starts, mix64(RollingHash(words).of(starts, starts + length)).view(np.int64)
