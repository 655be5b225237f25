"""Near-duplicate vector detection by epsilon grid order join (Böhm, Braunmüller, Krebs, Kriegel 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of
each other, and so do their projections on any orthonormal axes. The vectors are sorted by their
cells in a grid of that width on the leading principal axes. Intervals of this sequence are then
joined recursively, pruning pairs whose bounding boxes are more than ``epsilon`` apart. There are no
false negatives.

The join itself shuffles only *sketches*: low-dimensional projections that give an upper bound on
cosine similarity. Full vectors are fetched afterwards, and only for rows with a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    exists,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.llm.arrays import (
    Batches,
    flatten_lists,
    list_array,
    parent_indices,
    concat_ranges,
)
from tallymark.llm.blocks import join_blocks
from tallymark.llm.clusters import UnionFind, with_component_min
from tallymark.operators.skew import lookup_join
from tallymark.settings import get_parallelism
from tallymark.sources.scratch import snapshot

MIN_COSINE = 0.98

# Axes are fitted on at most this many dimensions, to bound the covariance matrix size. Any
# orthonormal axes give the same links; better axes only improve pruning.
_FITTED_COMPONENTS = 1024
_LEAF_ROWS = 256
# Bounds task runtime, which is quadratic in the number of rows per block.
_MAX_BLOCK_ROWS = 2**16
_MIN_SKETCH_AXES = 15
_ROUNDING_SLACK = 1e-6
_DIGEST_BYTES = 24


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    axis_count: int = 8,
    block_components: int = 2**21,
) -> DataFrame:
    """Link vectors that have the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (its number of neighbors), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it has that id). ``axis_count``
    and ``block_components``, the number of scalars per block of vectors or sketches, affect only
    performance.

    A row has no links if its label is null, or its ``embedding`` is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and all returned. A row with a null id is linked as usual but never kept.
    Other columns are ignored, and empty input produces no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be between -1 and 1, not {min_cosine}")
    keyed = _with_group_and_digest(vectors)
    distinct = snapshot(
        keyed.filter(col("digest").isNotNull())
        .groupBy("digest", "group", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        length=F.max(size("embedding")),
    )
    max_dim = distinct.metrics["length"] or 1
    joined = _grid_order_join(
        distinct.df, max_dim, min_cosine, axis_count, block_components
    )
    matches = snapshot(joined).df

    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = zeroifnull("partners") + col("copies") - 1
    linked = snapshot(
        distinct.df.join(neighbor_counts, "node", "left")
        .select("digest", "node", n_links.alias("n_links"))
        .filter(col("n_links") > 0),
        replacing=distinct,
    )
    ids = keyed.select("vec_id", "digest")
    size_bytes = linked.count * _DIGEST_BYTES
    members = lookup_join(
        ids, linked.df, "digest", linked.count, "left", size_bytes
    ).drop("digest")
    edges = (
        matches.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("src", "dst")
    )
    return with_component_min(
        snapshot(members).df, edges, "vec_id", "component_id"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        (col("vec_id") == col("component_id")).eqNullSafe(True).alias("kept"),
    )


def _with_group_and_digest(vectors: DataFrame) -> DataFrame:
    """Add a blocking key (``group``) and, for valid rows, a ``digest`` shared by exact duplicates."""
    embedding = col("embedding")
    group = concat_ws(":", size(embedding), col("label").cast("string"))
    is_valid = (
        col("label").isNotNull()
        & forall(embedding, lambda x: F.abs(x) < math.inf)
        & exists(embedding, lambda x: x != 0)
    )
    hashes = (
        xxhash64(lit(salt), group, embedding).alias(salt) for salt in ("high", "low")
    )
    return vectors.select(
        col("vec_id").cast("long"),
        group.alias("group"),
        embedding,
        when(is_valid, struct(*hashes)).alias("digest"),
    )


def _principal_axes(
    vectors: DataFrame, dim: int, count: int, min_variance: float
) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as the columns of a matrix.

    Selects at least ``count`` axes, and enough to explain ``min_variance``, up to ``dim`` in total.
    """

    def compute_moments(batches: Batches) -> Batches:
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_unit_vectors(batch["embedding"], dim), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        if total[-1, -1]:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros((dim + 1, dim + 1))
    total.flat[cells.to_numpy()] = values.to_numpy()
    means = total / max(total[-1, -1], 1)
    variances, axes = np.linalg.eigh(
        means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    )
    required_count = np.count_nonzero(variances[::-1].cumsum() < min_variance) + 1
    return axes[:, ::-1][:, : max(count, required_count)].copy()


def _grid_order_join(
    vectors: DataFrame,
    length: int,
    min_cosine: float,
    axis_count: int,
    block_components: int,
) -> DataFrame:
    """Return each linked ``node``, its neighbor count (``partners``) and its ``root``, per run pair."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_SLACK
    dim = min(length, _FITTED_COMPONENTS)
    axis_count = min(axis_count, dim)
    # On axes that explain this much variance, unrelated vectors are about 2 * epsilon apart.
    axes = _principal_axes(
        vectors, dim, max(axis_count, _MIN_SKETCH_AXES), 2 * epsilon**2
    )

    @arrow_udf("array<float>")
    def compute_sketch(embeddings: pa.Array) -> pa.Array:
        sketched = sketches(_to_unit_vectors(embeddings, dim), axes)
        return list_array(
            sketched.ravel(), np.arange(len(sketched) + 1) * sketched.shape[1]
        )

    def boxes_within_epsilon(a: Column, b: Column) -> Column:
        gaps = (
            greatest(
                a[f"low{i}"] - b[f"high{i}"], b[f"low{i}"] - a[f"high{i}"], lit(0.0)
            )
            for i in range(axis_count)
        )
        return sum(gap**2 for gap in gaps) <= epsilon**2

    bounding_box_aggs = {
        f"{side}{i}": (agg_func, col("sketch")[i])
        for side, agg_func in (("low", F.min), ("high", F.max))
        for i in range(axis_count)
    }
    points = vectors.select(
        "group", "node", compute_sketch("embedding").alias("sketch")
    )
    cell = transform(
        F.slice("sketch", 1, axis_count), lambda x: floor(x / epsilon).cast("int")
    )
    search = _SimilaritySearch(
        min_cosine, epsilon, axes, axis_count, math.ceil(block_components / length)
    )
    candidates = snapshot(
        join_blocks(
            points.withColumn("cell", cell),
            ["cell", "node"],
            min(math.ceil(block_components / (axes.shape[1] + 1)), _MAX_BLOCK_ROWS),
            bounding_box_aggs,
            boxes_within_epsilon,
            search.screen,
            "left long, right long, node long, position long",
        )
    )
    num_partitions = max(
        get_parallelism(vectors.sparkSession), candidates.count // (8 * search.run_rows)
    )
    return (
        candidates.df.join(vectors.select("node", "copies", "embedding"), "node")
        .repartition(num_partitions, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(
            lambda rows: search.link(rows), "node long, root long, partners long"
        )
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side search that finds candidates by sketch, then verifies them on full vectors."""

    min_cosine: float
    epsilon: float
    axes: np.ndarray
    axis_count: int
    run_rows: int

    def screen(self, rows: pa.Table, first: range, second: range) -> pa.Table:
        """Return the rows with a candidate match across two blocks, grouped into pairs of short runs.

        Each pair is identified by the start positions of its runs, ``left`` and ``right``.
        """
        sketched = flatten_lists(rows["sketch"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        is_candidate = np.zeros(len(rows), bool)
        endpoints = []
        for a, b in self._near(sketched, first, second):
            is_candidate[a] = is_candidate[b] = True
            endpoints.append((a.item(0), a.item(-1), b.item(0), b.item(-1)))

        runs = []
        for block in dict.fromkeys([first, second]):
            candidates = block.start + np.flatnonzero(
                is_candidate[block.start : block.stop]
            )
            runs += (
                candidates[i : i + self.run_rows]
                for i in range(0, len(candidates), self.run_rows)
            )
        index_chunks = [np.zeros((3, 0), np.int64)]
        for a, b in _candidate_run_pairs(runs, np.reshape(endpoints, (-1, 4))):
            index_chunks.append(np.broadcast_arrays(a[0], b[0], np.union1d(a, b)))
        indices = np.concatenate(index_chunks, axis=1)
        left, right, position = rows["position"].to_numpy()[indices]
        nodes = rows["node"].take(indices[2])
        return pa.table(
            {"left": left, "right": right, "node": nodes, "position": position}
        )

    def link(self, rows: pa.Table) -> pa.Table:
        """Link the rows in a pair of runs by exact cosine similarity."""
        rows = rows.sort_by("position")
        second_start = np.searchsorted(
            rows["position"].to_numpy(), rows["right"][0].as_py()
        )
        second = range(second_start, len(rows))
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        vectors = _scaled(rows["embedding"].combine_chunks())[0].reshape(len(rows), -1)
        norms = np.linalg.norm(vectors, axis=1)
        sketched = sketches(vectors / norms[:, None], self.axes)
        neighbor_counts = np.zeros(len(rows), np.int64)
        union_find = UnionFind(len(rows))
        for a, b in self._near(sketched, range(second_start) or second, second):
            cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            is_link = (cosines >= self.min_cosine) & (a[:, None] < b)
            neighbor_counts[a] += is_link @ copies[b]
            neighbor_counts[b] += copies[a] @ is_link
            left, right = np.nonzero(
                is_link & (union_find.root[a, None] != union_find.root[b])
            )
            union_find.link(a[left], b[right])
        result = pa.table(
            {"node": nodes, "root": nodes[union_find.root], "partners": neighbor_counts}
        )
        return result.filter(neighbor_counts > 0)

    def _near(
        self, sketched: np.ndarray, first: range, second: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each pair of leaf intervals, yield the rows of each with a sketch match in the other."""
        threshold = self.min_cosine - _ROUNDING_SLACK * sketched.shape[1]
        points = sketched[:, : self.axis_count]
        for left, right in find_candidate_intervals(
            points, self.epsilon, first, second
        ):
            bounds = sketched[left] @ sketched[right].T
            if bounds.max() >= threshold:
                is_candidate = (
                    np.triu(bounds >= threshold, 1)
                    if left == right
                    else bounds >= threshold
                )
                if len(a := np.flatnonzero(is_candidate.any(axis=1))):
                    yield left.start + a, right.start + np.flatnonzero(
                        is_candidate.any(axis=0)
                    )


def _candidate_run_pairs(
    runs: list[np.ndarray], endpoints: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return the pairs of ``runs`` that overlap any interval pair given by ``endpoints``."""
    run_indices = np.searchsorted([run[0] for run in runs], endpoints, "right") - 1
    run_pairs = {
        (a, b)
        for first_a, last_a, first_b, last_b in np.unique(run_indices, axis=0)
        for a in range(first_a, last_a + 1)
        for b in range(max(a, first_b), last_b + 1)
    }
    return [(runs[a], runs[b]) for a, b in run_pairs]


def sketches(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Compute sketches whose dot products upper-bound those of ``unit_vectors``, up to rounding.

    Each sketch is the projection onto ``axes``, followed by the norm of the residual.
    """
    projections = unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    residual_norms = np.sqrt((1 - np.square(projections).sum(axis=1)).clip(0))
    return np.column_stack([projections, residual_norms]).astype(np.float32)


def find_candidate_intervals(
    points: np.ndarray, epsilon: float, first: range, second: range
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals of ``points`` to leaf size, pruning pairs more than ``epsilon`` apart."""

    @cache
    def get_bounding_box(run: range) -> tuple[np.ndarray, np.ndarray]:
        run_points = points[run.start : run.stop]
        return run_points.min(axis=0), run_points.max(axis=0)

    def bisect(run: range) -> list[range]:
        return (
            [run]
            if len(run) <= _LEAF_ROWS
            else [run[: len(run) // 2], run[len(run) // 2 :]]
        )

    def descend(a: range, b: range) -> Iterator[tuple[slice, slice]]:
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if np.linalg.norm(np.maximum(low_a - high_b, low_b - high_a).clip(0)) > epsilon:
            return
        if max(len(a), len(b)) <= _LEAF_ROWS:
            yield slice(a.start, a.stop), slice(b.start, b.stop)
            return
        for part_a in bisect(a):
            for part_b in bisect(b):
                if part_a.start <= part_b.start:
                    yield from descend(part_a, part_b)

    return descend(first, second)


def _scaled(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 values and offsets, scaling each vector by a power of two so squares cannot overflow."""
    values, offsets = flatten_lists(embeddings)
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``dim`` dimensions."""
    values, offsets = _scaled(embeddings)
    lengths = np.minimum(np.diff(offsets), dim)
    padded = np.zeros((len(embeddings), dim))
    padded[parent_indices(lengths), concat_ranges(0, lengths)] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return padded / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None]
