"""Test the grid order similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tallymark.llm import embedding_dedup, jobs, jobs_sql
from tests.llm.support import (
    assert_matches_sql,
    min_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors():
    """Build vectors with near-threshold clusters, a chain, many exact duplicates and two labels."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 6))
    points = [*centroids[rng.integers(60, size=700)] + rng.normal(0, 0.22, (700, 6))]
    points += [
        np.array([math.cos(0.15 * n), math.sin(0.15 * n), 0, 0, 0, 0])
        for n in range(30)
    ]
    points += [points[0]] * 300
    ids = rng.permutation(len(points)).tolist()
    return [(i, point.tolist(), int(i % 5 == 0)) for i, point in zip(ids, points)]


def brute_force_dedup(vectors):
    ids, points, labels = map(np.array, zip(*vectors))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    min_ids = min_component_ids(ids.tolist(), lambda a, b: adjacency[a, b])
    neighbor_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids.tolist(), neighbor_counts, min_ids)
    ]


def test_single_block_matches_brute_force(spark):
    result_df = embedding_dedup.near_duplicates(
        spark.createDataFrame(make_clustered_vectors(), SCHEMA)
    )
    assert_same_rows(rows(result_df), brute_force_dedup(make_clustered_vectors()))


def test_multi_block_tree_matches_brute_force(spark, as_if_huge):
    df = spark.createDataFrame(make_clustered_vectors(), SCHEMA)
    result_df = embedding_dedup.near_duplicates(
        df, axis_count=3, block_components=17 * 6
    )
    assert_same_rows(rows(result_df), brute_force_dedup(make_clustered_vectors()))


def test_vectors_exceeding_sketch_dimension_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_FITTED_COMPONENTS", 40)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(50, 96))[rng.integers(50, size=900)]
    points += rng.normal(0, 0.15, points.shape)
    vectors = [(n, point.tolist(), 0) for n, point in enumerate(points)]
    df = spark.createDataFrame(vectors, SCHEMA)
    expected = brute_force_dedup(vectors)
    result_df = embedding_dedup.near_duplicates(df, block_components=600 * 96)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 800
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("length", [3, 20, 50])
def test_sketches_never_underestimate_cosine_similarity(length):
    rng = np.random.default_rng(length)
    points = rng.normal(size=(300, length))
    axes = np.linalg.qr(rng.normal(size=(20, 5))).Q
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    sketches = embedding_dedup.sketches(unit_vectors, axes)
    assert (sketches @ sketches.T >= unit_vectors @ unit_vectors.T - 1e-6).all()


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 100, 2**14)[:, None]
    full_range = range(len(points))
    pairs = list(
        embedding_dedup.find_candidate_intervals(points, 0.2, full_range, full_range)
    )
    assert len(pairs) == 64 + 63 and all(b.start <= a.stop for a, b in pairs)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    vectors += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in vectors]
    vectors += [(5, [1e300, 0.0], 1), (7, [1e-300, 0.0], 1), (7, [1e-300, 0.0], 1)]
    vectors += [(None, [2.0, -0.0], 1), (None, None, None)]
    expected += [
        (5, 3, 5, True),
        (7, 3, 5, False),
        (7, 3, 5, False),
        (None, 3, 5, False),
    ]
    expected += [(None, 0, None, False)]
    df = with_conflicting_columns(spark.createDataFrame(vectors, SCHEMA))
    assert_same_rows(rows(embedding_dedup.near_duplicates(df)), expected)


def test_empty_input_and_invalid_min_cosine(spark):
    assert (
        rows(embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA))) == []
    )
    with pytest.raises(ValueError, match="min_cosine"):
        embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA), 1.5)


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    perturbed_expr = "transform(embedding, (x, i) -> float(x + 0.036 * sin(vec_id * i + 1))) AS embedding"
    combined_df = sample_df.unionByName(
        sample_df.selectExpr("vec_id + 100000 AS vec_id", perturbed_expr, "label")
    )
    combined_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert 0 < result_df.filter("NOT kept").count() < sample_df.count()
    assert_matches_sql(result_df, tmp_path, "embeddings", jobs_sql.EMBEDDING_DUPLICATES)
