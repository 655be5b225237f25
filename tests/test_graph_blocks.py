"""Test the correctness and shuffle size of block-partitioned graph algorithms."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallymark.operators.graph import (
    cohesion,
    communities,
    components,
    link_model,
    pagerank,
    reach,
    runs,
    suggestions,
)
from tallymark.operators.graph.model import Graph, Neighbours
from tallymark.settings import BLOCK_LINKS, BROADCAST_BYTES, BUCKET_PATHS, HUB_PATHS
from tests import brute_force
from tests.support import assert_same_rows, configured, rows
from tests.test_graph import assert_reach_estimates, make_records_df


def make_community_graph():
    """Build four 150-user communities where each user follows 50 members and one random user."""
    rng = random.Random(3)
    ids = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    return [
        (user, [*rng.sample(ids[i % 4 :: 4], 50), rng.choice(ids)])
        for i, user in enumerate(ids)
    ]


ADJACENCY_LISTS = make_community_graph()
GRAPH = brute_force.build_graph(ADJACENCY_LISTS)


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of_follows(make_records_df(spark, ADJACENCY_LISTS))


@pytest.fixture(scope="module")
def neighbours(spark):
    return Neighbours.of_follows(make_records_df(spark, ADJACENCY_LISTS))


@pytest.fixture(autouse=True)
def too_many_users_to_broadcast(spark):
    with configured(spark, {BROADCAST_BYTES.key: 5000, BLOCK_LINKS.key: 30_000}):
        yield


def test_id_hashes_match_spark_xxhash64(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63)]
    expected = rows(
        spark.range(1).select(*(xxhash64(lit(n).cast("long")) for n in ids))
    )
    assert [tuple(runs.hashed(np.array(ids)))] == expected


def test_community_detection_avoids_per_edge_shuffle(neighbours, shuffled):
    labels, shuffle_bytes = shuffled(
        lambda: dict(rows(communities.detect_communities(neighbours)))
    )
    assert labels.keys() == GRAPH.keys() and brute_force.modularity(GRAPH, labels) > 0.7
    assert 0 < shuffle_bytes < 40 * neighbours.pair_count


def test_large_top_k_rankings_are_not_shuffled(graph, shuffled):
    actual, shuffle_bytes = shuffled(lambda: rows(suggestions.suggest(graph, 100)))
    assert sorted(actual) == sorted(brute_force.suggest_follows(GRAPH, 100))
    assert 0 < shuffle_bytes < 40 * graph.edge_count


def test_strongly_connected_components_avoid_per_edge_shuffle(graph, shuffled):
    actual, shuffle_bytes = shuffled(
        lambda: rows(components.find_strongly_connected_components(graph))
    )
    assert_same_rows(actual, [(user, min(GRAPH), len(GRAPH)) for user in GRAPH])
    assert 0 < shuffle_bytes < 30 * graph.edge_count


def test_pagerank_does_not_reshuffle_edges_each_iteration(graph, shuffled):
    actual, shuffle_bytes = shuffled(lambda: rows(pagerank.pagerank(graph, 7)))
    assert_same_rows(actual, brute_force.pagerank(GRAPH, 7), 1e-13)
    assert 0 < shuffle_bytes < 16 * graph.edge_count


def test_reach_avoids_per_edge_sketch_shuffle(graph, shuffled):
    estimates, shuffle_bytes = shuffled(
        lambda: dict(rows(reach.approximate_reach(graph)))
    )
    assert_reach_estimates(estimates, GRAPH, 3)
    assert 0 < shuffle_bytes < 70 * graph.edge_count


def test_multiple_rankings_reuse_path_counts(graph, shuffled):
    score_fns = [
        link_model.LinkModel(popularity=2.0).log_odds,
        suggestions.by_go_betweens,
    ]
    combined, shuffle_bytes = shuffled(
        lambda: rows(suggestions.rank_candidates(graph, 3, score_fns))
    )
    for i, score_fn in enumerate(score_fns):
        expected = rows(suggestions.get_top_candidates(graph, 3, score_fn))
        assert_same_rows([row[1:] for row in combined if row[0] == i], expected)
    assert 0 < shuffle_bytes < 40 * graph.edge_count


def test_triangle_count_avoids_per_edge_adjacency_list_shuffle(neighbours, shuffled):
    actual, shuffle_bytes = shuffled(lambda: rows(cohesion.count_triangles(neighbours)))
    assert {row[0]: row[2] for row in actual} == brute_force.triangles(GRAPH)
    assert 0 < shuffle_bytes < 60 * neighbours.pair_count


def test_skewed_and_regular_users_share_hubs_and_adjacency_lists(spark, shuffled):
    high_degree_lists = [(user, list(GRAPH)[user:]) for user in (1, 200)]
    adj_lists = [
        *ADJACENCY_LISTS,
        *high_degree_lists,
        *((user, [1]) for user in list(GRAPH)[::9]),
        (ADJACENCY_LISTS[1][0], [200]),
    ]
    adj_lists += [(200, [1])]
    skewed_graph = Graph.of_follows(make_records_df(spark, adj_lists))
    with configured(spark, {BUCKET_PATHS.key: 10_000, HUB_PATHS.key: 10_000}):
        actual, shuffle_bytes = shuffled(
            lambda: rows(suggestions.suggest(skewed_graph))
        )
    assert_same_rows(
        actual, brute_force.suggest_follows(brute_force.build_graph(adj_lists), 5)
    )
    assert 0 < shuffle_bytes < 80 * skewed_graph.edge_count


def test_adjacency_lists_replicated_across_blocks_are_compact(spark, shuffled):
    rng = random.Random(5)
    ids = rng.sample(range(10**6), 4000)
    adj_lists = [(user, rng.sample(ids, 30)) for user in ids]
    large_graph = Graph.of_follows(make_records_df(spark, adj_lists))
    with configured(spark, {BROADCAST_BYTES.key: BROADCAST_BYTES.default}):
        actual, shuffle_bytes = shuffled(lambda: rows(suggestions.suggest(large_graph)))
    assert sorted(actual) == sorted(
        brute_force.suggest_follows(brute_force.build_graph(adj_lists), 5)
    )
    assert 0 < shuffle_bytes < 50 * large_graph.edge_count
