"""Test graph algorithms against brute-force references, using both broadcast and salted joins."""

import random
from dataclasses import astuple
from datetime import datetime

import pytest

from tallymark.operators.graph import (
    adjacency,
    cohesion,
    communities,
    components,
    followers,
    link_model,
    pagerank,
    propagation,
    reach,
    suggestions,
)
from tallymark.operators.graph.hubs import Hubs
from tallymark.operators.graph.model import Graph, Neighbours
from tallymark.operators.graph.regions import settle_rest
from tallymark.plans import follows, follows_sql
from tallymark.settings import HUB_PATHS, REGION_LINKS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    rows,
    run_sql,
    write_tables,
    read_output_lines,
)


def make_mixed_graph():
    """Build adjacency lists with hubs, cycles, chains, isolated users, duplicates, extreme ids."""
    rng = random.Random(5)
    adj_lists = [
        (user, rng.sample(range(40), rng.randrange(4)) + [0, 1]) for user in range(40)
    ]
    adj_lists += [
        (0, list(range(0, 40, 2))),
        (1, list(range(0, 40, 3))),
        (1, [3, 3, 1]),
    ]
    adj_lists += [(100 + i, [100 + (i + 1) % 5]) for i in range(5)] + [(7, [100])]
    adj_lists += [(200, [5]), (201, [200]), (202, [201]), (202, [203]), (203, [202])]
    adj_lists += [(300, []), (301, [301]), (2**63 - 1, [-(2**63)]), (-(2**63), [-1])]
    return adj_lists


ADJACENCY_LISTS = make_mixed_graph()
GRAPH = brute_force.build_graph(ADJACENCY_LISTS)


def make_records_df(spark, adj_lists):
    lines = [(f"{user}: {', '.join(map(str, ids))}",) for user, ids in adj_lists]
    return adjacency.parse_lines(spark.createDataFrame(lines, "raw_line string"))


def read_graph(data_dir):
    records = run_sql(data_dir, follows_sql.ADJACENCY_RECORDS)[1]
    return brute_force.build_graph(
        [(row[2], row[4]) for row in records if row[1] == "ok"]
    )


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of_follows(make_records_df(spark, ADJACENCY_LISTS))


@pytest.fixture(scope="module")
def neighbours(spark):
    return Neighbours.of_follows(make_records_df(spark, ADJACENCY_LISTS))


@pytest.fixture(params=["broadcast", "salted"])
def either_path(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_huge")


def test_pagerank(graph, either_path):
    assert_same_rows(
        rows(pagerank.pagerank(graph, 3)), brute_force.pagerank(GRAPH, 3), 1e-13
    )


def test_pagerank_job_runs_twenty_iterations(spark, sample_dir):
    expected = brute_force.pagerank(read_graph(sample_dir), 20)
    assert_same_rows(rows(follows.follow_pagerank(spark, sample_dir)), expected, 1e-13)


def test_connected_components(neighbours, either_path):
    expected = brute_force.strong_components(brute_force.to_undirected(GRAPH))
    assert_same_rows(rows(components.find_connected_components(neighbours)), expected)


def test_long_chain_is_single_component(spark):
    chain = Neighbours.of_follows(
        make_records_df(spark, [(user, [user + 1]) for user in range(600)])
    )
    assert {row[1:] for row in rows(components.find_connected_components(chain))} == {
        (0, 601)
    }


def test_strongly_connected_components(graph, either_path):
    expected = brute_force.strong_components(GRAPH)
    assert_same_rows(
        rows(components.find_strongly_connected_components(graph)), expected
    )


def test_low_diameter_giant_component_converges_without_single_task_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(
        propagation, "settle_rest", lambda *_: pytest.fail("went to one task")
    )
    adj_lists = [
        (user, [(4 * user + offset) % 256 for offset in range(4)])
        for user in range(256)
    ]
    scc_df = components.find_strongly_connected_components(
        Graph.of_follows(make_records_df(spark, adj_lists))
    )
    assert_same_rows(rows(scc_df), [(user, 0, 256) for user in range(256)])


def make_high_diameter_graph():
    """Build adjacency lists where a bidirectional chain leads via a directed chain to a cycle."""
    adj_lists = [(user, [(user + 1) % 150]) for user in range(150)]
    adj_lists += [(user, [user - 1]) for user in range(150, 160)]
    adj_lists += [(user, [user - 1, min(user + 1, 299)]) for user in range(160, 300)]
    return adj_lists


@pytest.mark.parametrize("region_links", [250, 10**6])
def test_region_size_does_not_affect_distances_or_components(spark, region_links):
    adj_lists = make_high_diameter_graph()
    sparse_graph = Graph.of_follows(make_records_df(spark, adj_lists))
    reference_graph = brute_force.build_graph(adj_lists)
    with configured(spark, {REGION_LINKS.key: region_links}):
        hops_df = reach.compute_hop_distances(sparse_graph, 140)
        scc_df = components.find_strongly_connected_components(sparse_graph)
    assert dict(rows(hops_df)) == brute_force.shortest_distances(
        brute_force.reverse_graph(reference_graph), 140
    )
    assert_same_rows(rows(scc_df), brute_force.strong_components(reference_graph))


def permute_ids(adj_lists):
    """Relabel the vertices so that ids do not reflect graph locality."""
    return [
        (user * 7919 % 100_003, [n * 7919 % 100_003 for n in ids])
        for user, ids in adj_lists
    ]


def test_1000_layer_graph_converges_in_few_iterations(spark, snapshot_sizes):
    adj_lists = permute_ids(
        (n, [(n // 3 * 3 + offset) % 3000 for offset in (3, 4, 5)]) for n in range(3000)
    )
    layered_graph = Graph.of_follows(make_records_df(spark, adj_lists))
    reference_graph = brute_force.build_graph(adj_lists)
    hops = brute_force.shortest_distances(brute_force.reverse_graph(reference_graph), 0)
    assert (
        dict(rows(reach.compute_hop_distances(layered_graph, 0))) == hops
        and max(hops.values()) == 1000
    )
    assert_same_rows(
        rows(components.find_strongly_connected_components(layered_graph)),
        [(n, 0, 3000) for n in reference_graph],
    )
    assert len(snapshot_sizes) < 45


@pytest.mark.parametrize(("region_links", "most_steps"), [(8000, 80), (10**6, 20)])
def test_k_core_converges_quickly_on_400_layers(
    spark, snapshot_sizes, region_links, most_steps
):
    banded_lists = [(n, range(n + 1, n + 6)) for n in range(2000)]
    adj_lists = permute_ids(
        [*banded_lists, *((n, range(2000, 2012)) for n in range(2000, 2012))]
    )
    with configured(spark, {REGION_LINKS.key: region_links}):
        core_df = cohesion.find_k_core(
            Neighbours.of_follows(make_records_df(spark, adj_lists))
        )
    assert_same_rows(
        rows(core_df), brute_force.k_core(brute_force.build_graph(adj_lists), 10)
    )
    assert core_df.count() == 12 and len(snapshot_sizes) < most_steps


@pytest.mark.parametrize(
    ("links", "in_task"),
    [([(1, 2), (2, 99)], {1, 2}), ([(98, 99)], set()), ([], set())],
)
def test_final_region_includes_only_users_with_edges(spark, links, in_task):
    users_df = spark.range(5).toDF("user_id")
    edges_df = spark.createDataFrame(links, "src long, dst long")
    remaining_df = settle_rest(
        users_df, edges_df, len(links), lambda vertices, _: vertices.slice(0, 0)
    )
    assert sorted(rows(remaining_df)) == [
        (user,) for user in range(5) if user not in in_task
    ]
    with pytest.raises(ValueError, match="too many"):
        settle_rest(
            users_df, edges_df, REGION_LINKS.get(spark), lambda vertices, _: vertices
        )


def test_hop_distances(graph, either_path):
    expected = brute_force.shortest_distances(brute_force.reverse_graph(GRAPH), 102)
    assert (
        dict(rows(reach.compute_hop_distances(graph, 102)))
        == dict.fromkeys(GRAPH) | expected
    )


def test_default_origin_selection_counts_duplicate_edges(spark, awkward_dir):
    hops = dict(rows(follows.follow_hop_distances(spark, awkward_dir)))
    assert {user: n for user, n in hops.items() if n is not None} == {
        4: 0,
        2: 1,
        5: 1,
        1: 2,
        6: 3,
    }


@pytest.mark.parametrize("k", [4, 50])
def test_k_core(neighbours, either_path, k):
    assert_same_rows(
        rows(cohesion.find_k_core(neighbours, k)), brute_force.k_core(GRAPH, k)
    )


def test_triangles(neighbours, either_path):
    triangles_df = cohesion.count_triangles(neighbours).select("user_id", "triangles")
    assert dict(rows(triangles_df)) == brute_force.triangles(GRAPH)


def test_suggestions(graph, either_path):
    assert_same_rows(
        rows(suggestions.suggest(graph, 3)), brute_force.suggest_follows(GRAPH, 3)
    )


@pytest.mark.parametrize("hubs", [20, 70])
def test_diverse_hubs_yield_exact_suggestions_with_small_snapshots(
    spark, snapshot_sizes, hubs
):
    rng, user_count = random.Random(8), 600
    adj_lists = [
        (user, rng.sample(range(hubs), 10)) for user in range(hubs, user_count)
    ]
    adj_lists += [
        (hub, rng.sample(range(user_count), 6000 // hubs)) for hub in range(hubs)
    ]
    graph = Graph.of_follows(make_records_df(spark, adj_lists))
    with configured(spark, {HUB_PATHS.key: 2000}):
        assert len(Hubs.of(graph).ids) == hubs
        actual = rows(suggestions.suggest(graph))
    assert_same_rows(
        actual, brute_force.suggest_follows(brute_force.build_graph(adj_lists), 5)
    )
    assert max(snapshot_sizes) <= graph.edge_count + 6 * user_count


def test_follower_lists(spark, either_path):
    expected = []
    for user in GRAPH:
        follower_ids = sorted(
            {follower for follower, ids in ADJACENCY_LISTS if user in ids}
        )
        expected += [
            (user, i // 3, follower_ids[i : i + 3])
            for i in range(0, len(follower_ids) or 1, 3)
        ]
    assert_same_rows(
        rows(
            followers.build_follower_lists(make_records_df(spark, ADJACENCY_LISTS), 3)
        ),
        expected,
    )


def test_follower_lines_round_trip(spark, awkward_dir, tmp_path):
    expected = rows(
        follows.follower_lists(spark, awkward_dir, 1000, str(tmp_path)).drop("chunk_no")
    )
    lines = read_output_lines(tmp_path / "followers")
    assert {"4: 2, 5", "5:"} <= set(lines)
    parsed_df = adjacency.parse_lines(
        spark.createDataFrame(zip(lines), "raw_line string")
    )
    assert_same_rows(rows(parsed_df.select("user_id", "follows")), expected)


def assert_reach_estimates(estimates, graph, max_hops):
    reversed_graph = brute_force.reverse_graph(graph)
    assert estimates.keys() == graph.keys()
    for user in random.Random(1).sample(sorted(graph), min(len(graph), 150)):
        exact = sum(
            hops <= max_hops
            for hops in brute_force.shortest_distances(reversed_graph, user).values()
        )
        assert estimates[user] == pytest.approx(exact, rel=0.15)


def test_approximate_reach_at_low_cardinality(graph, either_path):
    assert_reach_estimates(dict(rows(reach.approximate_reach(graph, 2))), GRAPH, 2)


def test_approximate_reach_at_high_cardinality(spark, medium_dir):
    estimates = dict(rows(follows.approx_follower_reach(spark, medium_dir)))
    assert_reach_estimates(estimates, read_graph(medium_dir), 3)


def test_degree_percentiles(spark, medium_dir):
    degrees = run_sql(medium_dir, follows_sql.USER_DEGREES)[1]
    sorted_degrees = {
        "in": sorted(row[1] for row in degrees),
        "out": sorted(row[2] for row in degrees),
    }
    actual = rows(follows.degree_percentiles(spark, medium_dir))
    assert len(actual) == 10
    for direction, pct, degree in actual:
        assert degree in brute_force.quantile_range(
            sorted_degrees[direction], pct / 100
        )


def test_community_detection_finds_planted_cliques(spark, as_if_huge):
    cliques = [range(start, start + 5) for start in (0, 10, 20)]
    adj_lists = [(user, list(clique)) for clique in cliques for user in clique]
    adj_lists += [(0, [10]), (11, [20]), (50, [51]), (60, [])]
    labels = dict(
        rows(
            communities.detect_communities(
                Neighbours.of_follows(make_records_df(spark, adj_lists))
            )
        )
    )
    assert labels == {
        user: user // 10 * 10 for user in brute_force.build_graph(adj_lists)
    }


def test_communities_have_high_modularity(spark, sample_dir):
    graph = read_graph(sample_dir)
    labels = dict(rows(follows.follow_communities(spark, sample_dir)))
    assert brute_force.modularity(graph, labels) > 0.35
    component_ids = {
        u: c
        for u, c, _ in brute_force.strong_components(brute_force.to_undirected(graph))
    }
    for user, community in labels.items():
        assert (
            labels[community] == community <= user
            and component_ids[community] == component_ids[user]
        )


def test_link_model_predicts_held_out_follows(spark, medium_dir, tmp_path):
    recommendations = rows(
        follows.follow_link_model(spark, medium_dir, 5, str(tmp_path))
    )
    evaluation_df = spark.read.csv(
        f"{tmp_path}/evaluation", header=True, inferSchema=True
    )
    recall = dict(rows(evaluation_df.select("ranking", "recall")))
    assert recall["model"] > max(recall["go_betweens"], 0.1)

    graph = read_graph(medium_dir)
    for user, rank, candidate, score, *_ in recommendations:
        assert (
            1 <= rank <= 5 and 0 < score < 1 and candidate not in graph[user] | {user}
        )


def test_link_model_predicts_future_follows(spark, medium_dir):
    recall = {
        row[0]: row[3] for row in rows(follows.follow_link_backtest(spark, medium_dir))
    }
    assert recall["model"] > max(recall["go_betweens"], 0.1)


def test_backtest_holds_out_only_pairs_first_seen_after_cutoff(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 12, 31)
    event_log = [
        (1, 2, early),
        (2, 3, early),
        (1, 2, late),
        (1, 3, late),
        (1, 3, late),
        (9, 1, late),
    ]
    event_log += [(4, 4, late), (None, 1, late), (5, 1, None)]
    for events, metrics in ((event_log, (2, 1, 0.5)), ([], (0, 0, None))):
        data_dir = write_tables(
            tmp_path, follow_events=[(n, *e) for n, e in enumerate(events)]
        )
        actual = rows(follows.follow_link_backtest(spark, data_dir))
        assert_same_rows(actual, [("model", *metrics), ("go_betweens", *metrics)])


def test_size_thresholds_do_not_affect_trained_model(graph, request):
    def train_and_evaluate():
        model, evaluation_df = link_model.train(graph, 2, examples_per_user=8)
        return [astuple(model), *rows(evaluation_df)]

    baseline = train_and_evaluate()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(train_and_evaluate(), baseline, tolerance=1e-4)
    assert baseline[0][-1]


def test_saved_model_records_fitted_flag_and_can_be_reloaded(spark, tmp_path):
    data_dir = write_tables(tmp_path, follow_lines=[(1, "1: 2"), (2, "2: 3")])
    recommendations = rows(
        follows.follow_link_model(spark, data_dir, 5, f"{tmp_path}/out")
    )
    assert read_output_lines(tmp_path / "out/model")[1] == "0.0,1.0,1.0,0.0,false"
    rescored_df = follows.follow_recommendations(
        spark, data_dir, f"{tmp_path}/out/model"
    )
    assert_same_rows(rows(rescored_df), recommendations)


def test_hub_candidate_pruning_preserves_recommendations(graph, request):
    model = link_model.LinkModel(-4.0, 1.0, 0.5, 2.0)
    baseline = rows(link_model.recommend(graph, model, 2))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(rows(link_model.recommend(graph, model, 2)), baseline)


@pytest.mark.parametrize(
    "job",
    [
        follows.follow_components,
        follows.follow_strong_components,
        follows.follow_communities,
        follows.follow_dense_core,
        follows.follow_pagerank,
        follows.follow_hop_distances,
        follows.approx_follower_reach,
        follows.degree_percentiles,
        follows.follow_link_model,
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
