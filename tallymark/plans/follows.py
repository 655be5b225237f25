"""Degree statistics, structural analysis and recommendations for the follow graph."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymark.operators.graph import (
    adjacency,
    cohesion,
    communities,
    components,
    degrees,
    followers,
    growth,
    link_model,
    pagerank,
    reach,
    suggestions,
)
from tallymark.operators.graph.model import Graph, Neighbours
from tallymark.plans import inputs
from tallymark.sources import faults, sinks
from tallymark.sources.delimited import read_csv_inferred
from tallymark.sources.scratch import resolve_output_folder


def follows_report(
    spark: SparkSession,
    lines_path: str,
    commas_only: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise out-degrees in a follow graph file: top user, mean and zero-degree count.

    Writes any malformed lines to ``rejected``.
    """
    records = adjacency.count_follows(
        inputs.read_text_lines(spark, lines_path), commas_only
    )
    histogram = degrees.out_degree_histogram(
        faults.with_parse_error(records, ~adjacency.is_valid()), "fault"
    )
    return degrees.summarise_follows(
        faults.quarantine_malformed(histogram, out_dir, strict)
    )


def followers_report(
    spark: SparkSession,
    lines_path: str,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise in-degrees in a follow graph file: top user, mean and zero-degree count.

    Writes any malformed lines to ``rejected``.
    """
    records = adjacency.parse_lines(inputs.read_text_lines(spark, lines_path))
    histogram = degrees.in_degree_histogram(
        faults.with_parse_error(records, ~adjacency.is_valid()), "fault"
    )
    return degrees.summarise_followers(
        faults.quarantine_malformed(histogram, out_dir, strict)
    )


def out_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follows report metrics directly from the ``follow_lines`` table."""
    lines = inputs.table(spark, data_dir, "follow_lines").select("raw_line")
    return degrees.summarise_follows(
        degrees.out_degree_histogram(adjacency.count_follows(lines))
    )


def in_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the followers report metrics directly from the ``follow_lines`` table."""
    records = inputs.read_follow_records(spark, data_dir)
    return degrees.summarise_followers(degrees.in_degree_histogram(records))


def adjacency_records(
    spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Parse each adjacency list line into its user id, followed ids, out-degree and status.

    Writes the parsed ``lines``, with malformed lines in a separate partition.
    """
    records = inputs.read_follow_records(spark, data_dir, "line_no")
    path = f"{resolve_output_folder(spark, out_dir, 'follow-lines')}/lines"
    stored_records = sinks.write_partitioned_lines(records, ~adjacency.is_valid(), path)
    if strict:
        sinks.raise_if_malformed(
            stored_records.filter("rejected").drop("rejected"),
            out_dir and f"{path}/rejected=true",
        )
    return stored_records.drop("raw_line", "rejected")


def follow_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the adjacency lists into an edge list with one row per follow.

    Writes the table ``edges``.
    """
    edges = adjacency.edges(inputs.read_follow_records(spark, data_dir))
    return sinks.write_table(
        edges, f"{resolve_output_folder(spark, out_dir, 'follow-edges')}/edges"
    )


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's in-degree (followers) and out-degree (follows), including zeros."""
    return degrees.compute_user_degrees(inputs.read_follow_records(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return degrees.compute_distribution(user_degrees(spark, data_dir))


def degree_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree and out-degree percentiles."""
    return degrees.compute_percentiles(user_degrees(spark, data_dir))


def top_followed_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by follower count, with their share of all follows."""
    return degrees.get_most_followed(inputs.read_follow_records(spark, data_dir), k)


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's mutual follows."""
    return degrees.count_mutual_follows(inputs.read_follow_records(spark, data_dir))


def follower_lists(
    spark: SparkSession,
    data_dir: str,
    chunk_size: int = 1000,
    out_dir: str | None = None,
) -> DataFrame:
    """Transpose the graph to list each user's followers.

    Writes the lists to ``followers`` in the same line format as the input.
    """
    follower_chunks = followers.build_follower_lists(
        inputs.read_follow_records(spark, data_dir), chunk_size
    )
    output_path = resolve_output_folder(spark, out_dir, "follower-lists")
    stored_chunks = sinks.write_table(follower_chunks, f"{output_path}/chunks")
    lines = stored_chunks.select(
        adjacency.format_line("user_id", "followers").alias("line")
    )
    sinks.write_lines(lines, f"{output_path}/followers")
    return stored_chunks


def follow_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily graph growth metrics from the follow event log."""
    return growth.compute_daily_growth(inputs.table(spark, data_dir, "follow_events"))


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return cohesion.count_triangles(_load_neighbours(spark, data_dir))


def follow_dense_core(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k-core: the maximal subgraph in which every user has at least ``k`` neighbours."""
    return cohesion.find_k_core(_load_neighbours(spark, data_dir), k)


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follow graph."""
    return components.find_connected_components(_load_neighbours(spark, data_dir))


def follow_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follow graph."""
    return components.find_strongly_connected_components(_load_graph(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who are more densely connected than expected by chance."""
    return communities.detect_communities(_load_neighbours(spark, data_dir))


def follow_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank score."""
    return pagerank.pagerank(_load_graph(spark, data_dir), iterations, damping)


def follow_hop_distances(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Compute hop distances via followers from ``origin`` (default: the most followed user)."""
    graph = _load_graph(spark, data_dir)
    return reach.compute_hop_distances(
        graph, reach.find_most_followed_user(graph) if origin is None else origin
    )


def approx_follower_reach(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Estimate how many users each user can reach via followers within ``steps`` hops."""
    return reach.approximate_reach(_load_graph(spark, data_dir), steps)


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Suggest the top ``k`` friend-of-friend follows per user, ranked by two-hop path count."""
    return suggestions.suggest(_load_graph(spark, data_dir), k)


def follow_link_model(
    spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Train a link prediction model and use it to recommend follows for each user.

    Writes the CSVs ``model`` (weights) and ``evaluation`` (holdout recall).
    """
    graph = _load_graph(spark, data_dir)
    model, evaluation = link_model.train(graph, k)
    _save_model(model, evaluation, out_dir)
    return link_model.recommend(graph, model, k)


def follow_link_backtest(
    spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Train the link prediction model on earlier follow events and measure recall on later ones.

    Writes the CSVs ``model`` and ``evaluation``, and returns the evaluation.
    """
    events = inputs.table(spark, data_dir, "follow_events")
    return _save_model(*link_model.train_on_history(events, k), out_dir)


def follow_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str, k: int = 5
) -> DataFrame:
    """Recommend follows using the link prediction ``model`` saved by an earlier training run."""
    weights = read_csv_inferred(spark, model_dir).first().asDict()
    return link_model.recommend(
        _load_graph(spark, data_dir), link_model.LinkModel(**weights), k
    )


def _save_model(
    model: link_model.LinkModel, evaluation: DataFrame, out_dir: str | None
) -> DataFrame:
    spark = evaluation.sparkSession
    output_path = resolve_output_folder(spark, out_dir, "link-model")
    weight_columns = (lit(weight).alias(name) for name, weight in asdict(model).items())
    sinks.write_csv(
        spark.range(1, numPartitions=1).select(*weight_columns), f"{output_path}/model"
    )
    return sinks.write_csv(evaluation, f"{output_path}/evaluation")


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of_follows(inputs.read_follow_records(spark, data_dir))


def _load_neighbours(spark: SparkSession, data_dir: str) -> Neighbours:
    return Neighbours.of_follows(inputs.read_follow_records(spark, data_dir))
