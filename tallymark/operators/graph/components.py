"""Connected and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, max_by, struct, when, xxhash64

from tallymark.operators.graph.contraction import contract
from tallymark.operators.graph.groups import resolve_labels, assign_group_ids
from tallymark.operators.graph.model import (
    Graph,
    Neighbours,
    join_endpoint_values,
    add_reverse_edges,
)
from tallymark.operators.graph.propagation import PropagationRule, propagate
from tallymark.operators.stats import union_by_name
from tallymark.sources.scratch import snapshot

_MIN_LONG = -(2**63)


def find_connected_components(graph: Neighbours) -> DataFrame:
    """Return each user's ``component_id`` and ``component_size``."""
    levels = contract(graph.pairs, graph.pair_count)
    return assign_group_ids(resolve_labels(graph.users, levels), "component")


def find_strongly_connected_components(graph: Graph) -> DataFrame:
    """Return each user's ``component_id`` and ``component_size``, respecting edge direction.

    Each pass assigns users distinct pseudo-random labels, then propagates the minimum label among
    each user's ancestors and among its descendants. Where the two are equal, the component is
    resolved. An edge whose endpoints have different minima is not on any cycle and is dropped
    before the next pass.
    """
    ancestor = col("ancestor")
    descendant = col("descendant")
    forward = col("forward")
    costs = {"ancestor_cost": when(forward, 0), "descendant_cost": when(~forward, 0)}
    bidirectional_rule = PropagationRule(
        values=("ancestor", "descendant"),
        links=lambda edges: add_reverse_edges(edges).withColumns(costs).drop("forward"),
        final_up_to=_MIN_LONG,
        links_per_edge=2,
    )
    labels_match = array("src_ancestor", "src_descendant") == array(
        "dst_ancestor", "dst_descendant"
    )
    most_connected_user = max_by(
        "user_id", struct(least("in_degree", "out_degree"), "user_id")
    )
    pivot = graph.users.agg(most_connected_user).first()[0]

    # A component label is [pass number, random label]. Users that no pass resolves are singletons.
    labels = [graph.users.select("user_id", array(lit(0), "user_id").alias("label"))]
    edges, edge_count, is_deep = graph.edges, graph.edge_count, False
    active_users = graph.users.filter(least("in_degree", "out_degree") > 0)
    while edge_count:
        pass_number = len(labels)
        initial_labels = _assign_random_labels(active_users, pass_number, pivot)
        min_labels, edges, is_deep = propagate(
            initial_labels, edges, edge_count, bidirectional_rule, is_deep
        )
        resolved = min_labels.filter(ancestor == descendant)
        labels.append(
            resolved.select("user_id", array(lit(pass_number), ancestor).alias("label"))
        )

        unresolved = min_labels.filter(ancestor != descendant)
        labelled_edges = join_endpoint_values(edges, unresolved, unresolved.count())
        remaining = snapshot(labelled_edges.filter(labels_match).select(*edges.columns))
        edges, edge_count, active_users = (
            remaining.df,
            remaining.count,
            _get_users_with_in_and_out_edges(remaining.df),
        )
    latest_labels = (
        union_by_name(*labels).groupBy("user_id").agg(F.max("label").alias("label"))
    )
    return assign_group_ids(latest_labels, "component")


def _get_users_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return the users that have both incoming and outgoing edges."""
    return (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("user_id"))
        .agg((F.min("forward") != F.max("forward")).alias("has_both"))
        .filter("has_both")
    )


def _assign_random_labels(users: DataFrame, salt: int, pivot: int) -> DataFrame:
    """Initialise each user's ``ancestor`` and ``descendant`` to the same pseudo-random label.

    Hashing a single long is one-to-one, so labels never collide. The ``pivot``, the likeliest
    member of a giant component, gets the minimum label so that one pass removes that component.
    """
    xor_mask = xxhash64(lit(salt), lit(pivot).cast("long")).bitwiseXOR(_MIN_LONG)
    label = xxhash64(lit(salt), "user_id").bitwiseXOR(xor_mask)
    return users.select("user_id", label.alias("ancestor"), label.alias("descendant"))
