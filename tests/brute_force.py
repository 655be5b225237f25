"""Brute-force reference implementations used to verify the algorithms.

A graph is a dict mapping each user to the set of other users they follow.
"""

import math
from collections import Counter


def quantile_range(sorted_values, quantile):
    """Return the values whose relative rank is within 0.001 of ``quantile``."""
    n = len(sorted_values)
    return sorted_values[
        max(math.floor((quantile - 0.001) * n) - 1, 0) : math.ceil(
            (quantile + 0.001) * n
        )
    ]


def build_graph(adjacency_lists):
    """Build a graph from (user, followed IDs) pairs, dropping self-loops."""
    graph = {
        user: set() for src, dst_ids in adjacency_lists for user in (src, *dst_ids)
    }
    for src, dst_ids in adjacency_lists:
        graph[src] |= set(dst_ids) - {src}
    return graph


def reverse_graph(graph):
    followers = {user: set() for user in graph}
    for user, followees in graph.items():
        for followee in followees:
            followers[followee].add(user)
    return followers


def to_undirected(graph):
    return {
        user: graph[user] | followers
        for user, followers in reverse_graph(graph).items()
    }


def shortest_distances(graph, source):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in graph[user].difference(distances):
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


def strong_components(graph):
    reachable = {user: shortest_distances(graph, user) for user in graph}
    components = {
        user: [other for other in reachable[user] if user in reachable[other]]
        for user in graph
    }
    return [
        (user, min(component), len(component)) for user, component in components.items()
    ]


def k_core(graph, k):
    neighbours, members = to_undirected(graph), set(graph)
    while low_degree_users := {
        user for user in members if len(neighbours[user] & members) < k
    }:
        members -= low_degree_users
    return [(user, len(neighbours[user] & members)) for user in members]


def triangles(graph):
    neighbours = to_undirected(graph)
    return {
        user: sum(len(adjacent & neighbours[other]) for other in adjacent) // 2
        for user, adjacent in neighbours.items()
    }


def pagerank(graph, iterations):
    n, followers = len(graph), reverse_graph(graph)
    scores = dict.fromkeys(graph, 1 / n)
    for _ in range(iterations):
        dangling_mass = sum(scores[user] for user in graph if not graph[user])
        contributions = {
            user: sum(scores[f] / len(graph[f]) for f in followers[user])
            for user in graph
        }
        scores = {
            user: 0.15 / n + 0.85 * (contributions[user] + dangling_mass / n)
            for user in graph
        }
    return list(scores.items())


def suggest_follows(graph, k):
    suggestions = []
    for user, followees in graph.items():
        counts = Counter(
            candidate
            for followee in followees
            for candidate in graph[followee] - followees - {user}
        )
        top_k = sorted(counts, key=lambda candidate: (-counts[candidate], candidate))[
            :k
        ]
        suggestions += [
            (user, index + 1, candidate, counts[candidate])
            for index, candidate in enumerate(top_k)
        ]
    return suggestions


def modularity(graph, community):
    neighbours = to_undirected(graph)
    total_degree = sum(map(len, neighbours.values()))
    internal_degree = sum(
        community[a] == community[b] for a in graph for b in neighbours[a]
    )
    volumes = Counter(community[user] for user in graph for _ in neighbours[user])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )
