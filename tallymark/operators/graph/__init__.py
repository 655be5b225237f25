"""Operators on the follow graph, from adjacency list parsing to iterative algorithms."""
