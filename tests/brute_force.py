"""Brute-force graph algorithms used as reference implementations for the Spark operators."""

from collections import defaultdict

import numpy as np


def components(edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def to_adjacency_matrix(edges, fill_value: float) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def pagerank(edges) -> dict[int, float]:
    nodes, weights = to_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def shortest_paths(edges) -> dict[tuple[int, int], float]:
    nodes, costs = to_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return {
        (nodes[i], nodes[j]): float(costs[i, j])
        for i, j in np.argwhere(np.isfinite(costs))
        if i != j
    }
