"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def page_rank(
    nodes: Iterable[int], edges: Iterable[Sequence[int]], damping: float = 0.85
) -> dict[int, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    n_nodes = len(node_index)
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_nodes) - damping * transitions.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )
    return dict(zip(node_index, scores, strict=True))


def shortest_paths(edges: Sequence[Sequence[int]]) -> list[tuple[int, int, int, int]]:
    """Compute all-pairs shortest paths with Floyd-Warshall, breaking ties by hop count."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    cost, hops = np.full((len(nodes), len(nodes)), np.inf), np.ones(
        (len(nodes), len(nodes))
    )
    for source, target, seconds in edges:
        cost[node_index[source], node_index[target]] = seconds
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[via]
        new_hops = hops[:, [via]] + hops[via]
        is_shorter = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(is_shorter, new_cost, cost), np.where(
            is_shorter, new_hops, hops
        )
    return [
        (nodes[a], nodes[b], int(cost[a, b]), int(hops[a, b]))
        for a, b in np.argwhere(cost < np.inf)
        if a != b
    ]


def fit_least_squares(rows: Sequence[Sequence[float]]) -> list[float]:
    """Regress the last column on the others and return the intercept, coefficients and RMSE."""
    values = np.array(rows)
    design_matrix = np.column_stack([np.ones(len(values)), values[:, :-1]])
    coefficients = np.linalg.lstsq(design_matrix, values[:, -1])[0]
    return [
        *coefficients,
        np.sqrt(np.mean((design_matrix @ coefficients - values[:, -1]) ** 2)),
    ]


def assert_clusters_converged(
    points: Sequence[Sequence[float]], clusters: Sequence[Sequence[float]]
) -> None:
    """Assert that the ``x, y, size`` clusters are sorted and have converged.

    Each centroid must be the mean of its nearest points, and the clusters must explain most of the variance.
    """
    assert list(clusters) == sorted(clusters)
    coords = np.array(points)
    centroids = np.array(clusters)[:, :2]
    squared_distances = ((coords[:, None] - centroids) ** 2).sum(axis=2)
    for i, (*_, size) in enumerate(clusters):
        members = coords[squared_distances.argmin(axis=1) == i]
        assert len(members) == size > 0
        assert np.linalg.norm(members.mean(axis=0) - centroids[i]) <= 0.001
    assert (
        squared_distances.min(axis=1).sum()
        <= ((coords - coords.mean(axis=0)) ** 2).sum() / 5
    )
