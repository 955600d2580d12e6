"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
from collections import defaultdict

import numpy as np


def distance_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the great-circle distance, computed from the chord length."""

    def to_unit_vector(point):
        lat, lng = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371.0088
        * math.asin(min(math.dist(to_unit_vector(start), to_unit_vector(end)) / 2, 1))
    )


def nearest_sources(edges, sources) -> dict:
    """Return each reachable node's hop count and nearest source using BFS. Ties go to the smallest source."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    nearest = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for node in queue:
        hops, source = nearest[node]
        for neighbour in neighbours[node] - nearest.keys():
            nearest[neighbour] = hops + 1, source
            queue.append(neighbour)
    return nearest


def page_rank(
    weights: dict[tuple[str, str], int], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, scores))


def roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    positives = np.array([score for score, label in scores_and_labels if label])
    negatives = np.array([score for score, label in scores_and_labels if not label])
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)
