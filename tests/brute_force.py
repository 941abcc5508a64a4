"""Brute-force Python reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def build_inverted_index(documents: dict[str, set[str]]) -> dict[str, set[str]]:
    """Map each item to the set of documents that contain it."""
    index = defaultdict(set)
    for doc, items in documents.items():
        for item in items:
            index[item].add(doc)
    return dict(index)


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance between (longitude, latitude) points from chord length."""

    def to_cartesian(longitude: float, latitude: float) -> tuple[float, ...]:
        lon = math.radians(longitude)
        lat = math.radians(latitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_cartesian(*a), to_cartesian(*b)) / 2)


def page_rank(edges: list[tuple], iterations: int = 20, damping: float = 0.85) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def shortest_distances(edge_weights: dict[tuple, float], source: object) -> dict:
    distances, changed = {source: 0.0}, True
    while changed:
        changed = False
        for (src, dst), weight in edge_weights.items():
            if distances.get(src, math.inf) + weight < distances.get(dst, math.inf):
                distances[dst], changed = distances[src] + weight, True
    return distances


def keyword_rule(
    category_docs: set, index: dict[str, set], max_terms: int = 5
) -> list[tuple]:
    """Return ``(step, term, score)`` for each step of greedy keyword selection for a category."""
    matched, score, steps = set(), 0.0, []
    while len(steps) < max_terms:
        loss, term = min(
            (-jaccard(matched | index[term], category_docs), term) for term in index
        )
        if -loss <= score:
            break
        matched, score = matched | index[term], -loss
        steps.append((len(steps) + 1, term, score))
    return steps


def douglas_peucker(path: list[tuple], tolerance: float = 0.002) -> list[tuple]:
    """Simplify a path of rows whose last two values are longitude and latitude."""
    if len(path) <= 2:
        return path
    start, *interior, end = (complex(*row[-2:]) for row in path)

    def segment_distance(point: complex) -> float:
        projection = ((point - start) / (end - start)).real if end != start else 0
        return abs(point - start - min(1, max(0, projection)) * (end - start))

    max_dist = max(map(segment_distance, interior))
    if max_dist <= tolerance + 1e-12:
        return [path[0], path[-1]]
    pivot = next(
        i for i, p in enumerate(interior, 1) if segment_distance(p) >= max_dist - 1e-12
    )
    left = douglas_peucker(path[: pivot + 1], tolerance)
    return left[:-1] + douglas_peucker(path[pivot:], tolerance)
