"""Brute-force reference implementations of the iterative algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from statistics import mean, stdev

Edge = tuple[Hashable, Hashable]


def find_outliers_iteratively(
    values: Sequence[float], passes: int
) -> Iterator[tuple[float, int, float]]:
    """Yield ``(value, pass_no, z_score)`` for each outlier, removing outliers after each pass."""
    for pass_no in range(1, passes + 1):
        if len(set(values)) < 2:
            return
        avg, stddev = mean(values), stdev(values)
        scored = [(value, pass_no, (value - avg) / stddev) for value in values]
        yield from (row for row in scored if abs(row[2]) > 3)
        values = [value for value, _, z_score in scored if abs(z_score) <= 3]


def components(edges: Iterable[Edge]) -> set[frozenset]:
    """Return the connected components that have at least two nodes."""
    by_node = {}
    for source, target in edges:
        merged = by_node.get(source, frozenset([source])) | by_node.get(
            target, {target}
        )
        by_node.update(dict.fromkeys(merged, merged))
    return {component for component in by_node.values() if len(component) > 1}


def pagerank(
    edges: Sequence[Edge], damping: float, iterations: int
) -> dict[Hashable, float]:
    """Return each node's PageRank, weighting edges by their number of occurrences."""
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contribs = defaultdict(float)
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {
            node: (1 - damping + damping * dangling_mass) / len(nodes)
            + damping * contribs[node]
            for node in nodes
        }
    return scores
