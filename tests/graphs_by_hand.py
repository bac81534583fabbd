"""Naive reference implementations of the graph algorithms, for small graphs."""

import numpy as np


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def reference_page_rank(size, edges):
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[target, source] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )
    return list(enumerate(scores.tolist()))
