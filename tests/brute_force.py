"""Brute-force reference implementations of the algorithms that have no reference SQL query."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def connected_components(edges: Iterable[tuple]) -> list[set]:
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [set(edge).union(*overlapping)]
    return components


def page_rank(nodes: Iterable, weights: dict[tuple, int]) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(node_index)
    ranks = np.full(len(node_index), 1 / len(node_index))
    for _ in range(300):
        ranks = ranks @ transition_matrix
    return dict(zip(node_index, ranks, strict=True))


def success_probability(transition_counts: Counter, blocked=None) -> float:
    """Return the probability of reaching 'success' from 'start' in the Markov chain given by `transition_counts`."""
    outgoing_counts = Counter()
    for (source, _), count in transition_counts.items():
        outgoing_counts[source] += count
    mass, success_mass = {"start": 1.0}, 0.0
    while sum(mass.values()) > 1e-14:
        next_mass = defaultdict(float)
        for (source, target), count in transition_counts.items():
            if target != blocked:
                next_mass[target] += (
                    mass.get(source, 0.0) * count / outgoing_counts[source]
                )
        mass = next_mass
        success_mass = success_mass + next_mass["success"]
    return success_mass


def rake(cell_counts: dict[tuple, int], passes: int) -> dict[tuple, float]:
    """Compute raking (iterative proportional fitting) weights for counts keyed by advertiser, gender and income."""
    weights = dict.fromkeys(cell_counts, 1.0)
    total_rows = sum(cell_counts.values())
    marginal_counts = [Counter(), Counter(), Counter()]
    for cell, count in cell_counts.items():
        for counter, value in zip(marginal_counts, cell, strict=True):
            counter[value] += count
    for margin in [1, 2] * passes:
        weighted_totals = Counter()
        for cell, count in cell_counts.items():
            weighted_totals[cell[0], cell[margin]] += count * weights[cell]
        for cell in cell_counts:
            target = (
                marginal_counts[margin][cell[margin]]
                / total_rows
                * marginal_counts[0][cell[0]]
            )
            weights[cell] *= target / weighted_totals[cell[0], cell[margin]]
    return weights
