"""Plan which segment lengths to pack together, using only the length histogram.

This is the non-negative least-squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and plan size depend on the window size, not on the number of segments.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

MAX_PACKING_DEPTH = 3
NUM_BINS = 256


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each holding `contents[length]` segments of each length."""

    contents: Counter
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = MAX_PACKING_DEPTH, bins: int = NUM_BINS
) -> list[PackingPattern]:
    """Return patterns packing exactly `histogram[length]` segments per length into `len(histogram) - 1` tokens each."""
    remaining = histogram.astype(np.int64)
    return _pack_greedily(fit_least_squares_patterns(remaining, depth, bins), remaining)


def fit_least_squares_patterns(
    remaining: np.ndarray, depth: int, bins: int
) -> list[PackingPattern]:
    """Fit patterns of at most `depth` segments to the `remaining` histogram and subtract them from it in place.

    Lengths are quantized into `bins` bins. Each combination of bins that fills the window is a design matrix column.
    The repeat counts of the columns are fitted to the histogram, rounded, and filled from the available lengths.
    """
    window = len(remaining) - 1
    bins = min(bins, window)
    bin_by_length = np.rint(np.arange(window + 1) * bins / window).astype(int)
    lengths_by_bin = [
        np.flatnonzero(bin_by_length == bin_id)[::-1].tolist()
        for bin_id in range(bins + 1)
    ]
    combinations = list(iter_integer_partitions(bins, depth, bins))
    design_matrix = np.array(
        [np.bincount(bin_ids, minlength=bins + 1)[1:] for bin_ids in combinations],
        np.float64,
    ).T
    solution = nonnegative_least_squares(
        design_matrix, np.bincount(bin_by_length, remaining)[1:]
    )

    patterns = []
    for bin_ids, pending_repeats in zip(
        combinations, np.rint(solution).astype(np.int64).tolist(), strict=True
    ):
        while pending_repeats and (
            length_counts := _select_best_fit_lengths(
                [lengths_by_bin[bin_id] for bin_id in bin_ids],
                remaining,
                window // bins // 2,
            )
        ):
            repeats = min(
                pending_repeats,
                *(
                    int(remaining[length]) // count
                    for length, count in length_counts.items()
                ),
            )
            for length, count in length_counts.items():
                remaining[length] -= count * repeats
            patterns.append(PackingPattern(length_counts, repeats))
            pending_repeats -= repeats
    return patterns


def iter_integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of `total` into at most `depth` non-increasing parts, each at most `max_part`."""
    if not total:
        yield ()
    elif depth:
        for first in range(min(total, max_part), math.ceil(total / depth) - 1, -1):
            yield from (
                (first, *rest)
                for rest in iter_integer_partitions(total - first, depth - 1, first)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises `||matrix @ x - target||`, using the Lawson-Hanson active-set method.

    The solution has at most `len(target)` nonzero entries, so rounding it introduces little error.
    """
    support, values = np.empty(0, int), np.empty(0)
    tolerance = 1e-9 * max(1.0, target.max())
    for _ in range(10 * len(target)):
        neg_grad = (target - matrix[:, support] @ values) @ matrix
        neg_grad[support] = 0
        if neg_grad.max() <= tolerance:
            break
        support = np.append(support, neg_grad.argmax())
        values = np.append(values, 0.0)
        while True:
            submatrix = matrix[:, support]
            unconstrained = np.linalg.solve(
                submatrix.T @ submatrix + 1e-12 * np.eye(len(support)),
                target @ submatrix,
            )
            if (unconstrained > 0).all():
                break
            step_limits = np.where(
                unconstrained > 0,
                np.inf,
                values / np.maximum(values - unconstrained, 1e-30),
            )
            values = values + step_limits.min() * (unconstrained - values)
            support = support[step_limits > step_limits.min()]
            values = values[step_limits > step_limits.min()]
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[support] = values
    return solution


def _select_best_fit_lengths(
    candidates: list[list[int]], remaining: np.ndarray, max_padding: int
) -> Counter | None:
    """Pick one available length per candidate list to minimise padding. Return None if none fit within `max_padding`."""
    available = [
        [length for length in lengths if remaining[length]] for lengths in candidates
    ]
    feasible = (
        lengths
        for lengths in product(*available)
        if 0 <= len(remaining) - 1 - sum(lengths) <= max_padding
    )
    for length_counts in map(Counter, sorted(feasible, key=sum, reverse=True)):
        if all(remaining[length] >= count for length, count in length_counts.items()):
            return length_counts
    return None


def _pack_greedily(
    patterns: list[PackingPattern], remaining: np.ndarray
) -> list[PackingPattern]:
    """Add the `remaining` segments to the plan using best-fit decreasing bin packing."""
    window = len(remaining) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in remaining]
    for pattern in patterns:
        by_free_space[window - sum(pattern.contents.elements())].append(pattern)
    by_free_space[window].append(PackingPattern(Counter(), int(remaining.sum())))

    for length in range(window, 0, -1):
        count, free_space = int(remaining[length]), length
        while count:
            while not by_free_space[free_space]:
                free_space += 1
            length_counts, repeats = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, count)
            num_extended = min(repeats, count // per_sequence)
            if num_extended < repeats:
                by_free_space[free_space].append(
                    PackingPattern(length_counts, repeats - num_extended)
                )
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern(
                    length_counts + Counter({length: per_sequence}), num_extended
                )
            )
            count -= num_extended * per_sequence
    return [pattern for bucket in by_free_space[:window] for pattern in bucket]
