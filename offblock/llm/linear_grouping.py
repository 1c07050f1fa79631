"""Histogram-based bin packing with linear grouping (Fernandez de la Vega and Lueker, 1981).

All steps operate on counts of identical items, so time and memory depend on the capacity and the
number of groups rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np

# The linear programme (LP) is considered solved once provably within this relative optimality gap.
_OPTIMALITY_GAP = 1e-4
# Larger capacities are quantized to at most this many steps for the LP, rounding sizes up.
_SIZE_STEPS = 2048


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` shared by ``count`` sequences."""

    lengths: tuple[int, ...]
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[PackingPattern]:
    """Compute packing patterns for a histogram that maps piece length to piece count.

    Pieces longer than ``small_share`` of the capacity are sorted into ``num_groups`` groups of
    equal cardinality and rounded up to their group's maximum length. With few distinct sizes,
    choosing the best mix of configurations is a small LP. Its solution is rounded down to whole
    sequences and filled with the actual pieces. Leftover pieces, followed by the small ones, are
    packed with best-fit decreasing.
    """
    remaining = Counter(histogram)
    large_lengths = [
        size
        for size in sorted(remaining, reverse=True)
        if small_share < size / capacity < 1
    ]
    step = -(-capacity // _SIZE_STEPS)
    groups = _group({length: remaining[length] for length in large_lengths}, num_groups)
    sizes = np.array(
        [min(-(-max(group) // step), capacity // step) for group in groups]
    )
    demand = np.array([group.total() for group in groups])

    patterns = []
    for configuration, count in _solve_configuration_lp(
        sizes, demand, capacity // step
    ):
        slots = [slot for slot in zip(groups, configuration, strict=True) if slot[1]]
        patterns += _fill_slots(slots, count)
    for pattern in patterns:
        for length in pattern.lengths:
            remaining[length] -= pattern.count
    return _pack_best_fit_decreasing(patterns, +remaining, capacity)


def _group(descending_histogram: Mapping[int, int], num_groups: int) -> list[Counter]:
    """Split a histogram into equal-cardinality groups, merging those with the same rounded size."""
    cardinality = -(-sum(descending_histogram.values()) // num_groups)
    groups, free_slots = [], 0
    for length, count in descending_histogram.items():
        if fill_count := min(free_slots, count):
            groups[-1][length] = fill_count
        if count > fill_count:
            groups.append(Counter({length: count - fill_count}))
        free_slots = (free_slots - count) % cardinality
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the LP and yield each configuration's slots per size and rounded-down sequence count.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands: equal values make most pivots degenerate, which can cause cycling.
    perturbed_demand = demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    # Bias the prices by a multiple of the sizes to generate zero-waste configurations first.
    for bias in (64 * sizes / capacity, 0):
        while True:
            prices = inverse.sum(axis=0)
            candidates = _solve_pricing_knapsack(sizes, prices + bias, capacity)
            candidates = candidates[candidates @ prices > 1 + _OPTIMALITY_GAP]
            if not len(candidates):
                break
            inverse = _pivot_basis(basis, inverse, candidates, perturbed_demand)
    for configuration, amount in zip(basis, inverse @ demand, strict=True):
        yield configuration.tolist(), int(amount + 1e-6)


def _pivot_basis(
    basis: np.ndarray, inverse: np.ndarray, candidates: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Pivot improving candidates into ``basis``, steepest edge first, and return its inverse."""
    tableau = np.column_stack([inverse, inverse @ candidates.T, inverse @ demand])
    directions = tableau[:, len(inverse) : -1]
    amounts = tableau[:, -1]
    while (savings := directions.sum(axis=0) - 1 - _OPTIMALITY_GAP / 2).max() > 0:
        entering = np.argmax(
            savings / np.sqrt(1 + np.einsum("ij,ij->j", directions, directions))
        )
        direction = directions[:, entering].copy()
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            np.argmin(amounts[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = tableau[leaving] / direction[leaving]
        tableau -= np.outer(direction, pivot_row)
        tableau[leaving], basis[leaving] = pivot_row, candidates[entering]
    return tableau[:, : len(inverse)]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a knapsack to find, for each size, the highest-priced configuration containing it."""
    # best[c] is the highest total price within capacity c; negative indices map to -inf.
    best = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    choice = np.zeros(capacity + 1, int)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        residuals = np.arange(start, min(start + sizes.min(), capacity + 1))
        options = best[residuals[:, None] - sizes] + prices
        best[residuals], choice[residuals] = options.max(
            axis=1, initial=0
        ), options.argmax(axis=1)
    configurations = np.eye(len(sizes), dtype=int)
    residuals = capacity - sizes
    while len(unfilled := np.flatnonzero(best[residuals] > 0)):
        chosen = choice[residuals[unfilled]]
        configurations[unfilled, chosen] += 1
        residuals[unfilled] -= sizes[chosen]
    return configurations


def _fill_slots(
    slots: list[tuple[Counter, int]], count: int
) -> Iterator[PackingPattern]:
    """Fill the slots of up to ``count`` sequences, consuming each group's longest pieces first."""
    while count > 0 and any(group for group, _ in slots):
        picks = [
            (group, Counter(islice(group.elements(), per_sequence)))
            for group, per_sequence in slots
        ]
        repeats = min(
            count, *(group[n] // pick[n] for group, pick in picks for n in pick)
        )
        for group, pick in picks:
            group -= {
                length: per_sequence * repeats for length, per_sequence in pick.items()
            }
        count -= repeats
        yield PackingPattern(
            tuple(length for _, pick in picks for length in pick.elements()), repeats
        )


def _pack_best_fit_decreasing(
    patterns: list[PackingPattern], remaining: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can still fit it."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    empty_pattern = PackingPattern((), sum(remaining.values()))
    patterns = sorted([*patterns, empty_pattern], key=free_space)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            pattern = patterns.pop(bisect_left(patterns, length, key=free_space))
            # A sequence remains the best fit for pieces of this length until no more fit.
            per_sequence = min(free_space(pattern) // length, count)
            num_filled = min(pattern.count, count // per_sequence)
            insort(
                patterns,
                PackingPattern(pattern.lengths + (length,) * per_sequence, num_filled),
                key=free_space,
            )
            if num_filled < pattern.count:
                insort(
                    patterns,
                    PackingPattern(pattern.lengths, pattern.count - num_filled),
                    key=free_space,
                )
            count -= num_filled * per_sequence
    return [pattern for pattern in patterns if pattern.lengths]
