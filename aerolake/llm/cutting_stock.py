"""Cutting-stock solver using column generation (Gilmore and Gomory) on a histogram of item sizes.

A pattern gives the number of items of each size in one bin. The linear program (LP) minimizes the number of
bins needed to meet demand. Its columns, the patterns, are too numerous to enumerate, so a knapsack pricing
subproblem generates them from the current dual prices. Runtime depends on the number of distinct sizes,
not the number of items.
"""

from collections import Counter

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_PRICING = 40


def plan_patterns(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    max_pricings: int = 300,
) -> list[tuple[tuple[int, ...], int]]:
    """Return (pattern, bin count) pairs that meet ``demand`` exactly. ``sizes`` must be in ascending order.

    The LP solution is rounded down, then rounded up where enough items remain for a full pattern. Leftover
    items are packed by first fit. See ``solve_relaxation`` for ``gap`` and ``max_pricings``.
    """
    patterns, usage = solve_relaxation(sizes, demand, capacity, gap, max_pricings)
    remaining = demand.astype(np.int64)
    plan = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        num_bins = min(
            max_bins, int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_bins > 0:
            remaining[:] -= num_bins * pattern
            plan[tuple(pattern.tolist())] += num_bins

    floored_usage = np.floor(usage + _TOLERANCE)
    for pattern, num_bins in zip(patterns, floored_usage):
        allocate_bins(pattern, int(num_bins))
    for index in np.argsort(floored_usage - usage, kind="stable"):
        if usage[index] - floored_usage[index] > _TOLERANCE:
            allocate_bins(patterns[index], 1)
    while remaining.any():
        allocate_bins(_first_fit(sizes, remaining, capacity), int(remaining.max()))
    return list(plan.items())


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float, max_pricings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex; return the basis patterns (one per row) and their fractional usage.

    Stops once the relative optimality gap is provably at most ``gap``, or after ``max_pricings`` pricing
    rounds. Every basis is feasible, so stopping early may use extra bins but never drops items.
    """
    if len(sizes) == 0:
        return np.zeros((0, 0), np.int64), np.zeros(0)
    # Perturb the demand slightly to avoid degenerate pivots, which stall the simplex method.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = demand @ sizes / capacity
    basis_inverse = np.linalg.inv(basis.T)
    usage = (basis_inverse @ demand).clip(0)
    for _ in range(max_pricings):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _find_best_patterns(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, usage.sum() / candidate_values.max())
        if usage.sum() <= lower_bound * (1 + gap):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            entering = candidates[candidate_values.argmax()]
            gain = candidate_values.max() - 1
            if gain <= _TOLERANCE:
                break
            items = np.flatnonzero(entering)
            direction = basis_inverse[:, items] @ entering[items]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            usage = (usage - step * direction).clip(0)
            basis[leaving], basis_inverse[leaving], usage[leaving] = (
                entering,
                pivot_row,
                step,
            )
            candidate_values -= gain * (candidates @ pivot_row)
    return basis, usage


def _find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack over all capacities."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    ):
        candidate_values = (
            values[subcapacity - sizes[:num_fitting]] + dual_prices[:num_fitting]
        )
        if num_fitting and candidate_values[item := candidate_values.argmax()] > 0:
            values[subcapacity], patterns[subcapacity] = (
                candidate_values[item],
                patterns[subcapacity - sizes[item]],
            )
            patterns[subcapacity, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis of first-fit patterns. Each exhausts one size, so the matrix is triangular."""
    remaining = demand.copy()
    available = np.full(len(sizes), capacity)
    basis = []
    while available.any():
        basis.append(pattern := _first_fit(sizes, available, capacity))
        items = np.flatnonzero(pattern)
        limiting_item = items[(remaining[items] / pattern[items]).argmin()]
        remaining -= remaining[limiting_item] / pattern[limiting_item] * pattern
        available[limiting_item] = 0
    return np.array(basis)


def _first_fit(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    """Return the pattern for one bin, filled greedily with available items in decreasing size order."""
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (available > pattern))
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], free_capacity // sizes[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern
