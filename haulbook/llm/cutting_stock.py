"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. The linear program minimizes the number of bins
whose patterns sum to the histogram. It starts from greedy patterns and generates better ones by solving a
knapsack problem over the dual prices. Runtime depends on the number of distinct sizes, not the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

OPTIMALITY_GAP = 1e-6
MAX_PIVOTS = 4000
PIVOTS_PER_PRICING = 16
TOLERANCE = 1e-9

Pattern = tuple[int, ...]


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins per pattern (a tuple of item sizes) that meets the demand exactly."""
    if not demand:
        return Counter()
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes])
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        if num_bins := min(
            max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min()
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += int(num_bins)
            remaining[:] -= num_bins * pattern

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, int(bin_count + 1e-6))
    for i in np.argsort(-(bin_counts % 1), kind="stable"):
        allocate_bins(patterns[i], int(bin_counts[i] % 1 > 1e-6))
    while remaining.any():
        allocate_bins(_fill_largest_first(sizes, remaining, capacity), remaining.max())
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and their fractional bin counts, within `OPTIMALITY_GAP` of the optimum.

    This uses the revised simplex method. Every basis is feasible, so reaching `MAX_PIVOTS` only adds padding.
    """
    # Perturb the demand slightly so that the simplex method doesn't stall on degenerate bases.
    demand_shares = (
        demand
        / demand.sum()
        * (1 + 1e-7 * np.random.RandomState(0).random_sample(len(sizes)))
    )
    patterns = _build_greedy_basis(sizes, demand_shares, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    solution = basis_inverse @ demand_shares
    prices = basis_inverse.sum(axis=0)
    lower_bound = demand_shares @ sizes / capacity
    num_pivots = 0

    while num_pivots < MAX_PIVOTS:
        candidates = _price_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (candidates @ prices).max())
        if solution.sum() <= (1 + OPTIMALITY_GAP) * lower_bound:
            break
        for _ in range(PIVOTS_PER_PRICING):
            entering = candidates[(candidates @ prices).argmax()]
            if entering @ prices <= 1 + TOLERANCE:
                break
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            leaving = np.where(
                direction > TOLERANCE,
                solution / np.maximum(direction, TOLERANCE),
                np.inf,
            ).argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            prices -= (entering @ prices - 1) * pivot_row
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            patterns[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
            num_pivots += 1
    return patterns, np.maximum(basis_inverse @ demand, 0)


def _build_greedy_basis(
    sizes: np.ndarray, demand_shares: np.ndarray, capacity: int
) -> np.ndarray:
    """Build the initial basis by applying each greedy pattern until one of its sizes is exhausted.

    This yields as many linearly independent patterns as there are sizes.
    """
    patterns = []
    remaining = demand_shares.copy()
    is_active = np.ones(len(sizes), bool)
    while is_active.any():
        patterns.append(_fill_largest_first(sizes, is_active * capacity, capacity))
        ratios = np.where(
            patterns[-1] > 0, remaining / np.maximum(patterns[-1], 1), np.inf
        )
        remaining -= ratios.min() * patterns[-1]
        is_active[ratios.argmin()] = False
    return np.array(patterns)


def _price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    price_by_size = np.zeros(capacity + 1)
    index_by_size = np.full(capacity + 1, len(sizes))
    positive_indices = np.flatnonzero(prices > 0)
    price_by_size[sizes[positive_indices]], index_by_size[sizes[positive_indices]] = (
        prices[positive_indices],
        positive_indices,
    )
    # The extra column is a slack item that absorbs unused capacity.
    best_pattern = np.zeros((capacity + 1, len(sizes) + 1))
    for bin_size in range(1, capacity + 1):
        candidate_values = best_value[:bin_size] + price_by_size[bin_size:0:-1]
        remainder = candidate_values.argmax()
        best_value[bin_size], best_pattern[bin_size] = (
            candidate_values[remainder],
            best_pattern[remainder],
        )
        best_pattern[bin_size, index_by_size[bin_size - remainder]] += 1
    return best_pattern[capacity - sizes, :-1] + np.eye(len(sizes))


def _fill_largest_first(
    sizes: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    for i in np.flatnonzero(available):
        pattern[i] = min(available[i], remaining_capacity // sizes[i])
        remaining_capacity -= pattern[i] * sizes[i]
    return pattern
