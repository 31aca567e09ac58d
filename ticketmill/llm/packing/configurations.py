"""The configuration LP for bin packing with few distinct sizes (Gilmore and Gomory, 1961).

A configuration specifies how many items of each size go in one bin. There are too many to
enumerate, so the solver uses column generation: each simplex iteration solves a knapsack problem
to find the best entering configuration.
"""

from __future__ import annotations

import numpy as np

# Larger capacities are scaled to coarser units, with item sizes rounded up.
_MAX_UNITS = 4096
_STEPS_PER_SIZE = 30
_RELATIVE_GAP = 1e-4
_EPSILON = 1e-9


def solve_fractional_bin_packing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and the bin counts that exactly satisfy ``demands``.

    ``sizes`` must be sorted ascending. Bin counts are fractional and their total is near-optimal.
    """
    unit = -(-capacity // _MAX_UNITS)
    capacity //= unit
    sizes = np.minimum(-(-sizes // unit), capacity)

    items_per_bin = capacity // sizes
    configurations = np.diag(items_per_bin)
    basis_inverse = np.diag(1 / items_per_bin)
    bin_counts = demands / items_per_bin
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        # The current bin total divided by the highest configuration price is a lower bound.
        if entering @ dual_prices <= 1 + max(_RELATIVE_GAP, 0.5 / bin_counts.sum()):
            break
        nonzero = np.flatnonzero(entering)
        direction = basis_inverse[:, nonzero] @ entering[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]

        step_size = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step_size * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        configurations[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step_size,
        )
    return configurations, bin_counts


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, using only sizes priced above all smaller sizes."""
    undominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1])) + _EPSILON
    )
    configuration = np.zeros(len(sizes), np.int64)
    sizes = sizes[undominated]
    prices = prices[undominated]

    # Negative capacities wrap around to the -inf padding, which marks them as infeasible.
    best_values = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    for start in range(sizes[0], capacity - sizes[0] + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity - sizes[0] + 1))
        feasible = slice(np.searchsorted(sizes, capacities[-1], "right"))
        best_values[capacities] = (
            best_values[capacities[:, None] - sizes[feasible]] + prices[feasible]
        ).max(axis=1)

    remaining_capacity = capacity
    while remaining_capacity >= sizes[0]:
        best_item = np.argmax(best_values[remaining_capacity - sizes] + prices)
        configuration[undominated[best_item]] += 1
        remaining_capacity -= sizes[best_item]
    return configuration
