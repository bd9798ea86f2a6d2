"""The cutting-stock linear programme, solved by column generation (Gilmore and Gomory, 1961)."""

from __future__ import annotations

import numpy as np

# Stop once the relative optimality gap is within this tolerance.
_TOLERANCE = 1e-3
_PIVOTS_PER_SIZE = 50


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``demands[i]`` items of ``sizes[i]`` into the fewest bins, allowing fractional bins.

    ``sizes`` must be in ascending order. Returns the configurations, each a row of counts per size,
    and the number of bins using each. The revised simplex method starts from single-size bins and
    pivots in the configuration with the highest value at the current dual prices.
    """
    items_per_bin = capacity // sizes
    configurations = np.diag(items_per_bin)
    basis_inv = np.diag(1 / items_per_bin)
    bin_counts = demands / items_per_bin
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-9)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        configurations[leaving], basis_inv[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return configurations, bin_counts


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item count per size that maximizes the total price of one bin."""
    max_smaller_price = np.maximum.accumulate(np.append(0, prices[:-1]))
    candidates = np.flatnonzero(prices > max_smaller_price + 1e-12)
    best_value = np.zeros(capacity + 1)
    for size, price in zip(
        sizes[candidates].tolist(), prices[candidates].tolist(), strict=True
    ):
        while size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price

    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while len(candidates := candidates[sizes[candidates] <= remaining]):
        best_idx = candidates[
            np.argmax(prices[candidates] + best_value[remaining - sizes[candidates]])
        ]
        counts[best_idx] += 1
        remaining -= sizes[best_idx]
    return counts
