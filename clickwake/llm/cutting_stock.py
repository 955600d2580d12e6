"""Solve the cutting-stock problem by column generation, following Gilmore and Gomory (1961).

The input is a histogram of sizes, so the running time depends on the bin capacity and not on the
number of items. A pattern gives the number of items of each size in one bin.
"""

from itertools import count

import numpy as np

_EPSILON = 1e-7
# The LP solver stops once the proven optimality gap is within either tolerance: relative, or absolute in bins.
_RELATIVE_GAP = 2e-4
_ABSOLUTE_GAP = 0.5
_PRICINGS_PER_INVERSION = 8


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that exactly meet the demand for each size. Sizes must be distinct.

    The LP solution is rounded down. The residual is less than one bin per size, however large the
    demand is, and is packed one bin at a time.
    """
    if not len(sizes):
        return []
    patterns, bin_counts = solve_lp_relaxation(sizes, demand, capacity)
    plan = []
    remaining_demand = demand.astype(np.int64)
    for pattern, fractional_bins in zip(patterns.T, bin_counts):
        if num_bins := int(
            min(
                fractional_bins,
                (remaining_demand[pattern > 0] // pattern[pattern > 0]).min(),
            )
        ):
            plan.append((pattern, num_bins))
            remaining_demand -= num_bins * pattern
    while remaining_demand.any():
        pattern = _find_fullest_bin(sizes, remaining_demand, capacity)
        plan.append((pattern, 1))
        remaining_demand -= pattern
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the number of bins, returning the patterns as columns and their fractional bin counts.

    Uses the revised simplex method. The dual values price the sizes, and a knapsack subproblem finds
    patterns with negative reduced cost. Dividing the objective by the best pattern's value gives a
    lower bound (Farley, 1990), as does dividing the total size by the capacity.
    """
    # Randomly perturb the demand to keep the simplex method from cycling among degenerate bases.
    demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(demand)) * max(
        1, demand.max() / 1e6
    )
    basis = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for iteration in count():
        # Pivots update the inverse incrementally. Recompute it periodically to clear accumulated rounding error.
        if iteration % _PRICINGS_PER_INVERSION == 0:
            inverse = _invert_matrix(basis)
        bin_counts = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (candidates @ prices).max())
        if bin_counts.sum() - lower_bound <= max(
            _ABSOLUTE_GAP, _RELATIVE_GAP * lower_bound
        ):
            return basis.astype(np.int64), bin_counts
        _pivot_into_basis(candidates, basis, inverse, bin_counts)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return one row per size: the highest-value pattern containing that size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for subcapacity in range(1, capacity + 1):
        candidate_values = best_value[:subcapacity] + price_by_size[subcapacity:0:-1]
        remainder = candidate_values.argmax()
        best_value[subcapacity], last_size[subcapacity] = (
            candidate_values[remainder],
            subcapacity - remainder,
        )

    # A size with a zero price represents unused capacity.
    counts = np.zeros((len(sizes), capacity + 1))
    remaining_capacities = capacity - sizes
    while remaining_capacities.any():
        selected_sizes = last_size[remaining_capacities]
        counts[np.arange(len(sizes)), selected_sizes] += (
            price_by_size[selected_sizes] > 0
        )
        remaining_capacities = remaining_capacities - selected_sizes
    return counts[:, sizes] + np.eye(len(sizes))


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial simplex basis by filling bins largest size first, using each pattern until a size runs out."""
    basis = np.zeros((len(sizes), len(sizes)))
    remaining_demand = demand.copy()
    available_sizes = sizes.copy()
    for pattern in basis.T:
        remaining_capacity = capacity
        while (
            fitting_sizes := np.where(
                available_sizes <= remaining_capacity, available_sizes, 0
            )
        ).any():
            largest_index = fitting_sizes.argmax()
            pattern[largest_index], remaining_capacity = divmod(
                remaining_capacity, sizes[largest_index]
            )
        size_indices = np.flatnonzero(pattern)
        max_bins = remaining_demand[size_indices] / pattern[size_indices]
        remaining_demand -= max_bins.min() * pattern
        available_sizes[size_indices[max_bins.argmin()]] = 0
    return basis


def _invert_matrix(basis: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination. ``np.linalg.inv`` can deadlock in a process that has forked, as PySpark's has."""
    augmented = np.hstack([basis, np.eye(len(basis))])
    for column in range(len(basis)):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        augmented[[column, pivot]] = augmented[[pivot, column]]
        pivot_row = augmented[column] / augmented[column, column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, len(basis) :].copy()


def _pivot_into_basis(
    candidates: np.ndarray,
    basis: np.ndarray,
    inverse: np.ndarray,
    bin_counts: np.ndarray,
) -> None:
    """Pivot candidate patterns into the basis, in place, while doing so reduces the number of bins."""
    prices = inverse.sum(axis=0)
    for _ in range(len(candidates)):
        savings = candidates @ prices - 1
        entering = savings.argmax()
        if savings[entering] <= _EPSILON:
            return
        size_indices = np.flatnonzero(candidates[entering])
        direction = inverse[:, size_indices] @ candidates[entering, size_indices]
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
        ]

        step_size = bin_counts[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        np.maximum(bin_counts - step_size * direction, 0, out=bin_counts)
        inverse[leaving], bin_counts[leaving], basis[:, leaving] = (
            pivot_row,
            step_size,
            candidates[entering],
        )
        prices -= savings[entering] * pivot_row


def _find_fullest_bin(
    sizes: np.ndarray, remaining_demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern containing the largest remaining item, using subset sum and preferring large items."""
    descending_order = np.argsort(-sizes)
    largest_item, *other_items = np.repeat(
        descending_order,
        np.minimum(remaining_demand, capacity // sizes)[descending_order],
    ).tolist()
    remaining_capacity = capacity - int(sizes[largest_item])
    # Each entry is a bitset: bit n is set if a subset of the items processed so far sums to n.
    reachable_sums = [1]
    for item in other_items:
        if reachable_sums[-1] >> remaining_capacity:
            break
        reachable_sums.append(
            (reachable_sums[-1] | reachable_sums[-1] << int(sizes[item]))
            & (2 << remaining_capacity) - 1
        )

    selected_items = [largest_item]
    target = reachable_sums.pop().bit_length() - 1
    for item, sums_without_item in reversed(list(zip(other_items, reachable_sums))):
        if not sums_without_item >> target & 1:
            selected_items.append(item)
            target -= int(sizes[item])
    return np.bincount(selected_items, minlength=len(sizes))
