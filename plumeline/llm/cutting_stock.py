"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so problem size depends only on the capacity, not on the
corpus size. The solver stores a few square matrices with one row per distinct length.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from itertools import cycle

import numpy as np

# Maps each piece length to the number of such pieces packed into one sequence.
Pattern = dict[int, int]

_EPSILON = 1e-7
# Number of pricing rounds whose patterns stay in the column pool. The basis inverse accumulates
# rounding errors, so it is recomputed at the same interval.
_MAX_CACHED_PRICINGS = 20


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-3
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that cover every piece exactly once.

    The LP solution is rounded down, then rounded up by descending fractional part while enough
    pieces remain. The few leftover pieces are packed greedily, longest first.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[length] for length in lengths.tolist()], np.int64)
    if not len(lengths):
        return []
    # Rounding adds about two sequences, so the LP does not need a tighter optimality gap.
    gap = max(gap, 2 * capacity / (lengths @ demand))
    patterns, amounts = solve_relaxation(lengths, demand, capacity, gap)
    floor_counts = np.floor(amounts + _EPSILON).astype(np.int64)
    fractions = amounts - floor_counts
    round_ups = [
        (patterns[row], 1)
        for row in np.argsort(-fractions)
        if fractions[row] > _EPSILON
    ]
    plan: Counter[tuple[tuple[int, int], ...]] = Counter()

    def add_pattern(pattern: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(pattern)
        if (count := int(min(max_count, *(demand[nonzero] // pattern[nonzero])))) > 0:
            demand[nonzero] -= count * pattern[nonzero]
            plan[
                tuple(zip(lengths[nonzero].tolist(), pattern[nonzero].tolist()))
            ] += count

    for pattern, max_count in [*zip(patterns, floor_counts), *round_ups]:
        add_pattern(pattern, max_count)
    while demand.any():
        add_pattern(_fill_longest_first(lengths, demand, capacity), demand.max())
    return [(dict(pattern), count) for pattern, count in plan.items()]


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (as rows) and fractional amounts that meet demand in the fewest sequences.

    Uses the revised simplex method. The duals price each length, and a knapsack subproblem finds
    patterns with negative reduced cost. There is no iteration limit: the solver runs until it is
    within ``gap`` of a lower bound. Every intermediate basis is feasible.
    """
    basis, amounts = _build_initial_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    column_pool = deque(maxlen=_MAX_CACHED_PRICINGS)
    for slot in cycle(range(_MAX_CACHED_PRICINGS)):
        if not slot:
            inverse = np.linalg.inv(basis.T.astype(float))
        duals = inverse.sum(0)
        columns = np.array(list(_price_patterns(lengths, duals, capacity)))
        pattern_ids, length_ids = np.nonzero(columns)
        column_pool.append(
            (
                pattern_ids + slot * len(columns),
                length_ids,
                columns[pattern_ids, length_ids],
            )
        )
        pattern_ids, length_ids, counts = map(np.concatenate, zip(*column_pool))
        # Patterns of high-demand lengths can be used more often, so weight their gains higher.
        scarcity = np.bincount(pattern_ids, counts / demand[length_ids])
        lower_bound = max(lower_bound, amounts.sum() / (columns @ duals).max())
        for _ in range(len(lengths)):
            if amounts.sum() <= lower_bound * (1 + gap + _EPSILON):
                return basis, amounts
            gains = np.bincount(pattern_ids, counts * duals[length_ids]) - 1
            if gains.max() <= _EPSILON:
                break
            best_id = np.where(gains > _EPSILON, gains / scarcity, 0).argmax()
            entering = np.zeros(len(lengths), np.int64)
            entries = np.flatnonzero(pattern_ids == best_id)
            entering[length_ids[entries]] = counts[entries]
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            leaving = _pivot(inverse, amounts, direction)
            basis[leaving] = entering
            duals -= gains[best_id] * inverse[leaving]


def _pivot(inverse: np.ndarray, amounts: np.ndarray, direction: np.ndarray) -> int:
    """Pivot in place and return the leaving row. Ratio test ties go to the most stable pivot."""
    eligible = np.flatnonzero(direction > _EPSILON)
    leaving = eligible[((amounts[eligible] + _EPSILON) / direction[eligible]).argmin()]
    step = amounts[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    # Update rows in small blocks that fit in the CPU cache.
    for rows in np.array_split(affected_rows, len(affected_rows) // 16 + 1):
        inverse[rows] -= direction[rows, None] * pivot_row
    np.maximum(amounts - step * direction, 0, out=amounts)
    inverse[leaving], amounts[leaving] = pivot_row, step
    return leaving


def _price_patterns(
    lengths: np.ndarray, values: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Solve one unbounded knapsack and yield the highest-value pattern containing each length."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for remaining in range(lengths[0], capacity + 1):
        num_feasible = np.searchsorted(lengths, remaining, side="right")
        candidate_values = (
            best_value[remaining - lengths[:num_feasible]] + values[:num_feasible]
        )
        if candidate_values[best_piece := candidate_values.argmax()] > 0:
            best_value[remaining], last_piece[remaining] = (
                candidate_values[best_piece],
                best_piece,
            )
    for piece in range(len(lengths)):
        pattern = np.zeros(len(lengths), np.int64)
        remaining = capacity
        while piece >= 0:
            pattern[piece] += 1
            remaining -= lengths[piece]
            piece = last_piece[remaining]
        yield pattern


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feasible starting basis greedily.

    Each pattern exhausts a length that no later pattern uses, so they are linearly independent.
    """
    unmet_demand = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    patterns, amounts = [], []
    while is_active.any():
        supply = np.maximum(np.ceil(unmet_demand), 1).astype(np.int64) * is_active
        patterns.append(pattern := _fill_longest_first(lengths, supply, capacity))
        nonzero = np.flatnonzero(pattern)
        ratios = unmet_demand[nonzero] / pattern[nonzero]
        amounts.append(ratios.min())
        unmet_demand = np.maximum(unmet_demand - ratios.min() * pattern, 0)
        is_active[nonzero[ratios.argmin()]] = False
    return np.array(patterns), np.array(amounts)


def _fill_longest_first(
    lengths: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(candidates := np.flatnonzero((lengths <= capacity) & (supply > pattern))):
        piece = candidates[-1]
        pattern[piece] = min(supply[piece], capacity // lengths[piece])
        capacity -= pattern[piece] * lengths[piece]
    return pattern
