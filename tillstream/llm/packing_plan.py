"""Compute bin-packing patterns, and the number of sequences that use each, from a histogram of chunk lengths.

The configuration linear program (Gilmore and Gomory, 1961) has one variable per pattern that fits in a
sequence and requires the demand for every length to be covered. Its size depends only on the
capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-6
_TOLERANCES = (0.01, *[0.002] * 7)
_PADDING_TOLERANCE = 1e-4
_HIGHEST_OVERHEAD, _CORRECTION_RATE = 1.25, 0.15


def plan_packing(demand: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that pack exactly `demand[n]` chunks of each length n. The capacity is `len(demand) - 1`.

    Unless a plan has negligible padding, the LP is solved again with higher prices for lengths that
    packed poorly. After a bounded number of attempts, the plan with the fewest sequences is returned.
    """
    target_sequences = math.ceil(
        demand @ np.linspace(0, 1, len(demand)) * (1 + _PADDING_TOLERANCE)
    )
    plans, price_factors = [], np.ones(len(demand))
    for tolerance in _TOLERANCES:
        lp_solution = solve_relaxation(demand, price_factors, tolerance)
        plans.append(_best_fit_decreasing(*_round_solution(lp_solution, demand)))
        if plans[-1].total() <= target_sequences:
            break
        price_factors *= _compute_overheads(lp_solution, demand) ** _CORRECTION_RATE
    return min(plans, key=Counter.total)


def solve_relaxation(
    demand: np.ndarray,
    price_factors: np.ndarray | float = 1.0,
    tolerance: float = 0.01,
    step: float = 0.25,
) -> dict[Pattern, float]:
    """Compute a fractional cover of `demand` using multiplicative weights, in phases as in Fleischer (2000).

    Each length's initial price is the length times its price factor. Each phase prices patterns by solving
    a knapsack problem and adds those within `tolerance` of the best. An update covers at most a fraction
    `step` of any length's demand and lowers the covered lengths' prices accordingly, which prioritizes
    under-covered lengths. Each update takes a full step or exhausts some length, bounding the pattern count.
    """
    capacity = len(demand) - 1
    uncovered = demand.astype(float).tolist()
    step_limits = (step * demand).tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1) * price_factors, -np.inf)
    solution: Counter[Pattern] = Counter()
    threshold = math.inf
    while (active_lengths := np.flatnonzero(prices > 0)).size:
        best_values = _knapsack_values(prices)
        threshold = min(threshold, best_values[capacity]) * (1 - tolerance)
        for max_length in active_lengths[::-1].tolist():
            while pattern := _trace_pattern(threshold, max_length, prices, best_values):
                counts = Counter(pattern)
                amount = min(
                    min(step_limits[length], uncovered[length]) / count
                    for length, count in counts.items()
                )
                solution[pattern] += amount
                for length, count in counts.items():
                    uncovered[length] -= amount * count
                    prices[length] *= (1 - tolerance) ** (
                        amount * count / step_limits[length]
                    )
                    if uncovered[length] <= _EPSILON * step_limits[length]:
                        prices[length] = -np.inf
    return solution


def _knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the maximum total price for each capacity, solving the unbounded knapsack by dynamic programming."""
    best_values = np.zeros(len(prices))
    for length in np.flatnonzero(prices > 0).tolist():
        size, price = length, prices[length]
        # Skip lengths dominated by shorter ones. For the rest, repeated doubling covers any number of copies.
        if price > best_values[length]:
            while size < len(best_values):
                np.maximum(
                    best_values[size:],
                    best_values[:-size] + price,
                    out=best_values[size:],
                )
                size, price = 2 * size, 2 * price
    return best_values


def _trace_pattern(
    threshold: float, max_length: int, prices: np.ndarray, best_values: np.ndarray
) -> Pattern | None:
    """Trace the knapsack table for a pattern that starts with `max_length` and is worth at least `threshold`.

    Each step picks the longest length that can still reach the threshold, saving short chunks to fill gaps.
    """
    pattern = [max_length]
    space = len(best_values) - 1 - max_length
    deficit = threshold - prices[max_length]
    while (limit := min(space, pattern[-1])) and deficit <= best_values[space]:
        is_feasible = prices[limit:0:-1] + best_values[space - limit : space] >= deficit
        length = limit - int(is_feasible.argmax())
        if not is_feasible[limit - length]:
            break
        pattern.append(length)
        space = space - length
        deficit = deficit - prices[length]
    return tuple(pattern) if deficit <= 0 else None


def _compute_overheads(
    lp_solution: dict[Pattern, float], demand: np.ndarray
) -> np.ndarray:
    """Return the capacity used per token for each length, with each sequence's padding prorated across its chunks."""
    capacity = len(demand) - 1
    usage = np.zeros(len(demand))
    for pattern, amount in lp_solution.items():
        np.add.at(usage, list(pattern), amount * capacity / sum(pattern))
    return np.clip(usage / np.maximum(demand, 1), 1, _HIGHEST_OVERHEAD)


def _round_solution(
    lp_solution: dict[Pattern, float], demand: np.ndarray
) -> tuple[Counter[Pattern], list[int]]:
    """Round pattern counts to the nearest integer without exceeding demand. Also return the residual demand."""
    rounded: Counter[Pattern] = Counter()
    residual = demand.tolist()
    floors = [(pattern, int(amount)) for pattern, amount in lp_solution.items()]
    fractions = sorted(
        ((amount % 1, pattern) for pattern, amount in lp_solution.items()), reverse=True
    )
    round_ups = [(pattern, 1) for fraction, pattern in fractions if fraction >= 0.5]
    for pattern, requested in floors + round_ups:
        num_sequences = min(
            requested,
            *(residual[length] // count for length, count in Counter(pattern).items()),
        )
        rounded[pattern] += num_sequences
        for length in pattern:
            residual[length] -= num_sequences
    return +rounded, residual


def _best_fit_decreasing(
    rounded: dict[Pattern, int], residual: list[int]
) -> Counter[Pattern]:
    """Pack the residual chunks, longest first, into the smallest gaps that fit, opening new sequences as needed."""
    capacity = len(residual) - 1
    groups = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in rounded.items()
    )
    groups.append((capacity, (), sum(residual)))
    for length in range(capacity, 0, -1):
        remaining = residual[length]
        while remaining:
            space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            chunks_per_seq = min(space // length, remaining)
            num_filled = min(count, remaining // chunks_per_seq)
            insort(
                groups,
                (
                    space - chunks_per_seq * length,
                    pattern + (length,) * chunks_per_seq,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (space, pattern, count - num_filled))
            remaining -= chunks_per_seq * num_filled
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in groups:
        if pattern:
            plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
