"""Plan sequence packing from a histogram of piece lengths, as a cutting stock problem.

A configuration is a multiset of lengths that fits in one sequence. The LP relaxation (Gilmore and
Gomory, 1961) minimizes the fractional number of sequences that cover the demand for every length.
It is solved by multiplicative weights: the price of a length rises while its demand is unmet, and
a knapsack subproblem finds the highest-value configurations at those prices. The running time
depends only on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, floor, inf

import numpy as np

type Configuration = tuple[int, ...]

# Round the solution after each sweep, until a plan is provably within OPTIMALITY_GAP of optimal.
MAX_SWEEPS = 8
PRICINGS_PER_SWEEP = 20
STEPS_PER_PRICING = 20
OPTIMALITY_GAP = 5e-5
_PRICE_RATE = 0.1
_CHEAPEST, _TINY = 1e-4, 1e-12
# A configuration starts at _ENTRY_SHARE of a length's demand and is pruned below _EXIT_SHARE.
_ENTRY_SHARE, _EXIT_SHARE = 0.02, 1e-3


@dataclass(frozen=True)
class Relaxation:
    """Fractional configuration amounts and a lower bound on the number of sequences."""

    amounts: dict[Configuration, float]
    lower_bound: int


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return integer configuration counts that pack exactly `demand[n]` pieces of each length n.

    The capacity is the last index of `demand`.
    """
    best_plan, min_sequences = {}, inf
    for relaxation in islice(iter_relaxations(demand), MAX_SWEEPS):
        plan = _round_solution(relaxation.amounts, demand)
        if sum(plan.values()) < min_sequences:
            best_plan = plan
            min_sequences = sum(plan.values())
        # Allow a few sequences of rounding overhead, which further sweeps would not remove.
        if min_sequences <= (1 + OPTIMALITY_GAP) * relaxation.lower_bound + 3:
            break
    return best_plan


def iter_relaxations(demand: np.ndarray) -> Iterator[Relaxation]:
    """Yield the LP solution after each sweep, or nothing if there is no demand."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.arange(capacity + 1) / capacity
    amounts = {}
    lower_bound = 0.0
    while len(lengths):
        for _ in range(PRICINGS_PER_SWEEP):
            best_values, best_configs = _solve_knapsack(lengths, prices)
            lower_bound = max(lower_bound, prices @ demand / best_values[capacity])
            new_amounts = {}
            # Add the best configuration containing each length if its value is about 1 or more.
            for length in lengths.tolist():
                if (
                    not amounts
                    or prices[length] + best_values[capacity - length]
                    > 1 - OPTIMALITY_GAP
                ):
                    config = tuple(
                        sorted((length, *best_configs[capacity - length]), reverse=True)
                    )
                    new_amounts[config] = (
                        _ENTRY_SHARE * demand[list(config)].min() / len(config)
                    )
            amounts, prices = _update_weights(new_amounts | amounts, prices, demand)
        yield Relaxation(amounts, ceil(lower_bound * (1 - _TINY)))


def _round_solution(
    amounts: dict[Configuration, float], demand: np.ndarray
) -> dict[Configuration, int]:
    """Round down, then to nearest, without exceeding demand. Pack the remainder with best fit."""
    remaining, plan = demand.copy(), Counter()
    for round_func in (floor, round):
        for config, amount in sorted(amounts.items(), reverse=True):
            if shortfall := round_func(amount) - plan[config]:
                lengths, multiplicities = np.unique(config, return_counts=True)
                count = min(
                    shortfall, int((remaining[lengths] // multiplicities).min())
                )
                plan[config] += count
                remaining[lengths] -= count * multiplicities
    return _pack_best_fit_decreasing(+plan, remaining)


def _solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, list[Configuration]]:
    """Return the optimal unbounded knapsack value and configuration for every capacity."""
    best_values = np.zeros(len(prices))
    best_configs = [()] * len(prices)
    piece_values = prices[lengths]
    num_fitting = lengths.searchsorted(np.arange(len(prices)), "right")
    for capacity in range(lengths[0], len(prices)):
        totals = (
            piece_values[: num_fitting[capacity]]
            + best_values[capacity - lengths[: num_fitting[capacity]]]
        )
        # Break ties in favor of the longest piece, leaving short pieces to fill small gaps.
        best_index = np.flatnonzero(totals >= totals.max() - 1e-12)[-1]
        best_values[capacity] = totals[best_index]
        best_configs[capacity] = (
            int(lengths[best_index]),
            *best_configs[capacity - lengths[best_index]],
        )
    return best_values, best_configs


def _update_weights(
    amounts: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Scale amounts by configuration value, and prices by the ratio of demand to coverage."""
    weights = np.fromiter(amounts.values(), float)
    sizes = np.fromiter(map(len, amounts), int)
    config_indices = np.repeat(np.arange(len(sizes)), sizes)
    piece_lengths = np.concatenate(list(amounts))
    # Cap each price at 1 / (number of pieces of that length that fit in one sequence).
    max_prices = 1 / ((len(demand) - 1) // np.arange(len(demand)).clip(1))
    for _ in range(STEPS_PER_PRICING):
        coverage = np.bincount(piece_lengths, weights[config_indices], len(demand))
        demand_ratio = (demand / np.maximum(coverage, _TINY)).clip(0.5, 2)
        weights = np.maximum(
            weights
            * np.bincount(config_indices, (prices * demand_ratio)[piece_lengths]),
            _TINY,
        )
        prices = (prices * demand_ratio**_PRICE_RATE).clip(
            _CHEAPEST * max_prices, max_prices
        )
    demand_shares = np.bincount(
        config_indices, weights[config_indices] / demand[piece_lengths]
    )
    weights[demand_shares < _EXIT_SHARE] = 0
    active_amounts = {
        config: weight for config, weight in zip(amounts, weights.tolist()) if weight
    }
    return active_amounts, prices


def _pack_best_fit_decreasing(
    plan: Counter, remaining: np.ndarray
) -> dict[Configuration, int]:
    """Pack the remaining pieces, longest first, into the smallest fitting gaps or new sequences."""
    capacity = len(remaining) - 1
    configs_by_gap = [[] for _ in remaining]
    for config, count in [*plan.items(), ((), int(remaining.sum()))]:
        configs_by_gap[capacity - sum(config)].append((config, count))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pending = int(remaining[length])
        while num_pending:
            gap = next(
                gap for gap in range(length, capacity + 1) if configs_by_gap[gap]
            )
            config, count = configs_by_gap[gap].pop()
            pieces_per_sequence = min(gap // length, num_pending)
            num_filled = min(count, num_pending // pieces_per_sequence)
            if num_filled < count:
                configs_by_gap[gap].append((config, count - num_filled))
            configs_by_gap[gap - pieces_per_sequence * length].append(
                (config + (length,) * pieces_per_sequence, num_filled)
            )
            num_pending -= pieces_per_sequence * num_filled
    result = Counter()
    for config, count in (
        entry for entries in configs_by_gap[:capacity] for entry in entries
    ):
        result[tuple(sorted(config, reverse=True))] += count
    return dict(result)
