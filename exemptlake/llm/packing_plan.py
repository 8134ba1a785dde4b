"""Plan sequence packing from a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of piece lengths that fits in one sequence. The LP chooses how many
times to use each configuration to cover all pieces with the fewest sequences (Gilmore and Gomory,
1961). It is solved by multiplicative weights: each length has a dual price, and a configuration's
usage grows with the total price of its pieces. A price is scaled up while its length is
under-covered and down while it is over-covered. A knapsack solver finds the highest-value
configurations.

The ``demand`` histogram holds the number of pieces of each length from 0 to the capacity. Time and
memory depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain, compress, cycle

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Each pricing round concentrates usage further on the best configurations and lowers the step size.
_SHARPNESS_SCHEDULE = np.geomspace(100, 8000, 24)
_UPDATES_PER_PRICING = 40
_MAX_STEP = 3.0
# A single knapsack fills all gaps with the same few high-priced lengths. Between these exact
# pricing rounds, random groups of lengths are priced separately, which yields more diverse
# configurations at the same cost.
_PRICING_GROUPS = (1, 64, 32, 16)
_MIN_GROUP_SIZE = 24
# A configuration with zero reduced cost gets this fraction of its maximum possible usage.
_BREAK_EVEN_SHARE = 0.1
# Configurations that cover less than this share of their lengths are pruned.
_MIN_SHARE = 0.002
# The LP is solved once per threshold, for the pieces that are still unassigned.
_ROUND_UP_THRESHOLDS = (0.5, 0.25, 0.1)


def _to_configuration(counts: Counter[int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _max_possible_uses(configuration: Configuration, demand: np.ndarray) -> int:
    return min(int(demand[length]) // count for length, count in configuration)


def find_best_configurations(
    lengths: np.ndarray, demand: np.ndarray, prices: np.ndarray
) -> list[Configuration]:
    """Return the highest-value configuration containing each length, using only ``lengths``."""
    capacity = len(demand) - 1
    best_values, bundles = np.zeros(capacity + 1), []
    for length in lengths.tolist():
        remaining = min(int(demand[length]), capacity // length)
        count = 1
        # Binary splitting: bundles of 1, 2, 4, ... pieces can sum to any allowed count.
        while remaining:
            count = min(count, remaining)
            size = count * length
            candidate_values = (
                best_values[: capacity + 1 - size] + count * prices[length]
            )
            is_better = np.zeros(capacity + 1, bool)
            np.greater(candidate_values, best_values[size:], out=is_better[size:])
            np.maximum(candidate_values, best_values[size:], out=best_values[size:])
            bundles.append((length, count, is_better))
            remaining, count = remaining - count, 2 * count

    piece_counts = [Counter([length]) for length in lengths.tolist()]
    free_space = capacity - lengths
    for length, count, is_better in reversed(bundles):
        for i in np.flatnonzero(is_better[free_space]).tolist():
            piece_counts[i][length] = min(
                piece_counts[i][length] + count, int(demand[length])
            )
            free_space[i] -= count * length
    return list(map(_to_configuration, piece_counts))


def _update_prices(
    pool: dict[Configuration, int],
    demand: np.ndarray,
    prices: np.ndarray,
    sharpness: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``prices`` in place and return each configuration's usage and coverage share."""
    config_indices = np.repeat(np.arange(len(pool)), list(map(len, pool)))
    lengths, counts = np.array(list(chain.from_iterable(pool))).T
    log_break_even = np.log(_BREAK_EVEN_SHARE * np.fromiter(pool.values(), float))
    coverage_per_use = counts / demand[lengths]
    has_demand = demand > 0
    for _ in range(_UPDATES_PER_PRICING):
        profits = np.bincount(config_indices, counts * prices[lengths]) - 1
        log_uses = (log_break_even + sharpness * profits)[config_indices]
        # Log-sum-exp: subtract the maximum for each length to avoid underflow.
        max_log_uses = np.full(len(demand), -np.inf)
        np.maximum.at(max_log_uses, lengths, log_uses)
        coverage = coverage_per_use * np.exp(log_uses - max_log_uses[lengths])
        total_coverage = np.bincount(lengths, coverage, len(demand))
        log_surplus = max_log_uses[has_demand] + np.log(total_coverage[has_demand])
        prices[has_demand] *= np.exp(
            -np.clip(log_surplus, -_MAX_STEP, _MAX_STEP) / sharpness
        )
    shares = coverage / total_coverage[lengths]
    uses = np.full(len(pool), np.inf)
    np.minimum.at(uses, config_indices, shares / coverage_per_use)
    return uses, np.bincount(config_indices, shares)


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Return near-optimal fractional usage per configuration, without exceeding ``demand``."""
    lengths = np.flatnonzero(demand)
    rng = np.random.default_rng(0)
    if not len(lengths):
        return {}
    # Slightly superlinear in length, so ties between equally full configurations go to the simplest.
    prices = (np.arange(len(demand)) / (len(demand) - 1)) ** 1.0001
    pool: dict[Configuration, int] = {}
    for sharpness, num_groups in zip(_SHARPNESS_SCHEDULE, cycle(_PRICING_GROUPS)):
        num_groups = min(num_groups, max(len(lengths) // _MIN_GROUP_SIZE, 1))
        for group in np.array_split(rng.permutation(lengths), num_groups):
            for configuration in find_best_configurations(group, demand, prices):
                pool[configuration] = _max_possible_uses(configuration, demand)
        uses, shares = _update_prices(pool, demand, prices, sharpness)
        keep_mask = shares >= _MIN_SHARE
        pool = dict(compress(pool.items(), keep_mask))
    return dict(zip(pool, uses[keep_mask].tolist(), strict=True))


def _add_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add pieces to the plan using best-fit decreasing, batching pieces of the same length."""
    capacity = len(demand) - 1
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)

    def add_sequences(configuration: Configuration, num_sequences: int) -> None:
        if num_sequences:
            free_space = capacity - sum(
                length * count for length, count in configuration
            )
            by_free_space[free_space].append((configuration, num_sequences))

    for entry in [*plan.items(), ((), int(demand.sum()))]:
        add_sequences(*entry)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if by_free_space.get(space)
            )
            configuration, num_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            add_sequences(configuration, num_sequences - num_filled)
            add_sequences(
                _to_configuration(
                    Counter(dict(configuration)) + Counter({length: per_sequence})
                ),
                num_filled,
            )
            remaining -= num_filled * per_sequence
    final_plan: Counter[Configuration] = Counter()
    for configuration, num_sequences in chain.from_iterable(by_free_space.values()):
        if configuration:
            final_plan[configuration] += num_sequences
    return final_plan


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering every piece exactly once.

    Fractional usage is rounded down, then rounded up by largest fractional part while enough
    pieces remain. This repeats on the residual demand, and any final pieces are placed by best fit.
    """
    demand, plan = demand.copy(), Counter()
    for threshold in _ROUND_UP_THRESHOLDS:
        uses = solve_fractional(demand)
        floor_counts = [(config, int(amount)) for config, amount in uses.items()]
        by_fraction = sorted(uses, key=lambda config: uses[config] % 1, reverse=True)
        round_ups = [
            (config, 1) for config in by_fraction if uses[config] % 1 > threshold
        ]
        for configuration, requested in floor_counts + round_ups:
            if num_sequences := min(
                requested, _max_possible_uses(configuration, demand)
            ):
                plan[configuration] += num_sequences
                for length, count in configuration:
                    demand[length] -= num_sequences * count
    return _add_by_best_fit(plan, demand)
