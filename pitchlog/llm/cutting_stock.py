"""Bin packing from a length histogram, by solving and rounding the configuration linear program (LP).

A *configuration* is one way to fill a bin. The LP minimizes the number of bins, allowing fractional configurations,
while meeting the demand for every length (Gilmore and Gomory, 1961). Each length has a dual price, which is scaled up
or down while the length is under- or oversupplied. A knapsack pricing step generates new configurations, and each
configuration's usage is multiplied by its value. Runtime depends only on the capacity, not on the counts.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

PRICING_PASSES = 40
STEPS_PER_PASS = 60
PRICE_STEP = 0.03
_TRIAL_SHARE = 0.01
_PRUNE_THRESHOLD = 1e-3

# The (length, count) pairs in one bin, sorted by descending length.
type Configuration = tuple[tuple[int, int], ...]
type Plan = Counter[Configuration]
type Uses = dict[Configuration, float]


def _make_configuration(length_counts: Counter[int]) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))


def _remaining_capacity(config: Configuration, capacity: int) -> int:
    return capacity - sum(length * per_bin for length, per_bin in config)


def pack_best_fit_decreasing(
    counts: np.ndarray, capacity: int, initial_plan: Plan | None = None
) -> Plan:
    """Pack ``counts[length]`` items of each length, longest first, placing each in the fullest bin it fits in."""
    bins = sorted(
        (_remaining_capacity(config, capacity), config, num_bins)
        for config, num_bins in (initial_plan or {}).items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, config, num_bins = (
                bins.pop(index) if index < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            new_config = _make_configuration(
                Counter(dict(config)) + Counter({length: per_bin})
            )
            insort(bins, (free_space - per_bin * length, new_config, num_filled))
            if config and num_filled < num_bins:
                insort(bins, (free_space, config, num_bins - num_filled))
            remaining -= num_filled * per_bin
    plan = Counter()
    for _, config, num_bins in bins:
        plan[config] += num_bins
    return plan


def generate_configurations(
    prices: np.ndarray, fill_lengths: np.ndarray, seed_lengths: np.ndarray
) -> list[Configuration]:
    """Extend each seed length with the best knapsack of ``fill_lengths``, keeping configurations priced above one bin."""
    capacity = len(prices) - 1
    fill_prices = np.zeros(capacity + 1)
    fill_prices[fill_lengths] = prices[fill_lengths]
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        totals = best_value[:free_space] + fill_prices[free_space:0:-1]
        remainder = int(totals.argmax())
        best_value[free_space], last_length[free_space] = (
            totals[remainder],
            free_space - remainder,
        )
    configs = []
    for seed_length in seed_lengths[
        prices[seed_lengths] + best_value[capacity - seed_lengths] > 1
    ].tolist():
        length_counts = Counter([seed_length])
        free_space = capacity - seed_length
        while free_space:
            if fill_prices[last_length[free_space]]:
                length_counts[last_length[free_space]] += 1
            free_space -= last_length[free_space]
        configs.append(_make_configuration(length_counts))
    return configs


def _update_prices_and_usage(
    usage: Uses, prices: np.ndarray, counts: np.ndarray
) -> Uses:
    """Apply multiplicative updates to prices (in place) and usage, pruning configurations with negligible usage."""
    config_indices = np.repeat(np.arange(len(usage)), [len(config) for config in usage])
    lengths, per_bin = (
        np.fromiter(chain.from_iterable(chain.from_iterable(usage)), int)
        .reshape(-1, 2)
        .T.copy()
    )
    weights = np.fromiter(usage.values(), float)
    for _ in range(STEPS_PER_PASS):
        supply = np.bincount(lengths, weights[config_indices] * per_bin, len(counts))
        demand_ratio = np.minimum((counts + 1e-9) / (supply + 1e-9), 2)
        # Value configurations at look-ahead prices (the full demand ratio) so prices and usage do not oscillate.
        weights *= np.bincount(
            config_indices, (prices * demand_ratio)[lengths] * per_bin
        )
        # Cap each price at the cost of one bin.
        np.minimum(prices * demand_ratio**PRICE_STEP, 1, out=prices)
    return {
        config: weight
        for config, weight in zip(usage, weights.tolist(), strict=True)
        if weight > _PRUNE_THRESHOLD
    }


def solve_relaxation(counts: np.ndarray) -> Uses:
    """Solve the LP relaxation for a non-empty histogram and return the fractional usage of each configuration."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    initial_plan = pack_best_fit_decreasing(counts, capacity)
    usage = dict(initial_plan)
    prices = np.arange(capacity + 1) / capacity
    rng = np.random.default_rng(0)
    for _ in range(PRICING_PASSES):
        usage = _update_prices_and_usage(usage, prices, counts)
        # Fill from a random half of the lengths on each pass, or all candidates would rely on the same few.
        candidates = generate_configurations(
            prices, lengths[rng.random(len(lengths)) < 0.5], lengths
        )
        # Re-add the initial configurations so that every length stays covered.
        for config in chain(candidates, initial_plan):
            if max_bins := min(
                int(counts[length]) // per_bin for length, per_bin in config
            ):
                usage.setdefault(config, _TRIAL_SHARE * max_bins)
    return _update_prices_and_usage(usage, prices, counts)


def plan_bins(counts: np.ndarray) -> Plan:
    """Return bin counts per configuration that pack exactly ``counts[length]`` items of each positive length.

    The capacity is the last index of ``counts``. Configurations are rounded in descending order of usage, limited
    by the remaining items. The few items left after rounding are packed with best-fit decreasing.
    """
    remaining, plan = counts.tolist(), Counter()
    for config, weight in (
        sorted(solve_relaxation(counts).items(), key=lambda item: -item[1])
        if counts.any()
        else ()
    ):
        if num_bins := min(
            round(weight), *(remaining[length] // per_bin for length, per_bin in config)
        ):
            plan[config] = num_bins
            for length, per_bin in config:
                remaining[length] -= num_bins * per_bin
    return pack_best_fit_decreasing(np.array(remaining), len(counts) - 1, plan)
