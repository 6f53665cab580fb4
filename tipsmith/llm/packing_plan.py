"""Plan sequence packing from a histogram of piece lengths (the cutting stock problem).

A configuration is a multiset of lengths that fits into one sequence. The LP relaxation minimizes
the fractional number of sequences whose configurations cover the histogram. The cost depends only
on the sequence length, not on the size of the corpus.

The LP is solved by multiplicative weights, where the weights are the dual prices of the lengths.
Any prices give a lower bound: the total value of all pieces divided by the maximum value of one
sequence, which is a knapsack problem. The weights are updated until the best cover is within a
given optimality gap of the best lower bound.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

log = logging.getLogger(__name__)

Configuration = tuple[int, ...]
ConfigurationAmounts = dict[Configuration, float]

OPTIMALITY_GAP = 0.002
MAX_ROUNDS = 400
STEPS_PER_ROUND = 100
# Exponent of the primal and dual updates. They oscillate and diverge if it reaches 1.
STEP_SIZE = 0.9
# Fractions of a configuration's maximum sequence count, which its scarcest length determines.
# A new configuration starts at the first and is pruned once it falls to the second.
ENTERING_SHARE, LEAVING_SHARE = 1e-3, 1e-5


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that hold exactly ``demand[length]`` pieces per length.

    The capacity is ``len(demand) - 1``. The LP solution is rounded, and the remaining pieces are
    packed best-fit. Rounding loses the most on a sparse histogram, so the best of three strategies
    is used: carrying fractions over, rounding down, and discarding the LP solution.
    """
    lp_solution = solve_lp_relaxation(demand)
    amounts = np.array(list(lp_solution.values()))
    rounded_with_carry = np.diff(np.floor(np.cumsum(amounts) + 1e-6), prepend=0)
    roundings = (rounded_with_carry, np.floor(amounts + 1e-6), np.zeros(len(amounts)))
    plans = (
        _complete_with_best_fit(dict(zip(lp_solution, counts)), demand)
        for counts in roundings
    )
    return min(plans, key=Counter.total)


def solve_lp_relaxation(
    demand: np.ndarray, gap: float = OPTIMALITY_GAP
) -> ConfigurationAmounts:
    """Return fractional amounts that cover the demand exactly, within ``gap`` of the optimum.

    Each round solves a knapsack problem to generate the highest-value configurations (column
    generation), then alternates updates of amounts and prices. If ``MAX_ROUNDS`` is reached first,
    the best cover is still returned, and a warning reports its total and the lower bound.
    """
    best_cover = amounts = _build_initial_cover(demand)
    prices = np.where(demand > 0, np.arange(len(demand)) / (len(demand) - 1), 0.0)
    lower_bound = 0.0
    for _ in range(MAX_ROUNDS if amounts else 0):
        best_values, choices = solve_knapsack(prices)
        lower_bound = max(lower_bound, prices @ demand / best_values[-1])
        if sum(best_cover.values()) <= (1 + gap) * lower_bound:
            break
        entering = (
            _best_configuration_with_length(length, choices)
            for length in np.flatnonzero(demand).tolist()
        )
        amounts = {
            config: ENTERING_SHARE * _max_sequence_count(config, demand)
            for config in entering
        } | amounts
        amounts, prices = _apply_multiplicative_updates(amounts, prices, demand)
        best_cover = min(
            best_cover,
            _adjust_to_exact_cover(amounts, demand),
            key=lambda cover: sum(cover.values()),
        )
        amounts = {
            config: n
            for config, n in amounts.items()
            if n > LEAVING_SHARE * _max_sequence_count(config, demand)
        }
    if (total := sum(best_cover.values())) > (1 + gap) * lower_bound:
        log.warning(
            "The packing program stopped at %f, above its bound %f.", total, lower_bound
        )
    return best_cover


def _apply_multiplicative_updates(
    amounts: ConfigurationAmounts, prices: np.ndarray, demand: np.ndarray
) -> tuple[ConfigurationAmounts, np.ndarray]:
    """Run primal and dual multiplicative updates on a fixed set of configurations.

    An amount scales with the ratio of its configuration's value to the cost of a sequence, which
    is 1. A price scales with the ratio of its length's demand to the coverage extrapolated from
    the trend in the amounts.
    """
    lengths = np.fromiter(chain(*amounts), np.int64)
    config_idx = np.repeat(np.arange(len(amounts)), list(map(len, amounts)))
    primal, prices, active_lengths = (
        np.array(list(amounts.values())),
        prices.copy(),
        np.flatnonzero(demand),
    )

    def compute_coverage() -> np.ndarray:
        return (
            np.bincount(lengths, primal[config_idx], len(demand))[active_lengths]
            / demand[active_lengths]
            + 1e-9
        )

    prev_coverage = compute_coverage()
    for _ in range(STEPS_PER_ROUND):
        primal *= np.bincount(config_idx, prices[lengths]) ** STEP_SIZE
        coverage = compute_coverage()
        prices[active_lengths] = np.clip(
            prices[active_lengths] * (prev_coverage / coverage**2) ** STEP_SIZE, 1e-6, 2
        )
        prev_coverage = coverage
    return dict(zip(amounts, primal.tolist())), prices


def _adjust_to_exact_cover(
    amounts: ConfigurationAmounts, demand: np.ndarray
) -> ConfigurationAmounts:
    """Match the demand exactly by dropping surplus slots and adding sequences for leftover pieces."""
    capacity = len(demand) - 1
    remaining = demand.astype(float).tolist()
    exact_cover = defaultdict(float)
    fallback_configs = (
        ((n,) * (capacity // n), math.inf) for n in np.flatnonzero(demand).tolist()
    )
    for configuration, amount in chain(
        sorted(amounts.items(), key=lambda item: -sum(item[0])), fallback_configs
    ):
        while amount > 0 and (
            configuration := tuple(n for n in configuration if remaining[n])
        ):
            allocated = min(amount, _max_sequence_count(configuration, remaining))
            exact_cover[configuration] += allocated
            amount -= allocated
            for length in configuration:
                residual = remaining[length] - allocated
                remaining[length] = (
                    residual if residual > 1e-12 * demand[length] else 0.0
                )
    return exact_cover


def _max_sequence_count(
    configuration: Configuration, piece_counts: Sequence[float]
) -> float:
    """Return how many sequences of this configuration the available pieces can fill."""
    return min(
        piece_counts[length] / configuration.count(length)
        for length in set(configuration)
    )


def _best_configuration_with_length(length: int, choices: list[int]) -> Configuration:
    """Return the highest-value configuration that contains a piece of the given length."""
    lengths = [length]
    free_space = len(choices) - 1 - length
    while choices[free_space]:
        lengths.append(choices[free_space])
        free_space -= choices[free_space]
    return tuple(sorted(lengths, reverse=True))


def _build_initial_cover(
    demand: np.ndarray, n_levels: int = 4, decay_rate: float = 0.004
) -> ConfigurationAmounts:
    """Build a cover in one pass of decaying weights. It is optimal if short pieces are plentiful.

    The price of a length is the length times a weight. Its demand is split into ``n_levels`` equal
    parts; the weight decays each time a part is covered and drops to 0 after the last one. Each
    round solves the knapsack problem at the current prices and adds the near-optimal
    configurations, each until one of its lengths reaches the next level.
    """
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0)
    level_demand = (demand / n_levels).tolist()
    uncovered = level_demand.copy()
    remaining_levels = [n_levels] * len(level_demand)
    amounts = defaultdict(float)
    while prices.any():
        for configuration in _best_configurations(prices, decay_rate):
            counts = Counter(configuration)
            amount = min(uncovered[length] / count for length, count in counts.items())
            amounts[configuration] += amount
            for length, count in counts.items():
                uncovered[length] -= amount * count
                if uncovered[length] <= 1e-9 * level_demand[length]:
                    uncovered[length] = level_demand[length]
                    remaining_levels[length] -= 1
                    prices[length] *= (
                        math.exp(-decay_rate) if remaining_levels[length] else 0
                    )
    return amounts


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every capacity by dynamic programming.

    Returns the optimal value per capacity, and one length from that solution (0 if it is empty).
    """
    best_values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for capacity in range(1, len(prices)):
        values = prices[capacity:0:-1] + best_values[:capacity]
        remainder = int(values.argmax())
        best_values[capacity] = values[remainder]
        choices[capacity] = (
            capacity - remainder if prices[capacity - remainder] else choices[remainder]
        )
    return best_values, choices


def _best_configurations(
    prices: np.ndarray, tolerance: float
) -> Iterator[Configuration]:
    """Yield configurations within ``tolerance`` of the knapsack optimum as ``prices`` decrease.

    The caller only ever lowers prices, so the initial optimum remains an upper bound. The DP
    table's configurations share their filler lengths and soon fall below the threshold; a length is
    then completed with the two best fillers at current prices, which saves most of the rounds.
    """
    capacity = len(prices) - 1
    best_values, choices = solve_knapsack(prices)
    threshold = best_values[capacity] * (1 - tolerance)

    def complete_with_two_fillers(length: int, n_copies: int) -> list[int]:
        free_space = capacity - n_copies * length
        filler = int((prices[: free_space + 1] + prices[free_space::-1]).argmax())
        return [length] * n_copies + [filler, free_space - filler]

    for length in np.flatnonzero(prices + best_values[::-1] >= threshold)[
        ::-1
    ].tolist():
        while prices[length]:
            max_copies = capacity // length
            copy_counts = {1, max(max_copies - 2, 1), max(max_copies - 1, 1)}
            candidates = [list(_best_configuration_with_length(length, choices))]
            candidates += [complete_with_two_fillers(length, n) for n in copy_counts]
            lengths = max(candidates, key=lambda candidate: prices[candidate].sum())
            if prices[lengths].sum() < threshold:
                break
            yield tuple(sorted((n for n in lengths if prices[n]), reverse=True))


def _complete_with_best_fit(
    target_counts: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Fill ``target_counts`` as far as demand allows, then pack the rest best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_free_space = defaultdict(list)
    free_spaces = []

    def add_bins(configuration: Configuration, count: int) -> None:
        free_space = capacity - sum(configuration)
        if count:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((configuration, count))

    for configuration, amount in target_counts.items():
        if amount:
            counts = Counter(configuration)
            count = min(
                int(amount), *(remaining[length] // n for length, n in counts.items())
            )
            add_bins(configuration, count)
            for length, n in counts.items():
                remaining[length] -= count * n

    for length in range(capacity, 0, -1):
        while remaining[length]:
            idx = bisect_left(free_spaces, length)
            if idx == len(free_spaces):
                free_space, configuration, count = capacity, (), math.inf
            else:
                free_space = free_spaces[idx]
                configuration, count = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_spaces[idx]
            pieces_per_bin = min(free_space // length, remaining[length])
            n_filled = min(count, remaining[length] // pieces_per_bin)
            add_bins(configuration + (length,) * pieces_per_bin, n_filled)
            if configuration:
                add_bins(configuration, count - n_filled)
            remaining[length] -= n_filled * pieces_per_bin

    plan = Counter()
    for groups in bins_by_free_space.values():
        for configuration, count in groups:
            plan[configuration] += count
    return plan
