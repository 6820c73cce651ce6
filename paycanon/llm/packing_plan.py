"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981).

The planner needs only a histogram of chunk lengths, and represents identical sequences as a single
layout, so its time and memory scale with the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# The LP solver stops once it is provably within this gap of the optimum, or at the pricing round limit.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 200


class Layout(NamedTuple):
    """A layout shared by ``copies`` sequences, with ``content`` as ordered ``(length, count)`` pairs."""

    copies: int
    content: tuple[tuple[int, int], ...]


def plan_sequences(
    counts: Mapping[int, int], capacity: int, groups: int, small_length: int
) -> list[Layout]:
    """Return sequence layouts with exactly ``counts[length]`` slots for each chunk length."""
    remaining = Counter(counts)
    large_counts = Counter(
        {
            length: remaining.pop(length)
            for length in counts
            if small_length < length < capacity
        }
    )
    configurations = _solve_cutting_stock(
        _linear_groups(large_counts, groups), capacity
    )
    layouts = list(_fill_configurations(configurations, large_counts, capacity))
    return _best_fit_decreasing(layouts, remaining + large_counts, capacity)


def _linear_groups(counts: Counter[int], groups: int) -> Counter[int]:
    """Split the chunks into equal-sized groups, and return counts with lengths rounded up to the group maximum."""
    group_size = -(-counts.total() // groups)
    rounded_counts: Counter[int] = Counter()
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_length, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            rounded_counts[rounded_length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return rounded_counts


def _solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield configurations of rounded sizes with their usage counts, minimising the number of sequences.

    Solves the cutting-stock LP by column generation (Gilmore and Gomory, 1961) and rounds the solution down.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    solution = np.array(list(demand.values())) / (capacity // sizes)
    lower_bound = sum(size * count for size, count in demand.items()) / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_knapsacks(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / dual_prices[candidates[0]].sum()
        )
        if solution.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        for items in candidates:
            if (gain := dual_prices[items].sum() - 1) <= _TOLERANCE:
                continue
            direction = basis_inv[:, items].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inv[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
            solution = np.maximum(solution - step * direction, 0)
            dual_prices -= gain * pivot_row
            basis_inv[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                np.bincount(items, minlength=len(sizes)),
            )
    for configuration, copies in zip(basis, solution):
        yield np.repeat(sizes, configuration).tolist(), int(copies + _TOLERANCE)


def _solve_knapsacks(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the best knapsack solution containing each size, as indices into ``sizes``, by descending value."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    solutions = []
    for first_item in np.argsort(-prices - best_value[capacity - sizes], kind="stable"):
        items = [first_item]
        free_space = capacity - sizes[first_item]
        while last_item[free_space] >= 0:
            items.append(last_item[free_space])
            free_space -= sizes[last_item[free_space]]
        solutions.append(items)
    return solutions


def _fill_configurations(
    configurations: Iterable[tuple[list[int], int]],
    remaining: Counter[int],
    capacity: int,
) -> Iterator[Layout]:
    """Assign actual chunks to the slots of each configuration, decrementing ``remaining`` in place.

    Each slot gets the longest chunk that fits its size plus the free space so far. This recovers most
    of the space lost to rounding at no cost: the displaced chunk fits the longer chunk's slot.
    """
    lengths = sorted(remaining)

    def consume(length: int, count: int) -> None:
        remaining[length] -= count
        if count and not remaining[length]:
            del lengths[bisect_left(lengths, length)]

    for sizes, copies in configurations:
        while copies:
            content: Counter[int] = Counter()
            free_space = capacity - sum(sizes)
            for size in sizes:
                free_space += size
                if n_fitting := bisect_right(lengths, free_space):
                    length = lengths[n_fitting - 1]
                    consume(length, 1)
                    content[length] += 1
                    free_space -= length
            extra_copies = min(
                [
                    copies - 1,
                    *(remaining[length] // count for length, count in content.items()),
                ]
            )
            for length, count in content.items():
                consume(length, extra_copies * count)
            yield Layout(1 + extra_copies, tuple(content.items()))
            copies -= 1 + extra_copies


def _best_fit_decreasing(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign chunks, longest first, to the sequence with the tightest fit, opening new sequences as needed."""
    by_free_space: defaultdict[int, list[Layout]] = defaultdict(list)

    def add_layout(copies: int, content: tuple[tuple[int, int], ...]) -> None:
        if copies and content:
            by_free_space[capacity - sum(length * n for length, n in content)].append(
                Layout(copies, content)
            )

    for layout in layouts:
        add_layout(*layout)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            free_space = min(
                (free_space for free_space in by_free_space if free_space >= length),
                default=capacity,
            )
            copies, content = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (count, ())
            )
            if not by_free_space[free_space]:
                del by_free_space[free_space]
            chunks_per_sequence = min(free_space // length, count)
            n_filled = min(copies, count // chunks_per_sequence)
            add_layout(n_filled, (*content, (length, chunks_per_sequence)))
            add_layout(copies - n_filled, content)
            count -= n_filled * chunks_per_sequence
    return [
        layout
        for free_space in sorted(by_free_space)
        for layout in by_free_space[free_space]
    ]
