"""Plan sequence packing from a histogram of piece lengths.

Uses non-negative least squares histogram packing (Krell et al., Efficient sequence packing without
cross-contamination, 2021). The cost depends on the context length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_MAX_COMBINATIONS = 2_000_000
_TOLERANCE = 1e-9


class Layout(NamedTuple):
    """A packing pattern shared by `count` sequences, as `runs` of (piece length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    count: int


def enumerate_combinations(units: int, depth: int) -> np.ndarray:
    """Return all integer partitions of `units` into at most `depth` parts, padded with zeros."""
    parts = np.empty((1, 0), np.int32)
    remaining = max_part = np.array([units])
    for parts_left in range(depth, 0, -1):
        min_part = -(-remaining // parts_left)
        n_choices = np.minimum(max_part, remaining) - min_part + 1
        if n_choices.sum() > _MAX_COMBINATIONS:
            raise ValueError(
                "too many combinations: lower the depth or the number of bins"
            )
        row = np.repeat(np.arange(len(remaining)), n_choices)
        max_part = (
            min_part[row]
            + np.arange(len(row))
            - (np.cumsum(n_choices) - n_choices)[row]
        )
        parts = np.column_stack([parts[row], max_part])
        remaining = remaining[row] - max_part
    return parts


def solve_repeats(
    combinations: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select combinations and real-valued repeat counts with the Lawson-Hanson active-set method.

    Minimises the squared difference, in tokens, between the capacity allocated to each length and
    its `demand`. Only the selected columns are materialized as a matrix.
    """
    weights = np.arange(len(demand)) / len(demand)
    target = weights * demand
    bin_indices = np.ascontiguousarray(combinations.T)
    selected = np.empty(0, int)
    repeats = np.empty(0)
    matrix = np.empty((len(demand), 0))
    for _ in range(4 * len(demand) if len(combinations) else 0):
        gains = (weights * (target - matrix @ repeats)).take(bin_indices).sum(axis=0)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * target.max():
            break
        new_column = weights * np.bincount(combinations[best], minlength=len(demand))
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        matrix = np.column_stack([matrix, new_column])
        while len(selected):
            gram = matrix.T @ matrix + _TOLERANCE**1.5 * np.eye(len(selected))
            unconstrained = np.linalg.solve(gram, matrix.T @ target)
            if (unconstrained > 0).all():
                repeats = unconstrained
                break
            infeasible = unconstrained <= 0
            step = (
                repeats[infeasible]
                / np.maximum((repeats - unconstrained)[infeasible], _TOLERANCE)
            ).min()
            repeats = repeats + step * (unconstrained - repeats)
            keep_mask = repeats > _TOLERANCE * max(repeats.max(), 1)
            keep_mask[np.where(infeasible, repeats, np.inf).argmin()] = False
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            matrix = matrix[:, keep_mask]
    return combinations[selected], repeats


def _allocate_pieces(
    available: list[int], combination: list[int], n_sequences: int, bin_width: int
) -> list[Layout]:
    """Fill up to `n_sequences` sequences with one piece per bin, updating `available` in place."""
    layouts = []
    while n_sequences > 0:
        allocated: Counter = Counter()
        for part in combination:
            lengths = range(part * bin_width, (part - 1) * bin_width, -1)
            length = next((n for n in lengths if available[n] > allocated[n]), None)
            if length is None:
                return layouts
            allocated[length] += 1
        count = min(
            n_sequences,
            *(available[length] // times for length, times in allocated.items()),
        )
        for length, times in allocated.items():
            available[length] -= count * times
        layouts.append(Layout(tuple(allocated.items()), count))
        n_sequences -= count
    return layouts


def _pack_best_fit(
    available: list[int], layouts: list[Layout], window: int
) -> list[Layout]:
    """Pack the `available` pieces using best-fit decreasing, adding sequences as needed."""

    def remaining_capacity(layout: Layout) -> int:
        return window - sum(length * times for length, times in layout.runs)

    by_capacity = sorted((remaining_capacity(layout), layout) for layout in layouts)
    for length in range(window, 0, -1):
        remaining = available[length]
        while remaining:
            index = bisect_left(by_capacity, (length,))
            capacity, layout = (
                by_capacity.pop(index)
                if index < len(by_capacity)
                else (window, Layout((), remaining))
            )
            times = min(capacity // length, remaining)
            count = min(layout.count, remaining // times)
            if layout.runs and count < layout.count:
                insort(
                    by_capacity, (capacity, Layout(layout.runs, layout.count - count))
                )
            extended_layout = Layout((*layout.runs, (length, times)), count)
            insort(by_capacity, (capacity - length * times, extended_layout))
            remaining -= count * times
    return [layout for _, layout in by_capacity]


def plan_layouts(
    histogram: np.ndarray, depth: int = 3, bins: int = 256
) -> list[Layout]:
    """Return layouts that hold exactly `histogram[n]` pieces of each length n up to the window.

    Lengths are rounded up to one of at most `bins` sizes. Repeat counts are solved for all
    combinations of up to `depth` sizes that fill a window, then rounded. Remaining pieces are
    packed greedily by exact length.
    """
    window = len(histogram) - 1
    bin_width = -(-window // bins)
    units = window // bin_width
    demand = np.concatenate(
        [[0], histogram[1 : units * bin_width + 1].reshape(units, -1).sum(axis=1)]
    )
    combinations = enumerate_combinations(units, depth)
    usable = ((demand[combinations] > 0) | (combinations == 0)).all(axis=1)
    combinations, repeats = solve_repeats(combinations[usable], demand)

    available, layouts = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable"):
        parts = [part for part in combinations[index].tolist() if part]
        layouts += _allocate_pieces(available, parts, round(repeats[index]), bin_width)
    return _pack_best_fit(available, layouts, window)
