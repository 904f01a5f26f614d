"""Lasting shifts of a mean: the cheapest division of a series into segments.

A segment costs its squared deviations from its own mean and a fixed price, so a
boundary must explain more than it costs.  The series comes as one row per period
with count, sum and sum of squares, which merge across tasks; only these rows
meet in one task, however many observations they stand for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SEARCHED_TOGETHER = 256


def cheapest_segments(n: np.ndarray, total: np.ndarray, squares: np.ndarray, price: float, digits: float = 1e-9) -> list[int]:
    """First period of each segment; among equal costs fewest segments, then the earliest boundaries."""
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares)]
    cost, starts = np.zeros(len(n) + 1), [()]
    for end in range(1, len(n) + 1):
        count, amount, square = (s[end] - s[:end] for s in sums)
        options = cost[:end] + np.maximum(square - amount**2 / count, 0) + price
        least = options.min()
        equal = np.flatnonzero(options <= least + digits * max(1.0, abs(least)))
        starts.append(min(((*starts[i], int(i)) for i in equal), key=lambda s: (len(s), s)))
        cost[end] = least
    return list(starts[-1])


def cheapest_divisions(series: Sequence[Sequence[np.ndarray]], prices: np.ndarray, digits: float = 1e-9) -> list[list[int]]:
    """``cheapest_segments`` of many series at once, each given as its ``n``, ``total`` and ``squares``.

    Series of similar length are searched together.  Those where costs are equal
    somewhere are then looked at one by one, as the choice between them takes the
    whole course.
    """
    found: list[list[int]] = [[]] * len(series)
    by_length = np.argsort([len(s[0]) for s in series], kind="stable")
    for first in range(0, len(series), SEARCHED_TOGETHER):
        some = by_length[first:first + SEARCHED_TOGETHER]
        length = np.array([len(series[i][0]) for i in some])
        sums = np.zeros((3, len(some), length.max() + 1))
        sums[0, :, 1:] = 1  # beyond a series' end, where results are not used
        for row, i in enumerate(some):
            sums[:, row, 1:length[row] + 1] = series[i]
        sums = np.cumsum(sums, axis=2)
        price, cost = prices[some][:, None], np.zeros(sums.shape[1:])
        start, equal_costs = np.zeros(cost.shape, np.int64), np.zeros(len(some), bool)
        for end in range(1, cost.shape[1]):
            count, amount, square = sums[:, :, end, None] - sums[:, :, :end]
            options = cost[:, :end] + np.maximum(square - amount**2 / count, 0) + price
            least = options.min(axis=1)
            equal = options <= (least + digits * np.maximum(1.0, np.abs(least)))[:, None]
            equal_costs |= (np.count_nonzero(equal, axis=1) > 1) & (end <= length)
            start[:, end], cost[:, end] = equal.argmax(axis=1), least
        for row, i in enumerate(some):
            if equal_costs[row]:
                found[i] = cheapest_segments(*series[i], prices[i], digits)
                continue
            end, starts = length[row], []
            while end:
                end = start[row, end]
                starts.append(int(end))
            found[i] = starts[::-1]
    return found
