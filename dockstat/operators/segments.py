"""Cuts a series where its level changes."""

from __future__ import annotations

import numpy as np


def level_segments(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Starts and ends of the consecutive segments with the least total cost, of all possible cuts.

    A segment costs its sum of squared deviations from its mean, plus ``penalty``. Of equal costs, the fewest
    segments win.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    cost, parts, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    slack = 1e-12 * (1.0 + squares[-1])
    for end in range(1, n + 1):
        length = end - np.arange(end)
        inside = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length, 0.0)
        total = cost[:end] + inside + penalty
        equal = np.flatnonzero(total <= total.min() + slack)
        begin[end] = equal[np.argmin(parts[equal])]
        cost[end], parts[end] = total[begin[end]], parts[begin[end]] + 1
    found, end = [], n
    while end:
        found.append((int(begin[end]), end))
        end = int(begin[end])
    return found[::-1]
