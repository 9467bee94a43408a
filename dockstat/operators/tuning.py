"""Cross-validation over a (regParam, elasticNetParam) grid with key-based folds.

The encoding (indicator domains) is fitted once on all rows and shared by every fold, so no fold can
meet an unseen code. One pass over the encoded rows gives the moments of every fold. All fits and all
held-out scores follow from these small matrices, whatever the size of the grid. Grid points with
``regParam = 0`` are one least-squares model.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame

from dockstat.operators.moments import Moments, grouped_moments
from dockstat.operators.penalized import elastic_net

# Metrics of which a smaller value is better.
ERROR_METRICS = ("mean_rmse",)

STANDARD_GRID_VALUES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def grid(reg_params, elastic_net_params) -> list[tuple[float, float]]:
    """Grid points in lambda-major ascending order (the order used to break ties)."""
    return [(float(r), float(a)) for r in reg_params for a in elastic_net_params]


def cross_validate(encoded: DataFrame, fold_col: str, folds: int, points: list[tuple[float, float]]) -> list[dict]:
    """``score_moments`` of the rows ``encoded``, which carry ``features``, ``label`` and the integer fold column."""
    return score_moments(grouped_moments(encoded, fold_col), folds, points)


def score_moments(moments: dict[int, Moments], folds: int, points: list[tuple[float, float]]) -> list[dict]:
    """Per grid point: mean held-out R2 and RMSE over folds, each fold scored against its own mean.

    Returns one dict per point, in the order given. A fold without rows, or whose label is constant, has no R2.
    """
    scores: dict[tuple[float, float], list[tuple[float, float]]] = {}
    for fold in range(folds):
        rest, held_out, weights = [m for f, m in moments.items() if f != fold], moments.get(fold), None
        for point in sorted({(r, a) if r > 0 else (0.0, 0.0) for r, a in points}):
            r2 = rmse = float("nan")
            if rest and held_out:
                intercept, weights = elastic_net(reduce(add, rest), *point, weights)
                error, deviation = held_out.squared_error(intercept, weights), held_out.squared_deviation()
                r2, rmse = 1.0 - error / deviation if deviation else r2, (error / held_out.n) ** 0.5
            scores.setdefault(point, []).append((r2, rmse))
    out = []
    for reg, alpha in points:
        r2s, rmses = zip(*scores[(reg, alpha) if reg > 0 else (0.0, 0.0)])
        out.append({"reg_param": reg, "elastic_net_param": alpha,
                    "mean_r2": sum(r2s) / folds, "mean_rmse": sum(rmses) / folds})
    return out


def best_point(results: list[dict], metric: str = "mean_r2") -> dict:
    """Best metric (lowest error, highest R2); exact ties go to the earliest point in grid order."""
    return (min if metric in ERROR_METRICS else max)(results, key=lambda r: r[metric])
