"""Regression of counts with a log link: the expected count is exp(intercept + weights * features)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from dockstat.operators.encode import FeatureSpec
from dockstat.operators.moments import centre, feature_rows, products, summed
from dockstat.operators.penalized import least_norm

MOST_STEPS, SLACK = 100, 1e-12


def _likelihood_parts(beta: np.ndarray, shift: np.ndarray):
    """Per batch: the likelihood and its first two derivatives at ``beta`` (intercept first), as one array."""
    def part(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        z, y = products(feature_rows(batch, shift)[:, :-1]), batch["y"].to_numpy()
        if (y < 0).any():
            raise ValueError("a count is negative")
        eta = np.minimum(z @ beta, 500.0)
        mean = np.exp(eta)
        yield 0, np.concatenate([[y @ eta - mean.sum(), y.sum()], z.T @ (y - mean), ((z * mean[:, None]).T @ z).ravel()])
    return part


def fit_counts(encoded: DataFrame) -> tuple[float, np.ndarray]:
    """Intercept and weights of the greatest Poisson likelihood, by Newton's method; each step is one pass.

    Of several solutions, each step takes the shortest way. Where the likelihood only approaches its maximum, as for a
    level without any count, weights grow until the level's expected counts vanish. A negative count fails.
    """
    shift = centre(encoded)
    size = len(shift)
    beta, step, best = np.zeros(size), np.zeros(size), -np.inf
    beta[0] = np.log(max(shift[-1], 1e-300))  # the mean count
    shift[-1] = 0.0
    for _ in range(MOST_STEPS):
        row = summed(encoded, _likelihood_parts(beta + step, shift)).first()
        if row is None:
            break
        (likelihood, total), rest = np.split(row["sums"].toArray(), [2])
        slope, curvature = rest[:size], rest[size:].reshape(size, size)
        if likelihood < best - SLACK * abs(best):
            step = step / 2
            continue
        beta, best = beta + step, likelihood
        if (np.abs(slope) <= SLACK * max(total, 1.0)).all():
            break
        scale = np.sqrt(np.maximum(np.diag(curvature), 1e-300))
        step = least_norm(curvature / np.outer(scale, scale), slope / scale) / scale
    return float(beta[0] - beta[1:] @ shift[:-1]), beta[1:]


def scoring_stage(spec: FeatureSpec, sizes: dict[str, int], intercept: float, weights: np.ndarray) -> PipelineModel:
    """A pipeline that adds ``prediction`` to raw rows. It can be saved, and needs nothing but its own statement."""
    terms, at = [repr(float(max(intercept, -1e4))) + "D"], 0
    for c in spec.categoricals:
        levels = [*weights[at: at + sizes[c]].tolist(), 0.0]
        at += sizes[c]
        terms.append(f"element_at(array({', '.join(f'{w!r}D' for w in levels)}), CAST(`{c}` - {spec.offset(c)} + 1 AS INT))")
    for factors in [(c,) for c in spec.numerics] + [f for _, f in spec.products]:
        terms.append(f"{float(weights[at])!r}D * {' * '.join(f'`{f}`' for f in factors)}")
        at += 1
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, exp({' + '.join(terms)}) AS prediction FROM __THIS__")])
