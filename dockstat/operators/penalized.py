"""Least squares and elastic nets from moments alone.

The objective is that of ``regression``. In units of standard deviations it is
g'Rg/2 - q'g + l1 * sum|g_j| + l2/2 * sum g_j^2, with the correlation matrix R. Coordinate descent finds
which weights are zero and the signs of the others; a linear solve then gives their exact values. Of
several solutions, the one with the smallest weights (in standard deviations) is taken.
"""

from __future__ import annotations

import numpy as np

from dockstat.operators.moments import Moments

SWEEPS, MOST_ROUNDS = 100, 200
# A feature varies if its variance is above this share of its mean square; an eigenvalue counts above this share of the largest.
FLAT, RANK = 1e-12, 1e-10
SLACK = 1e-9


def least_norm(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The smallest solution of a symmetric system that may be singular."""
    values, vectors = np.linalg.eigh(matrix)
    kept = values > RANK * max(values[-1], 1.0)
    return vectors[:, kept] @ ((vectors[:, kept].T @ target) / values[kept])


def _polished(r: np.ndarray, q: np.ndarray, l1: float, l2: float, g: np.ndarray) -> np.ndarray | None:
    """The exact minimum if it has the signs of ``g``, else nothing."""
    active, signs = g != 0, np.sign(g)
    exact = np.zeros(len(g))
    if active.any():
        exact[active] = least_norm(r[np.ix_(active, active)] + l2 * np.eye(active.sum()), q[active] - l1 * signs[active])
    slope = q - r @ exact - l2 * exact
    slack = SLACK * max(1.0, np.abs(q).max(initial=0))
    good = (exact * signs >= 0)[active].all() and (np.abs(slope - l1 * signs)[active] <= slack).all()
    return exact if good and (np.abs(slope[~active]) <= l1 + slack).all() else None


def descend(r: np.ndarray, q: np.ndarray, l1: float, l2: float, start: np.ndarray | None = None) -> np.ndarray:
    """The minimum of the objective above. ``start`` may be the solution of a similar problem."""
    g = np.zeros(len(q)) if start is None else start.copy()
    for _ in range(MOST_ROUNDS):
        if (exact := _polished(r, q, l1, l2, g)) is not None:
            return exact
        slope = q - r @ g
        for _ in range(SWEEPS):
            for j in range(len(q)):
                full = slope[j] + r[j, j] * g[j]
                new = np.copysign(max(abs(full) - l1, 0.0), full) / (r[j, j] + l2)
                if new != g[j]:
                    slope -= r[j] * (new - g[j])
                    g[j] = new
    return g


def elastic_net(moments: Moments, reg_param: float, elastic_net_param: float,
                start: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """Intercept and weights. Constant features get weight 0; so do all if the label is constant."""
    covariance, mean = moments.covariance, moments.mean
    sd = np.sqrt(np.maximum(np.diag(covariance), 0))
    varies = sd[:-1] ** 2 > FLAT * np.maximum(mean[:-1] ** 2, 1e-300)
    weights = np.zeros(len(sd) - 1)
    if varies.any() and sd[-1] > 0:
        own = sd[:-1][varies]
        r = covariance[:-1, :-1][np.ix_(varies, varies)] / np.outer(own, own)
        q = covariance[:-1, -1][varies] / own
        l1, l2 = reg_param * elastic_net_param, reg_param * (1 - elastic_net_param) / sd[-1]
        first = None if start is None else start[varies] * own
        weights[varies] = (descend(r, q, l1, l2, first) if l1 else least_norm(r + l2 * np.eye(len(q)), q)) / own
    return float(mean[-1] - weights @ mean[:-1]), weights
