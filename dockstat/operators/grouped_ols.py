"""Many small least-squares fits, one per group (for example one per station).

Spark reduces each group to its sufficient statistics (count, means, covariances) with an
ordinary grouped aggregation, which combines map-side, so a group holding a third
of all rows costs no more than a small one. Each group's k x k system is then
solved with NumPy inside an Arrow-batched ``mapInPandas`` over the aggregated rows
(one row per group). R2 is measured exactly in a second pass that joins the
per-group weights back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.operators.joins import bounded_broadcast


# Eigenvalues of a correlation matrix below this count as 0; rounding in the sums stays far under it.
RANK_TOLERANCE = 1e-9


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _solve_batches(k: int, min_rows: int):
    """Intercept and ``k`` weights per group from means and covariances; none where the design is singular."""
    def solve(batches):
        for pdf in batches:
            cov = np.zeros((len(pdf), k, k))
            for i, j in _pairs(k):
                cov[:, i, j] = cov[:, j, i] = pdf[f"s_{i}_{j}"].to_numpy(dtype=float)
            xy, mean = (np.stack([pdf[f"{c}_{i}"].to_numpy(dtype=float) for i in range(k)], axis=1) for c in "bm")
            usable = (pdf["n"] >= min_rows).to_numpy() & pdf["varies"].to_numpy(dtype=bool)
            coef = np.full((len(pdf), k + 1), np.nan)
            for r in np.flatnonzero(usable):
                sd = np.sqrt(np.diag(cov[r]))
                if (sd > 0).all() and np.linalg.matrix_rank(cov[r] / np.outer(sd, sd), RANK_TOLERANCE, True) == k:
                    coef[r, 1:] = np.linalg.solve(cov[r] / np.outer(sd, sd), xy[r] / sd) / sd
                    coef[r, 0] = pdf["my"].iloc[r] - coef[r, 1:] @ mean[r]
            out = pd.DataFrame({"_g": pdf["_g"]})
            for i in range(k + 1):
                out[f"w_{i}"] = coef[:, i]
            yield out
    return solve


def grouped_ols(df: DataFrame, group: str, label: str, features: Sequence[str],
                min_rows: int | None = None) -> DataFrame:
    """Per group: n, intercept, one weight per feature and in-sample r2.

    Weights and r2 are null when the group has fewer than ``min_rows`` rows
    (default: the number of coefficients) or a singular design; r2 is null when
    the label is constant in the group.
    """
    features = list(features)
    k = len(features)
    min_rows = k + 1 if min_rows is None else min_rows
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    # Least and greatest value tell a constant feature; its merged variance may be just above 0.
    varies = reduce(and_, (F.min(xi) < F.max(xi) for xi in x))
    aggs = [F.count(F.lit(1)).alias("n"), varies.alias("varies"), F.avg(y).alias("my")]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"s_{i}_{j}") for i, j in _pairs(k)]
    aggs += [c for i in range(k) for c in (F.covar_pop(x[i], y).alias(f"b_{i}"), F.avg(x[i]).alias(f"m_{i}"))]
    stats = df.groupBy(F.col(group).alias("_g")).agg(*aggs)
    schema = T.StructType([T.StructField("_g", df.schema[group].dataType)]
                          + [T.StructField(f"w_{i}", T.DoubleType()) for i in range(k + 1)])
    weights = stats.mapInPandas(_solve_batches(k, min_rows), schema)
    weights = weights.select("_g", *[F.when(~F.isnan(f"w_{i}"), F.col(f"w_{i}")).alias(f"w_{i}")
                                     for i in range(k + 1)])
    w = bounded_broadcast(weights)
    scored = df.select(F.col(group).alias("_g"), y.alias("_y"), *[xi.alias(f"_x{i + 1}") for i, xi in enumerate(x)]) \
        .join(w, "_g", "left")
    pred = F.col("w_0") + sum((F.col(f"w_{i + 1}") * F.col(f"_x{i + 1}") for i in range(len(features))),
                              F.lit(0.0))
    fit = scored.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("_y") - pred) ** 2).alias("sse"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("sst"),
        (F.min("_y") < F.max("_y")).alias("label_varies"),
        *[F.first(f"w_{i}").alias(f"w_{i}") for i in range(k + 1)])
    r2 = F.when(F.col("w_0").isNotNull() & F.col("label_varies"), F.lit(1.0) - F.col("sse") / F.col("sst"))
    return fit.select(F.col("_g").alias(group), "n", F.col("w_0").alias("intercept"),
                      *[F.col(f"w_{i + 1}").alias(f"b_{f}") for i, f in enumerate(features)], r2.alias("r2"))
