"""Exact quantiles against NumPy, with a large group over many range partitions and a null group."""

import numpy as np
import pytest

from dockstat.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("partitions", [1, 3, 16, None])
def test_exact_quantiles_match_numpy_linear_interpolation(spark, partitions):
    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]          # many ties in one big group
    rows += [("cold", float(v)) for v in rng.normal(size=7)]
    rows += [("wide", float(v)) for v in rng.normal(size=60_000)]          # more values than are sampled for the bounds
    rows += [("single", 4.5), ("withnull", None), ("withnull", 2.0), ("withnull", 8.0), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    names = [f"q{i}" for i in range(len(qs))]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, names, partitions=partitions).collect()}
    for g in ("hot", "wide", "cold", "single", "withnull", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(vals)
        for q, name in zip(qs, names):
            assert got[g][name] == pytest.approx(np.quantile(vals, q, method="linear"), rel=1e-12, abs=1e-12)
