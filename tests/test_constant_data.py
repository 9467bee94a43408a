"""Constant columns and labels: decimals over many rows and partitions, where rounding hides that they are constant."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from dockstat.operators.grouped_ols import grouped_ols
from dockstat.operators.profile import feature_correlation


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.range(3001, numPartitions=7).select(F.lit(0.058247).alias("a"), F.rand(1).alias("b"), F.rand(2).alias("c"))
    found = {(r.a, r.b): r.corr for r in feature_correlation(rows, ["a", "b", "c"]).collect()}
    assert found["a", "b"] is None and found["a", "c"] is None and found["b", "c"] is not None


def test_groups_with_constant_features_or_labels(spark):
    rows = spark.range(9000, numPartitions=7).select(
        (F.col("id") % 30).alias("g"), F.rand(1).alias("x"), F.rand(2).alias("u")).select(
        "g", "x", F.when(F.col("g") < 10, 0.1 + F.col("g") * 0.0637219).otherwise(F.col("u")).alias("z"),
        F.when(F.col("g") >= 20, F.col("g") * 0.058247).otherwise(3 * F.col("x") + 1).alias("y"))
    found = grouped_ols(rows, "g", "y", ["x", "z"]).collect()
    assert all((r.intercept is None and r.b_x is None and r.r2 is None) == (r.g < 10) for r in found if r.g < 20)
    assert all(r.b_x == pytest.approx(3) and r.r2 == pytest.approx(1) for r in found if 10 <= r.g < 20)
    assert all(r.intercept is not None and r.r2 is None for r in found if r.g >= 20)
