"""The whole study on every raw daily export: clean its lines, tune the final model, refit, report and save."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.calendar import days_since_epoch
from dockstat.functions.columns import drop_incomplete
from dockstat.operators.dedup import latest_per_key
from dockstat.operators.encode import FeatureSpec
from dockstat.operators.moments import Moments, products
from dockstat.operators.penalized import elastic_net
from dockstat.operators.tuning import STANDARD_GRID_VALUES, best_point, grid, score_moments
from dockstat.plans.exports import split_valid_exports
from dockstat.plans.specs import FINAL_SPEC
from dockstat.session import job_folder
from dockstat.sources.tables import read_table

FOLDS = 2
MODEL = ("file string, reg_param double, elastic_net_param double, mean_r2 double, n long, intercept double, "
         "rmse double, r2 double, levels map<string,array<double>>, weights map<string,double>")


def _design(days: pd.DataFrame, spec: FeatureSpec) -> tuple[np.ndarray, dict[str, int]]:
    """The spec's slots for every row, and how many each categorical has."""
    codes = {c: days[c].to_numpy(int) - spec.offset(c) for c in spec.categoricals}
    sizes = {c: int(own.max()) for c, own in codes.items()}
    columns = [codes[c] == level for c in spec.categoricals for level in range(sizes[c])]
    columns += [days[c] for c in spec.numerics] + [days[list(factors)].prod(axis=1) for _, factors in spec.products]
    return np.column_stack([np.asarray(c, float) for c in columns]), sizes


def _tuned(spec: FeatureSpec, points: list[tuple[float, float]]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_file(days: pd.DataFrame) -> pd.DataFrame:
        x, sizes = _design(days, spec)
        z = np.column_stack([x, days[spec.label].to_numpy(float)])
        shift = z.mean(0)
        rows, folds = products(z - shift), days["fold"].to_numpy()
        moments = {int(f): Moments(shift, rows[folds == f].T @ rows[folds == f]) for f in np.unique(folds)}
        best = best_point(score_moments(moments, FOLDS, points))
        whole = reduce(add, moments.values())
        intercept, weights = elastic_net(whole, best["reg_param"], best["elastic_net_param"])
        error, deviation, at, levels = whole.squared_error(intercept, weights), whole.squared_deviation(), 0, {}
        for c in spec.categoricals:
            # The largest code is the baseline.
            levels[c] = [*weights[at: at + sizes[c]].tolist(), 0.0]
            at += sizes[c]
        names = [*spec.numerics, *(name for name, _ in spec.products)]
        return pd.DataFrame([{
            "file": days["file"].iloc[0], **{k: best[k] for k in ("reg_param", "elastic_net_param", "mean_r2")}, "n": len(days),
            "intercept": intercept, "rmse": (error / len(days)) ** 0.5, "r2": 1 - error / deviation if deviation else None,
            "levels": levels, "weights": dict(zip(names, weights[at:].tolist()))}])
    return of_file


def predicted(spec: FeatureSpec) -> Column:
    """Prediction for a raw row that is joined with its file's model. A code beyond the model's levels fails."""
    terms = [F.element_at(F.col("levels")[c], (F.col(c) - spec.offset(c) + 1).cast("int")) for c in spec.categoricals]
    terms += [F.col("weights")[c] * F.col(c) for c in spec.numerics]
    terms += [F.col("weights")[name] * reduce(lambda a, b: a * b, map(F.col, factors)) for name, factors in spec.products]
    return reduce(add, terms, F.col("intercept"))


def tune_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best penalties for every raw export by 2-fold cross-validation, and the quality of its refitted model.

    Writes the models as one table, with a row per file that scores raw rows, and observed, predicted and
    residual demand per file and day. A task holds one file at a time, at most one row per calendar day. A file whose
    held-out demand never varies has no best point, and gets the first one.
    """
    spec = FINAL_SPEC
    valid, _ = split_valid_exports(read_table(spark, base_dir, "day_lines"))
    days = latest_per_key(drop_incomplete(valid, ["dteday"]), ["file", "dteday"], ["line_no"])
    days = days.withColumn("fold", F.pmod(days_since_epoch(F.col("dteday")), F.lit(FOLDS)))
    days = days.select("file", "dteday", "fold", *spec.used_columns, spec.label)
    out = job_folder(spark, "tune_raw_exports")
    tuned = days.groupBy("file").applyInPandas(_tuned(spec, grid(STANDARD_GRID_VALUES, STANDARD_GRID_VALUES)), MODEL)
    tuned.write.parquet(f"{out}/models")
    models = spark.read.schema(MODEL).parquet(f"{out}/models")
    scored = days.join(models, "file").select("file", "dteday", spec.label, predicted(spec).alias("prediction"))
    scored.withColumn("residual", F.col(spec.label) - F.col("prediction")).write.parquet(f"{out}/residuals")
    return models.drop("levels", "weights")
