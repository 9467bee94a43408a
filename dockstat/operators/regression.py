"""Least squares and elastic net on MLlib, with the reports the modelling jobs need.

All fits use ``LinearRegression(solver="normal", standardization=True)``. With that
solver MLlib aggregates the weighted Gram matrix in one pass over the data and
solves on the driver (Cholesky without a penalty, OWL-QN with an L1 part), so the
cost of a fit is one scan whatever the grid. Its objective is

    (1/2n) * sum(y - b - x.beta)^2
        + lambda * (alpha * sum sd_j |beta_j| + (1 - alpha) / (2 sd_y) * sum sd_j^2 beta_j^2)

with population standard deviations and a free intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from dockstat.operators.encode import (FEATURES, LABEL, FeatureSpec, category_sizes, fit_encoding,
                                       slot_layout)

MAX_ITER = 1000
TOL = 1e-12
PREDICTION = "prediction"


def linear_regression(reg_param: float = 0.0, elastic_net_param: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION,
                            regParam=float(reg_param), elasticNetParam=float(elastic_net_param),
                            standardization=True, fitIntercept=True, solver="normal",
                            maxIter=MAX_ITER, tol=TOL)


@dataclass
class FittedModel:
    """A fitted pipeline (preparation, one-hot, assembly, regression) and its slot names."""

    spec: FeatureSpec
    pipeline: PipelineModel
    slots: list[tuple[int, str, int | None]]
    sizes: dict[str, int]

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def intercept(self) -> float:
        return float(self.regression.intercept)

    @property
    def coefficients(self) -> list[float]:
        return [float(w) for w in self.regression.coefficients.toArray()]

    @property
    def p(self) -> int:
        return len(self.slots)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


def fit(rows: DataFrame, spec: FeatureSpec, reg_param: float = 0.0, elastic_net_param: float = 0.0,
        encoding: PipelineModel | None = None, encoded: DataFrame | None = None) -> FittedModel:
    """Fit spec's model on ``rows`` (which must already carry the double ``label``).

    ``encoding`` may be shared between fits so that indicator domains come from a
    fixed set of rows (for example all rows, when fitting on one fold); ``encoded``
    may pass rows already run through that encoding.
    """
    encoding = encoding or fit_encoding(rows, spec)
    encoded = encoded if encoded is not None else encoding.transform(rows)
    lr_model = linear_regression(reg_param, elastic_net_param).fit(encoded)
    pipeline = PipelineModel(stages=[*encoding.stages, lr_model])
    sizes = category_sizes(encoding, spec)
    return FittedModel(spec, pipeline, slot_layout(spec, sizes), sizes)


COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()), T.StructField("variable", T.StringType()),
    T.StructField("level", T.IntegerType()), T.StructField("coefficient", T.DoubleType())])


def fit_and_score(rows: DataFrame, spec: FeatureSpec, reg_param: float = 0.0,
                  elastic_net_param: float = 0.0) -> tuple[FittedModel, dict]:
    """Fit and measure in-sample quality, encoding each row once.

    The encoded features and label are persisted for the two passes that need them
    (the fit's Gram aggregation and the scoring pass), so the per-row one-hot and
    assembly work is not repeated.
    """
    encoding = fit_encoding(rows, spec)
    encoded = encoding.transform(rows).select(FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit(rows, spec, reg_param, elastic_net_param, encoding=encoding, encoded=encoded)
    quality = fit_quality(model.regression.transform(encoded), model.p).first().asDict()
    encoded.unpersist()
    return model, quality


def coefficient_rows(model: FittedModel) -> list[tuple]:
    rows = [(-1, "intercept", None, model.intercept)]
    rows += [(s, v, lvl, w) for (s, v, lvl), w in zip(model.slots, model.coefficients)]
    return rows


def coefficient_table(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Intercept (slot -1) and one weight per named slot; a model-sized table."""
    return spark.createDataFrame(coefficient_rows(model), COEFFICIENT_SCHEMA)


def residuals(scored: DataFrame, keys: list[str], label: str = LABEL) -> DataFrame:
    """Observed, predicted (not clipped) and observed minus predicted."""
    return scored.select(*keys, F.col(label).alias("cnt"), F.col(PREDICTION).alias("prediction"),
                         (F.col(label) - F.col(PREDICTION)).alias("residual"))


def fit_quality(scored: DataFrame, p: int, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: n, p, mse = SSE/n, rmse, mae, r2 = 1 - SSE/SST, adjusted r2 (p counts every slot)."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                     (F.var_pop(label) * F.count(F.lit(1))).alias("sst"), F.avg(F.abs(err)).alias("mae"))
    n = F.col("n").cast("double")
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"), F.lit(p).cast("int").alias("p"),
        (F.col("sse") / n).alias("mse"), F.sqrt(F.col("sse") / n).alias("rmse"), F.col("mae"),
        r2.alias("r2"),
        (F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - F.lit(p) - 1)).alias("r2_adj"))
