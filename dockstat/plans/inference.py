"""Beyond the final linear model of daily demand: counts, certainty of weights, redundant features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators.count_regression import fit_counts, scoring_stage
from dockstat.operators.encode import FEATURES, LABEL, category_sizes, fit_encoding, slot_layout
from dockstat.operators.moments import grouped_moments
from dockstat.operators.partitioning import working_set
from dockstat.operators.penalized import FLAT, elastic_net, least_norm
from dockstat.operators.regression import COEFFICIENT_SCHEMA
from dockstat.operators.resampling import resampled_weights
from dockstat.plans.daily_model import DAY_KEYS, FINAL_ELASTIC_NET_PARAM, FINAL_REG_PARAM, daily_model_rows
from dockstat.plans.specs import ALL_SPEC, FINAL_SPEC
from dockstat.session import job_folder
from dockstat.sources.sinks import load_model, save_model

SAMPLES = 2000
INTERVAL = (0.025, 0.975)
#: A feature whose unexplained share is below this counts as fully explained.
EXPLAINED = 1e-9


def fit_count_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected demand of every model row by a count regression on the final model's slots; never negative.

    Writes the intercept and one weight per slot as table ``weights``, and saves the model, which scores raw
    rows. The result is scored by the model as read back.
    """
    rows = working_set(daily_model_rows(spark, base_dir))
    encoding = fit_encoding(rows, FINAL_SPEC)
    encoded = working_set(encoding.transform(rows).select(FEATURES, LABEL), spread_rows=False)
    intercept, weights = fit_counts(encoded)
    encoded.unpersist()
    sizes, out = category_sizes(encoding, FINAL_SPEC), job_folder(spark, "fit_count_model")
    table = [(-1, "intercept", None, intercept)]
    table += [(*slot, float(w)) for slot, w in zip(slot_layout(FINAL_SPEC, sizes), weights)]
    spark.createDataFrame(table, COEFFICIENT_SCHEMA).write.parquet(f"{out}/weights")
    save_model(scoring_stage(FINAL_SPEC, sizes, intercept, weights), f"{out}/model")
    return load_model(f"{out}/model").transform(rows).select(*DAY_KEYS, "cnt", "prediction")


def bootstrap_weight_intervals(spark: SparkSession, base_dir: str, samples: int = SAMPLES) -> DataFrame:
    """Each weight of the final penalized model with the range that holds it in 95% of refits to resampled rows."""
    rows = daily_model_rows(spark, base_dir)
    encoding = fit_encoding(rows, FINAL_SPEC)
    encoded = working_set(encoding.transform(rows).select("instant", FEATURES, LABEL))
    whole = grouped_moments(encoded, F.lit(0))[0]
    intercept, weights = elastic_net(whole, FINAL_REG_PARAM, FINAL_ELASTIC_NET_PARAM)
    found = resampled_weights(encoded, F.xxhash64("instant"), samples, FINAL_REG_PARAM, FINAL_ELASTIC_NET_PARAM, weights)
    encoded.unpersist()
    low, high = np.quantile(found, INTERVAL, axis=0)
    slots = [(-1, "intercept", None), *slot_layout(FINAL_SPEC, category_sizes(encoding, FINAL_SPEC))]
    out = [(*slot, float(w), float(a), float(b)) for slot, w, a, b in zip(slots, [intercept, *weights], low, high)]
    return spark.createDataFrame(out, "slot int, variable string, level int, coefficient double, low double, high double")


def feature_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each slot, the share of its variance that the other variables explain, and its variance inflation factor."""
    rows = daily_model_rows(spark, base_dir, ALL_SPEC)
    encoding = fit_encoding(rows, ALL_SPEC)
    moments = grouped_moments(encoding.transform(rows), F.lit(0))[0]
    slots = slot_layout(ALL_SPEC, category_sizes(encoding, ALL_SPEC))
    covariance, mean = moments.covariance[:-1, :-1], moments.mean[:-1]
    sd = np.sqrt(np.maximum(np.diag(covariance), 0))
    varies = sd ** 2 > FLAT * np.maximum(mean ** 2, 1e-300)
    r = covariance / np.outer(np.where(varies, sd, 1), np.where(varies, sd, 1))
    variables, out = np.array([v for _, v, _ in slots]), []
    for k in np.flatnonzero(varies):
        others = varies & (variables != variables[k])
        r2 = float(np.clip(r[k, others] @ least_norm(r[np.ix_(others, others)], r[others, k]), 0, 1)) if others.any() else 0.0
        out.append((*slots[k], r2, None if 1 - r2 < EXPLAINED else 1 / (1 - r2)))
    return spark.createDataFrame(out, "slot int, variable string, level int, r2 double, inflation double")
