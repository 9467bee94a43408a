"""Hourly demand models and per-station daily models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.columns import drop_incomplete, strict_ln
from dockstat.operators.encode import FeatureSpec, model_rows, with_label
from dockstat.operators.grouped_ols import grouped_ols
from dockstat.operators.partitioning import working_set
from dockstat.operators.regression import coefficient_rows, fit, fit_quality
from dockstat.plans.daily_model import current_days
from dockstat.plans.specs import CODE_OFFSETS, PAIR_TERMS
from dockstat.plans.stations import hourly_rows
from dockstat.sources.tables import read_table

# ln(count) on calendar, hour of day and weather.
LOG_HOURLY_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "hr", "weekday", "weathersit"),
                              numerics=("temp", "hum", "windspeed"), offsets=CODE_OFFSETS)

# Count on calendar, hour of day, working day and weather with pairwise weather products.
HOURLY_SPEC = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "hr", "weekday", "workingday", "weathersit"),
                          numerics=("temp", "hum", "windspeed"), products=PAIR_TERMS, offsets=CODE_OFFSETS)

STATION_FEATURES = ("workingday", "temp", "hum", "windspeed")


def log_demand_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(cnt) of every station_hours row; a zero or negative count fails the job."""
    hours = read_table(spark, base_dir, "station_hours")
    return hours.select("instant", "cnt", strict_ln(F.col("cnt"), "cnt").alias("log_cnt"))


def fit_log_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of ln(cnt) on hourly calendar and weather slots; weights with log-scale r2 and mse."""
    rows = model_rows(hourly_rows(spark, base_dir), LOG_HOURLY_SPEC)
    rows = working_set(with_label(rows, LOG_HOURLY_SPEC, strict_ln(F.col("cnt"), "cnt")))
    model = fit(rows, LOG_HOURLY_SPEC, 0.0, 0.0)
    q = fit_quality(model.transform(rows), model.p).first()
    rows.unpersist()
    out = [(s, v, lvl, w, q["r2"], q["mse"]) for s, v, lvl, w in coefficient_rows(model)]
    return spark.createDataFrame(
        out, "slot int, variable string, level int, coefficient double, r2 double, mse double")


def hourly_demand_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample fit quality of least squares of hourly counts on calendar, hour and weather slots."""
    rows = working_set(with_label(model_rows(hourly_rows(spark, base_dir), HOURLY_SPEC), HOURLY_SPEC))
    model = fit(rows, HOURLY_SPEC, 0.0, 0.0)
    return fit_quality(model.transform(rows), model.p).select("n", "p", "mse", "rmse", "r2", "r2_adj")


def per_station_demand_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of daily demand on working day and weather, fitted separately for every station."""
    days = drop_incomplete(current_days(spark, base_dir, [*STATION_FEATURES, "cnt"]), STATION_FEATURES)
    return grouped_ols(days, "station_id", "cnt", STATION_FEATURES, min_rows=5)
