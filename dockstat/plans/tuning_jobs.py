"""Tuning jobs: key-based folds, grid cross-validation, best point and the end-to-end training job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dockstat.functions.columns import strict_ln
from dockstat.operators.encode import FEATURES, LABEL, FeatureSpec, fit_encoding, model_rows, with_label
from dockstat.operators.partitioning import working_set
from dockstat.operators.regression import (PREDICTION, coefficient_table, fit, fit_quality, linear_regression,
                                           residuals)
from dockstat.operators.tuning import STANDARD_GRID_VALUES, best_point, cross_validate, grid
from dockstat.plans.daily_model import (DAY_KEYS, FINAL_ELASTIC_NET_PARAM, FINAL_REG_PARAM, daily_model_rows,
                                        fold_column)
from dockstat.plans.specs import FINAL_SPEC, HOURLY_REDUCED_SPEC, REDUCED_SPEC, RUN_SPECS
from dockstat.plans.stations import hourly_rows
from dockstat.session import job_folder
from dockstat.sources.sinks import save_model, write_headerless_csv
from dockstat.sources.tables import read_table


TENTHS = tuple(round(i / 10, 1) for i in range(11))


def assign_folds(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Fold of every station_days row as stored: (station_id + days since 1970-01-01) mod k."""
    days = read_table(spark, base_dir, "station_days")
    return days.select("instant", fold_column(k).alias("fold"))


def grid_scores(spark: SparkSession, base_dir: str, spec: FeatureSpec = FINAL_SPEC, k: int = 2,
                reg_params=STANDARD_GRID_VALUES, elastic_net_params=STANDARD_GRID_VALUES):
    """``grid_scores_of`` the daily model's rows."""
    return grid_scores_of(daily_model_rows(spark, base_dir, spec), spec, k, reg_params, elastic_net_params)


def grid_scores_of(rows: DataFrame, spec: FeatureSpec, k: int, reg_params, elastic_net_params):
    """Persisted labelled rows, their encoding, and the held-out scores of every grid point over k folds.

    At lambda 0 a fold may leave several least-squares solutions; the one with the smallest weights on
    standardized features is taken.
    """
    rows = working_set(rows.withColumn("fold", fold_column(k)))
    encoding = fit_encoding(rows, spec)
    encoded = encoding.transform(rows).select(FEATURES, LABEL, "fold").persist(StorageLevel.MEMORY_AND_DISK)
    results = cross_validate(encoded, "fold", k, grid(reg_params, elastic_net_params))
    encoded.unpersist()
    return rows, encoding, results


def cross_validate_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean held-out R2 of the final model at each point of the 6x6 grid, 2 key-based folds."""
    rows, _, results = grid_scores(spark, base_dir)
    rows.unpersist()
    return spark.createDataFrame([(r["reg_param"], r["elastic_net_param"], r["mean_r2"]) for r in results],
                                 "reg_param double, elastic_net_param double, mean_r2 double")


def cross_validate_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge-only search (alpha 0, lambda 0..1 by 0.1) of the reduced model with 3 key-based folds."""
    rows, _, results = grid_scores(spark, base_dir, REDUCED_SPEC, 3, TENTHS, (0.0,))
    rows.unpersist()
    return spark.createDataFrame([(r["reg_param"], r["mean_rmse"], r["mean_r2"]) for r in results],
                                 "reg_param double, mean_rmse double, mean_r2 double")


def _refit_best(rows, encoding, results, spec=FINAL_SPEC, metric="mean_r2"):
    best = best_point(results, metric)
    model = fit(rows, spec, best["reg_param"], best["elastic_net_param"], encoding=encoding)
    return best, model


def best_grid_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best grid point by mean held-out R2 (ties: first in lambda-major order), refitted on all rows."""
    rows, encoding, results = grid_scores(spark, base_dir)
    best, model = _refit_best(rows, encoding, results)
    r2 = fit_quality(model.transform(rows), model.p).first()["r2"]
    rows.unpersist()
    return spark.createDataFrame(
        [(best["reg_param"], best["elastic_net_param"], best["mean_r2"], model.intercept, r2)],
        "reg_param double, elastic_net_param double, mean_r2 double, intercept double, r2 double")


def compare_tuning_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reduced model tuned for lowest RMSE and for highest R2 (11x11 grid, 3 folds), each winner refitted."""
    rows, encoding, results = grid_scores(spark, base_dir, REDUCED_SPEC, 3, TENTHS, TENTHS)
    out = []
    for metric in ("rmse", "r2"):
        best, model = _refit_best(rows, encoding, results, REDUCED_SPEC, f"mean_{metric}")
        quality = fit_quality(model.transform(rows), model.p).first()
        out.append((metric, best["reg_param"], best["elastic_net_param"], best[f"mean_{metric}"], model.intercept,
                    quality["r2"]))
    rows.unpersist()
    return spark.createDataFrame(out, "metric string, reg_param double, elastic_net_param double, score double, "
                                      "intercept double, r2 double")


def tune_log_hourly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic net of ln(hourly demand), tuned by R2 (11x11 grid, 3 folds) and refitted; quality on the log scale.

    A count below 1 fails the job.
    """
    spec = HOURLY_REDUCED_SPEC
    rows = with_label(model_rows(hourly_rows(spark, base_dir), spec), spec, strict_ln(F.col("cnt"), "cnt"))
    rows, encoding, results = grid_scores_of(rows, spec, 3, TENTHS, TENTHS)
    best, model = _refit_best(rows, encoding, results, spec)
    q = fit_quality(model.transform(rows), model.p).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(best["reg_param"], best["elastic_net_param"], best["mean_r2"], q["n"], q["p"], model.intercept, q["mse"], q["r2"])],
        "reg_param double, elastic_net_param double, mean_r2 double, n bigint, p int, intercept double, mse double, "
        "r2 double")


def backtest_daily_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of each month by the final daily model fitted on the days before it, from the 13th month on."""
    rows = working_set(daily_model_rows(spark, base_dir).withColumn("month", F.trunc("dteday", "month")))
    encoding = fit_encoding(rows, FINAL_SPEC)
    encoded = encoding.transform(rows).select(FEATURES, LABEL, "month").persist(StorageLevel.MEMORY_AND_DISK)
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())

    def forecast(month):
        before = encoded.filter(F.col("month") < F.lit(month))
        model = linear_regression(FINAL_REG_PARAM, FINAL_ELASTIC_NET_PARAM).fit(before)
        scored = model.transform(encoded.filter(F.col("month") == F.lit(month)))
        error = F.col(LABEL) - F.col(PREDICTION)
        q = scored.agg(F.count(F.lit(1)), F.avg(LABEL), F.avg(PREDICTION), F.sqrt(F.avg(error * error)),
                       F.avg(F.abs(error))).first()
        return (month, before.count(), *q)

    later = [m for m in months if 12 * (m.year - months[0].year) + m.month - months[0].month >= 12]
    with ThreadPoolExecutor(max_workers=8) as pool:
        out = list(pool.map(forecast, later))
    encoded.unpersist()
    rows.unpersist()
    return spark.createDataFrame(out, "month date, n_train bigint, n bigint, mean_cnt double, mean_prediction double, "
                                      "rmse double, mae double")


def train_daily_demand_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end training: tune the 6x6 grid by 2-fold CV, refit the winner, report, export and save.

    Writes, under a fresh run folder: the coefficient report (Parquet), observed /
    predicted / residual values as headerless CSV (failing if the target exists) and
    the fitted pipeline with its preparation stage.
    """
    rows, encoding, results = grid_scores(spark, base_dir)
    best, model = _refit_best(rows, encoding, results)
    out = job_folder(spark, "train_daily_demand_model")
    coefficient_table(spark, model).write.mode("errorifexists").parquet(f"{out}/coefficients")
    scored = model.transform(rows)
    write_headerless_csv(residuals(scored, DAY_KEYS).select("cnt", "prediction", "residual"), f"{out}/residuals")
    save_model(model.pipeline, f"{out}/model")
    q = fit_quality(scored, model.p).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(best["reg_param"], best["elastic_net_param"], model.intercept, q["n"], q["p"], q["mse"], q["rmse"],
          q["r2"], q["r2_adj"])],
        "reg_param double, elastic_net_param double, intercept double, n bigint, p int, mse double, "
        "rmse double, r2 double, r2_adj double")


def experiment_runs(spark: SparkSession, base_dir: str, concurrent_runs: int = 2) -> DataFrame:
    """Experiment log as a job: per feature set, 2-fold CV over the 6x6 grid, refit the winner, record metrics.

    Feature sets are searched ``concurrent_runs`` at a time; each search runs its
    own fits concurrently as well.
    """
    def run(item):
        name, spec = item
        rows, encoding, results = grid_scores(spark, base_dir, spec)
        best, model = _refit_best(rows, encoding, results, spec)
        q = fit_quality(model.transform(rows), model.p).first()
        rows.unpersist()
        return (name, best["reg_param"], best["elastic_net_param"], best["mean_r2"], q["n"], q["p"],
                q["mse"], q["rmse"], q["r2"], q["r2_adj"])

    with ThreadPoolExecutor(max_workers=max(1, concurrent_runs)) as pool:
        records = list(pool.map(run, RUN_SPECS.items()))
    return spark.createDataFrame(
        records, "run string, reg_param double, elastic_net_param double, mean_cv_r2 double, n bigint, p int, "
                 "mse double, rmse double, r2 double, r2_adj double")
