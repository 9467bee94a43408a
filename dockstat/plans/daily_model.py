"""Jobs around the final daily station-demand model.

Model rows are the current version of each station-day (largest ``instant``),
less rows with a null in a column the model reads. The final model uses
indicators of ``yr``, ``mnth``, ``weekday`` and ``weathersit`` (codes rebased to
start at 0), the weather measures ``temp``, ``hum`` and ``windspeed`` and their
three pairwise products, with the penalty ``regParam = 1``, ``elasticNetParam = 1``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.functions.calendar import days_since_epoch
from dockstat.functions.columns import drop_incomplete
from dockstat.operators.dedup import latest_per_key
from dockstat.operators.encode import (FeatureSpec, features_as_array, fit_encoding, model_rows,
                                       slot_layout, category_sizes, with_label, within_domain)
from dockstat.operators.partitioning import working_set
from dockstat.operators.regression import coefficient_table, fit, fit_quality, residuals
from dockstat.plans.specs import CODE_OFFSETS, FINAL_SPEC
from dockstat.session import job_folder
from dockstat.sources.sinks import load_model, save_model, write_headerless_csv
from dockstat.sources.tables import read_table

FINAL_REG_PARAM = 1.0
FINAL_ELASTIC_NET_PARAM = 1.0

DAY_KEYS = ["instant", "station_id", "dteday"]


def current_days(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Per (station_id, dteday) the station_days row with the largest instant (restatements win)."""
    days = read_table(spark, base_dir, "station_days")
    if columns is not None:
        keep = list(dict.fromkeys(["instant", "station_id", "dteday", *columns]))
        days = days.select(*keep)
    return latest_per_key(days, ["station_id", "dteday"], ["instant"])


def daily_model_rows(spark: SparkSession, base_dir: str, spec: FeatureSpec = FINAL_SPEC,
                     extra: list[str] | None = None) -> DataFrame:
    """Current station-days with no null in the spec's columns, plus the double ``label``."""
    cols = [*spec.used_columns, spec.label, *(extra or [])]
    return with_label(model_rows(current_days(spark, base_dir, cols), spec), spec)


def fold_column(k: int) -> F.Column:
    """Key-based fold: (station_id + days since 1970-01-01) mod k; independent of partitioning and seeds."""
    return F.pmod(F.col("station_id") + days_since_epoch(F.col("dteday")), F.lit(k)).cast("int")


def _persisted(df: DataFrame) -> DataFrame:
    return working_set(df)


def fit_final(rows: DataFrame, reg_param: float = FINAL_REG_PARAM,
              elastic_net_param: float = FINAL_ELASTIC_NET_PARAM, spec: FeatureSpec = FINAL_SPEC):
    return fit(rows, spec, reg_param, elastic_net_param)


def final_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(instant, station_id, dteday, cnt, prediction, residual) of the final model on its own rows."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    return residuals(model.transform(rows), DAY_KEYS)


# --- queries -------------------------------------------------------------------------------------------

def fit_and_export_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the final model, export (cnt, prediction, residual) as headerless CSV and save the model.

    The CSV goes to a fresh run folder under the shared root and the write fails if
    the target exists. The saved pipeline includes code rebasing and products, so it
    scores raw station_days rows.
    """
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    scored = working_set(residuals(model.transform(rows), DAY_KEYS), spread_rows=False)
    out = job_folder(spark, "fit_and_export_residuals")
    write_headerless_csv(scored.select("cnt", "prediction", "residual"), f"{out}/residuals")
    save_model(model.pipeline, f"{out}/model")
    rows.unpersist()
    return scored


def fit_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and one weight per named slot of the final penalized model (lambda 1, pure L1)."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    table = coefficient_table(spark, fit_final(rows))
    rows.unpersist()
    return table


def fit_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned least squares on the final model's slots: intercept and one weight per slot."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    table = coefficient_table(spark, fit_final(rows, 0.0, 0.0))
    rows.unpersist()
    return table


def training_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample n, p, MSE, RMSE, R2 and adjusted R2 of the final penalized model."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    out = fit_quality(model.transform(rows), model.p).select("n", "p", "mse", "rmse", "r2", "r2_adj")
    return out


def holdout_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the final model on fold 0 and score fold 1 (indicator domains from all model rows)."""
    rows = _persisted(daily_model_rows(spark, base_dir).withColumn("fold", fold_column(2)))
    encoding = fit_encoding(rows, FINAL_SPEC)
    model = fit(rows.filter(F.col("fold") == 0), FINAL_SPEC, FINAL_REG_PARAM, FINAL_ELASTIC_NET_PARAM,
                encoding=encoding)
    held_out = model.transform(rows.filter(F.col("fold") == 1))
    return fit_quality(held_out, model.p).select("n", "mse", "rmse", "mae", "r2")


def feature_slot_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name every slot of the final model's vector: variable and rebased code level."""
    rows = daily_model_rows(spark, base_dir)
    encoding = fit_encoding(rows, FINAL_SPEC)
    layout = slot_layout(FINAL_SPEC, category_sizes(encoding, FINAL_SPEC))
    return spark.createDataFrame(layout, "slot int, variable string, level int")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final model's feature vector (as an array) and double label for every model row."""
    rows = daily_model_rows(spark, base_dir)
    encoded = fit_encoding(rows, FINAL_SPEC).transform(rows)
    return features_as_array(encoded).select("instant", "features", "label")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator vectors of yr, mnth, weekday and weathersit for station_days rows as stored."""
    spec = FeatureSpec(label="cnt", categoricals=("yr", "mnth", "weekday", "weathersit"), offsets=CODE_OFFSETS)
    rows = read_table(spark, base_dir, "station_days").select("instant", *spec.categoricals)
    rows = drop_incomplete(rows, spec.categoricals)
    encoded = fit_encoding(rows, spec).transform(rows)
    return encoded.select("instant", *[vector_to_array(f"{c}_vec").alias(f"{c}_vec") for c in spec.categoricals])


def saved_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the final model with its preparation, reload it in a fresh session, score raw rows with both."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    path = f"{job_folder(spark, 'saved_model_roundtrip')}/model"
    save_model(model.pipeline, path)
    reloaded = load_model(path, spark.newSession())
    raw = drop_incomplete(read_table(spark, base_dir, "station_days"), FINAL_SPEC.used_columns)
    raw = within_domain(raw, FINAL_SPEC, model.sizes)
    in_memory = model.transform(raw).select(*raw.columns, F.col("prediction").alias("prediction_in_memory"))
    both = reloaded.transform(in_memory)
    return both.select("instant", F.col("prediction_in_memory").alias("prediction"),
                       F.col("prediction").alias("prediction_reloaded"))


# --- residual analysis ---------------------------------------------------------------------------------

def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample stddev, skewness, excess kurtosis, min and max of the final model's residuals.

    Spark's ``skewness`` and ``kurtosis`` use population central moments
    (m3 / m2^1.5 and m4 / m2^2 - 3), which is what is reported.
    """
    e = F.col("residual")
    return final_residuals(spark, base_dir).agg(
        F.count(e).alias("n"), F.avg(e).alias("mean"), F.stddev_samp(e).alias("stddev"),
        F.skewness(e).alias("skewness"), F.kurtosis(e).alias("excess_kurtosis"),
        F.min(e).alias("min"), F.max(e).alias("max"))


def residual_profile(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Residuals of the final model in equal-width temperature bins (bin 1..bins; the maximum goes to the last)."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    scored = residuals(model.transform(rows), [*DAY_KEYS, "temp"])
    lo, hi = rows.agg(F.min("temp"), F.max("temp")).first()
    x = F.col("temp")
    if lo == hi:
        bin_col = F.lit(None).cast("int")
    else:
        raw = F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
        bin_col = F.least(raw, F.lit(bins))
    e = F.col("residual")
    return (scored.withColumn("bin", bin_col).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_residual"),
                 F.min(e).alias("min_residual"), F.max(e).alias("max_residual")))


def residual_autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag-one autocorrelation of each station's residuals ordered by day (gaps ignored).

    One shuffle on ``station_id`` serves both window specs; a station holds at most
    one row per calendar day, so a window partition is bounded by the span of days.
    """
    scored = final_residuals(spark, base_dir)
    by_station = Window.partitionBy("station_id")
    ordered = by_station.orderBy("dteday")
    d = F.col("residual") - F.avg("residual").over(by_station)
    with_dev = scored.select("station_id", "dteday", "residual", d.alias("d"))
    pairs = with_dev.withColumn("d_next", F.lead("d").over(ordered))
    agg = pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("d") * F.col("d_next")).alias("num"),
        F.sum(F.col("d") * F.col("d")).alias("den"),
        (F.min("residual") == F.max("residual")).alias("flat"))
    r1 = F.when((F.col("n") < 3) | F.col("flat") | (F.col("den") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("num") / F.col("den"))
    return agg.select("station_id", "n", r1.alias("r1"))


def flag_unusual_days(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Station-days whose residual is more than ``threshold`` sample standard deviations from zero."""
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    scored = _persisted(residuals(model.transform(rows), DAY_KEYS))
    sd = scored.agg(F.stddev_samp("residual")).first()[0]
    z = F.col("residual") / F.lit(sd)
    return (scored.withColumn("z", z).filter(F.abs(F.col("z")) > threshold)
            .select("instant", "station_id", "dteday", F.col("cnt").cast("bigint").alias("cnt"),
                    "prediction", "residual", "z"))


def station_residual_profile(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """The final model's residuals per station and weekday: where does one shared model fit badly?

    Per (station_id, weekday): n, mean and sample standard deviation of the
    residual, mean absolute residual, and the share of days whose residual lies
    beyond ``threshold`` standard deviations of all residuals. A station whose
    mean residual is far from zero on some weekday has demand the calendar and
    weather slots do not explain.
    """
    rows = _persisted(daily_model_rows(spark, base_dir))
    model = fit_final(rows)
    scored = working_set(residuals(model.transform(rows), [*DAY_KEYS, "weekday"]), spread_rows=False)
    sd = scored.agg(F.stddev_samp("residual")).first()[0]
    e = F.col("residual")
    beyond = F.when(F.abs(e) > F.lit(threshold * sd), 1.0).otherwise(0.0) if sd else F.lit(0.0)
    return scored.groupBy("station_id", "weekday").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_residual"), F.stddev_samp(e).alias("sd_residual"),
        F.avg(F.abs(e)).alias("mean_abs_residual"), F.avg(beyond).alias("share_beyond"))
