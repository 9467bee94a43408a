"""The daily demand model at system level, on a daily table assembled from the raw feeds.

Each system's daily series is built the way the original daily data set was:
demand summed over the system's current station-days, weather averaged from the
system's current sensor readings (normalized like the daily table), and calendar
flags from the system's holiday calendar. The three parts are aggregates keyed
by (system_id, dteday), joined on that key. The final model (indicators of yr,
mnth, weekday, weathersit; temp, hum, windspeed and their products; lambda 1,
alpha 1) is then fitted to the system-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.functions.calendar import calendar_columns
from dockstat.operators.dedup import latest_per_key
from dockstat.operators.encode import model_rows, with_label
from dockstat.operators.partitioning import working_set
from dockstat.operators.regression import fit_and_score
from dockstat.operators.rollup import demand_counts, system_holidays, with_holiday_flag
from dockstat.plans.daily_model import FINAL_ELASTIC_NET_PARAM, FINAL_REG_PARAM
from dockstat.plans.specs import FINAL_SPEC
from dockstat.plans.stations import BASE_YEAR, daily_system_weather, system_daily_demand
from dockstat.session import job_folder
from dockstat.sources.tables import read_table


def system_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per system and day with demand, sensor weather and calendar flags."""
    demand = system_daily_demand(spark, base_dir)
    weather = daily_system_weather(spark, base_dir)
    holidays = system_holidays(read_table(spark, base_dir, "systems"), read_table(spark, base_dir, "holidays"))
    days = with_holiday_flag(demand.join(weather, ["system_id", "dteday"]), holidays)
    return days.withColumns(calendar_columns(F.col("dteday"), F.col("holiday"), BASE_YEAR))


def build_daily_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily data set of every system in its published layout, from trips, sensors and holidays.

    One row per system and date with a trip; weather is null on days without readings. Also written as CSV
    with a header line under a fresh run folder.
    """
    trips = latest_per_key(read_table(spark, base_dir, "trips").select(
        "trip_id", "recorded_at", "system_id", "started_at", "rider_type"), ["trip_id"], ["recorded_at"])
    demand = demand_counts(trips.withColumn("dteday", F.to_date("started_at")), ["system_id", "dteday"])
    holidays = system_holidays(read_table(spark, base_dir, "systems"), read_table(spark, base_dir, "holidays"))
    days = with_holiday_flag(demand, holidays).join(
        daily_system_weather(spark, base_dir), ["system_id", "dteday"], "left")
    days = days.withColumns(calendar_columns(F.col("dteday"), F.col("holiday"), BASE_YEAR))
    # One row per day: a system's window stays small however many trips it has.
    instant = F.row_number().over(Window.partitionBy("system_id").orderBy("dteday")).cast("bigint")
    days = working_set(days.withColumn("instant", instant).select(
        "system_id", "instant", "dteday", "season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit",
        "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"), spread_rows=False)
    days.write.mode("errorifexists").option("header", "true").csv(f"{job_folder(spark, 'build_daily_dataset')}/days")
    return days


def system_daily_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample fit quality of the final penalized model on system-level daily demand."""
    rows = working_set(with_label(model_rows(system_days(spark, base_dir), FINAL_SPEC), FINAL_SPEC))
    systems = rows.select("system_id").distinct().count()
    model, q = fit_and_score(rows, FINAL_SPEC, FINAL_REG_PARAM, FINAL_ELASTIC_NET_PARAM)
    rows.unpersist()
    return spark.createDataFrame(
        [(systems, q["n"], q["p"], q["mse"], q["rmse"], q["r2"], q["r2_adj"], model.intercept)],
        "systems bigint, n bigint, p int, mse double, rmse double, r2 double, r2_adj double, intercept double")
