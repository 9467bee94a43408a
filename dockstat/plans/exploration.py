"""Exploration jobs over the daily table ``station_days`` (rows as stored, repeats included).

These are the tables behind the usual exploratory charts: level frequencies and
per-level demand box plots for the seven categorical columns, summaries, box plots
and binned demand profiles of the weather measures, their correlations, and the
distribution of interaction terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.columns import abbreviate, add_products, decode, denormalize
from dockstat.operators import boxplot, profile
from dockstat.operators.partitioning import working_set
from dockstat.operators.quantiles import exact_quantiles
from dockstat.plans.specs import CATEGORICALS, CODE_OFFSETS, WEATHER
from dockstat.sources.tables import read_table

MEASURES = (*WEATHER, "cnt")

# Divisors that normalized the weather measures: temp = C/41, atemp = felt C/50,
# hum = %/100, windspeed = km/h/67.
WEATHER_SCALES = {"temp_c": ("temp", 41.0), "atemp_c": ("atemp", 50.0), "hum_pct": ("hum", 100.0),
                  "wind_kmh": ("windspeed", 67.0)}

INTERACTION_TERMS = {"th": ("temp", "hum"), "tw": ("temp", "windspeed"), "hw": ("hum", "windspeed"),
                     "thw": ("temp", "hum", "windspeed")}

DEMAND_TERMS = INTERACTION_TERMS | {"ahw": ("atemp", "hum", "windspeed")}

# Readable labels of the daily codes.
SEASON_LABELS = {1: "winter", 2: "spring", 3: "summer", 4: "autumn"}
WEEKDAY_LABELS = {0: "Sunday", 1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday",
                  6: "Saturday"}
WEATHERSIT_LABELS = {1: "clear", 2: "mist", 3: "light precipitation"}
MONTH_NAMES = {1: "January", 2: "February", 3: "March", 4: "April", 5: "May", 6: "June", 7: "July",
               8: "August", 9: "September", 10: "October", 11: "November", 12: "December"}


def _days(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_days")


def level_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each code of the seven categorical columns occurs (null codes form their own level)."""
    return level_frequencies_of(_days(spark, base_dir))


def level_frequencies_of(days: DataFrame) -> DataFrame:
    return profile.level_frequencies(days, CATEGORICALS)


def group_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's daily demand values as one ascending list (one row per station and day at most)."""
    return profile.group_values(_days(spark, base_dir), "station_id", "cnt") \
        .select("station_id", F.col("values").cast("array<bigint>").alias("values"), "n")


def grouped_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of demand for each level of each categorical column (one stacked pass)."""
    return grouped_box_stats_of(_days(spark, base_dir))


def grouped_box_stats_of(days: DataFrame) -> DataFrame:
    days = days.select("cnt", *CATEGORICALS)
    stacked = days.unpivot(["cnt"], list(CATEGORICALS), "column", "level").filter(F.col("level").isNotNull())
    return boxplot.box_stats(stacked, ["column", "level"], "cnt") \
        .select("column", F.col("level").cast("int"), "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                "outliers")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of each weather measure and of demand over the whole table."""
    return box_stats_of(_days(spark, base_dir))


def box_stats_of(days: DataFrame) -> DataFrame:
    stacked = boxplot.long_values(days, [], MEASURES)
    return boxplot.box_stats(stacked, ["column"], "value")


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose weather or demand value lies strictly beyond its column's box-plot fences."""
    stacked = boxplot.long_values(_days(spark, base_dir), ["instant"], MEASURES)
    return boxplot.box_outliers(stacked, ["column"], "value").select("instant", "column", "value", "side")


def target_profile(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Demand against each continuous weather measure in equal-width bins."""
    return target_profile_of(_days(spark, base_dir), bins)


def target_profile_of(days: DataFrame, bins: int = 10) -> DataFrame:
    days = days.select("cnt", *[F.col(c).cast("double") for c in WEATHER])
    stacked = days.unpivot(["cnt"], list(WEATHER), "column", "x")
    binned = profile.equal_width_bins(stacked, "column", "x", bins)
    y = F.col("cnt")
    return binned.groupBy("column", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_y"), F.min(y).alias("min_y"), F.max(y).alias("max_y"))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of weather measures and demand."""
    return feature_correlation_of(_days(spark, base_dir))


def feature_correlation_of(days: DataFrame) -> DataFrame:
    return profile.feature_correlation(days, MEASURES)


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of each weather measure and of demand."""
    return numeric_summary_of(_days(spark, base_dir))


def numeric_summary_of(days: DataFrame) -> DataFrame:
    return profile.numeric_summary(days, MEASURES)


def interaction_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of each weather interaction term and its correlation with demand."""
    return interaction_profile_of(_days(spark, base_dir))


def interaction_profile_of(days: DataFrame) -> DataFrame:
    terms = add_products(days.select("cnt", *WEATHER), INTERACTION_TERMS)
    stacked = terms.select("cnt", *INTERACTION_TERMS).unpivot(["cnt"], list(INTERACTION_TERMS), "term", "value") \
        .filter(F.col("value").isNotNull())
    v = F.col("value")
    moments = stacked.groupBy("term").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        profile.pearson(v, F.col("cnt").cast("double")).alias("corr_cnt"))
    quarts = exact_quantiles(stacked, ["term"], "value", (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    return quarts.join(moments, "term").select("term", "n", "mean", "stddev", "q1", "median", "q3", "corr_cnt")


def interaction_demand_profile(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Demand against each product of weather measures in equal-width bins; a constant term has one null bin."""
    days = add_products(_days(spark, base_dir).select("cnt", *WEATHER), DEMAND_TERMS)
    stacked = days.select("cnt", *DEMAND_TERMS).unpivot(["cnt"], list(DEMAND_TERMS), "term", "x")
    y = F.col("cnt")
    return profile.equal_width_bins(stacked, "term", "x", bins).groupBy("term", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_cnt"), F.min(y).alias("min_cnt"), F.max(y).alias("max_cnt"))


def month_label_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-letter month labels with frequencies, in the order a string-keyed grouping returns them."""
    label = abbreviate(decode(F.col("mnth"), MONTH_NAMES), 3)
    labelled = _days(spark, base_dir).select(label.alias("label"))
    return profile.sorted_levels(labelled, "label").select("label", "position", "n")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first and last rows of the daily table by record number."""
    return profile.preview(_days(spark, base_dir), "instant", n)


def decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable season, weekday and weather labels; unmapped codes pass through as text."""
    return _days(spark, base_dir).select(
        "instant", decode(F.col("season"), SEASON_LABELS).alias("season_label"),
        decode(F.col("weekday"), WEEKDAY_LABELS).alias("weekday_label"),
        decode(F.col("weathersit"), WEATHERSIT_LABELS).alias("weathersit_label"))


def denormalize_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather measures in physical units: Celsius, felt Celsius, percent humidity, km/h."""
    return denormalize(_days(spark, base_dir), WEATHER_SCALES).select("instant", *WEATHER_SCALES)


def modelling_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-double modelling frame: rebased codes, measures, label and the four interaction terms."""
    days = _days(spark, base_dir)
    offsets = dict(CODE_OFFSETS)
    cols = [(F.col(c) - F.lit(offsets.get(c, 0))).cast("double").alias(c) for c in CATEGORICALS]
    cols += [F.col(c).cast("double").alias(c) for c in MEASURES]
    frame = days.select("instant", *cols)
    return add_products(frame, INTERACTION_TERMS)


def profile_daily_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end exploration report in one long table: section, column, level/bin, statistic, value.

    Runs frequencies, per-level demand box plots, weather summaries and box plots,
    binned demand profiles, correlations and interaction profiles over one
    persisted read of the table (only the profiled columns), and stacks their
    numbers so one job materializes the whole report.
    """
    def melt(df: DataFrame, section: str, column: str, key: str | None, stats: list[str]) -> DataFrame:
        key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
        stack = ", ".join(f"'{s}', CAST(`{s}` AS DOUBLE)" for s in stats)
        return df.select(F.lit(section).alias("section"), F.col(column).cast("string").alias("column"),
                         key_col.alias("key"), F.expr(f"stack({len(stats)}, {stack}) as (statistic, value)"))

    box = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"]
    days = working_set(_days(spark, base_dir).select("instant", "cnt", *CATEGORICALS, *WEATHER), spread_rows=False)
    parts = [
        melt(level_frequencies_of(days), "frequency", "column", "level", ["n"]),
        melt(grouped_box_stats_of(days), "demand_by_level", "column", "level", box),
        melt(numeric_summary_of(days), "summary", "column", None, ["n", "mean", "stddev", "min", "max"]),
        melt(box_stats_of(days), "box", "column", None, box),
        melt(target_profile_of(days), "demand_by_bin", "column", "bin", ["n", "mean_y", "min_y", "max_y"]),
        melt(feature_correlation_of(days).withColumn("pair", F.concat_ws("~", "a", "b")),
             "correlation", "pair", None, ["n", "corr"]),
        melt(interaction_profile_of(days), "interaction", "term", None,
             ["n", "mean", "stddev", "q1", "median", "q3", "corr_cnt"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
