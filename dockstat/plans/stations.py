"""Station and system jobs: system roll-ups, hourly profiles, sensor weather and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.calendar import calendar_columns
from dockstat.operators.dedup import distinct_on, latest_per_key
from dockstat.operators.joins import bounded_broadcast
from dockstat.operators.quantiles import exact_quantiles
from dockstat.operators.rollup import system_holidays, with_holiday_flag
from dockstat.plans.daily_model import current_days
from dockstat.sources.tables import read_table

BASE_YEAR = 2021
SPAN_START = "2021-01-01"
SPAN_END = "2022-12-31"

# Divisors that normalize sensor readings to the daily table's units.
TEMP_SCALE, FEEL_SCALE, HUM_SCALE, WIND_SCALE = 41.0, 50.0, 100.0, 67.0

CALENDAR_FIELDS = ("season", "yr", "mnth", "holiday", "weekday", "workingday")


def hourly_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """station_hours with exact repeats counted once (rows equal in instant are equal)."""
    return distinct_on(read_table(spark, base_dir, "station_hours"), ["instant"])


def current_readings(weather_obs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (station_id, observed_at) the reading with the greatest received_at, ties to the greatest obs_id.

    ``columns`` prunes the readings before the shuffle on the key.
    """
    if columns is not None:
        weather_obs = weather_obs.select(*dict.fromkeys(["station_id", "observed_at", "received_at", "obs_id",
                                                         *columns]))
    return latest_per_key(weather_obs, ["station_id", "observed_at"], ["received_at", "obs_id"])


def _station_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "system_id"))


def system_daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand of whole systems from current station-days of known stations."""
    days = current_days(spark, base_dir, ["casual", "registered", "cnt"])
    joined = days.join(_station_systems(spark, base_dir), "station_id")
    return joined.groupBy("system_id", "dteday").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("casual").alias("casual"),
        F.sum("registered").alias("registered"), F.sum("cnt").alias("cnt"))


def system_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand of whole systems; hours in which no station had a rental have no row."""
    hours = hourly_rows(spark, base_dir).select("station_id", "dteday", "hr", "casual", "registered", "cnt")
    joined = hours.join(_station_systems(spark, base_dir), "station_id")
    return joined.groupBy("system_id", "dteday", "hr").agg(
        F.count_distinct("station_id").alias("stations"), F.sum("casual").alias("casual"),
        F.sum("registered").alias("registered"), F.sum("cnt").alias("cnt"))


def station_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of hourly demand by hour of day, for working and non-working days."""
    c = F.col("cnt")
    hours = hourly_rows(spark, base_dir).select("workingday", "hr", "cnt", "casual")
    moments = hours.groupBy("workingday", "hr").agg(
        F.avg(c).alias("mean_cnt"), (F.sum("casual") / F.sum(c)).alias("casual_share"))
    quarts = exact_quantiles(hours, ["workingday", "hr"], "cnt", (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    return quarts.join(moments, ["workingday", "hr"]) \
        .select("workingday", "hr", "n", "mean_cnt", "q1", "median", "q3", "casual_share")


def attach_sensor_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand rows with the means of their own station's current sensor readings in that hour.

    Readings are first reduced to one row per (station, day, hour), so the join to
    the hourly rows is an equi-join of two aggregated tables.
    """
    readings = current_readings(read_table(spark, base_dir, "weather_obs"), ["temp_c", "hum_pct", "wind_kmh"])
    per_hour = readings.groupBy("station_id", F.to_date("observed_at").alias("dteday"),
                                F.hour("observed_at").cast("int").alias("hr")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("temp_c"), F.avg("hum_pct").alias("hum_pct"),
        F.avg("wind_kmh").alias("wind_kmh"))
    hours = hourly_rows(spark, base_dir).select("instant", "station_id", "dteday", "hr", "cnt")
    return hours.join(per_hour, ["station_id", "dteday", "hr"], "inner") \
        .select("instant", "station_id", "dteday", "hr", "cnt", "readings", "temp_c", "hum_pct", "wind_kmh")


def daily_system_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized daily weather per system from current sensor readings, in the daily table's units.

    weathersit is the day's most frequent non-null code (ties to the higher code),
    found from per-code counts so no list of readings is gathered.
    """
    readings = current_readings(read_table(spark, base_dir, "weather_obs"),
                                ["weathersit", "temp_c", "feel_c", "hum_pct", "wind_kmh"]) \
        .join(_station_systems(spark, base_dir), "station_id") \
        .withColumn("dteday", F.to_date("observed_at"))
    means = readings.groupBy("system_id", "dteday").agg(
        (F.avg("temp_c") / TEMP_SCALE).alias("temp"), (F.avg("feel_c") / FEEL_SCALE).alias("atemp"),
        (F.avg("hum_pct") / HUM_SCALE).alias("hum"), (F.avg("wind_kmh") / WIND_SCALE).alias("windspeed"),
        F.count(F.lit(1)).alias("readings"))
    codes = readings.filter(F.col("weathersit").isNotNull()) \
        .groupBy("system_id", "dteday", "weathersit").agg(F.count(F.lit(1)).alias("k")) \
        .groupBy("system_id", "dteday").agg(F.max(F.struct("k", "weathersit"))["weathersit"].alias("weathersit"))
    return means.join(codes, ["system_id", "dteday"], "left") \
        .select("system_id", "dteday", F.col("weathersit").cast("int"), "temp", "atemp", "hum", "windspeed",
                "readings")


def scale_by_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor measure of current readings divided by its largest current value.

    The four maxima are one aggregation whose single row is read on the driver and
    applied as literals, so rows are never regrouped or joined for it.
    """
    readings = current_readings(read_table(spark, base_dir, "weather_obs"), ["temp_c", "feel_c", "hum_pct", "wind_kmh"])
    cols = {"temp_c": "temp_n", "feel_c": "feel_n", "hum_pct": "hum_n", "wind_kmh": "wind_n"}
    maxima = readings.agg(*[F.max(c).alias(c) for c in cols]).first().asDict()

    def scaled(c):
        mx = maxima[c]
        if mx is None or mx == 0:
            return F.lit(None).cast("double")
        return F.col(c) / F.lit(float(mx))

    return readings.select("obs_id", "station_id", "observed_at", *[scaled(c).alias(n) for c, n in cols.items()])


def system_calendar(systems: DataFrame, holidays: DataFrame, start: str = SPAN_START, end: str = SPAN_END,
                    base_year: int = BASE_YEAR) -> DataFrame:
    """One row per system and date of the span with season, yr, mnth, holiday, weekday, workingday."""
    days = systems.select("system_id", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                          .alias("dteday"))
    flagged = with_holiday_flag(days, system_holidays(systems, holidays))
    cal = calendar_columns(F.col("dteday"), F.col("holiday"), base_year)
    return flagged.select("system_id", "dteday", *[c.alias(n) for n, c in cal.items()])


def build_system_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-system daily calendar attributes for 2021-01-01 .. 2022-12-31 from the holiday calendars."""
    return system_calendar(read_table(spark, base_dir, "systems"), read_table(spark, base_dir, "holidays"))


def check_daily_calendar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar field of a station_days row that disagrees with its date and its system's calendar.

    Rows of stations missing from ``stations`` yield one row with field station_id.
    """
    days = read_table(spark, base_dir, "station_days").select("instant", "station_id", "dteday", *CALENDAR_FIELDS)
    stations = bounded_broadcast(read_table(spark, base_dir, "stations").select(
        "station_id", F.col("system_id").alias("_system")))
    joined = days.join(stations, "station_id", "left")
    flags = system_holidays(read_table(spark, base_dir, "systems"), read_table(spark, base_dir, "holidays"))
    expected = with_holiday_flag(joined.withColumnRenamed("holiday", "_found_holiday"), flags, "_system", "dteday")
    cal = calendar_columns(F.col("dteday"), F.col("holiday"), BASE_YEAR)
    found = {c: F.col(c) for c in CALENDAR_FIELDS} | {"holiday": F.col("_found_holiday")}
    checks = [F.struct(F.lit(c).alias("field"), found[c].cast("int").alias("found"),
                       cal[c].cast("int").alias("expected")) for c in CALENDAR_FIELDS]
    unknown = F.array(F.struct(F.lit("station_id").alias("field"), F.lit(None).cast("int").alias("found"),
                               F.lit(None).cast("int").alias("expected")))
    mismatches = F.filter(F.array(*checks), lambda s: ~s["found"].eqNullSafe(s["expected"]))
    rows = F.when(F.col("_system").isNull(), unknown).otherwise(mismatches)
    return expected.select("instant", F.explode(rows).alias("m")).select("instant", "m.field", "m.found",
                                                                        "m.expected")
