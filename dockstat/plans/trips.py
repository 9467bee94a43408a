"""Jobs over the raw trip feed ``trips``: current versions, demand roll-ups, validation, durations.

The feed delivers some records twice and corrects some trips with a later record
of the same ``trip_id``; the current version of a trip is its record with the
latest ``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.calendar import calendar_columns
from dockstat.operators import boxplot
from dockstat.operators.dedup import latest_per_key
from dockstat.operators.joins import bounded_broadcast
from dockstat.operators.partitioning import working_set
from dockstat.operators.quantiles import exact_quantiles
from dockstat.operators.rollup import RIDER_TYPES, demand_counts, rider, system_holidays, with_holiday_flag
from dockstat.session import job_folder
from dockstat.sources.sinks import write_partitioned
from dockstat.sources.tables import read_table

BASE_YEAR = 2021


def current_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id: its record with the latest recorded_at (repeats collapse)."""
    return latest_per_key(trips, ["trip_id"], ["recorded_at"])


def _current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current trips, pruned to ``columns`` before the shuffle on trip_id (versions of a trip
    that share recorded_at are copies, so pruning does not change which version wins)."""
    trips = read_table(spark, base_dir, "trips")
    if columns is not None:
        trips = trips.select(*dict.fromkeys(["trip_id", "recorded_at", *columns]))
    return current_trips(trips)


def daily_demand_from_trips(trips: DataFrame, systems: DataFrame, holidays: DataFrame,
                            base_year: int = BASE_YEAR) -> DataFrame:
    """Rentals per start station and day of current trips, with calendar flags of the trip's system."""
    started = trips.filter(F.col("start_station").isNotNull()) \
        .withColumn("dteday", F.to_date("started_at"))
    counts = started.groupBy(F.col("start_station").alias("station_id"), "dteday").agg(
        F.max("system_id").alias("system_id"),
        F.count(F.when(rider() == "casual", 1)).alias("casual"),
        F.count(F.when(rider() == "registered", 1)).alias("registered"),
        F.count(F.lit(1)).alias("cnt"))
    flagged = with_holiday_flag(counts, system_holidays(systems, holidays))
    cal = calendar_columns(F.col("dteday"), F.col("holiday"), base_year)
    return flagged.select("station_id", "dteday", *[c.alias(n) for n, c in cal.items()],
                          "casual", "registered", "cnt")


def hourly_demand_from_trips(trips: DataFrame) -> DataFrame:
    """Rentals per start station and clock hour of current trips (hours without rentals are absent)."""
    started = trips.filter(F.col("start_station").isNotNull()).select(
        F.col("start_station").alias("station_id"), F.to_date("started_at").alias("dteday"),
        F.hour("started_at").cast("int").alias("hr"), "rider_type")
    return demand_counts(started, ["station_id", "dteday", "hr"])


def rollup_trips_to_daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily demand per start station from the trip log; written as a table partitioned by date."""
    daily = daily_demand_from_trips(_current(spark, base_dir, ["system_id", "start_station", "started_at",
                                                               "rider_type"]), read_table(spark, base_dir, "systems"),
                                    read_table(spark, base_dir, "holidays"))
    daily = working_set(daily, spread_rows=False)
    write_partitioned(daily, f"{job_folder(spark, 'rollup_trips_to_daily_demand')}/station_days", "dteday")
    return daily


def rollup_trips_to_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand per start station from the trip log; written as a table partitioned by date."""
    hourly = hourly_demand_from_trips(_current(spark, base_dir, ["start_station", "started_at", "rider_type"]))
    hourly = working_set(hourly, spread_rows=False)
    write_partitioned(hourly, f"{job_folder(spark, 'rollup_trips_to_hourly_demand')}/station_hours", "dteday")
    return hourly


def trip_rule_violations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Current trips with ``reasons``: every consistency rule the trip breaks (empty when clean).

    A trip without an end (bike not returned) breaks no rule by that alone.
    """
    st = bounded_broadcast(stations.select("station_id", "system_id"))
    start = st.select(F.col("station_id").alias("_s_id"), F.col("system_id").alias("_s_sys"))
    end = st.select(F.col("station_id").alias("_e_id"))
    joined = trips.join(start, trips["start_station"] == start["_s_id"], "left") \
        .join(end, trips["end_station"] == end["_e_id"], "left")
    r = rider()
    secs = F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at"))
    rules = [
        ("no_start_station", F.col("start_station").isNull()),
        ("unknown_station", (F.col("start_station").isNotNull() & F.col("_s_id").isNull())
         | (F.col("end_station").isNotNull() & F.col("_e_id").isNull())),
        ("system_mismatch", F.col("_s_id").isNotNull() & (F.col("_s_sys") != F.col("system_id"))),
        ("end_before_start", F.col("ended_at") < F.col("started_at")),
        ("negative_duration", F.col("duration_s") < 0),
        ("duration_mismatch", F.col("duration_s").isNotNull() & F.col("ended_at").isNotNull()
         & (F.col("duration_s") != secs)),
        ("bad_rider_type", F.col("rider_type").isNull() | ~r.isin(*RIDER_TYPES)),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    return joined.withColumn("reasons", reasons).drop("_s_id", "_s_sys", "_e_id")


def validate_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """(trip_id, reason) for every rule each current trip breaks.

    Writes trips breaking no rule to a clean table and the others, with their
    reasons, to a quarantine table under a fresh run folder.
    """
    checked = working_set(trip_rule_violations(_current(spark, base_dir), read_table(spark, base_dir, "stations")),
                          spread_rows=False)
    out = job_folder(spark, "validate_trips")
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(f"{out}/clean")
    checked.filter(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{out}/quarantine")
    checked.unpersist()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    return quarantined.select("trip_id", F.explode("reasons").alias("reason"))


def _with_duration(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    trips = _current(spark, base_dir, ["duration_s", *columns])
    return trips.filter(F.col("duration_s").isNotNull() & (F.col("duration_s") >= 0))


def trip_duration_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of trip duration per rider type and vehicle type (unknown when missing)."""
    trips = _with_duration(spark, base_dir, ["rider_type", "rideable"]).select(
        F.coalesce(rider(), F.lit("unknown")).alias("rider"),
        F.coalesce(F.col("rideable"), F.lit("unknown")).alias("vehicle"), "duration_s")
    return boxplot.box_stats(trips, ["rider", "vehicle"], "duration_s")


def trip_duration_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose duration lies strictly beyond their system's box-plot fences."""
    trips = working_set(_with_duration(spark, base_dir, ["system_id"]).select("trip_id", "system_id", "duration_s"),
                        spread_rows=False)
    return boxplot.box_outliers(trips, ["system_id"], "duration_s") \
        .select("trip_id", "system_id", "duration_s", "side", "fence")


def origin_destination_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, share of the start station's trips and median duration per pair of start and end station."""
    trips = working_set(_current(spark, base_dir, ["start_station", "end_station", "duration_s"]).filter(
        F.col("start_station").isNotNull() & F.col("end_station").isNotNull()), spread_rows=False)
    ends = ["start_station", "end_station"]
    flows = trips.groupBy(*ends).agg(F.count(F.lit(1)).alias("trips"))
    starts = flows.groupBy("start_station").agg(F.sum("trips").alias("_all"))
    medians = exact_quantiles(trips, ends, "duration_s", (0.5,), ("median_duration_s",)).drop("n")
    return flows.join(starts, "start_station").join(medians, ends, "left").select(
        *ends, "trips", (F.col("trips") / F.col("_all")).alias("share"), "median_duration_s")


def approx_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip duration per start station.

    ``percentile_approx`` keeps a bounded-size sketch per station and merges sketches
    across tasks, so a very busy station costs no more memory than a quiet one; each
    answer is an observed duration whose rank is within n / accuracy of the exact one.
    """
    trips = _with_duration(spark, base_dir, ["start_station"]).filter(F.col("start_station").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy(F.col("start_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("station_id", "n", F.col("q")[0].cast("bigint").alias("p50"),
                F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))
