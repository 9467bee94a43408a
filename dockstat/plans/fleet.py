"""Jobs that follow bikes and places through the trip log: use, moves, neighbours, weather, distinct bikes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstat.operators.asof import latest_earlier
from dockstat.operators.dedup import latest_per_key
from dockstat.plans.incremental import arrival_day, pending
from dockstat.plans.trips import _current
from dockstat.session import job_folder
from dockstat.sources.keyed_table import KeyedTable
from dockstat.sources.tables import read_table

EARTH_RADIUS_M = 6_371_000.0
NEAR_M = 1000.0
#: 2**14 registers keep the error of a count near 1%.
SKETCH_BITS = 14


def attach_weather_to_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current trip with the latest sensor reading of its system at or before its start, whatever its station."""
    trips = _current(spark, base_dir, ["system_id", "started_at"]).select("trip_id", "system_id", "started_at")
    readings = latest_per_key(read_table(spark, base_dir, "weather_obs"), ["station_id", "observed_at"], ["received_at", "obs_id"])
    stations = read_table(spark, base_dir, "stations").select("station_id", "system_id")
    columns = ["obs_id", "observed_at", "weathersit", "temp_c", "hum_pct", "wind_kmh"]
    found = latest_earlier(trips, readings.join(stations, "station_id"), "system_id", "started_at", "observed_at", "obs_id", columns)
    age = F.timestamp_diff("SECOND", F.col("observed_at"), F.col("started_at"))
    return found.select("trip_id", "system_id", "started_at", "obs_id", age.alias("age_s"), *columns[2:])


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def bikes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips under way in each system and clock hour: at its start, at its peak, and on average.

    Starts count +1 and ends -1. Running totals are taken within each hour and shifted by the total of the
    hours before, so a task sorts one hour of one system at a time.
    """
    trips = _current(spark, base_dir, ["system_id", "started_at", "ended_at"]).where("ended_at > started_at")
    changes = trips.select("system_id", F.explode(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))).alias("x"))
    # Rows are dealt out by hour before they get that column, which needn't be sent.
    hour = F.date_trunc("HOUR", "at")
    changes = changes.select("system_id", "x.*").repartition("system_id", hour).withColumn("hour", hour)
    # A range takes all changes of one instant together, so they need no sum of their own before.
    so_far = Window.partitionBy("system_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_once = F.col("at") == F.col("hour")
    left = 3600 - _seconds(F.col("hour"), F.col("at"))
    hours = changes.withColumn("total", F.sum("change").over(so_far)).groupBy("system_id", "hour").agg(
        F.sum("change").alias("change"), F.max("total").alias("highest"),
        F.sum(F.when(at_once, F.col("change")).otherwise(0)).alias("first_change"),
        F.sum(F.col("change") * left).alias("seconds"))

    in_order = Window.partitionBy("system_id").orderBy("hour")
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("before", before).withColumn("next", F.lead("hour").over(in_order))
    at_start = F.col("before") + F.col("first_change")
    # Between hours with changes, what is under way stays under way.
    step = F.expr("INTERVAL 1 HOUR")
    under_way = F.col("before") + F.col("change")
    last = F.when((under_way > 0) & (F.col("next") > F.col("hour") + step), F.col("next") - step).otherwise(F.col("hour"))
    hours = hours.withColumn("each", F.explode(F.sequence("hour", last, step)))
    changing = F.col("each") == F.col("hour")
    peak = F.greatest(at_start, F.col("before") + F.col("highest"))
    return hours.select("system_id", F.col("each").alias("hour"),
                        F.when(changing, at_start).otherwise(under_way).alias("at_start"),
                        F.when(changing, peak).otherwise(under_way).alias("peak"),
                        F.when(changing, F.col("before") + F.col("seconds") / 3600).otherwise(under_way).alias("mean_in_use")
                        ).where("peak > 0")


def find_moved_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals that start at another station than the one where the bike's rental before them ended."""
    columns = ["bike_id", "start_station", "end_station", "started_at", "ended_at"]
    trips = _current(spark, base_dir, columns).where("bike_id IS NOT NULL")
    order = Window.partitionBy("bike_id").orderBy("started_at", "trip_id")
    earlier = F.lag(F.struct("end_station", "ended_at")).over(order)
    moved = trips.withColumn("earlier", earlier).where(
        (F.col("earlier.end_station") != F.col("start_station")) & (F.col("earlier.ended_at") <= F.col("started_at")))
    return moved.select("trip_id", "bike_id", F.col("earlier.end_station").alias("from_station"),
                        F.col("start_station").alias("to_station"), F.col("earlier.ended_at").alias("left_at"),
                        F.col("started_at").alias("found_at"))


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between the positions of structs ``a`` and ``b``."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(
        (F.radians(f"{b}.lon") - F.radians(f"{a}.lon")) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def neighbour_demand(spark: SparkSession, base_dir: str, near_m: float = NEAR_M) -> DataFrame:
    """Each station's trips next to those of all other stations within ``near_m`` metres.

    Positions are put into cubes of that size in space, which have no seams or poles, so neighbours
    lie in the same cube or an adjoining one. Stations at one position are summed up before they meet others.
    """
    trips = _current(spark, base_dir, ["start_station"]).groupBy(F.col("start_station").alias("station_id")).agg(
        F.count("*").alias("trips"))
    stations = read_table(spark, base_dir, "stations").where("lat IS NOT NULL AND lon IS NOT NULL")
    stations = stations.select("station_id", F.struct("lat", "lon").alias("place")).join(trips, "station_id", "left")
    stations = stations.fillna(0, ["trips"])
    places = stations.groupBy("place").agg(F.count("*").alias("stations"), F.sum("trips").alias("trips"))

    lat, lon = F.radians("place.lat"), F.radians("place.lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(axis * EARTH_RADIUS_M / near_m).alias(name) for axis, name in zip(axes, "xyz")]
    places = places.select("*", *cube)
    around = places.select(F.col("place").alias("centre"), *(
        F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) if c == "x" else F.col(c) for c in "xyz"))
    for c in "yz":
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    near = around.join(places, ["x", "y", "z"]).where(_distance("centre", "place") <= near_m)
    totals = near.groupBy("centre").agg(F.sum("stations").alias("around"), F.sum("trips").alias("all_trips"))
    found = stations.join(totals, F.col("place") == F.col("centre"))
    return found.select("station_id", "trips", (F.col("around") - 1).alias("neighbours"),
                        (F.col("all_trips") - F.col("trips")).alias("neighbour_trips"),
                        F.try_divide("trips", "all_trips").alias("local_share"))


def add_bike_sketches(table: KeyedTable, trips: DataFrame, arrivals: list[str]) -> None:
    """Merge the bikes of ``trips``, which arrived on the days ``arrivals``, into the stored summary of each system and day.

    Adding the same records again changes nothing.
    """
    sketch = F.hll_sketch_agg("bike_id", F.lit(SKETCH_BITS)).alias("bikes")
    new = trips.groupBy("system_id", F.to_date("started_at").alias("day")).agg(sketch)
    if table.applied_batches():
        touched = table.current(["system_id", "day", "bikes"]).join(new.select("system_id", "day"), ["system_id", "day"], "left_semi")
        new = new.unionByName(touched).groupBy("system_id", "day").agg(F.hll_union_agg("bikes").alias("bikes"))
    table.apply(new.withColumn("version", F.lit(max(arrivals))), arrivals)


def distinct_bikes(spark: SparkSession, base_dir: str, run_id: str | None = None, loads: int = 2) -> DataFrame:
    """Different bikes used in every system, month and year, counted from one stored summary per system and day.

    The feed is added in ``loads`` parts by arrival day. Calling again with the same ``run_id`` adds only
    records of new arrival days. Counts are approximate (see ``SKETCH_BITS``).
    """
    trips = read_table(spark, base_dir, "trips").select("system_id", "bike_id", "started_at", "recorded_at")
    table = KeyedTable(spark, job_folder(spark, "distinct_bikes", run_id), ["system_id", "day"], ["version"])
    days = pending(trips, arrival_day("recorded_at"), table.applied_batches())
    size = max(1, math.ceil(len(days) / loads))
    for at in range(0, len(days), size):
        part = days[at: at + size]
        arrived = F.to_date("recorded_at").between(F.lit(part[0]).cast("date"), F.lit(part[-1]).cast("date"))
        add_bike_sketches(table, trips.where(arrived & arrival_day("recorded_at").isin(part)), part)
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("first_day"))
                                  for p in ("month", "year")))).alias("p")
    summaries = table.current(["system_id", "day", "bikes"]).select("system_id", "bikes", periods)
    return summaries.groupBy("system_id", "p.period", "p.first_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bikes"))
