"""Streaming count of rentals per start station and hour from the trip feed.

The feed arrives in ``recorded_at`` order. A record counts for the hour window
holding its ``started_at`` unless it arrives more than ``lateness`` after the
window ends; redeliveries and corrections of a trip never add to a count.

Plan: drop too-late records (a per-record rule, so the result does not depend on
how the stream is cut into micro-batches), drop repeated trips with streaming
deduplication on (trip_id, started_at), then count per (window, station) in
update mode. The event-time watermark is ``lateness`` plus one window behind the
newest start seen, so no countable record is ever dropped by it while the state
of finished windows is purged. Each micro-batch upserts its updated windows into a
keyed sink table (a replayed batch overwrites its own rows), and the checkpoint
lets a stopped query resume without losing or double counting trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.calendar import instant_to_ntz, ntz_to_instant
from dockstat.session import job_folder
from dockstat.sources.keyed_table import KeyedTable
from dockstat.sources.tables import read_table_stream

WINDOW = "1 hour"
FILES_PER_BATCH = 64
LATENESS = "2 days"
WATERMARK_DELAY = "2 days 1 hour"


def hour_counts(feed: DataFrame, lateness: str = LATENESS, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming (or batch) counts: station_id, window_start, window_end, trips (distinct counted trip_ids)."""
    events = feed.filter(F.col("start_station").isNotNull()).select(
        "trip_id", "start_station", ntz_to_instant(F.col("started_at")).alias("event_time"),
        ntz_to_instant(F.col("recorded_at")).alias("arrived"))
    w = F.window("event_time", WINDOW)
    timely = events.withColumn("w", w).filter(F.col("arrived") <= F.col("w.end") + F.expr(f"INTERVAL {lateness}")) \
        .drop("w")
    unique = timely.withWatermark("event_time", delay).dropDuplicates(["trip_id", "event_time"])
    counts = unique.groupBy(F.window("event_time", WINDOW).alias("w"), "start_station") \
        .agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(F.col("start_station").alias("station_id"),
                         instant_to_ntz(F.col("w.start")).alias("window_start"),
                         instant_to_ntz(F.col("w.end")).alias("window_end"), "trips")


def sink_table(spark: SparkSession, path: str) -> KeyedTable:
    """Window counts keyed by (station_id, window_start); counts only grow, so the largest is current."""
    return KeyedTable(spark, path, ["station_id", "window_start"], ["trips"])


def run_hour_counts(spark: SparkSession, feed: DataFrame, work_dir: str) -> KeyedTable:
    """Run the streaming count over everything the ``feed`` stream has available, then stop.

    Restartable: run it again with the same ``work_dir`` after a stop or with new
    files in the feed; it resumes from its checkpoint.
    """
    table = sink_table(spark, f"{work_dir}/sink")
    counts = hour_counts(feed)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.apply(batch, [f"epoch-{epoch_id:012d}"])

    query = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    table.compact()
    return table


def stream_station_hour_counts(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Final per-(station, hour window) trip counts after streaming the whole trip feed.

    Files must land in arrival order; a limited number goes into each micro-batch, so that the
    watermark advances and old state is dropped. ``run_id`` names the job's folder: calling again with
    the same id resumes from its checkpoint. Without one, every call starts anew.
    """
    feed = read_table_stream(spark, base_dir, "trips", FILES_PER_BATCH)
    table = run_hour_counts(spark, feed, job_folder(spark, "stream_station_hour_counts", run_id))
    return table.current(["station_id", "window_start", "window_end", "trips"])
