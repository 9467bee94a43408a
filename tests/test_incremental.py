"""Restart, replay and batch-order independence of the incremental merges and the streaming count."""

from datetime import datetime

from pyspark.sql import functions as F

from dockstat.plans import incremental, stations_sql, trips_sql
from dockstat.sources.keyed_table import KeyedTable
from dockstat.sources.tables import read_table
from dockstat.streaming import station_hours
from tests.compare import assert_same, duck


def test_trip_merge_survives_restart_replay_and_any_order(spark, sf001, scratch_dir):
    trips = read_table(spark, sf001, "trips")
    batch = incremental.arrival_day("recorded_at")
    ids = incremental.pending(trips.withColumn("b", batch), F.col("b"), set())

    first = KeyedTable(spark, f"{scratch_dir}/a", ["trip_id"], ["recorded_at"])
    half = ids[: len(ids) // 2]
    first.apply(trips.filter(batch.isin(half)), half)
    restarted = KeyedTable(spark, f"{scratch_dir}/a", ["trip_id"], ["recorded_at"])
    incremental.apply_feed(restarted, trips, batch, batches_per_commit=150)
    assert restarted.applied_batches() == set(ids)
    replay = ids[3:5]
    restarted.apply(trips.filter(batch.isin(replay)), replay)
    assert_same(restarted.current().select(*trips.columns), duck(sf001), trips_sql.MERGE_TRIP_CORRECTIONS_SQL)

    backwards = KeyedTable(spark, f"{scratch_dir}/b", ["trip_id"], ["recorded_at"])
    for chunk in (ids[400:], ids[:400]):
        backwards.apply(trips.filter(batch.isin(chunk)), chunk)
    assert_same(backwards.current().select(*trips.columns), duck(sf001), trips_sql.MERGE_TRIP_CORRECTIONS_SQL)


def test_weather_upsert_matches_current_readings(spark, odd):
    assert_same(incremental.upsert_weather_readings(spark, odd, batches_per_commit=120), duck(odd),
                stations_sql.UPSERT_WEATHER_READINGS_SQL)


def test_daily_merge_restarts_after_interrupted_commit(spark, sf001, scratch_dir):
    trips = read_table(spark, sf001, "trips")
    merge = incremental.DailyDemandMerge(spark, f"{scratch_dir}/daily")
    tagged = trips.withColumn("b", incremental.arrival_day("recorded_at"))
    ids = incremental.pending(tagged, F.col("b"), set())
    early = ids[:300]
    merge.apply(trips.filter(incremental.arrival_day("recorded_at").isin(early)), batches_per_commit=150)
    # An interrupted commit: trip versions written, daily table and log not.
    interrupted = ids[300:320]
    rows = tagged.filter(F.col("b").isin(interrupted)).drop("b").withColumn("start_day", F.to_date("started_at"))
    merge.state.write(rows, interrupted)
    restarted = incremental.DailyDemandMerge(spark, f"{scratch_dir}/daily")
    restarted.apply(trips, batches_per_commit=250)
    assert restarted.log.applied() == set(ids)
    assert_same(restarted.table(), duck(sf001), trips_sql.INCREMENTAL_DAILY_DEMAND_MERGE_SQL)


def counting_reads(spark, rows):
    """A feed of ``rows`` and a counter of how often its rows are read."""
    reads = spark.sparkContext.accumulator(0)

    def seen(at):
        reads.add(1)
        return at

    feed = spark.createDataFrame(rows, "trip_id long, start_station long, started_at timestamp_ntz, rider_type string, "
                                       "recorded_at timestamp_ntz")
    return feed.withColumn("recorded_at", F.udf(seen, "timestamp_ntz").asNondeterministic()("recorded_at")), reads


def test_daily_merge_reads_the_feed_twice_for_any_number_of_commits(spark, scratch_dir):
    day = [datetime(2022, 1, d, 12) for d in range(1, 6)]
    rows = [(1, 7, day[0], "casual", day[0]), (2, 7, day[0], " Registered", day[0]), (2, 7, day[0], " Registered", day[0]),
            (3, None, day[1], "casual", day[1]), (4, 8, day[1], None, day[2]),
            (1, 7, day[0], "casual", day[3]), (5, 7, day[0], "casual", day[4])]
    feed, reads = counting_reads(spark, rows)
    merge = incremental.DailyDemandMerge(spark, f"{scratch_dir}/daily")
    merge.apply(feed, batches_per_commit=1)
    assert reads.value == 2 * len(rows)
    assert len(merge.log.commits()) == 5
    first, second = day[0].date(), day[1].date()
    assert sorted(map(tuple, merge.table().collect())) == [(7, first, 2, 1, 3), (8, second, 0, 0, 1)]


def test_streaming_count_resumes_from_checkpoint(spark, sf001, scratch_dir):
    trips = read_table(spark, sf001, "trips")
    landing = f"{scratch_dir}/landing"
    bounds = trips.select(F.percentile_approx(F.unix_micros(F.col("recorded_at").cast("timestamp")), [0.3, 0.6])
                          .alias("q")).first().q
    us = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    parts = [trips.filter(us <= bounds[0]), trips.filter((us > bounds[0]) & (us <= bounds[1])),
             trips.filter(us > bounds[1])]
    work = f"{scratch_dir}/stream"
    for part in parts:
        # Each run sees one more arrival file and resumes from the previous run's checkpoint.
        part.coalesce(1).write.mode("append").parquet(landing)
        feed = spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        table = station_hours.run_hour_counts(spark, feed, work)
    assert_same(table.current(["station_id", "window_start", "window_end", "trips"]), duck(sf001),
                trips_sql.STREAM_STATION_HOUR_COUNTS_SQL)


def test_compacted_table_merges_newer_commits_without_rereading_old_ones(spark, sf001, scratch_dir):
    trips = read_table(spark, sf001, "trips")
    batch = incremental.arrival_day("recorded_at")
    ids = incremental.pending(trips.withColumn("b", batch), F.col("b"), set())
    table = KeyedTable(spark, f"{scratch_dir}/c", ["trip_id"], ["recorded_at"])
    first, second = ids[:500], ids[500:]
    table.apply(trips.filter(batch.isin(first)), first)
    table.compact()
    assert table.latest_snapshot()[0] == 0
    table.apply(trips.filter(batch.isin(second)), second)
    replay = first[10:12]
    table.apply(trips.filter(batch.isin(replay)), replay)
    assert_same(table.current().select(*trips.columns), duck(sf001), trips_sql.MERGE_TRIP_CORRECTIONS_SQL)
    table.compact()
    assert table.latest_snapshot()[0] == 1
    assert_same(table.current().select(*trips.columns), duck(sf001), trips_sql.MERGE_TRIP_CORRECTIONS_SQL)
