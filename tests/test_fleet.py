"""As-of joins, stored summaries and silence alerts over small feeds that the tests make up."""

from datetime import datetime, timedelta
from pathlib import Path

from dockstat.operators.asof import latest_earlier
from dockstat.plans import fleet, fleet_sql
from dockstat.sources.keyed_table import KeyedTable
from dockstat.streaming import silent_stations
from tests.compare import assert_same, duck

START = datetime(2022, 1, 1)


def hours(*found):
    return [None if h is None else START + timedelta(hours=h) for h in found]


def test_latest_earlier_row_with_gaps_ties_and_nulls(spark):
    rows = spark.createDataFrame([(k, key, t) for k, (key, t) in enumerate(zip(
        [1, 1, 1, 2, None, 1, 3], hours(0.5, 2, 90, 5, 5, None, 1)))], "id int, key int, at timestamp_ntz")
    others = spark.createDataFrame(list(zip([1, 1, 1, 1, 2, None, 3], hours(1, 2, 2, 3, 6, 1, None), [1, 2, 3, 4, 5, 6, 7],
                                            ["a", "b", "c", None, "e", "f", "g"])), "key int, seen timestamp_ntz, n int, value string")
    found = latest_earlier(rows, others, "key", "at", "seen", "n", ["n", "value"]).collect()
    assert sorted((r.id, r.n, r.value) for r in found) == [
        (0, None, None), (1, 3, "c"), (2, 4, None), (3, None, None), (4, None, None), (5, None, None), (6, None, None)]


def test_bikes_in_use_send_changes_once_and_keep_quiet_and_odd_hours(spark, scratch_dir):
    trips = [  # trip, system, start, end, recorded
        (1, 1, 0.5, 5.25, 6), (1, 1, 0.5, 5.25, 6),  # over quiet hours, delivered twice
        (2, 1, 0.5, 0.75, 1), (3, 1, 0.75, 1, 1),  # one ends as the next starts; an end on the hour
        (4, 1, 9, 10, 10), (5, 1, 9, 9.5, 10), (5, 1, 9, 12, 13),  # starts on the hour; a later end
        (6, 2, 3, None, 4), (7, 2, 3, 3, 4), (8, 2, 3, 2, 4),  # never under way
        (9, 2, 3, 4, 4), (9, 2, 3, None, 5), (10, None, 1, 2.5, 3)]  # withdrawn; no system
    rows = [(t, s, *hours(*at)) for t, s, *at in trips]
    spark.createDataFrame(rows, "trip_id long, system_id long, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                "recorded_at timestamp_ntz").coalesce(1).write.parquet(f"{scratch_dir}/feed")
    # One file, as the reference SQL reads it.
    next(Path(scratch_dir, "feed").glob("*.parquet")).rename(f"{scratch_dir}/trips.parquet")
    found = fleet.bikes_in_use(spark, scratch_dir)
    assert_same(found.where("system_id IS NOT NULL"), duck(scratch_dir), fleet_sql.BIKES_IN_USE_SQL)
    unknown = found.where("system_id IS NULL").orderBy("hour").collect()
    assert [(r.at_start, r.peak, r.mean_in_use) for r in unknown] == [(1, 1, 1.0), (1, 1, 0.5)]
    # Trips by id, changes by hour, and the small sums of the hours.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_bike_summaries_take_later_records_and_repeats(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/bikes", ["system_id", "day"], ["version"])

    def load(bikes, arrival):
        rows = [(1, b, START) for b in bikes]
        fleet.add_bike_sketches(table, spark.createDataFrame(rows, "system_id long, bike_id long, started_at timestamp_ntz"), [arrival])
        return table.current().selectExpr("system_id", "hll_sketch_estimate(bikes) AS n").collect()

    assert load([1, 2, None], "2022-01-01")[0].n == 2
    assert load([2, 3], "2022-01-02")[0].n == 3
    assert load([2, 3], "2022-01-02")[0].n == 3


def test_silence_alerts_go_off_by_the_clock_and_survive_a_restart(spark, scratch_dir):
    def land(name, found):
        rows = spark.createDataFrame([(s, t) for s, t in zip([s for s, _ in found], hours(*(h for _, h in found)))],
                                     "start_station long, recorded_at timestamp_ntz")
        rows.coalesce(1).write.parquet(f"{scratch_dir}/feed/{name}")

    def alerts():
        feed = spark.readStream.schema("start_station long, recorded_at timestamp_ntz").option(
            "recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/feed")
        found = silent_stations.run_alerts(spark, feed, f"{scratch_dir}/work").current().collect()
        return sorted((r.station_id, r.last_seen, r.alerted_at, r.seen_again) for r in found)

    def alert(station, last, again):
        return (station, *hours(last, last + 48, again))

    land("a", [(1, 0), (2, 0), (2, 48), (3, 1)])
    assert alerts() == []  # exactly two days pass after station 1's record
    land("b", [(None, 50), (3, 50)])
    assert alerts() == [alert(1, 0, None), alert(3, 1, 50)]
    land("c", [(1, 60), (2, 90)])
    assert alerts() == [alert(1, 0, 60), alert(3, 1, 50)]
    assert alerts() == [alert(1, 0, 60), alert(3, 1, 50)]
