"""Stopped merge and streaming jobs go on where they were when they are called with the same run id."""

import pytest
from pyspark.sql import functions as F

from dockstat.plans import incremental, stations_sql, system_model, trips_sql
from dockstat.operators.tuning import best_point
from dockstat.session import build_session
from dockstat.sources import keyed_table
from dockstat.streaming import station_hours
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (incremental.merge_trip_corrections, trips_sql.MERGE_TRIP_CORRECTIONS_SQL),
    (incremental.upsert_weather_readings, stations_sql.UPSERT_WEATHER_READINGS_SQL),
    (incremental.incremental_daily_demand_merge, trips_sql.INCREMENTAL_DAILY_DEMAND_MERGE_SQL),
    (station_hours.stream_station_hour_counts, trips_sql.STREAM_STATION_HOUR_COUNTS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_second_call_applies_only_what_is_left(spark, sf001, monkeypatch, job, sql):
    record, seen = keyed_table.BatchLog.record, []

    def stop_after_first(log, ids):
        if seen:
            raise RuntimeError("stopped")
        seen.extend(ids)
        record(log, ids)

    monkeypatch.setattr(keyed_table.BatchLog, "record", stop_after_first)
    with pytest.raises(Exception, match="stopped"):
        job(spark, sf001, run_id="again")
    later = []
    monkeypatch.setattr(keyed_table.BatchLog, "record", lambda log, ids: (later.extend(ids), record(log, ids)))
    assert_same(job(spark, sf001, run_id="again"), duck(sf001), sql)
    assert seen and not set(seen) & set(later) and min(later) > max(seen)


def test_system_days_keep_dates_of_any_year(spark, sf001, monkeypatch):
    for name in ("system_daily_demand", "daily_system_weather"):
        table = getattr(system_model, name)(spark, sf001).withColumn("dteday", F.add_months("dteday", 24))
        monkeypatch.setattr(system_model, name, lambda *_, table=table: table)
    found = system_model.system_days(spark, sf001)
    assert found.select(F.year("dteday")).distinct().count() == 2 and found.where("yr between 2 and 3").count() == found.count() > 0


def test_session_keeps_settings_made_elsewhere(spark):
    before = spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions")
    again = build_session()
    assert (again.sparkContext.master, again.conf.get("spark.sql.shuffle.partitions")) == before


def test_best_point_by_error_and_by_fit():
    points = [{"mean_rmse": 3.0, "mean_r2": 0.1}, {"mean_rmse": 2.0, "mean_r2": 0.4}, {"mean_rmse": 2.0, "mean_r2": 0.4}]
    assert best_point(points, "mean_rmse") is points[1] and best_point(points) is points[1]
