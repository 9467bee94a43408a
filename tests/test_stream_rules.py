"""Lateness, redelivery and correction rules of the hourly trip count, on hand-built feeds."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockstat.functions.columns import select_positions
from dockstat.plans import trips
from dockstat.streaming.station_hours import hour_counts

SCHEMA = "trip_id long, start_station long, started_at timestamp_ntz, recorded_at timestamp_ntz"


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_lateness_redelivery_and_corrections(spark):
    # Made-up trip records for the test.
    rows = [
        (1, 10, _t("2021-05-01 10:15:00"), _t("2021-05-01 10:40:00")),   # on time
        (1, 10, _t("2021-05-01 10:15:00"), _t("2021-05-01 10:40:00")),   # redelivered copy
        (2, 10, _t("2021-05-01 10:20:00"), _t("2021-05-03 11:00:01")),   # more than 2 days after 11:00
        (3, 10, _t("2021-05-01 10:59:59"), _t("2021-05-03 11:00:00")),   # exactly 2 days after: counts
        (4, 10, _t("2021-05-01 10:05:00"), _t("2021-05-01 10:30:00")),   # corrected later
        (4, 10, _t("2021-05-01 10:05:00"), _t("2021-05-02 09:00:00")),
        (5, 11, _t("2021-05-01 11:00:00"), _t("2021-05-01 11:30:00")),   # next window, other station
        (6, None, _t("2021-05-01 10:10:00"), _t("2021-05-01 10:20:00")),  # no start station
        (7, 12, _t("2021-05-01 09:00:00"), _t("2021-06-01 09:00:00")),   # only record too late
        (8, 12, _t("2021-05-01 09:30:00"), _t("2021-06-01 09:00:00")),   # late copy of a trip
        (8, 12, _t("2021-05-01 09:30:00"), _t("2021-05-01 09:45:00")),   # whose first record counts
    ]
    feed = spark.createDataFrame(rows, SCHEMA)
    got = {(r.station_id, r.window_start.isoformat()): (r.window_end.isoformat(), r.trips)
           for r in hour_counts(feed).collect()}
    assert got == {
        (10, "2021-05-01T10:00:00"): ("2021-05-01T11:00:00", 3),
        (11, "2021-05-01T11:00:00"): ("2021-05-01T12:00:00", 1),
        (12, "2021-05-01T09:00:00"): ("2021-05-01T10:00:00", 1),
    }


def test_approximate_quantiles_rank_within_one_percent(spark, sf001):
    got = trips.approx_duration_quantiles(spark, sf001).toPandas().set_index("station_id")
    cur = trips._current(spark, sf001, ["start_station", "duration_s"]) \
        .filter(F.col("start_station").isNotNull() & (F.col("duration_s") >= 0)).toPandas()
    for sid, g in cur.groupby("start_station"):
        values = np.sort(g.duration_s.to_numpy())
        n = len(values)
        row = got.loc[sid]
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            target = int(np.ceil(q * n))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_select_positions_keeps_and_names_fields(spark):
    df = spark.createDataFrame([(1, "a", 2.0, True)], "c0 int, c1 string, c2 double, c3 boolean")
    out = select_positions(df, [2, 0], ["x", "y"])
    assert out.columns == ["x", "y"] and out.first() == (2.0, 1)
    with pytest.raises(ValueError):
        select_positions(df, [1], ["a", "b"])
