"""Reference SQL (DuckDB dialect) for the trip jobs in :mod:`dockstat.plans.trips` and their calendar helpers."""

from dockstat.plans.exploration_sql import _box_sql

CURRENT_TRIPS = """ct AS (SELECT * FROM trips
      QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC) = 1)"""

SYSTEM_HOLIDAYS = """sh AS (SELECT DISTINCT s.system_id, h.day FROM systems s JOIN holidays h ON h.calendar = s.calendar
      WHERE h.kind IN ('public', 'observed'))"""


def calendar_sql(d: str, hol: str, prefix: str = "") -> str:
    """season, yr, mnth, holiday, weekday, workingday of date expression ``d`` with holiday flag ``hol``."""
    md = f"(month({d}) * 100 + day({d}))"
    p = prefix
    return (f"CAST(CASE WHEN {md} < 321 THEN 1 WHEN {md} < 621 THEN 2 WHEN {md} < 923 THEN 3 "
            f"WHEN {md} < 1221 THEN 4 ELSE 1 END AS INTEGER) AS {p}season, "
            f"CAST(year({d}) - 2021 AS INTEGER) AS {p}yr, CAST(month({d}) AS INTEGER) AS {p}mnth, "
            f"CAST({hol} AS INTEGER) AS {p}holiday, CAST(dayofweek({d}) AS INTEGER) AS {p}weekday, "
            f"CAST(CASE WHEN dayofweek({d}) BETWEEN 1 AND 5 AND {hol} = 0 THEN 1 ELSE 0 END AS INTEGER) "
            f"AS {p}workingday")


_RIDER = "lower(trim(rider_type))"

ROLLUP_TRIPS_TO_DAILY_DEMAND_SQL = f"""
WITH {CURRENT_TRIPS}, {SYSTEM_HOLIDAYS},
d AS (SELECT start_station AS station_id, CAST(started_at AS DATE) AS dteday, max(system_id) AS system_id,
             COUNT(*) FILTER (WHERE {_RIDER} = 'casual') AS casual,
             COUNT(*) FILTER (WHERE {_RIDER} = 'registered') AS registered, COUNT(*) AS cnt
      FROM ct WHERE start_station IS NOT NULL GROUP BY 1, 2),
f AS (SELECT d.*, CASE WHEN sh.day IS NULL THEN 0 ELSE 1 END AS hol
      FROM d LEFT JOIN sh ON sh.system_id = d.system_id AND sh.day = d.dteday)
SELECT station_id, dteday, {calendar_sql("dteday", "hol")}, casual, registered, cnt FROM f
"""

ROLLUP_TRIPS_TO_HOURLY_DEMAND_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT start_station AS station_id, CAST(started_at AS DATE) AS dteday, CAST(hour(started_at) AS INTEGER) AS hr,
       COUNT(*) FILTER (WHERE {_RIDER} = 'casual') AS casual,
       COUNT(*) FILTER (WHERE {_RIDER} = 'registered') AS registered, COUNT(*) AS cnt
FROM ct WHERE start_station IS NOT NULL GROUP BY 1, 2, 3
"""

_RULES = {
    "no_start_station": "start_station IS NULL",
    "unknown_station": "(start_station IS NOT NULL AND s_id IS NULL) OR (end_station IS NOT NULL AND e_id IS NULL)",
    "system_mismatch": "s_id IS NOT NULL AND s_sys <> system_id",
    "end_before_start": "ended_at < started_at",
    "negative_duration": "duration_s < 0",
    "duration_mismatch": "duration_s IS NOT NULL AND ended_at IS NOT NULL "
                         "AND duration_s <> date_diff('second', started_at, ended_at)",
    "bad_rider_type": f"rider_type IS NULL OR {_RIDER} NOT IN ('casual', 'registered')",
}

VALIDATE_TRIPS_SQL = f"""
WITH {CURRENT_TRIPS},
j AS (SELECT ct.*, s1.station_id AS s_id, s1.system_id AS s_sys, s2.station_id AS e_id
      FROM ct LEFT JOIN stations s1 ON ct.start_station = s1.station_id
              LEFT JOIN stations s2 ON ct.end_station = s2.station_id)
""" + "UNION ALL\n".join(f"SELECT trip_id, '{name}' AS reason FROM j WHERE {cond}\n" for name, cond in _RULES.items())

TRIP_DURATION_BOX_STATS_SQL = _box_sql(
    f"""WITH {CURRENT_TRIPS} SELECT COALESCE({_RIDER}, 'unknown') AS rider, COALESCE(rideable, 'unknown') AS vehicle,
        CAST(duration_s AS DOUBLE) AS v FROM ct WHERE duration_s IS NOT NULL AND duration_s >= 0""",
    "rider, vehicle", "v")

TRIP_DURATION_OUTLIERS_SQL = f"""
WITH {CURRENT_TRIPS},
v AS (SELECT trip_id, system_id, duration_s FROM ct WHERE duration_s IS NOT NULL AND duration_s >= 0),
f AS (SELECT system_id, quantile_cont(duration_s, 0.25) AS q1, quantile_cont(duration_s, 0.75) AS q3
      FROM v GROUP BY system_id),
g AS (SELECT system_id, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM f)
SELECT v.trip_id, v.system_id, v.duration_s,
       CASE WHEN v.duration_s < g.lo THEN 'low' ELSE 'high' END AS side,
       CASE WHEN v.duration_s < g.lo THEN g.lo ELSE g.hi END AS fence
FROM v JOIN g ON v.system_id = g.system_id WHERE v.duration_s < g.lo OR v.duration_s > g.hi
"""

MERGE_TRIP_CORRECTIONS_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT trip_id, system_id, bike_id, start_station, end_station, started_at, ended_at, duration_s, rider_type,
       rideable, recorded_at FROM ct
"""

INCREMENTAL_DAILY_DEMAND_MERGE_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT start_station AS station_id, CAST(started_at AS DATE) AS dteday,
       COUNT(*) FILTER (WHERE {_RIDER} = 'casual') AS casual,
       COUNT(*) FILTER (WHERE {_RIDER} = 'registered') AS registered, COUNT(DISTINCT trip_id) AS cnt
FROM ct WHERE start_station IS NOT NULL GROUP BY 1, 2
"""

STREAM_STATION_HOUR_COUNTS_SQL = """
WITH r AS (SELECT trip_id, start_station, date_trunc('hour', started_at) AS window_start,
                  date_trunc('hour', started_at) + INTERVAL 1 HOUR AS window_end, recorded_at FROM trips
           WHERE start_station IS NOT NULL)
SELECT start_station AS station_id, window_start, window_end, COUNT(DISTINCT trip_id) AS trips
FROM r WHERE recorded_at <= window_end + INTERVAL 2 DAY
GROUP BY 1, 2, 3
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH {CURRENT_TRIPS}
SELECT start_station, end_station, COUNT(*) AS trips,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY start_station) AS share, median(duration_s) AS median_duration_s
FROM ct WHERE start_station IS NOT NULL AND end_station IS NOT NULL GROUP BY start_station, end_station
"""
