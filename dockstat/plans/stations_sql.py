"""Reference SQL (DuckDB dialect) for the station and system jobs in :mod:`dockstat.plans.stations`."""

from dockstat.plans.trips_sql import SYSTEM_HOLIDAYS, calendar_sql

CURRENT_DAYS = """cd AS (SELECT * FROM station_days
      QUALIFY row_number() OVER (PARTITION BY station_id, dteday ORDER BY instant DESC) = 1)"""

DISTINCT_HOURS = "hh AS (SELECT DISTINCT * FROM station_hours)"

CURRENT_READINGS = """cr AS (SELECT * FROM weather_obs
      QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY received_at DESC, obs_id DESC) = 1)"""

SYSTEM_DAILY_DEMAND_SQL = f"""
WITH {CURRENT_DAYS}
SELECT s.system_id, cd.dteday, COUNT(*) AS stations, SUM(cd.casual) AS casual, SUM(cd.registered) AS registered,
       SUM(cd.cnt) AS cnt
FROM cd JOIN stations s ON s.station_id = cd.station_id GROUP BY 1, 2
"""

SYSTEM_HOURLY_DEMAND_SQL = f"""
WITH {DISTINCT_HOURS}
SELECT s.system_id, hh.dteday, hh.hr, COUNT(DISTINCT hh.station_id) AS stations, SUM(hh.casual) AS casual,
       SUM(hh.registered) AS registered, SUM(hh.cnt) AS cnt
FROM hh JOIN stations s ON s.station_id = hh.station_id GROUP BY 1, 2, 3
"""

STATION_HOURLY_PROFILE_SQL = f"""
WITH {DISTINCT_HOURS}
SELECT workingday, hr, COUNT(*) AS n, AVG(cnt) AS mean_cnt, quantile_cont(cnt, 0.25) AS q1,
       quantile_cont(cnt, 0.5) AS median, quantile_cont(cnt, 0.75) AS q3,
       SUM(casual) / SUM(cnt) AS casual_share
FROM hh GROUP BY workingday, hr
"""

ATTACH_SENSOR_WEATHER_SQL = f"""
WITH {DISTINCT_HOURS}, {CURRENT_READINGS},
ph AS (SELECT station_id, CAST(observed_at AS DATE) AS dteday, CAST(hour(observed_at) AS INTEGER) AS hr,
              COUNT(*) AS readings, AVG(temp_c) AS temp_c, AVG(hum_pct) AS hum_pct, AVG(wind_kmh) AS wind_kmh
       FROM cr GROUP BY 1, 2, 3)
SELECT hh.instant, hh.station_id, hh.dteday, hh.hr, hh.cnt, ph.readings, ph.temp_c, ph.hum_pct, ph.wind_kmh
FROM hh JOIN ph ON ph.station_id = hh.station_id AND ph.dteday = hh.dteday AND ph.hr = hh.hr
"""

DAILY_SYSTEM_WEATHER_SQL = f"""
WITH {CURRENT_READINGS},
r AS (SELECT s.system_id, CAST(cr.observed_at AS DATE) AS dteday, cr.*
      FROM cr JOIN stations s ON s.station_id = cr.station_id),
m AS (SELECT system_id, dteday, AVG(temp_c) / 41 AS temp, AVG(feel_c) / 50 AS atemp, AVG(hum_pct) / 100 AS hum,
             AVG(wind_kmh) / 67 AS windspeed, COUNT(*) AS readings FROM r GROUP BY 1, 2),
k AS (SELECT system_id, dteday, weathersit, COUNT(*) AS k FROM r WHERE weathersit IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT system_id, dteday, weathersit FROM k
      QUALIFY row_number() OVER (PARTITION BY system_id, dteday ORDER BY k DESC, weathersit DESC) = 1)
SELECT m.system_id, m.dteday, CAST(w.weathersit AS INTEGER) AS weathersit, m.temp, m.atemp, m.hum, m.windspeed,
       m.readings
FROM m LEFT JOIN w ON w.system_id = m.system_id AND w.dteday = m.dteday
"""

SCALE_BY_MAX_SQL = f"""
WITH {CURRENT_READINGS},
mx AS (SELECT MAX(temp_c) AS t, MAX(feel_c) AS f, MAX(hum_pct) AS h, MAX(wind_kmh) AS w FROM cr)
SELECT obs_id, station_id, observed_at,
       CASE WHEN mx.t = 0 THEN NULL ELSE temp_c / mx.t END AS temp_n,
       CASE WHEN mx.f = 0 THEN NULL ELSE feel_c / mx.f END AS feel_n,
       CASE WHEN mx.h = 0 THEN NULL ELSE hum_pct / mx.h END AS hum_n,
       CASE WHEN mx.w = 0 THEN NULL ELSE wind_kmh / mx.w END AS wind_n
FROM cr, mx
"""

UPSERT_WEATHER_READINGS_SQL = f"""
WITH {CURRENT_READINGS}
SELECT obs_id, station_id, observed_at, weathersit, temp_c, feel_c, hum_pct, wind_kmh, received_at FROM cr
"""

BUILD_SYSTEM_CALENDAR_SQL = f"""
WITH {SYSTEM_HOLIDAYS},
d AS (SELECT s.system_id, CAST(g.d AS DATE) AS dteday FROM systems s,
      generate_series(DATE '2021-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS g(d)),
f AS (SELECT d.*, CASE WHEN sh.day IS NULL THEN 0 ELSE 1 END AS hol
      FROM d LEFT JOIN sh ON sh.system_id = d.system_id AND sh.day = d.dteday)
SELECT system_id, dteday, season, yr, mnth, holiday, weekday, workingday FROM (
  SELECT system_id, dteday, {calendar_sql("dteday", "hol")} FROM f)
"""

_FIELDS = ("season", "yr", "mnth", "holiday", "weekday", "workingday")

CHECK_DAILY_CALENDAR_FIELDS_SQL = f"""
WITH {SYSTEM_HOLIDAYS},
j AS (SELECT sd.instant, sd.dteday, sd.season, sd.yr, sd.mnth, sd.holiday, sd.weekday, sd.workingday,
             st.system_id AS sys, CASE WHEN sh.day IS NULL THEN 0 ELSE 1 END AS hol
      FROM station_days sd LEFT JOIN stations st ON st.station_id = sd.station_id
      LEFT JOIN sh ON sh.system_id = st.system_id AND sh.day = sd.dteday),
e AS (SELECT j.*, x.* FROM j, LATERAL (SELECT {calendar_sql("j.dteday", "j.hol", "e_")}) x)
SELECT instant, 'station_id' AS field, CAST(NULL AS INTEGER) AS found, CAST(NULL AS INTEGER) AS expected
FROM e WHERE sys IS NULL
""" + "".join(
    f"""UNION ALL
SELECT instant, '{c}' AS field, CAST({c} AS INTEGER) AS found, e_{c} AS expected FROM e
WHERE sys IS NOT NULL AND {c} IS DISTINCT FROM e_{c}
""" for c in _FIELDS)
