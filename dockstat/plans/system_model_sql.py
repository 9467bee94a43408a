"""Reference SQL (DuckDB dialect) for the jobs in :mod:`dockstat.plans.system_model`."""

from dockstat.plans.stations_sql import DAILY_SYSTEM_WEATHER_SQL
from dockstat.plans.trips_sql import CURRENT_TRIPS, SYSTEM_HOLIDAYS, calendar_sql

BUILD_DAILY_DATASET_SQL = f"""
WITH {CURRENT_TRIPS}, {SYSTEM_HOLIDAYS}, w AS ({DAILY_SYSTEM_WEATHER_SQL}),
d AS (SELECT system_id, CAST(started_at AS DATE) AS dteday, COUNT(*) AS cnt,
             COUNT(*) FILTER (WHERE lower(trim(rider_type)) = 'casual') AS casual,
             COUNT(*) FILTER (WHERE lower(trim(rider_type)) = 'registered') AS registered
      FROM ct GROUP BY 1, 2),
f AS (SELECT d.*, CASE WHEN sh.day IS NULL THEN 0 ELSE 1 END AS hol
      FROM d LEFT JOIN sh ON sh.system_id = d.system_id AND sh.day = d.dteday)
SELECT f.system_id, row_number() OVER (PARTITION BY f.system_id ORDER BY f.dteday) AS instant, f.dteday,
       {calendar_sql("f.dteday", "hol")}, w.weathersit, w.temp, w.atemp, w.hum, w.windspeed, casual, registered, cnt
FROM f LEFT JOIN w ON w.system_id = f.system_id AND w.dteday = f.dteday
"""
