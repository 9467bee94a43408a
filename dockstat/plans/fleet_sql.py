"""Reference SQL (DuckDB) for the jobs of ``fleet``."""

from dockstat.plans.trips_sql import CURRENT_TRIPS

ATTACH_WEATHER_TO_TRIPS_SQL = f"""
WITH {CURRENT_TRIPS},
o AS (SELECT w.*, s.system_id FROM weather_obs w JOIN stations s USING (station_id)
      QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY received_at DESC, obs_id DESC) = 1),
latest AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY system_id, observed_at ORDER BY obs_id DESC) = 1)
SELECT t.trip_id, t.system_id, t.started_at, l.obs_id, date_diff('second', l.observed_at, t.started_at) AS age_s,
       l.weathersit, l.temp_c, l.hum_pct, l.wind_kmh
FROM ct t ASOF LEFT JOIN latest l ON t.system_id = l.system_id AND t.started_at >= l.observed_at
"""

BIKES_IN_USE_SQL = f"""
WITH {CURRENT_TRIPS},
t AS (SELECT system_id, started_at AS a, ended_at AS b FROM ct WHERE ended_at > started_at),
h AS (SELECT system_id, a, b, unnest(generate_series(date_trunc('hour', a),
             date_trunc('hour', b - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS hour FROM t),
base AS (SELECT system_id, hour, COUNT(*) FILTER (WHERE a <= hour) AS at_start,
                SUM(date_diff('second', greatest(a, hour), least(b, hour + INTERVAL 1 HOUR))) / 3600 AS mean_in_use
         FROM h GROUP BY system_id, hour),
e AS (SELECT system_id, hour, greatest(a, hour) AS moment, 1 AS change FROM h
      UNION ALL SELECT system_id, hour, b, -1 FROM h WHERE b < hour + INTERVAL 1 HOUR),
n AS (SELECT system_id, hour, moment, SUM(change) AS change FROM e GROUP BY ALL),
r AS (SELECT system_id, hour, SUM(change) OVER (PARTITION BY system_id, hour ORDER BY moment) AS total FROM n),
p AS (SELECT system_id, hour, MAX(total) AS peak FROM r GROUP BY system_id, hour)
SELECT system_id, hour, at_start, peak, mean_in_use FROM base JOIN p USING (system_id, hour)
"""

FIND_MOVED_BIKES_SQL = f"""
WITH {CURRENT_TRIPS},
l AS (SELECT trip_id, bike_id, start_station, started_at, lag(end_station) OVER w AS from_station, lag(ended_at) OVER w AS left_at
      FROM ct WHERE bike_id IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY started_at, trip_id))
SELECT trip_id, bike_id, from_station, start_station AS to_station, left_at, started_at AS found_at
FROM l WHERE from_station <> start_station AND left_at <= started_at
"""

NEIGHBOUR_DEMAND_SQL = f"""
WITH {CURRENT_TRIPS},
s AS (SELECT station_id, radians(lat) AS lat, radians(lon) AS lon,
             (SELECT COUNT(*) FROM ct WHERE start_station = station_id) AS trips
      FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.station_id, any_value(a.trips) AS trips, COUNT(b.station_id) AS neighbours, COALESCE(SUM(b.trips), 0) AS neighbour_trips,
       any_value(a.trips) / nullif(any_value(a.trips) + COALESCE(SUM(b.trips), 0), 0) AS local_share
FROM s a LEFT JOIN s b ON a.station_id <> b.station_id AND 2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
     + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 1000
GROUP BY a.station_id
"""

ALERT_SILENT_STATIONS_SQL = """
WITH r AS (SELECT DISTINCT start_station AS station_id, recorded_at FROM trips WHERE start_station IS NOT NULL),
g AS (SELECT station_id, recorded_at AS last_seen, recorded_at + INTERVAL 48 HOUR AS alerted_at,
             lead(recorded_at) OVER (PARTITION BY station_id ORDER BY recorded_at) AS seen_again FROM r)
SELECT station_id, last_seen, alerted_at, seen_again FROM g
WHERE COALESCE(seen_again, (SELECT MAX(recorded_at) FROM trips)) > alerted_at
"""
