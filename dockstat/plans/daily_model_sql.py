"""Reference SQL (DuckDB dialect) for the encoding jobs of :mod:`dockstat.plans.daily_model` and folds."""

MODEL_ROWS = """cd AS (SELECT * FROM station_days
      QUALIFY row_number() OVER (PARTITION BY station_id, dteday ORDER BY instant DESC) = 1),
mr AS (SELECT instant, station_id, dteday, yr, mnth - 1 AS mnth, weekday, weathersit - 1 AS weathersit,
              temp, hum, windspeed, cnt
       FROM cd WHERE yr IS NOT NULL AND mnth IS NOT NULL AND weekday IS NOT NULL AND weathersit IS NOT NULL
                 AND temp IS NOT NULL AND hum IS NOT NULL AND windspeed IS NOT NULL),
m AS (SELECT max(yr) AS yr, max(mnth) AS mnth, max(weekday) AS weekday, max(weathersit) AS weathersit FROM mr)"""


def _indicators(code: str, width: str) -> str:
    return f"list_transform(range(0, {width}), lambda i: CASE WHEN {code} = i THEN 1.0 ELSE 0.0 END)"


ASSIGN_FOLDS_SQL = """
SELECT instant, CAST((station_id + (dteday - DATE '1970-01-01')) % 2 AS INTEGER) AS fold FROM station_days
"""

FEATURE_SLOT_LAYOUT_SQL = f"""
WITH {MODEL_ROWS},
s AS (SELECT 1 AS g, 'yr' AS variable, unnest(range(0, yr)) AS level FROM m
      UNION ALL SELECT 2, 'mnth', unnest(range(0, mnth)) FROM m
      UNION ALL SELECT 3, 'weekday', unnest(range(0, weekday)) FROM m
      UNION ALL SELECT 4, 'weathersit', unnest(range(0, weathersit)) FROM m
      UNION ALL SELECT 5, 'temp', NULL UNION ALL SELECT 6, 'hum', NULL UNION ALL SELECT 7, 'windspeed', NULL
      UNION ALL SELECT 8, 'th', NULL UNION ALL SELECT 9, 'tw', NULL UNION ALL SELECT 10, 'hw', NULL)
SELECT CAST(row_number() OVER (ORDER BY g, level) - 1 AS INTEGER) AS slot, variable, CAST(level AS INTEGER) AS level
FROM s
"""

ONE_HOT_ENCODE_SQL = f"""
WITH r AS (SELECT instant, yr, mnth - 1 AS mnth, weekday, weathersit - 1 AS weathersit FROM station_days
           WHERE yr IS NOT NULL AND mnth IS NOT NULL AND weekday IS NOT NULL AND weathersit IS NOT NULL),
m AS (SELECT max(yr) AS yr, max(mnth) AS mnth, max(weekday) AS weekday, max(weathersit) AS weathersit FROM r)
SELECT instant, {_indicators("r.yr", "m.yr")} AS yr_vec, {_indicators("r.mnth", "m.mnth")} AS mnth_vec,
       {_indicators("r.weekday", "m.weekday")} AS weekday_vec,
       {_indicators("r.weathersit", "m.weathersit")} AS weathersit_vec
FROM r, m
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {MODEL_ROWS}
SELECT mr.instant,
       list_concat({_indicators("mr.yr", "m.yr")}, {_indicators("mr.mnth", "m.mnth")},
                   {_indicators("mr.weekday", "m.weekday")}, {_indicators("mr.weathersit", "m.weathersit")},
                   [mr.temp, mr.hum, mr.windspeed, mr.temp * mr.hum, mr.temp * mr.windspeed, mr.hum * mr.windspeed])
           AS features,
       CAST(mr.cnt AS DOUBLE) AS label
FROM mr, m
"""
