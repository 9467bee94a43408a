"""Reference SQL (DuckDB dialect) for the exploration jobs, over tables registered under their names.

Each constant states what the matching job in :mod:`dockstat.plans.exploration`
returns; the tests run both and compare.
"""

_CATEGORICALS = ("season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit")
_MEASURES = ("temp", "atemp", "hum", "windspeed", "cnt")


def _union(template: str, names) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in names)


def _box_sql(long_sql: str, group_cols: str, value: str) -> str:
    """Box statistics over a long table ``lv`` grouped by ``group_cols``."""
    g = ", ".join(f"g.{c}" for c in group_cols.split(", "))
    on = " AND ".join(f"l.{c} = g.{c}" for c in group_cols.split(", "))
    return f"""
WITH lv AS ({long_sql}),
f AS (SELECT {group_cols}, COUNT({value}) AS n, quantile_cont({value}, 0.25) AS q1,
             quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3
      FROM lv WHERE {value} IS NOT NULL GROUP BY {group_cols}),
g AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM f)
SELECT {g}, g.n, g.q1, g.median, g.q3,
       LEAST(g.q1, MIN(l.{value}) FILTER (WHERE l.{value} >= g.lo)) AS whisker_lo,
       GREATEST(g.q3, MAX(l.{value}) FILTER (WHERE l.{value} <= g.hi)) AS whisker_hi,
       COUNT(*) FILTER (WHERE l.{value} < g.lo OR l.{value} > g.hi) AS outliers
FROM g JOIN lv l ON {on}
GROUP BY {g}, g.n, g.q1, g.median, g.q3
"""


LEVEL_FREQUENCIES_SQL = _union(
    "SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS level, COUNT(*) AS n FROM station_days GROUP BY 2",
    _CATEGORICALS)

GROUP_VALUES_SQL = """
SELECT station_id, list_sort(list(cnt)) AS "values", COUNT(cnt) AS n FROM station_days GROUP BY station_id
"""

GROUPED_BOX_STATS_SQL = _box_sql(
    _union("SELECT '{c}' AS col, {c} AS level, CAST(cnt AS DOUBLE) AS v FROM station_days WHERE {c} IS NOT NULL",
           _CATEGORICALS), "col, level", "v").replace("SELECT g.col,", "SELECT g.col AS \"column\",", 1)

BOX_STATS_SQL = _box_sql(
    _union("SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM station_days", _MEASURES), "col", "v") \
    .replace("SELECT g.col,", "SELECT g.col AS \"column\",", 1)

BOX_OUTLIERS_SQL = """
WITH lv AS ({long}),
f AS (SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM lv WHERE v IS NOT NULL GROUP BY col)
SELECT l.instant, l.col AS "column", l.v AS value,
       CASE WHEN l.v < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side
FROM lv l JOIN f ON l.col = f.col
WHERE l.v < f.q1 - 1.5 * (f.q3 - f.q1) OR l.v > f.q3 + 1.5 * (f.q3 - f.q1)
""".format(long=_union("SELECT instant, '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM station_days", _MEASURES))

TARGET_PROFILE_SQL = """
WITH lv AS ({long}),
r AS (SELECT col, MIN(x) AS lo, MAX(x) AS hi FROM lv GROUP BY col),
b AS (SELECT l.col, l.cnt,
             CASE WHEN r.hi = r.lo THEN NULL
                  ELSE LEAST(CAST(floor(10 * (l.x - r.lo) / (r.hi - r.lo)) AS INTEGER) + 1, 10) END AS bin
      FROM lv l JOIN r ON l.col = r.col)
SELECT col AS "column", bin, COUNT(*) AS n, AVG(cnt) AS mean_y, MIN(cnt) AS min_y, MAX(cnt) AS max_y
FROM b GROUP BY col, bin
""".format(long=_union("SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x, cnt FROM station_days WHERE {c} IS NOT NULL",
                       _MEASURES[:4]))

FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS corr
FROM station_days"""
    for i, a in enumerate(_MEASURES) for b in _MEASURES[i + 1:])

NUMERIC_SUMMARY_SQL = _union(
    "SELECT '{c}' AS \"column\", COUNT({c}) AS n, AVG({c}) AS mean, "
    "CASE WHEN COUNT({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    "CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM station_days", _MEASURES)

INTERACTION_PROFILE_SQL = """
WITH t AS (SELECT cnt, temp * hum AS th, temp * windspeed AS tw, hum * windspeed AS hw,
                  temp * hum * windspeed AS thw FROM station_days),
lv AS ({long})
SELECT term, COUNT(v) AS n, AVG(v) AS mean, stddev_samp(v) AS stddev, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       CASE WHEN var_pop(v) > 0 AND var_pop(cnt) > 0 THEN corr(v, cnt) END AS corr_cnt
FROM lv WHERE v IS NOT NULL GROUP BY term
""".format(long=_union("SELECT '{c}' AS term, {c} AS v, CAST(cnt AS DOUBLE) AS cnt FROM t", ("th", "tw", "hw", "thw")))

MONTH_LABEL_ORDER_SQL = """
WITH l AS (SELECT substr(CASE mnth WHEN 1 THEN 'January' WHEN 2 THEN 'February' WHEN 3 THEN 'March'
                  WHEN 4 THEN 'April' WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August'
                  WHEN 9 THEN 'September' WHEN 10 THEN 'October' WHEN 11 THEN 'November' WHEN 12 THEN 'December'
                  ELSE CAST(mnth AS VARCHAR) END, 1, 3) AS label FROM station_days),
c AS (SELECT label, COUNT(*) AS n FROM l WHERE label IS NOT NULL GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS position, n FROM c
"""

PREVIEW_ROWS_SQL = """
(SELECT 'first' AS "end", * FROM station_days ORDER BY instant ASC LIMIT 5)
UNION ALL
(SELECT 'last' AS "end", * FROM station_days ORDER BY instant DESC LIMIT 5)
"""

DECODE_LABELS_SQL = """
SELECT instant,
  CASE season WHEN 1 THEN 'winter' WHEN 2 THEN 'spring' WHEN 3 THEN 'summer' WHEN 4 THEN 'autumn'
       ELSE CAST(season AS VARCHAR) END AS season_label,
  CASE weekday WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
       WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' ELSE CAST(weekday AS VARCHAR) END
       AS weekday_label,
  CASE weathersit WHEN 1 THEN 'clear' WHEN 2 THEN 'mist' WHEN 3 THEN 'light precipitation'
       ELSE CAST(weathersit AS VARCHAR) END AS weathersit_label
FROM station_days
"""

DENORMALIZE_WEATHER_SQL = """
SELECT instant, temp * 41 AS temp_c, atemp * 50 AS atemp_c, hum * 100 AS hum_pct, windspeed * 67 AS wind_kmh
FROM station_days
"""

MODELLING_FRAME_SQL = """
SELECT instant, CAST(season - 1 AS DOUBLE) AS season, CAST(yr AS DOUBLE) AS yr, CAST(mnth - 1 AS DOUBLE) AS mnth,
       CAST(holiday AS DOUBLE) AS holiday, CAST(weekday AS DOUBLE) AS weekday,
       CAST(workingday AS DOUBLE) AS workingday, CAST(weathersit - 1 AS DOUBLE) AS weathersit,
       temp, atemp, hum, windspeed, CAST(cnt AS DOUBLE) AS cnt,
       temp * hum AS th, temp * windspeed AS tw, hum * windspeed AS hw, temp * hum * windspeed AS thw
FROM station_days
"""

_DEMAND_TERMS = {"th": "temp * hum", "tw": "temp * windspeed", "hw": "hum * windspeed",
                 "thw": "temp * hum * windspeed", "ahw": "atemp * hum * windspeed"}

INTERACTION_DEMAND_PROFILE_SQL = """
WITH lv AS ({long}),
r AS (SELECT term, MIN(x) AS lo, MAX(x) AS hi FROM lv GROUP BY term),
b AS (SELECT l.term, l.cnt,
             CASE WHEN r.hi = r.lo THEN NULL
                  ELSE LEAST(CAST(floor(10 * (l.x - r.lo) / (r.hi - r.lo)) AS INTEGER) + 1, 10) END AS bin
      FROM lv l JOIN r ON l.term = r.term)
SELECT term, bin, COUNT(*) AS n, AVG(cnt) AS mean_cnt, MIN(cnt) AS min_cnt, MAX(cnt) AS max_cnt FROM b GROUP BY term, bin
""".format(long=" UNION ALL ".join(f"SELECT '{t}' AS term, {x} AS x, cnt FROM station_days WHERE {x} IS NOT NULL"
                                   for t, x in _DEMAND_TERMS.items()))
