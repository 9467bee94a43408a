"""Reference SQL (DuckDB dialect) for the raw export jobs in :mod:`dockstat.plans.exports`."""

_NAMES = ("instant", "dteday", "season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp",
          "atemp", "hum", "windspeed", "casual", "registered", "cnt")
_KIND = {"dteday": "date", "temp": "double", "atemp": "double", "hum": "double", "windspeed": "double",
         "season": "int", "yr": "int", "mnth": "int", "holiday": "int", "weekday": "int", "workingday": "int",
         "weathersit": "int"}

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_CLEAN = (r"""list_transform(string_split(line, ','), lambda x: regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'),"""
          r"""'^"(.*)"$', '\1'))""")

_DATA = rf"""
d AS (SELECT file, line_no, line, {_CLEAN} AS f FROM day_lines
      WHERE regexp_replace(line, '\s+', '', 'g') <> ''),
dl AS (SELECT * FROM d WHERE NOT list_contains(f, 'instant'))"""


def _parse(v: str, kind: str) -> str:
    if kind == "date":
        return f"CASE WHEN regexp_matches({v}, '{_DATE}') THEN TRY_CAST({v} AS DATE) END"
    if kind == "double":
        return f"CASE WHEN regexp_matches({v}, '{_DEC}') THEN TRY_CAST({v} AS DOUBLE) END"
    dtype = "INTEGER" if kind == "int" else "BIGINT"
    return f"CASE WHEN regexp_matches({v}, '{_INT}') THEN TRY_CAST({v} AS {dtype}) END"


def _typed() -> str:
    return ",\n       ".join(f"{_parse(f'f[{i + 1}]', _KIND.get(n, 'bigint'))} AS {n}" for i, n in enumerate(_NAMES))


DROP_HEADER_LINES_SQL = """
SELECT file, line_no, line FROM day_lines WHERE NOT list_contains(string_split(line, ','), 'instant')
"""

READ_EXPORT_HEADERS_SQL = r"""
SELECT file, CAST(pos AS INTEGER) AS position, name FROM (
  SELECT file, unnest(generate_series(1, len(parts))) AS pos,
         unnest(list_transform(parts, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS name
  FROM (SELECT file, string_split(line, ',') AS parts FROM day_lines WHERE line_no = 1))
"""

CAST_EXPORTS_LENIENT_SQL = f"""
WITH {_DATA}
SELECT file, line_no,
       {_typed()}
FROM dl WHERE len(f) = 16
"""

INGEST_DAILY_EXPORTS_SQL = f"""
WITH {_DATA},
t AS (SELECT file, line_no,
       {_typed()}
      FROM dl WHERE len(f) = 16)
SELECT * FROM t WHERE {" AND ".join(f"{n} IS NOT NULL" for n in _NAMES)}
"""

VALIDATE_EXPORTS_STRICT_SQL = f"""
WITH {_DATA}
SELECT file, line_no, CAST(NULL AS VARCHAR) AS "column", CAST(NULL AS VARCHAR) AS value, 'field_count' AS problem
FROM dl WHERE len(f) <> 16
""" + "".join(
    f"""UNION ALL
SELECT file, line_no, '{n}' AS "column", f[{i + 1}] AS value,
       CASE WHEN f[{i + 1}] = '' THEN 'blank' ELSE '{"not_a_date" if n == "dteday" else "not_a_number"}' END AS problem
FROM dl WHERE len(f) = 16 AND (f[{i + 1}] = '' OR ({_parse(f"f[{i + 1}]", _KIND.get(n, "bigint"))}) IS NULL)
""" for i, n in enumerate(_NAMES))

INFER_EXPORT_TYPES_SQL = f"""
WITH {_DATA},
v AS (SELECT f FROM dl WHERE len(f) = 16)
""" + "UNION ALL\n".join(
    f"""SELECT '{n}' AS "column", {i + 1} AS position,
  CASE WHEN COUNT(*) FILTER (WHERE f[{i + 1}] <> '') = 0 THEN 'string'
       WHEN COUNT(*) FILTER (WHERE f[{i + 1}] <> '' AND ({_parse(f"f[{i + 1}]", "bigint")}) IS NULL) = 0 THEN 'int'
       WHEN COUNT(*) FILTER (WHERE f[{i + 1}] <> '' AND ({_parse(f"f[{i + 1}]", "double")}) IS NULL) = 0 THEN 'double'
       WHEN COUNT(*) FILTER (WHERE f[{i + 1}] <> '' AND ({_parse(f"f[{i + 1}]", "date")}) IS NULL) = 0 THEN 'date'
       ELSE 'string' END AS inferred_type,
  COUNT(*) FILTER (WHERE f[{i + 1}] = '') AS blanks
FROM v
""" for i, n in enumerate(_NAMES))
