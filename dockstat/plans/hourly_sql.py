"""Reference SQL (DuckDB dialect) for the hourly jobs in :mod:`dockstat.plans.hourly`."""

LOG_DEMAND_LABEL_SQL = """
SELECT instant, cnt, CASE WHEN cnt > 0 THEN ln(cnt) ELSE error('ln of non-positive cnt') END AS log_cnt
FROM station_hours
"""
