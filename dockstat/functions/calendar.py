"""Calendar attributes of a date column, in the daily demand tables' coding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Astronomical season boundaries as month*100 + day: winter starts Dec 21,
# spring Mar 21, summer Jun 21, autumn Sep 23.
SPRING_START = 321
SUMMER_START = 621
AUTUMN_START = 923
WINTER_START = 1221

# Holiday kinds that close offices; regional days do not count.
HOLIDAY_KINDS = ("public", "observed")


def season(day: Column) -> Column:
    """1 winter, 2 spring, 3 summer, 4 autumn."""
    md = F.month(day) * 100 + F.dayofmonth(day)
    return (F.when(md < SPRING_START, 1).when(md < SUMMER_START, 2).when(md < AUTUMN_START, 3)
            .when(md < WINTER_START, 4).otherwise(1)).cast("int")


def weekday(day: Column) -> Column:
    """0 = Sunday .. 6 = Saturday (Spark's ``dayofweek`` is 1 = Sunday)."""
    return (F.dayofweek(day) - 1).cast("int")


def year_index(day: Column, base_year: int) -> Column:
    return (F.year(day) - F.lit(base_year)).cast("int")


def workingday(weekday_code: Column, holiday_flag: Column) -> Column:
    """1 on Monday..Friday unless a holiday."""
    return F.when(weekday_code.between(1, 5) & (holiday_flag == 0), 1).otherwise(0).cast("int")


def calendar_columns(day: Column, holiday_flag: Column, base_year: int) -> dict[str, Column]:
    """season, yr, mnth, holiday, weekday, workingday for ``day``, in table order."""
    wd = weekday(day)
    return {
        "season": season(day),
        "yr": year_index(day, base_year),
        "mnth": F.month(day).cast("int"),
        "holiday": holiday_flag.cast("int"),
        "weekday": wd,
        "workingday": workingday(wd, holiday_flag),
    }


def days_since_epoch(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(ts: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` read as UTC, as a ``TIMESTAMP`` (watermarks need this type)."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`: the UTC wall clock of a ``TIMESTAMP``."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
