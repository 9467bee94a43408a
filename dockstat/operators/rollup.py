"""Demand roll-ups and calendar flags shared by the trip, station and system jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions.calendar import HOLIDAY_KINDS
from dockstat.operators.joins import bounded_broadcast

RIDER_TYPES = ("casual", "registered")


def rider(col: str = "rider_type") -> Column:
    """Rider type trimmed and lower-cased (case and padding vary in the feed)."""
    return F.lower(F.trim(F.col(col)))


def demand_counts(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """casual, registered and cnt (every trip, whatever its rider type) per key.

    A plain grouped count: Spark combines map-side before the shuffle, so a hot
    key (one busy station) costs one partial row per task.
    """
    r = rider()
    return trips.groupBy(*keys).agg(
        F.count(F.when(r == "casual", 1)).alias("casual"),
        F.count(F.when(r == "registered", 1)).alias("registered"),
        F.count(F.lit(1)).alias("cnt"))


def system_holidays(systems: DataFrame, holidays: DataFrame) -> DataFrame:
    """(system_id, day) of every public or observed holiday of each system's calendar.

    Repeated holiday rows and differences in names do not matter; regional days
    are left out.
    """
    days = holidays.filter(F.col("kind").isin(*HOLIDAY_KINDS)).select("calendar", "day").distinct()
    return systems.select("system_id", "calendar").join(days, "calendar").select("system_id", "day").distinct()


def with_holiday_flag(df: DataFrame, flags: DataFrame, system_col: str = "system_id",
                      day_col: str = "dteday") -> DataFrame:
    """Add ``holiday`` (1 or 0) by looking (system, day) up in ``system_holidays`` output."""
    marks = flags.select(F.col("system_id").alias(system_col), F.col("day").alias(day_col),
                         F.lit(1).alias("_hol"))
    joined = df.join(bounded_broadcast(marks), on=[system_col, day_col], how="left")
    return joined.withColumn("holiday", F.coalesce(F.col("_hol"), F.lit(0)).cast("int")).drop("_hol")
