"""Joins each row with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier(rows: DataFrame, others: DataFrame, by: str, time: str, other_time: str, tie: str,
                   columns: Sequence[str], slot: str = "HOUR") -> DataFrame:
    """``rows`` with ``columns`` of the row of ``others`` with equal ``by`` and the latest time not after theirs.

    Ties go to the greatest ``tie``. Rows without such a row, or with a null key or time, get nulls.
    Both tables are cut into slots of time, so that a task sorts one slot of one key at a time. What the slots
    before hold last is carried in through a table with one row per key and slot.
    """
    found = F.struct(F.col(other_time).alias("_at"), F.col(tie).alias("_tie"), *(F.col(c).alias(f"_{c}") for c in columns))
    others = others.where(F.col(by).isNotNull() & F.col(other_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(other_time).alias("_time"), found.alias("_found"))
    slots = F.date_trunc(slot, "_time").alias("_slot")
    left = rows.select(F.col(by).alias("_by"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    left, others = left.select("*", slots), others.select("*", slots)

    last = others.groupBy("_by", "_slot").agg(F.max("_found").alias("_last"))
    every = last.unionByName(left.select("_by", "_slot").distinct(), allowMissingColumns=True)
    every = every.groupBy("_by", "_slot").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy("_by").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select("_by", "_slot", F.last("_last", ignorenulls=True).over(before).alias("_carried"))

    both = others.unionByName(left, allowMissingColumns=True)
    # At equal times, rows of the other table come first, the greatest tie last.
    so_far = Window.partitionBy("_by", "_slot").orderBy(
        "_time", F.col("_row").isNotNull(), "_found._tie").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    both = both.join(carried, ["_by", "_slot"], "left").withColumn("_found", F.coalesce("_found", "_carried"))
    return both.select("_row.*", *(F.col(f"_found._{c}").alias(c) for c in columns))
