"""Exact quantiles that never hold an unbounded group in one task.

Equal values are counted first, so a very common value is one row however often it
occurs. The counted values are range-partitioned on (group, value), which spreads a
large group over many partitions; running totals inside each partition, shifted by the
totals of the partitions before it, give the ranks that every value takes. Quantile q of
a group's n sorted values is linear interpolation at 0-based position (n-1)*q.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.operators.joins import null_safe_join
from dockstat.session import shared_root


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """groups, _v, _c: how often each non-null value occurs in each group."""
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    return values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))


def counted_quantiles(counts: DataFrame, groups: Sequence[str], qs: Sequence[float], names: Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """Per group of ``value_counts``: n and one column per quantile in ``qs``, named ``names``."""
    groups = list(groups)
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew whenever a plan runs, so both uses below must read one written result.
    shared_root(spark)
    ranged = counts.repartitionByRange(parts, *groups, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy(*groups, "_pid").agg(F.sum("_c").alias("_size")).withColumns({
        "_offset": F.coalesce(F.sum("_size").over(before), F.lit(0)),
        "_n": F.sum("_size").over(Window.partitionBy(*groups))}).drop("_size")
    inside = Window.partitionBy(*groups, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = null_safe_join(ranged.withColumn("_end", F.sum("_c").over(inside)), pieces, [*groups, "_pid"])
    end = F.col("_offset") + F.col("_end")

    def at(rank):
        return F.max(F.when((end - F.col("_c") <= rank) & (rank < end), F.col("_v")))

    places = [(F.col("_n") - 1) * F.lit(float(q)) for q in qs]
    found = ranked.groupBy(*groups).agg(
        F.max("_n").alias("n"), *(at(F.floor(p)).alias(f"_lo{i}") for i, p in enumerate(places)),
        *(at(F.ceil(p)).alias(f"_hi{i}") for i, p in enumerate(places)))
    share = [(F.col("n") - 1) * F.lit(float(q)) - F.floor((F.col("n") - 1) * F.lit(float(q))) for q in qs]
    return found.select(*groups, F.col("n").cast("bigint").alias("n"), *(
        (F.col(f"_lo{i}") + s * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, (s, name) in enumerate(zip(share, names))))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Per group (non-null values only): n and one column per quantile in ``qs``, named ``names``."""
    return counted_quantiles(value_counts(df, groups, value), groups, qs, names, partitions)
