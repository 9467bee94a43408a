"""Box-plot statistics and outliers, grouped or over whole columns.

Quartiles interpolate linearly at 0-based position (n-1)*q of the sorted values,
computed exactly by rank (:mod:`dockstat.operators.quantiles`) so that no group's
values are gathered in one task.

Whiskers end at the farthest value within 1.5 * IQR of the box, inclusive, and
never inside the box. Values beyond the whiskers are exactly the values beyond the
fences, so the counted values, joined to their group's fences, give whiskers and
outlier counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.operators.joins import null_safe_join
from dockstat.operators.quantiles import counted_quantiles, value_counts

QUARTILES = (0.25, 0.5, 0.75)
WHISKER = 1.5


def _fences(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group of counted values: n, q1, median, q3, lo and hi fences."""
    if not groups:
        raise ValueError("box statistics need at least one grouping column (unpivot whole columns first)")
    stats = counted_quantiles(counts, groups, QUARTILES, ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return stats.withColumns({"lo": F.col("q1") - WHISKER * iqr, "hi": F.col("q3") + WHISKER * iqr})


def box_stats(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group: n, q1, median, q3, whisker_lo, whisker_hi, outliers (rows with a null value ignored).

    A null group key is a group of its own. Everything follows from the counted values, so the rows are read once.
    """
    groups = list(groups)
    counts = value_counts(df, groups, value)
    joined = null_safe_join(counts, _fences(counts, groups), groups)
    v = F.col("_v")
    agg = joined.groupBy(*groups).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo"), v)).alias("_wlo"), F.max(F.when(v <= F.col("hi"), v)).alias("_whi"),
        F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("_c")).otherwise(0)).alias("outliers"))
    return agg.select(*groups, "n", "q1", "median", "q3",
                      F.least(F.col("q1"), F.col("_wlo")).alias("whisker_lo"),
                      F.greatest(F.col("q3"), F.col("_whi")).alias("whisker_hi"),
                      F.col("outliers").cast("bigint").alias("outliers"))


def box_outliers(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows whose value lies strictly beyond its group's fences, with ``side`` low/high and the ``fence``."""
    groups = list(groups)
    stats = _fences(value_counts(df, groups, value), groups).select(*groups, "lo", "hi")
    v = F.col(value)
    joined = null_safe_join(df.filter(v.isNotNull()), stats, groups)
    side = F.when(v < F.col("lo"), F.lit("low")).when(v > F.col("hi"), F.lit("high"))
    fence = F.when(v < F.col("lo"), F.col("lo")).otherwise(F.col("hi"))
    return joined.withColumn("side", side).filter(F.col("side").isNotNull()).withColumn("fence", fence) \
        .drop("lo", "hi")


def long_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "column",
                value: str = "value") -> DataFrame:
    """Stack measure columns into (ids..., column, value) as doubles; one scan serves every column."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)
