"""Profiling operators: frequencies, summaries, correlations, binned profiles, previews.

Each operator reads its input once: several columns are stacked with ``unpivot``
or aggregated side by side in one ``agg``, so the number of scans does not grow
with the number of profiled columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.operators.boxplot import long_values
from dockstat.operators.joins import bounded_broadcast


def level_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, level, n): how often each value of each column occurs; a null value is its own level."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    stacked = as_text.unpivot([], list(cols), "column", "level")
    return stacked.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))


def group_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, values, n): every value of a group gathered into one ascending list.

    The list is the output, so a group's values must fit in one row; use it for
    groups bounded by construction (for example one row per station and day).
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.col(value))).alias("values"),
                               F.count(F.col(value)).alias("n"))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, n, mean, stddev, min, max) with the sample standard deviation (null when n < 2)."""
    v = F.col("value")
    return (long_values(df, [], cols).groupBy("column")
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                 F.min(v).alias("min"), F.max(v).alias("max")))


def pearson(a, b):
    """Pearson correlation over rows where both are non-null; null if fewer than 2 such rows or a constant side.

    Computed from co-moments, clamped to [-1, 1] against rounding, and never
    raising on a zero variance.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    vx, vy = F.var_pop(x), F.var_pop(y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))
    # Merged variances of a constant can end up just above 0; least and greatest value cannot.
    valid = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def feature_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(a, b, n, corr) for every pair a listed before b, all pairs in one aggregation pass."""
    pairs = list(combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs.append(F.count(F.when(ca.isNotNull() & cb.isNotNull(), 1)).alias(f"n{i}"))
        aggs.append(pearson(ca, cb).alias(f"r{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n{i}, r{i}" for i, (a, b) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (a, b, n, corr)") \
        .select("a", "b", F.col("n").cast("bigint"), F.col("corr").cast("double"))


def equal_width_bins(long_df: DataFrame, group: str, x: str, bins: int = 10) -> DataFrame:
    """Add ``bin`` = floor(bins * (x - lo) / (hi - lo)) + 1 per group, the maximum in the last bin.

    ``lo`` and ``hi`` are the group's least and greatest x; a constant group gets a
    null bin. Rows with a null x are dropped.
    """
    rows = long_df.filter(F.col(x).isNotNull())
    ranges = rows.groupBy(group).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    joined = rows.join(bounded_broadcast(ranges), on=group, how="inner")
    lo, hi = F.col("_lo"), F.col("_hi")
    raw = F.floor(F.lit(float(bins)) * (F.col(x) - lo) / (hi - lo)).cast("int") + 1
    b = F.when(hi == lo, F.lit(None).cast("int")).otherwise(F.least(raw, F.lit(bins)))
    return joined.withColumn("bin", b).drop("_lo", "_hi")


def sorted_levels(df: DataFrame, label: str) -> DataFrame:
    """(label, position, n): distinct labels with counts, numbered in ascending binary string order.

    The ranking window sees only the aggregated labels, one row per distinct label.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).filter(F.col(label).isNotNull())
    pos = F.row_number().over(Window.orderBy(F.col(label).cast("binary")))
    return counts.select(label, pos.cast("int").alias("position"), "n")


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows by ``order_by``, tagged ``end`` = first / last (top-k, no full sort)."""
    first = df.orderBy(F.col(order_by).asc()).limit(n).withColumn("end", F.lit("first"))
    last = df.orderBy(F.col(order_by).desc()).limit(n).withColumn("end", F.lit("last"))
    cols = ["end", *df.columns]
    return first.select(*cols).unionByName(last.select(*cols))
