"""Current-version selection for feeds that deliver repeats and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    Exact repeats collapse to one row. Ties on ``order_by`` between rows that differ
    elsewhere go to the greater remaining values, so the result is deterministic.
    Implemented as a grouped ``max`` over a struct, which Spark pre-aggregates per
    map task before the shuffle on ``keys``; no window sorts a whole key group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(F.struct(*[F.col(c) for c in order_by]).alias("o"),
                          F.struct(*[F.col(c) for c in rest]).alias("r"))).alias("best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) for c in keys], *[F.col(f"best.r.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact repeats identified by ``keys`` (rows equal on the keys are equal throughout)."""
    return df.dropDuplicates(list(keys))
