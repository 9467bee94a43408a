"""Column expressions used to prepare tables for profiling and modelling.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and are pushed through projections by Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product(cols: Sequence[str]) -> Column:
    """Product of the named columns; null when any factor is null."""
    return reduce(mul, [F.col(c) for c in cols])


def add_products(df: DataFrame, terms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add interaction terms in one projection, e.g. ``{"tw": ("temp", "windspeed")}``."""
    return df.withColumns({name: product(cols) for name, cols in terms.items()})


def denormalize(df: DataFrame, factors: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Restore physical units: ``{"temp_c": ("temp", 41.0)}`` adds ``temp_c = temp * 41``."""
    return df.withColumns({out: F.col(src) * F.lit(float(k)) for out, (src, k) in factors.items()})


def decode(code: Column, mapping: Mapping[int, str]) -> Column:
    """Label for a code; codes missing from ``mapping`` pass through as decimal text, null stays null."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code.cast("string"))


def abbreviate(label: Column, n: int = 3) -> Column:
    """First ``n`` characters of a label (``January`` -> ``Jan``)."""
    return F.substring(label, 1, n)


def strict_ln(value: Column, what: str = "value") -> Column:
    """Natural logarithm that fails the job on a non-positive input instead of returning null or -inf."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(value > 0, F.ln(value.cast("double")))
            .otherwise(F.raise_error(F.concat(F.lit(f"ln of non-positive {what}: "), value.cast("string")))))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null in ``cols``.

    Written as a conjunction of ``isNotNull`` tests rather than ``dropna``: the
    plain predicate is pushed into Parquet scans for raw columns and stays cheap
    in generated code when the columns are derived expressions.
    """
    cols = list(dict.fromkeys(cols))
    if not cols:
        return df
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def select_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep the columns at 0-based ``positions`` (in that order) and name them ``names``.

    For headerless inputs whose fields are known only by position, e.g. keeping
    fields 2..12 and 15 of a 16-field daily export.
    """
    if len(positions) != len(names):
        raise ValueError("one name is needed per kept position")
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(n) for p, n in zip(positions, names)])
