"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which null matches null; the keys appear once, from ``left``."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    return left.join(other, match, how).drop(*(f"_right_{k}" for k in keys))


# Largest number of rows a small side may have to be shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` persisted and marked for broadcast if it has at most ``max_rows`` rows.

    Beyond the bound it is returned unmarked, so the join stays a shuffle join whose
    skewed partitions adaptive execution splits.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
