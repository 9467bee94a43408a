"""Partitioning of working sets that several passes reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores, or as many partitions as a shuffle has if that is more.

    Used before persisting a working set that fits and grid searches scan many
    times: a single-file input or an adaptively coalesced shuffle can leave it in
    one partition, which would put every later pass on one core. An explicit
    partition count is kept by adaptive execution.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def working_set(df: DataFrame, spread_rows: bool = True) -> DataFrame:
    """``df`` persisted (memory, spilling to disk) for reuse by several passes.

    ``spread_rows`` suits working sets that come out of an aggregation or a dedup
    (small next to the raw input, often coalesced to few partitions). A raw-size
    view keeps its input partitioning (``spread_rows=False``): shuffling it would
    cost a full extra pass at scale, where inputs already have many partitions.
    """
    return (spread(df) if spread_rows else df).persist(StorageLevel.MEMORY_AND_DISK)
