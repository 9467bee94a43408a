"""Sinks: headerless CSV exports, partitioned tables and saved pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV without a header, one file per partition; fail if ``path`` exists."""
    df.write.mode("errorifexists").option("header", "false").csv(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table partitioned by ``partition_col``.

    Rows are first brought together by the partition column, so that each output folder is
    written by few tasks; adaptive execution splits a folder that is too large for one.
    """
    (df.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col).parquet(path))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline; fails if ``path`` exists."""
    model.write().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)
