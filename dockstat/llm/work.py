"""Row keys and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.session import job_folder, shared_root


def row_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """Names a row by its id and a hash of its whole text; only rows that repeat both share a key. Never null."""
    return F.struct(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.hash(text).alias("text_hash"))


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder of the cluster's shared storage and read them back.

    This cuts the lineage: a lost executor costs only the tasks that it was running.
    """
    path = job_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """A reliable checkpoint for small results of iterations; Spark removes it when nothing refers to it."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
