"""A persistent, restartable upsert table on plain Parquet (merge on read).

Each commit of one or more arrival batches is written to its own folder
``batch=<commit id>`` (under an optional data partition such as a date); the
commit id is derived from the batch ids it holds, so committing the same batches
again overwrites the same folder and never duplicates rows. Batch ids are
recorded in a small log only after their rows are committed; a restart applies
exactly the batches that are not recorded. Readers see one row per key: the
version with the greatest ``order_by`` values, whatever order or grouping the
batches came in, so even a replay under a different grouping (which writes exact
duplicates) reads the same.

``compact`` writes the current rows as a new base snapshot and records which
commits it includes (the manifest is written last, so a half-written snapshot is
never read). Readers take the newest snapshot plus only the commits after it:
snapshot rows whose keys the newer commits do not touch pass through a broadcast
anti-join without a shuffle, and only the touched keys are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators.dedup import latest_per_key
from dockstat.operators.joins import bounded_broadcast

BATCH = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def commit_id(batch_ids: Sequence[str]) -> str:
    ids = sorted(str(b) for b in batch_ids)
    if len(ids) == 1:
        return ids[0]
    digest = hashlib.sha1("\n".join(ids).encode()).hexdigest()[:12]
    return f"{ids[0]}_{ids[-1]}_{len(ids)}_{digest}"


class BatchLog:
    """Ids of committed batches and of the commits that hold them, one small Parquet folder per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self) -> DataFrame | None:
        if not _exists(self.spark, self.path):
            return None
        return self.spark.read.schema("batch_id string, commit_id string").parquet(self.path)

    def applied(self) -> set[str]:
        log = self._read()
        return set() if log is None else {r["batch_id"] for r in log.select("batch_id").distinct().collect()}

    def commits(self) -> set[str]:
        log = self._read()
        return set() if log is None else {r["commit_id"] for r in log.select("commit_id").distinct().collect()}

    def record(self, batch_ids: Sequence[str]) -> None:
        cid = commit_id(batch_ids)
        rows = self.spark.createDataFrame([(str(b), cid) for b in batch_ids], "batch_id string, commit_id string")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commit={cid}")


class KeyedTable:
    """``schema`` is needed where a table may never get a row; files then don't have to tell it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_by: Sequence[str],
                 partition_by: Sequence[str] = (), schema: str | None = None):
        self.schema = schema and f"{schema}, {BATCH} string"
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.partition_by = list(partition_by)
        self.log = BatchLog(spark, f"{self.path}/_batches")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def applied_batches(self) -> set[str]:
        return self.log.applied()

    def write(self, rows: DataFrame, batch_ids: Sequence[str]) -> None:
        """Commit ``rows`` (all rows of ``batch_ids``) without logging the batches."""
        self.write_commits(rows.withColumn(BATCH, F.lit(commit_id(batch_ids))))

    def write_commits(self, rows: DataFrame) -> None:
        """Write all rows of one or more commits, whose ids are in column ``batch``, without logging their batches."""
        parts = [*self.partition_by, BATCH]
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.data_path))

    def apply(self, rows: DataFrame, batch_ids: Sequence[str]) -> None:
        """Commit the rows of ``batch_ids``, then record those batches as applied."""
        self.write(rows, batch_ids)
        self.log.record(batch_ids)

    def versions(self) -> DataFrame:
        """Every committed row version, with the ``batch`` (commit) it came in."""
        if self.schema and not _exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.data_path).withColumn(BATCH, F.col(BATCH).cast("string"))

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshots"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_snapshots"

    def latest_snapshot(self) -> tuple[int, set[str]] | None:
        """(sequence number, commits it includes) of the newest complete snapshot."""
        if not _exists(self.spark, self.manifest_path):
            return None
        manifest = self.spark.read.schema("seq long, commit_id string").parquet(self.manifest_path)
        rows = manifest.collect()
        if not rows:
            return None
        seq = max(r["seq"] for r in rows)
        return seq, {r["commit_id"] for r in rows if r["seq"] == seq}

    def _merge(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, self.order_by)

    def current(self, columns: Sequence[str] | None = None) -> DataFrame:
        """One row per key: the version with the greatest ``order_by`` (exact repeats count once).

        Only commits recorded in the log are read, so rows of an interrupted commit
        stay invisible until its batches are applied again.
        """
        snap = self.latest_snapshot()
        if snap is None:
            committed = sorted(self.log.commits())
            out = self._merge(self.versions().filter(F.col(BATCH).isin(committed)).drop(BATCH))
        else:
            seq, included = snap
            base = self.spark.read.parquet(f"{self.snapshot_path}/seq={seq}")
            newer = sorted(self.log.commits() - included)
            if not newer:
                out = base
            else:
                delta = self.versions().filter(F.col(BATCH).isin(newer)).drop(BATCH).select(*base.columns)
                touched = bounded_broadcast(delta.select(*self.keys).distinct())
                untouched = base.join(touched, self.keys, "left_anti")
                merged = self._merge(delta.unionByName(base.join(touched, self.keys, "left_semi")))
                out = untouched.unionByName(merged)
        return out.select(*columns) if columns is not None else out

    def compact(self) -> None:
        """Write the current rows as a new snapshot, then its manifest; nothing is deleted."""
        commits = self.log.commits()
        snap = self.latest_snapshot()
        if not commits or (snap is not None and commits <= snap[1]):
            return
        seq = 0 if snap is None else snap[0] + 1
        rows = self.current()
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").parquet(f"{self.snapshot_path}/seq={seq}")
        manifest = self.spark.createDataFrame([(seq, c) for c in sorted(commits)], "seq long, commit_id string")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.manifest_path}/snap={seq}")
