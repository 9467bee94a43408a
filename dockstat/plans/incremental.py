"""Restartable incremental merges of arrival batches into persistent tables.

A feed is cut into arrival batches (by the date a record was delivered). Each
job keeps a log of committed batches; running it again applies exactly the
batches not yet committed, and applying a batch twice changes nothing. Pending
batches are applied in date order, ``batches_per_commit`` at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockstat.operators.rollup import rider
from dockstat.session import job_folder
from dockstat.sources.keyed_table import BATCH, BatchLog, KeyedTable, commit_id
from dockstat.sources.tables import read_table

ARRIVAL = "_arrival"

# Arrival days applied in one commit.
BATCHES_PER_COMMIT = 250


def arrival_day(ts: str) -> Column:
    return F.date_format(F.to_date(F.col(ts)), "yyyy-MM-dd")


def _chunks(ids: list[str], size: int | None):
    if not size:
        yield ids
        return
    for i in range(0, len(ids), size):
        yield ids[i:i + size]


def pending(feed: DataFrame, batch: Column, applied: set[str]) -> list[str]:
    """Arrival batch ids not yet committed, in order (one small row per batch reaches the driver)."""
    ids = [r[0] for r in feed.select(batch.alias("b")).distinct().collect()]
    return sorted(i for i in ids if i is not None and i not in applied)


def with_commits(feed: DataFrame, batch: Column, groups: list[list[str]]) -> DataFrame:
    """The rows of all batches in ``groups``, each with the id of its group's commit, in one pass over ``feed``."""
    commits = feed.sparkSession.createDataFrame([(b, commit_id(ids)) for ids in groups for b in ids],
                                                f"{ARRIVAL} string, {BATCH} string")
    # One row per arrival day, however many records arrive on it.
    return feed.withColumn(ARRIVAL, batch).join(F.broadcast(commits), ARRIVAL).drop(ARRIVAL)


def apply_feed(table: KeyedTable, feed: DataFrame, batch: Column, batches_per_commit: int | None = None) -> None:
    """Upsert every uncommitted arrival batch of ``feed`` into ``table``."""
    tagged = feed.withColumn(ARRIVAL, batch)
    for ids in _chunks(pending(tagged, F.col(ARRIVAL), table.applied_batches()), batches_per_commit):
        if ids:
            table.apply(tagged.filter(F.col(ARRIVAL).isin(ids)).drop(ARRIVAL), ids)


def merge_trip_corrections(spark: SparkSession, base_dir: str, run_id: str | None = None,
                           batches_per_commit: int = BATCHES_PER_COMMIT) -> DataFrame:
    """Upsert the trip feed, batch by arrival day, into a current-trips table, compact it, return its rows.

    ``run_id`` names the job's folder: calling again with the same id continues a stopped run with the
    batches that are not yet committed. Without one, every call starts anew.
    """
    trips = read_table(spark, base_dir, "trips")
    table = KeyedTable(spark, job_folder(spark, "merge_trip_corrections", run_id), ["trip_id"], ["recorded_at"])
    apply_feed(table, trips, arrival_day("recorded_at"), batches_per_commit)
    table.compact()
    return table.current().select(*trips.columns)


def upsert_weather_readings(spark: SparkSession, base_dir: str, run_id: str | None = None,
                            batches_per_commit: int = BATCHES_PER_COMMIT) -> DataFrame:
    """Upsert sensor readings, batch by arrival day, into a table with one reading per station and time.

    ``run_id`` names the job's folder: calling again with the same id continues a stopped run with the
    batches that are not yet committed. Without one, every call starts anew.
    """
    obs = read_table(spark, base_dir, "weather_obs")
    table = KeyedTable(spark, job_folder(spark, "upsert_weather_readings", run_id), ["station_id", "observed_at"],
                       ["received_at", "obs_id"])
    apply_feed(table, obs, arrival_day("received_at"), batches_per_commit)
    table.compact()
    return table.current().select(*obs.columns)


class DailyDemandMerge:
    """Daily station demand kept current from arrival batches of trips.

    State is a table of trip versions with the columns that the counts need. All
    pending batches are written to it in one pass over the feed. Then, group by
    group, the demand of every start date they touch is recomputed from the groups
    so far and those date partitions of the daily table are overwritten. A group is
    logged only after both writes, so a restart redoes an interrupted group and a
    replay recomputes the same counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Trip versions grouped into folders by start date, so a recompute reads only touched dates.
        self.state = KeyedTable(spark, f"{self.path}/trips", ["trip_id"], ["recorded_at"], partition_by=["start_day"])
        self.log = BatchLog(spark, f"{self.path}/log")

    @property
    def daily_path(self) -> str:
        return f"{self.path}/daily"

    def apply(self, feed: DataFrame, batches_per_commit: int | None = None) -> None:
        arrival = arrival_day("recorded_at")
        groups = [ids for ids in _chunks(pending(feed, arrival, self.log.applied()), batches_per_commit) if ids]
        if not groups:
            return
        rows = with_commits(feed, arrival, groups).select(
            "trip_id", "recorded_at", "start_station", "rider_type", F.to_date("started_at").alias("start_day"), BATCH)
        # The write itself tells which start dates each commit touches.
        touched = Observation()
        commit_day = F.when(F.col("start_station").isNotNull(), F.struct(BATCH, "start_day"))
        self.state.write_commits(rows.observe(touched, F.collect_set(commit_day).alias("days")))
        commits = self.log.commits()
        for ids in groups:
            commit = commit_id(ids)
            commits.add(commit)
            days = sorted(r["start_day"] for r in touched.get["days"] if r[BATCH] == commit)
            if days:
                self._recompute(days, commits)
            self.log.record(ids)

    def _recompute(self, days, commits) -> None:
        """Demand of the given start dates from the given commits: one current row per trip, then counts."""
        versions = self.state.versions().filter(F.col("start_day").isin(days) & F.col(BATCH).isin(*commits))
        trips = versions.groupBy("trip_id").agg(F.max(F.struct("recorded_at", "start_station", "start_day",
                                                               "rider_type")).alias("v")).select("trip_id", "v.*")
        daily = trips.filter(F.col("start_station").isNotNull()).groupBy(
            F.col("start_station").alias("station_id"), F.col("start_day").alias("dteday")).agg(
            F.count(F.when(rider() == "casual", 1)).alias("casual"),
            F.count(F.when(rider() == "registered", 1)).alias("registered"),
            F.count(F.lit(1)).alias("cnt"))
        (daily.hint("rebalance", "dteday").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dteday").parquet(self.daily_path))

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.daily_path).select("station_id", "dteday", "casual", "registered", "cnt")


def incremental_daily_demand_merge(spark: SparkSession, base_dir: str, run_id: str | None = None,
                                   batches_per_commit: int = BATCHES_PER_COMMIT) -> DataFrame:
    """Daily demand per start station and date, kept current by merging arrival batches of trips.

    ``run_id`` names the job's folder: calling again with the same id continues a stopped run with the
    batches that are not yet committed. Without one, every call starts anew.
    """
    merge = DailyDemandMerge(spark, job_folder(spark, "incremental_daily_demand_merge", run_id))
    merge.apply(read_table(spark, base_dir, "trips"), batches_per_commit)
    return merge.table()
