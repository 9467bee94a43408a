"""Streaming alerts for stations that send no trip records for a while.

The clock of the stream is the time at which records arrive. Each station keeps the time of its last record, and a
timer that goes off once the clock passes the end of its patience. So an alert is raised without waiting for the
station's next record; when that comes, it completes the alert. Alerts are upserted into a keyed table, so a batch that
is run again after a stop repeats none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dockstat.functions.calendar import instant_to_ntz, ntz_to_instant
from dockstat.session import job_folder
from dockstat.sources.keyed_table import KeyedTable
from dockstat.sources.tables import read_table_stream

SILENCE_S = 48 * 3600
FILES_PER_BATCH = 64
ALERT = "station_id long, last_seen long, seen_again long"
STORED = "station_id long, last_seen timestamp_ntz, alerted_at timestamp_ntz, seen_again timestamp_ntz"
#: The watermark stays this far behind the clock, so that records of the latest second are never taken for late ones.
BEHIND_MS = 1000


def silences(feed: DataFrame, silence_s: int = SILENCE_S) -> DataFrame:
    """station_id, last_seen, alerted_at, seen_again: an alert, and once more when the station is seen again.

    Records without a station advance the clock only.
    """
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            # Nothing more can be said until the station is seen again; its last record is kept for that.
            state.update((last,))
            yield pd.DataFrame([(key[0], last, None)], columns=["station_id", "last_seen", "seen_again"])
            return
        seen = pd.concat([batch["seen"].drop_duplicates() for batch in batches]).drop_duplicates().sort_values()
        if key[0] is None or pd.isna(key[0]):
            return
        before = seen.shift(1)
        if last is not None:
            before.iloc[0] = last
        long_ago = seen - before > silence_s
        last = max(int(seen.iloc[-1]), last or 0)
        state.update((last,))
        found = pd.DataFrame({"station_id": key[0], "last_seen": before[long_ago].astype("int64"), "seen_again": seen[long_ago]})
        timer = (last + silence_s) * 1000 - BEHIND_MS
        if timer > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(timer)
        else:
            found = pd.concat([found, pd.DataFrame({"station_id": [key[0]], "last_seen": [last], "seen_again": [None]})])
        yield found

    arrived = ntz_to_instant(F.col("recorded_at"))
    records = feed.select("start_station", arrived.alias("arrived"), F.unix_seconds(arrived).alias("seen"))
    found = records.withWatermark("arrived", f"{BEHIND_MS} milliseconds").groupBy("start_station").applyInPandasWithState(
        follow, ALERT, "last long", "append", GroupStateTimeout.EventTimeTimeout)
    last_seen = F.timestamp_seconds("last_seen")
    return found.select("station_id", instant_to_ntz(last_seen).alias("last_seen"),
                        instant_to_ntz(F.timestamp_seconds(F.col("last_seen") + silence_s)).alias("alerted_at"),
                        instant_to_ntz(F.timestamp_seconds("seen_again")).alias("seen_again"))


def run_alerts(spark: SparkSession, feed: DataFrame, work_dir: str) -> KeyedTable:
    """Follow all that ``feed`` has available, then stop. Run again with the same ``work_dir`` to go on."""
    table = KeyedTable(spark, f"{work_dir}/alerts", ["station_id", "last_seen"], ["seen_again"], schema=STORED)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.apply(batch, [f"epoch-{epoch_id:012d}"])

    query = (silences(feed).writeStream.outputMode("append").option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def alert_silent_stations(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Every silence of more than two days after a station's record, once the whole trip feed has been streamed.

    Files must land in arrival order. Calling again with the same ``run_id`` goes on where the last call stopped.
    """
    feed = read_table_stream(spark, base_dir, "trips", FILES_PER_BATCH)
    table = run_alerts(spark, feed, job_folder(spark, "alert_silent_stations", run_id))
    return table.current(["station_id", "last_seen", "alerted_at", "seen_again"])
