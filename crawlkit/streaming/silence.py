"""Silence alarms by the wall clock: a timer for each cluster that its heartbeats put off."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from crawlkit.streaming.store import stream_table

# Timers need the state store that keeps more than one value for a key.
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALARM = "cluster string, raised_at timestamp, last_heartbeat_at timestamp"


def silence_timers(seconds: float) -> StatefulProcessor:
    """The state of :func:`watch_silence`; a class of its own for each query, so it travels to the tasks whole."""
    millis = int(seconds * 1000)

    class SilenceTimers(StatefulProcessor):
        """One state row and one timer for each cluster.

        A heartbeat sets the cluster's timer anew.  A timer that runs out raises an alarm and is not
        set again before the next heartbeat, so a silence has one alarm however long it lasts.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.last = handle.getValueState("last", "at timestamp")

        def _restart(self, now: int) -> None:
            for timer in self.handle.listTimers():
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(now + millis)

        def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
            """Watch a configured cluster from the start, also if it never reports."""
            self._restart(timerValues.getCurrentProcessingTimeInMs())

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            newest = max(batch["received_at"].max() for batch in rows)
            known = self.last.get() if self.last.exists() else None
            self.last.update((newest.to_pydatetime() if known is None else max(newest.to_pydatetime(), known[0]),))
            self._restart(timerValues.getCurrentProcessingTimeInMs())
            return iter(())

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            due = pd.to_datetime([expiredTimerInfo.getExpiryTimeInMs()], unit="ms", utc=True)
            last = self.last.get()[0] if self.last.exists() else None
            yield pd.DataFrame({"cluster": [key[0]], "raised_at": due, "last_heartbeat_at": pd.to_datetime([last], utc=True)})

        def close(self) -> None:
            pass

    return SilenceTimers()


def watch_silence(spark: SparkSession, source: str, clusters: DataFrame, root: str, minutes: float = 10, every: str = "10 seconds"):
    """Raise an alarm in ``root/alarms`` when a cluster's monitor has been silent for ``minutes``; returns the running query.

    For live use: it goes by the clock of the cluster and needs no event to raise an alarm.  State
    is one row for each cluster of ``clusters(name)``.  Timers are part of the checkpoint below
    ``root``: one that ran out while the query was down raises its alarm at the restart, and none
    is raised twice.
    """
    before = spark.conf.get(PROVIDER)
    names = clusters.select(F.col("name").alias("cluster")).distinct()
    beats = stream_table(spark, source, "monitor_events").where("kind = 'heartbeat'").select("cluster", "received_at")
    alarms = beats.groupBy("cluster").transformWithStateInPandas(
        silence_timers(minutes * 60), ALARM, "Append", "ProcessingTime", initialState=names.groupBy("cluster"))
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return (alarms.writeStream.format("parquet").option("path", f"{root}/alarms").option("checkpointLocation", f"{root}/checkpoint")
                .outputMode("append").trigger(processingTime=every).start())
    finally:
        spark.conf.set(PROVIDER, before)
