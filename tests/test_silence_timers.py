"""Alarms by the wall clock, over heartbeats made up for the test."""

from __future__ import annotations

import datetime as dt
import time

from crawlkit import schemas
from crawlkit.streaming.silence import ALARM, watch_silence


def test_a_silence_has_one_alarm_also_over_restarts(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    clusters = spark.createDataFrame([("a",), ("b",)], "name string")

    def beat(cluster: str) -> dt.datetime:
        now = dt.datetime.now(dt.timezone.utc)
        row = (1, now, now, cluster, "n", None, "p", "heartbeat", None)
        spark.createDataFrame([row], schemas.schema("monitor_events")).coalesce(1).write.mode("append").parquet(source)
        return now

    def alarms(count: int, wait: float = 60) -> list:
        until = time.time() + wait
        while True:
            rows = spark.read.schema(ALARM).parquet(f"{root}/alarms").orderBy("raised_at").collect() if (tmp_path / "out/alarms").exists() else []
            if len(rows) >= count or time.time() > until:
                return rows
            time.sleep(0.5)

    first = beat("a")
    for run in range(2):
        query = watch_silence(spark, source, clusters, root, minutes=0.05, every="1 second")
        try:
            found = alarms(2)  # no event arrives meanwhile
            assert {r.cluster for r in found} == {"a", "b"} and len(found) == 2
            assert {r.cluster: r.last_heartbeat_at is None for r in found} == {"a": False, "b": True}
            assert all((r.raised_at.replace(tzinfo=dt.timezone.utc) - first).total_seconds() > 3 for r in found)
            if run:
                beat("b")
                assert [r.cluster for r in alarms(3)[2:]] == ["b"]
                assert len(alarms(4, wait=8)) == 3
            else:
                time.sleep(5)
        finally:
            query.stop()
