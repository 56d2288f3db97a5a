"""Monitor windows, taints, thresholds and grids on hand-built events."""

from __future__ import annotations

import datetime as dt

from crawlkit import schemas
from crawlkit.operators import monitor

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _events(spark, rows):
    full = [(eid, ts, ts + dt.timedelta(minutes=late), cl, node, ip, "p", kind, code)
            for eid, ts, late, cl, node, ip, kind, code in rows]
    return spark.createDataFrame(full, schemas.schema("monitor_events"))


def test_window_edges_and_redelivery(spark):
    ev = _events(spark, [
        (1, T0 + dt.timedelta(minutes=10), 0, "c", "n1", "ip1", "pod_exit", 2),   # exactly on a boundary
        (1, T0 + dt.timedelta(minutes=10), 30, "c", "n1", "ip1", "pod_exit", 2),  # redelivered later
        (2, T0 + dt.timedelta(minutes=9, seconds=59), 0, "c", "n1", "ip1", "pod_exit", 2),
        (3, T0 + dt.timedelta(minutes=3), 0, "c", "n2", None, "pod_exit", None),
    ])
    det = {r["window_start"].replace(tzinfo=UTC): r["detections"]
           for r in monitor.abuse_detections(monitor.abuse_exits(ev), 10).collect()}
    assert det == {T0: 1, T0 + dt.timedelta(minutes=10): 1}
    pods = {(r["window_start"].replace(tzinfo=UTC), r["exit_code"]): r["pods"]
            for r in monitor.pods_processed(monitor.pod_exits(ev), 5).collect()}
    assert pods == {(T0, None): 1, (T0 + dt.timedelta(minutes=5), 2): 1, (T0 + dt.timedelta(minutes=10), 2): 1}


def test_taint_is_earliest_even_when_it_arrives_late(spark):
    ev = _events(spark, [
        (1, T0 + dt.timedelta(hours=5), 0, "c", "n1", "ip-late", "pod_exit", 2),
        (2, T0 + dt.timedelta(hours=1), 300, "c", "n1", "ip-early", "pod_exit", 2),
        (3, T0 + dt.timedelta(hours=1), 0, "c", "n1", "ip-tie", "pod_exit", 2),
    ])
    row = monitor.tainted_nodes(monitor.abuse_exits(ev)).first()
    assert row["tainted_at"].replace(tzinfo=UTC) == T0 + dt.timedelta(hours=1)
    assert row["node_ip"] == "ip-early" and row["detections"] == 3


def test_alarm_thresholds_are_strict(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), 0, "c", f"n{i}", None, "pod_exit", 2) for i in range(10)]
    rows += [(100 + i, T0 + dt.timedelta(minutes=10, seconds=i), 0, "c", f"n{i}", None, "pod_exit", 2)
             for i in range(11)]
    rows += [(200, T0 + dt.timedelta(seconds=1), 0, "d", "d1", None, "pod_exit", 2),
             (201, T0 + dt.timedelta(seconds=1), 0, "d", "d2", None, "pod_exit", 0)]
    ev = _events(spark, rows)
    det = monitor.abuse_detections(monitor.abuse_exits(ev), 10)
    gaps = spark.createDataFrame([], "cluster string, window_start timestamp, window_end timestamp")
    share = monitor.tainted_share(monitor.pod_exits(ev), monitor.tainted_nodes(monitor.abuse_exits(ev)),
                                  T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=20), 5)
    alarms = monitor.evaluate_alarms(gaps, det, share).collect()
    abuse = [(a["cluster"], a["window_start"].replace(tzinfo=UTC), a["value"])
             for a in alarms if a["alarm"] == "high-ip-abuse-rate"]
    assert abuse == [("c", T0 + dt.timedelta(minutes=10), 11.0)]
    pct = {(r["cluster"], r["window_end"].replace(tzinfo=UTC)): (r["tainted"], r["nodes"], r["pct"])
           for r in share.collect()}
    assert pct[("c", T0 + dt.timedelta(minutes=5))] == (10, 11, 100.0 * 10 / 11)
    assert pct[("d", T0 + dt.timedelta(minutes=5))] == (1, 2, 50.0)
    taint = {a["cluster"] for a in alarms if a["alarm"] == "too-many-tainted-nodes"}
    assert taint == {"c"}


def test_heartbeat_gaps_include_silent_clusters(spark):
    ev = _events(spark, [(1, T0 + dt.timedelta(minutes=12), 0, "a", "sys", None, "heartbeat", None)])
    configured = spark.createDataFrame([("a",), ("never",)], "cluster string")
    gaps = monitor.heartbeat_gaps(monitor.distinct_events(ev.filter("kind = 'heartbeat'")), configured,
                                  T0, T0 + dt.timedelta(minutes=30), 10)
    got = sorted((r["cluster"], r["window_start"].replace(tzinfo=UTC)) for r in gaps.collect())
    assert got == [("a", T0), ("a", T0 + dt.timedelta(minutes=20))] + [
        ("never", T0 + dt.timedelta(minutes=m)) for m in (0, 10, 20)]


def test_stage_summary_final_status_and_last_error(spark):
    rows = [(1, "s", T0, "running", None, None), (1, "s", T0 + dt.timedelta(seconds=5), "FAILED", 1.5, "e1"),
            (1, "s", T0 + dt.timedelta(seconds=6), "Running", None, None),
            (1, "s", T0 + dt.timedelta(seconds=9), "RUNNING", None, None),
            (1, "s", T0 + dt.timedelta(seconds=9), "succeeded", 2.0, None),
            (1, "s", T0 + dt.timedelta(seconds=9), "succeeded", 2.0, None)]
    runs = spark.createDataFrame(rows, schemas.schema("stage_runs"))
    r = monitor.stage_summary(runs).first()
    assert (r["attempts"], r["duration_seconds"], r["final_status"], r["usage_total"], r["last_error"]) == (
        3, 9.0, "SUCCEEDED", 3.5, "e1")
