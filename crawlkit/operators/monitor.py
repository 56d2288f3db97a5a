"""Crawl monitoring: pod exits, abuse detections, taints, heartbeats and alarms.

Windows are half-open ``[start, end)`` intervals aligned to the Unix epoch in
UTC and placed by event time.  Grids over a span are generated with
``sequence``/``explode`` per cluster, never by joining two large sides; the
per-cluster running sums touch one row per grid point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Meaning and action of each crawler exit code; any other code is unknown.
EXIT_CODES = {
    0: ("success", "none"),
    1: ("failure", "log_error"),
    2: ("ip_abuse", "taint_node"),
    137: ("oom", "investigate_memory"),
}
UNKNOWN_EXIT = ("unknown", "none")

ABUSE_EXIT_CODE = 2

# The monitor's alarms: (alarm, metric, comparison, threshold, period in seconds).
ALARM_RULES = [
    ("monitor-down", "heartbeats", "<", 1.0, 600),
    ("high-ip-abuse-rate", "detections", ">", 10.0, 600),
    ("too-many-tainted-nodes", "pct", ">", 50.0, 300),
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (redeliveries are copies of the same event)."""
    return events.dropDuplicates(["event_id"])


def pod_exits(events: DataFrame) -> DataFrame:
    """Distinct ``pod_exit`` events."""
    return distinct_events(events.filter(F.col("kind") == "pod_exit"))


def abuse_exits(events: DataFrame) -> DataFrame:
    """Distinct ``pod_exit`` events with exit code 2."""
    return distinct_events(events.filter((F.col("kind") == "pod_exit") & (F.col("exit_code") == ABUSE_EXIT_CODE)))


def _code_map(idx: int) -> Column:
    out = None
    for code, pair in EXIT_CODES.items():
        cond = F.col("exit_code") == code
        out = F.when(cond, F.lit(pair[idx])) if out is None else out.when(cond, F.lit(pair[idx]))
    return out.otherwise(F.lit(UNKNOWN_EXIT[idx]))


def classify_exits(df: DataFrame) -> DataFrame:
    """Add ``meaning`` and ``action`` by exit code."""
    return df.withColumn("meaning", _code_map(0)).withColumn("action", _code_map(1))


def _window(ts: str, minutes: int) -> Column:
    return F.window(F.col(ts), f"{minutes} minutes")


def pods_processed(exits: DataFrame, minutes: int = 5) -> DataFrame:
    """Pods per cluster, window and exit code (null codes form their own group)."""
    out = exits.groupBy("cluster", _window("ts", minutes).alias("w"), "exit_code").agg(
        F.count(F.lit(1)).alias("pods"))
    return out.select("cluster", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "exit_code", "pods")


def abuse_detections(abuse: DataFrame, minutes: int = 10) -> DataFrame:
    """Exit-code-2 detections per cluster and window."""
    out = abuse.groupBy("cluster", _window("ts", minutes).alias("w")).agg(F.count(F.lit(1)).alias("detections"))
    return out.select("cluster", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "detections")


def tainted_nodes(abuse: DataFrame) -> DataFrame:
    """Per (cluster, node): earliest and latest abuse exit, count, and the address on the earliest."""
    return abuse.groupBy("cluster", "node").agg(
        F.min_by("node_ip", F.struct("ts", "event_id")).alias("node_ip"),
        F.min("ts").alias("tainted_at"),
        F.max("ts").alias("last_at"),
        F.count(F.lit(1)).alias("detections"),
    )


def grid(clusters: DataFrame, start: dt.datetime, end: dt.datetime, step_minutes: int,
         name: str = "grid_ts") -> DataFrame:
    """``clusters`` times every ``step_minutes`` point from ``start`` to ``end`` inclusive."""
    seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step_minutes} MINUTES"))
    return clusters.select("cluster", F.explode(seq).alias(name))


def tainted_share(exits: DataFrame, tainted: DataFrame, first_end: dt.datetime, last_end: dt.datetime,
                  minutes: int = 5) -> DataFrame:
    """Per cluster and window end: nodes tainted strictly before the end, node count and percentage.

    Each node contributes one row at the first grid point after its taint;
    a running sum over the cluster's grid gives the tainted count, so the
    work is proportional to nodes plus grid points, not their product.
    """
    nodes = exits.groupBy("cluster").agg(F.countDistinct("node").alias("nodes"))
    step = minutes * 60
    first_s = int(first_end.timestamp())
    t_sec = F.unix_micros(F.col("tainted_at"))
    nxt = (F.floor(t_sec / F.lit(step * 1_000_000)) + 1) * F.lit(step)
    point = F.greatest(nxt, F.lit(first_s))
    arrivals = tainted.select("cluster", F.timestamp_seconds(point).alias("window_end")).filter(
        F.col("window_end") <= F.lit(last_end)).groupBy("cluster", "window_end").agg(
        F.count(F.lit(1)).alias("_new"))
    g = grid(nodes.select("cluster"), first_end, last_end, minutes, "window_end")
    w = Window.partitionBy("cluster").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    out = g.join(arrivals, ["cluster", "window_end"], "left").withColumn(
        "tainted", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w).cast("long"))
    out = out.join(nodes, "cluster")
    return out.select("cluster", "window_end", "tainted", F.col("nodes").cast("long"),
                      (F.lit(100.0) * F.col("tainted") / F.col("nodes")).alias("pct"))


def heartbeat_gaps(beats: DataFrame, clusters: DataFrame, start: dt.datetime, end: dt.datetime,
                   minutes: int = 10) -> DataFrame:
    """Windows of the span in which a configured cluster sent no heartbeat.

    ``clusters`` has a ``cluster`` column; the grid covers ``[start, end)``.
    """
    last_start = end - dt.timedelta(minutes=minutes)
    g = grid(clusters.select("cluster").distinct(), start, last_start, minutes, "window_start")
    seen = beats.select("cluster", _window("ts", minutes).start.alias("window_start")).distinct()
    gaps = g.join(seen, ["cluster", "window_start"], "left_anti")
    return gaps.select("cluster", "window_start",
                       (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"))


def evaluate_alarms(gaps: DataFrame, detections: DataFrame, share: DataFrame,
                    rules: list[tuple[str, str, str, float, int]] = ALARM_RULES) -> DataFrame:
    """Every firing window of the three monitor alarms: ``alarm, cluster, window_start, window_end, value``.

    The heartbeat alarm fires for every gap (zero heartbeats is below one);
    the others compare their metric strictly with the threshold.
    """
    by_metric = {r[1]: r for r in rules}
    parts = []
    if "heartbeats" in by_metric:
        name, _, op, thr, _ = by_metric["heartbeats"]
        parts.append(gaps.select(F.lit(name).alias("alarm"), "cluster", "window_start", "window_end",
                                 F.lit(0.0).alias("value")).filter(_compare(F.col("value"), op, thr)))
    if "detections" in by_metric:
        name, _, op, thr, _ = by_metric["detections"]
        parts.append(detections.select(F.lit(name).alias("alarm"), "cluster", "window_start", "window_end",
                                       F.col("detections").cast("double").alias("value"))
                     .filter(_compare(F.col("value"), op, thr)))
    if "pct" in by_metric:
        name, _, op, thr, period = by_metric["pct"]
        parts.append(share.select(F.lit(name).alias("alarm"), "cluster",
                                  (F.col("window_end") - F.expr(f"INTERVAL {period} SECONDS")).alias("window_start"),
                                  "window_end", F.col("pct").alias("value"))
                     .filter(_compare(F.col("value"), op, thr)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compare(value: Column, op: str, threshold: float) -> Column:
    if op == "<":
        return value < threshold
    if op == ">":
        return value > threshold
    if op == "<=":
        return value <= threshold
    if op == ">=":
        return value >= threshold
    raise ValueError(f"unknown comparison {op!r}")


def daily_trend(exits: DataFrame, abuse: DataFrame, tainted: DataFrame, first_day: dt.date,
                days: int) -> DataFrame:
    """Per cluster and day: detections, newly tainted nodes, tainted total and change from the day before."""
    last_day = first_day + dt.timedelta(days=days - 1)
    clusters = exits.select("cluster").distinct()
    seq = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    g = clusters.select("cluster", F.explode(seq).alias("day"))
    det = abuse.groupBy("cluster", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("_det"))
    new = tainted.groupBy("cluster", F.to_date("tainted_at").alias("day")).agg(F.count(F.lit(1)).alias("_new"))
    before = tainted.filter(F.to_date("tainted_at") < F.lit(first_day)).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_before"))
    out = g.join(det, ["cluster", "day"], "left").join(new, ["cluster", "day"], "left").join(
        before, "cluster", "left")
    w = Window.partitionBy("cluster").orderBy("day")
    out = out.withColumn("detections", F.coalesce("_det", F.lit(0)).cast("long")).withColumn(
        "new_tainted", F.coalesce("_new", F.lit(0)).cast("long"))
    out = out.withColumn("tainted_total", (F.coalesce("_before", F.lit(0)) + F.sum("new_tainted").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).cast("long"))
    out = out.withColumn("change", (F.col("detections") - F.lag("detections", 1).over(w)).cast("long"))
    return out.select("cluster", "day", "detections", "new_tainted", "tainted_total", "change")


def stage_summary(runs: DataFrame) -> DataFrame:
    """Per (run, stage): attempts, start, end, duration, final status, total usage and last error."""
    rows = runs.distinct().withColumn("_s", F.upper("status"))
    failed = F.col("_s") == "FAILED"
    out = rows.groupBy("run_id", "stage").agg(
        F.count_if(F.col("_s") == "RUNNING").alias("attempts"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.max_by("_s", F.struct("ts", (F.col("_s") != "RUNNING").alias("_final"), "_s")).alias("final_status"),
        F.sum("usage").alias("usage_total"),
        F.max_by(F.when(failed, F.col("error")), F.when(failed, F.struct("ts", F.col("error"))))
        .alias("last_error"),
    )
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return out.select("run_id", "stage", F.col("attempts").cast("long"), "started_at", "ended_at",
                      dur.alias("duration_seconds"), "final_status", "usage_total", "last_error")


def blocked_ips(abuse: DataFrame) -> DataFrame:
    """Per node address with abuse exits: first and last sighting, detections, distinct nodes."""
    return abuse.filter(F.col("node_ip").isNotNull()).groupBy("node_ip").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("detections"),
        F.countDistinct("cluster", "node").alias("nodes"),
    )


def latest_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest events by ts then event_id, ranked from 1 (a top-k, not a full sort)."""
    top = events.orderBy(F.col("ts").desc(), F.col("event_id").desc()).limit(n)
    w = Window.orderBy(F.col("ts").desc(), F.col("event_id").desc())
    return top.withColumn("rank", F.row_number().over(w))


def silence_alarms(beats: DataFrame, clusters: DataFrame, start: dt.datetime, end: dt.datetime,
                   minutes: int = 10) -> DataFrame:
    """One alarm per silence of ``clusters(cluster)``: ``cluster, raised_at, last_heartbeat_at, resolved_at``.

    ``beats`` has ``cluster`` and ``received_at``.  From ``start`` until before ``end`` an alarm is
    raised when ``minutes`` have passed since the last heartbeat, or since ``start`` without one;
    a heartbeat at that very moment prevents it.  Null ``resolved_at``: still silent.
    """
    inside = beats.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    starts = clusters.select("cluster").distinct()
    times = inside.join(starts, "cluster", "left_semi").select("cluster", F.col("received_at").alias("at")).unionByName(
        starts.withColumn("at", F.lit(None).cast("timestamp")))
    after = Window.partitionBy("cluster").orderBy(F.col("at").asc_nulls_first())
    raised = F.timestamp_add("MINUTE", F.lit(minutes), F.coalesce("at", F.lit(start)))
    silences = times.withColumn("resolved_at", F.lead("at").over(after)).withColumn("raised_at", raised)
    return silences.filter((F.col("raised_at") < F.lit(end)) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("raised_at")))).select(
        "cluster", "raised_at", F.col("at").alias("last_heartbeat_at"), "resolved_at")
