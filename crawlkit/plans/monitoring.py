"""Crawl-monitor jobs over the exit-code monitor's events, pipeline checkpoints and command logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import abuse, logs, monitor, templates
from crawlkit.session import new_output_dir
from crawlkit.sources.tables import read_table

UTC = dt.timezone.utc
# The monitored span: seven days of crawling.
SPAN_START = dt.datetime(2024, 3, 1, tzinfo=UTC)
SPAN_END = dt.datetime(2024, 3, 8, tzinfo=UTC)
# Cut-off and length of the daily trend report.
TREND_AS_OF = dt.datetime(2024, 3, 8, tzinfo=UTC)
TREND_DAYS = 30


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monitor_events")


def _configured(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "clusters").select(F.col("name").alias("cluster"))


def exit_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct pod exit with the meaning and action of its exit code."""
    exits = monitor.pod_exits(_events(spark, base_dir))
    return monitor.classify_exits(exits).select("event_id", "cluster", "node", "exit_code", "meaning", "action")


def pods_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pods per cluster, five-minute window and exit code."""
    return monitor.pods_processed(monitor.pod_exits(_events(spark, base_dir)), 5)


def abuse_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """IP-abuse exits per cluster in ten-minute windows."""
    return monitor.abuse_detections(monitor.abuse_exits(_events(spark, base_dir)), 10)


def tainted_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes tainted by IP abuse, from their earliest exit code 2."""
    out = monitor.tainted_nodes(monitor.abuse_exits(_events(spark, base_dir)))
    return out.select("cluster", "node", "node_ip", "tainted_at", "last_at", "detections")


def _share(events: DataFrame) -> DataFrame:
    exits = monitor.pod_exits(events)
    tainted = monitor.tainted_nodes(monitor.abuse_exits(events))
    return monitor.tainted_share(exits, tainted, SPAN_START + dt.timedelta(minutes=5), SPAN_END, 5)


def tainted_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tainted node count and percentage per cluster at every five-minute window end of the span."""
    return _share(_events(spark, base_dir))


def _gaps(events: DataFrame, configured: DataFrame) -> DataFrame:
    beats = monitor.distinct_events(events.filter(F.col("kind") == "heartbeat"))
    return monitor.heartbeat_gaps(beats, configured, SPAN_START, SPAN_END, 10)


def heartbeat_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute windows of the span in which a configured cluster sent no heartbeat."""
    return _gaps(_events(spark, base_dir), _configured(spark, base_dir))


def alarm_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing window of the monitor-down, abuse-rate and tainted-share alarms; written for notification."""
    out = new_output_dir(spark, "alarm_evaluation")
    events = _events(spark, base_dir)
    detections = monitor.abuse_detections(monitor.abuse_exits(events), 10)
    alarms = monitor.evaluate_alarms(_gaps(events, _configured(spark, base_dir)), detections, _share(events))
    alarms.write.parquet(f"{out}/alarms")
    return spark.read.parquet(f"{out}/alarms")


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily detections, new and total tainted nodes per cluster for the 30 days before the cut-off."""
    events = _events(spark, base_dir)
    abuse = monitor.abuse_exits(events)
    first = (TREND_AS_OF - dt.timedelta(days=TREND_DAYS)).date()
    return monitor.daily_trend(monitor.pod_exits(events), abuse, monitor.tainted_nodes(abuse), first, TREND_DAYS)


def stage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, timing, attempts, usage and last error of each pipeline stage in each run."""
    return monitor.stage_summary(read_table(spark, base_dir, "stage_runs"))


def blocked_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node address that produced an IP-abuse exit, with first and last sighting."""
    return monitor.blocked_ips(monitor.abuse_exits(_events(spark, base_dir)))


def log_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The template of every command log line, and whether it occurs in failed runs only.

    Templates of failed runs, with their numbers of lines and runs, go to ``failed_only``.
    """
    out = new_output_dir(spark, "log_templates")
    rows = logs.distinct_lines(read_table(spark, base_dir, "command_logs"))
    named = rows.join(templates.line_templates(rows), "line").select("run_id", "line_no", "exit_code", "template")
    named.write.parquet(f"{out}/lines")
    named = spark.read.parquet(f"{out}/lines")
    uses = named.groupBy("template").agg(
        F.min(F.col("exit_code") != 0).alias("failed_only"), F.count(F.lit(1)).alias("lines"), F.countDistinct("run_id").alias("runs"))
    uses.write.parquet(f"{out}/templates")
    uses = spark.read.parquet(f"{out}/templates")
    uses.filter("failed_only").drop("failed_only").write.parquet(f"{out}/failed_only")
    return named.join(uses, "template").select("run_id", "line_no", "template", "failed_only")


def blocked_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest address ranges that hold all blocked addresses and none in good standing."""
    return abuse.blocked_ranges(_events(spark, base_dir).filter(F.col("kind") == "pod_exit"))


def abuse_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alarms for clusters whose IP-abuse exits run above their usual rate.

    How many alarms a week to expect from exits scattered at random goes to ``false_alarms``.
    """
    out = new_output_dir(spark, "abuse_bursts")
    found = monitor.abuse_exits(_events(spark, base_dir)).select("event_id", "cluster", "ts")
    abuse.window_counts(found, SPAN_START, SPAN_END).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    abuse.expected_false_alarms(counts).write.parquet(f"{out}/false_alarms")
    return abuse.abuse_bursts(counts, SPAN_START)


def latest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest distinct monitor events."""
    events = monitor.distinct_events(_events(spark, base_dir))
    top = monitor.latest_events(events, 20)
    return top.select(F.col("rank").cast("int"), "event_id", "ts", "cluster", "node", "kind", "exit_code")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_EXITS_SQL = """
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS _rn
                      FROM monitor_events) WHERE _rn = 1),
exits AS (SELECT * FROM ev WHERE kind = 'pod_exit'),
abuse AS (SELECT * FROM exits WHERE exit_code = 2)"""

EXIT_CLASSIFICATION_SQL = f"""
WITH {_EXITS_SQL}
SELECT event_id, cluster, node, exit_code,
  CASE exit_code WHEN 0 THEN 'success' WHEN 1 THEN 'failure' WHEN 2 THEN 'ip_abuse' WHEN 137 THEN 'oom'
       ELSE 'unknown' END AS meaning,
  CASE exit_code WHEN 0 THEN 'none' WHEN 1 THEN 'log_error' WHEN 2 THEN 'taint_node'
       WHEN 137 THEN 'investigate_memory' ELSE 'none' END AS action
FROM exits
"""

PODS_PROCESSED_SQL = f"""
WITH {_EXITS_SQL}
SELECT cluster, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, exit_code, count(*)::BIGINT AS pods
FROM exits GROUP BY ALL
"""

ABUSE_DETECTIONS_SQL = f"""
WITH {_EXITS_SQL}
SELECT cluster, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, count(*)::BIGINT AS detections
FROM abuse GROUP BY ALL
"""

TAINTED_NODES_SQL = f"""
WITH {_EXITS_SQL}
SELECT cluster, node, arg_min(node_ip, (ts, event_id)) AS node_ip, min(ts) AS tainted_at, max(ts) AS last_at,
       count(*)::BIGINT AS detections
FROM abuse GROUP BY cluster, node
"""

_TAINT_GRID_SQL = f"""
WITH {_EXITS_SQL},
t AS (SELECT cluster, node, min(ts) AS tainted_at FROM abuse GROUP BY ALL),
n AS (SELECT cluster, count(DISTINCT node) AS nodes FROM exits GROUP BY cluster),
g AS (SELECT cluster, nodes, unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:05:00+00',
                                                     TIMESTAMPTZ '2024-03-08 00:00:00+00', INTERVAL 5 MINUTE))
             AS window_end FROM n),
share AS (SELECT g.cluster, g.window_end,
                 (SELECT count(*) FROM t WHERE t.cluster = g.cluster AND t.tainted_at < g.window_end)::BIGINT AS tainted,
                 g.nodes::BIGINT AS nodes FROM g)"""

TAINTED_SHARE_SQL = f"""{_TAINT_GRID_SQL}
SELECT cluster, window_end, tainted, nodes, 100.0 * tainted / nodes AS pct FROM share
"""

_GAPS_SQL = f"""
hb AS (SELECT DISTINCT cluster, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start FROM ev WHERE kind = 'heartbeat'),
conf AS (SELECT DISTINCT name AS cluster FROM clusters),
grid AS (SELECT cluster, unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00',
                                                TIMESTAMPTZ '2024-03-07 23:50:00+00', INTERVAL 10 MINUTE))
                AS window_start FROM conf),
gaps AS (SELECT g.cluster, g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end
         FROM grid g ANTI JOIN hb USING (cluster, window_start))"""

HEARTBEAT_GAPS_SQL = f"""
WITH {_EXITS_SQL}, {_GAPS_SQL}
SELECT cluster, window_start, window_end FROM gaps
"""

ALARM_EVALUATION_SQL = f"""{_TAINT_GRID_SQL}, {_GAPS_SQL},
det AS (SELECT cluster, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS detections
        FROM abuse GROUP BY ALL)
SELECT 'monitor-down' AS alarm, cluster, window_start, window_end, 0.0::DOUBLE AS value FROM gaps
UNION ALL
SELECT 'high-ip-abuse-rate', cluster, window_start, window_start + INTERVAL 10 MINUTE, detections::DOUBLE
FROM det WHERE detections > 10
UNION ALL
SELECT 'too-many-tainted-nodes', cluster, window_end - INTERVAL 5 MINUTE, window_end, 100.0 * tainted / nodes
FROM share WHERE 100.0 * tainted / nodes > 50
"""

DAILY_TREND_SQL = f"""
WITH {_EXITS_SQL},
t AS (SELECT cluster, node, min(ts) AS tainted_at FROM abuse GROUP BY ALL),
c AS (SELECT DISTINCT cluster FROM exits),
days AS (SELECT cluster, CAST(unnest(generate_series(DATE '2024-02-07', DATE '2024-03-07', INTERVAL 1 DAY)) AS DATE)
                AS day FROM c),
agg AS (SELECT d.cluster, d.day,
          (SELECT count(*) FROM abuse a WHERE a.cluster = d.cluster AND CAST(timezone('UTC', a.ts) AS DATE) = d.day)
            AS detections,
          (SELECT count(*) FROM t WHERE t.cluster = d.cluster AND CAST(timezone('UTC', t.tainted_at) AS DATE) = d.day)
            AS new_tainted,
          (SELECT count(*) FROM t WHERE t.cluster = d.cluster AND CAST(timezone('UTC', t.tainted_at) AS DATE) <= d.day)
            AS tainted_total
        FROM days d)
SELECT cluster, day, detections::BIGINT AS detections, new_tainted::BIGINT AS new_tainted,
       tainted_total::BIGINT AS tainted_total,
       (detections - lag(detections) OVER (PARTITION BY cluster ORDER BY day))::BIGINT AS change
FROM agg
"""

STAGE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT *, upper(status) AS s FROM stage_runs)
SELECT run_id, stage, count(*) FILTER (WHERE s = 'RUNNING')::BIGINT AS attempts,
       min(ts) AS started_at, max(ts) AS ended_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds,
       arg_max(s, (ts, s <> 'RUNNING', s)) AS final_status,
       sum(usage) AS usage_total,
       arg_max(error, (ts, error)) FILTER (WHERE s = 'FAILED') AS last_error
FROM r GROUP BY run_id, stage
"""

BLOCKED_IPS_SQL = f"""
WITH {_EXITS_SQL}
SELECT node_ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS detections,
       count(DISTINCT (cluster, node))::BIGINT AS nodes
FROM abuse WHERE node_ip IS NOT NULL GROUP BY node_ip
"""

LATEST_EVENTS_SQL = f"""
WITH {_EXITS_SQL}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY ts DESC, event_id DESC))::INTEGER AS rank, event_id, ts, cluster, node, kind,
         exit_code FROM ev) WHERE rank <= 20
"""

BLOCKED_RANGES_SQL = """
WITH seen AS (SELECT list_reduce(list_transform(string_split(node_ip, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS ip,
                     coalesce(bool_or(exit_code = 2), false) AS bad
              FROM monitor_events WHERE kind = 'pod_exit'
                AND regexp_full_match(node_ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.|$)){4}') AND NOT suffix(node_ip, '.') GROUP BY ip),
sized AS (SELECT b.ip, coalesce(max(33 - length(bin(xor(b.ip, g.ip)))), 0) AS size
          FROM seen b LEFT JOIN seen g ON NOT g.bad WHERE b.bad GROUP BY b.ip),
blocks AS (SELECT min(ip) AS low, max(ip) AS high, count(*)::BIGINT AS blocked FROM sized GROUP BY size, ip // (1::BIGINT << (32 - size))),
cut AS (SELECT *, CASE WHEN low = high THEN 32 ELSE 32 - length(bin(xor(low, high))) END AS prefix FROM blocks),
base AS (SELECT *, low // (1::BIGINT << (32 - prefix)) * (1::BIGINT << (32 - prefix)) AS b FROM cut)
SELECT (b // 16777216) || '.' || (b // 65536 % 256) || '.' || (b // 256 % 256) || '.' || (b % 256) || '/' || prefix AS cidr, blocked FROM base
"""
