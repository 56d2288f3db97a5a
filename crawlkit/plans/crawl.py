"""The crawl data loop: ingest, validate, key, deduplicate, merge and lay out crawl batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crawlkit import schemas
from crawlkit.functions.urls import key_host, reject_reason, url_key
from crawlkit.operators import curate, urls
from crawlkit.session import new_output_dir
from crawlkit.sources.tables import read_crawl, read_table, write_crawl, write_snapshot

# First instant of crawl round 1; round r starts r - 1 days later.
ROUND_ONE_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
# Uncompressed bytes that one written file should hold, and what a row's columns beside the body take.
TARGET_FILE_BYTES = 512 * 1024 * 1024
ROW_BYTES = 300


def _crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_records")


def _curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "curated_pages")


def url_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct fetch with ``valid`` and the first ``reject_reason``."""
    rows = curate.distinct_records(_crawl(spark, base_dir).select("record_id", "url"))
    return urls.validate_urls(rows).select("record_id", "url", "valid", "reject_reason")


def url_key_derivation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge key and host of every valid distinct fetch."""
    rows = curate.distinct_records(_crawl(spark, base_dir).select("record_id", "url"))
    return urls.with_url_key(rows.filter(reject_reason(F.col("url")).isNull())).select("record_id", "url_key", "host")


def _ingest_rows(crawl: DataFrame) -> DataFrame:
    rows = urls.validate_urls(curate.distinct_records(crawl)).withColumnRenamed("valid", "accepted")
    return urls.with_url_key(rows)


def ingest_batch(spark: SparkSession, batch_path: str, raw_store: str, quarantine: str) -> DataFrame:
    """Load one raw batch, quarantine rejected URLs, append accepted fetches to ``raw_store``.

    Appends are idempotent: record ids already present in the store (or in the
    quarantine) are skipped, so re-running after a stop or on the same files
    adds nothing twice.  Only the store partitions of the batch's rounds are
    read for that check.  Returns one row per distinct record of the batch.
    """
    batch = _ingest_rows(read_crawl(spark, batch_path))
    batch = batch.persist()
    accepted = batch.filter("accepted").select(*schemas.CRAWL_COLUMNS)
    rejected = batch.filter(~F.col("accepted")).select(*schemas.CRAWL_COLUMNS, "reject_reason")
    if _exists(spark, raw_store):
        rounds = [r[0] for r in batch.select("round_id").distinct().collect()]
        seen = read_crawl(spark, raw_store).filter(F.col("round_id").isin(rounds)).select("record_id", "round_id")
        accepted = accepted.join(seen, ["record_id", "round_id"], "left_anti")
    if _exists(spark, quarantine):
        seen_q = spark.read.parquet(quarantine).select("record_id")
        rejected = rejected.join(seen_q, "record_id", "left_anti")
    write_crawl(accepted, raw_store)
    rejected.write.mode("append").parquet(quarantine)
    out = batch.select("record_id", "round_id", "accepted", "reject_reason", "url_key", "host")
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def crawl_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the crawl_records table as one batch into a fresh raw store and quarantine."""
    out = new_output_dir(spark, "crawl_ingest")
    result = ingest_batch(spark, f"{base_dir.rstrip('/')}/crawl_records.parquet", f"{out}/raw", f"{out}/quarantine")
    result.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def incoming_batch(crawl: DataFrame) -> DataFrame:
    """Accepted, keyed crawl rows with ``content_hash``, in curated column order."""
    return curate.accepted_records(crawl)


def _staged_schema() -> StructType:
    """Curated columns, with round_id last as the staging partition column."""
    fields = [f for f in schemas.schema("curated_pages").fields if f.name != "round_id"]
    return StructType(fields + [StructField("round_id", schemas.schema("curated_pages")["round_id"].dataType)])


def _snapshot_schema() -> StructType:
    """Curated columns plus the merge action each snapshot row records."""
    return StructType(schemas.schema("curated_pages").fields + [StructField("merge_action", StringType())])


def merge_into_snapshot(spark: SparkSession, existing: DataFrame, incoming: DataFrame, out_dir: str,
                        host_metrics: bool = True, table: str | None = None) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and write the next snapshot into ``out_dir``.

    The snapshot holds every curated column plus ``merge_action``; readers of
    the snapshot select the curated columns, so the extra column costs nothing
    to skip.  Metrics (rows per host and action) are written beside it.  The
    returned frame is read back from the written snapshot, which cuts lineage.
    ``table`` names the snapshot for a following merge (see :func:`write_snapshot`).
    """
    merged = curate.upsert(existing, incoming)
    write_snapshot(merged.withColumnRenamed("action", "merge_action"), f"{out_dir}/snapshot", table=table)
    snap = spark.read.schema(_snapshot_schema()).parquet(f"{out_dir}/snapshot")
    if host_metrics:
        curate.merge_metrics(snap.withColumnRenamed("merge_action", "action")).write.parquet(f"{out_dir}/metrics")
    return snap.withColumnRenamed("merge_action", "action")


def crawl_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the crawl batch into the curated snapshot; one row per key with its action."""
    out = new_output_dir(spark, "crawl_upsert")
    snap = merge_into_snapshot(spark, _curated(spark, base_dir), curate.keyed_records(_crawl(spark, base_dir)), out)
    return snap.select("url_key", "host", "action", "record_id", "fetched_at", "content_hash")


# Columns a merge needs to decide actions; bodies are not among them.
_DECISION_COLUMNS = ["url_key", *curate.NEWEST_FIRST, "host"]


def upsert_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys per (host, action) of one merge of the crawl batch into the curated snapshot.

    Only the columns that decide an action take part, so page bodies are read
    once for hashing and never shuffled.
    """
    existing = _curated(spark, base_dir).select(*_DECISION_COLUMNS)
    incoming = incoming_batch(_crawl(spark, base_dir)).select(*_DECISION_COLUMNS)
    return curate.merge_metrics(curate.upsert(existing, incoming).select("host", "action"))


def multi_round_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay each crawl round in order into the curated snapshot; counts per (round_id, action).

    Accepted, keyed and hashed fetches are staged once, partitioned by round,
    so each round reads only its own partition.  Each round merges into the
    previous round's written snapshot, so lineage stays one round deep however
    many rounds are replayed.  Snapshots are bucketed by key: only the first
    merge shuffles stored pages, later ones just their round's fetches.
    """
    out = new_output_dir(spark, "multi_round_upsert")
    crawl = _crawl(spark, base_dir)
    rounds = sorted(r[0] for r in crawl.select("round_id").distinct().collect())
    curate.keyed_records(crawl).write.partitionBy("round_id").parquet(f"{out}/incoming")
    staged = spark.read.schema(_staged_schema()).parquet(f"{out}/incoming")
    existing = _curated(spark, base_dir)
    counts = []
    tables = [f"snapshot_{out.rsplit('/', 1)[-1]}_{i}" for i in range(len(rounds))]
    try:
        for r, table in zip(rounds, tables):
            incoming = staged.filter(F.col("round_id") == r).select(*schemas.CURATED_COLUMNS)
            snap = merge_into_snapshot(spark, existing, incoming, f"{out}/round={r}", host_metrics=False, table=table)
            counts.append(
                snap.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(r).cast("int").alias("round_id"), "action", F.col("n").cast("long").alias("n"))
            )
            existing = spark.table(table).select(*schemas.CURATED_COLUMNS)
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not counts:
        return spark.createDataFrame([], "round_id int, action string, n bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.filter(F.col("n") > 0)


def crawl_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per URL key, newest fetch first, with the number of distinct fetches of the key."""
    rows = incoming_batch(_crawl(spark, base_dir)).select(*curate.NEWEST_FIRST, "url_key")
    best = curate.keep_best(rows, ["url_key"], curate.NEWEST_FIRST, count_as="fetches")
    return best.select("url_key", "record_id", "fetched_at", "content_hash", "fetches")


def content_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose newest fetch copies another key's content, with the key to keep."""
    return curate.content_duplicates(crawl_dedup(spark, base_dir))


def _status_class(status: F.Column) -> F.Column:
    return (
        F.when(status.isNull(), F.lit("none"))
        .when((status >= 200) & (status < 300), F.lit("2xx"))
        .when((status >= 300) & (status < 400), F.lit("3xx"))
        .when((status >= 400) & (status < 500), F.lit("4xx"))
        .when((status >= 500) & (status < 600), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def fetch_status_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches and body bytes per host and status class."""
    crawl = _crawl(spark, base_dir).select(
        "record_id", "url", "status", F.coalesce(F.octet_length("body"), F.lit(0)).alias("_bytes"))
    rows = curate.distinct_records(crawl)
    rows = rows.filter(reject_reason(F.col("url")).isNull())
    rows = rows.select(
        key_host(url_key(F.col("url"))).alias("host"),
        _status_class(F.col("status")).alias("status_class"),
        "_bytes",
    )
    return rows.groupBy("host", "status_class").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum("_bytes").cast("long").alias("bytes")
    )


def crawl_round_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl round: rows, distinct records, copies, rejects, late fetches, hosts, bytes."""
    crawl = _crawl(spark, base_dir).select("record_id", "round_id", "url", "fetched_at",
                                           F.octet_length("body").alias("_bytes"))
    raw = crawl.groupBy("round_id").agg(F.count(F.lit(1)).alias("rows"))
    rows = curate.distinct_records(crawl)
    reason = reject_reason(F.col("url"))
    start = F.timestamp_add("DAY", F.col("round_id") - 1, F.lit(ROUND_ONE_START))
    rows = rows.select(
        "round_id",
        reason.isNotNull().alias("_rej"),
        (F.col("fetched_at") < start).alias("_late"),
        F.when(reason.isNull(), key_host(url_key(F.col("url")))).alias("_host"),
        "_bytes",
    )
    per = rows.groupBy("round_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_rej").alias("rejected"),
        F.count_if("_late").alias("late"),
        F.countDistinct("_host").alias("hosts"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    out = raw.join(per, "round_id")
    return out.select(
        "round_id", F.col("rows").cast("long"), F.col("records").cast("long"),
        (F.col("rows") - F.col("records")).cast("long").alias("redelivered"),
        F.col("rejected").cast("long"), F.col("late").cast("long"), F.col("hosts").cast("long"), "bytes",
    )


def approx_urls_per_host(spark: SparkSession, base_dir: str, small_limit: int = 100) -> DataFrame:
    """Estimated distinct URL keys per host; exact for hosts with at most ``small_limit`` keys.

    A HyperLogLog sketch (under 1% relative deviation) is built per host with
    map-side combining; it starts small and grows with the host, and copies of
    a record don't change it.  Hosts whose sketch is below a safe margin above
    the limit are then counted exactly over their own rows only, so the exact
    pass never touches the large hosts.
    """
    rows = _crawl(spark, base_dir).select("url")
    rows = rows.filter(reject_reason(F.col("url")).isNull()).withColumn("url_key", url_key(F.col("url")))
    rows = rows.select(key_host(F.col("url_key")).alias("host"), "url_key")
    est = rows.groupBy("host").agg(F.hll_sketch_estimate(F.hll_sketch_agg("url_key", 14)).alias("_hll"))
    margin = int(small_limit * 1.5) + 10
    small = est.filter(F.col("_hll") <= margin).select("host")
    exact = rows.join(small, "host", "left_semi").groupBy("host").agg(F.countDistinct("url_key").alias("_exact"))
    out = est.join(exact, "host", "left")
    return out.select(
        "host",
        F.coalesce(F.col("_exact"), F.col("_hll")).cast("double").alias("est_urls"),
        F.coalesce(F.col("_exact") <= small_limit, F.lit(False)).alias("exact_small"),
    )


def snapshot_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merged snapshot partitioned by UTC fetch date into a new folder; read it back."""
    out = new_output_dir(spark, "snapshot_partitioned_write")
    merged = curate.upsert(_curated(spark, base_dir), curate.keyed_records(_crawl(spark, base_dir)))
    dated = merged.drop("action").withColumn("fetch_date", F.to_date(F.col("fetched_at")))
    # gathers each date's rows and splits or joins tasks by their measured size, so files follow the data
    write_snapshot(dated.hint("rebalance", "fetch_date"), f"{out}/snapshot", partition_by=["fetch_date"])
    back = spark.read.option("basePath", f"{out}/snapshot").parquet(f"{out}/snapshot")
    return back.select("url_key", "host", "fetched_at", "content_hash", "fetch_date")


def curated_zorder_layout(spark: SparkSession, base_dir: str, n_files: int | None = None) -> DataFrame:
    """Write the curated table ordered by the interleaved (host, fetch hour) key; read the layout back."""
    out = new_output_dir(spark, "curated_zorder_layout")
    curated = _curated(spark, base_dir)
    z = curate.zorder(curated)
    size = F.sum(F.coalesce(F.octet_length("body"), F.lit(0)).cast("long") + ROW_BYTES)
    files = n_files or -(-(curated.agg(size).first()[0] or 1) // TARGET_FILE_BYTES)
    curate.write_zordered(z, f"{out}/layout", files)
    back = spark.read.parquet(f"{out}/layout")
    return back.select("url_key", F.col("host_rank").cast("long"), F.col("hour_rank").cast("long"), "z")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

# Python's whitespace set as an RE2 class (same characters as the Spark rule).
_WS_RE2 = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_REASON_SQL = f"""CASE WHEN url IS NULL THEN 'null'
         WHEN length(url) > 2048 THEN 'too_long'
         WHEN regexp_matches(url, '{_WS_RE2}') THEN 'whitespace'
         WHEN NOT regexp_matches(url, '^(?i)https?://') THEN 'scheme'
         WHEN regexp_extract(url, '^(?i)https?://([^/?#:]*)', 1) = '' THEN 'no_host' END"""

# Distinct crawl records with a valid URL, keyed by the URL-key rule.
_KEYED_RECORDS_SQL = f"""
recs AS (SELECT DISTINCT * FROM crawl_records),
valid AS (SELECT * FROM recs WHERE ({_REASON_SQL}) IS NULL),
k1 AS (SELECT *, regexp_replace(url, '#.*$', '') AS _u FROM valid),
k2 AS (SELECT *, lower(regexp_extract(_u, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) AS _scheme,
              regexp_extract(_u, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) AS _rest FROM k1),
k3 AS (SELECT *, lower(regexp_extract(_rest, '^([^/?]*)', 1)) AS _auth0,
              regexp_extract(_rest, '^[^/?]*(.*)$', 1) AS _pq FROM k2),
k4 AS (SELECT *,
         CASE WHEN _scheme = 'http' AND suffix(_auth0, ':80') THEN regexp_replace(_auth0, ':80$', '')
              WHEN _scheme = 'https' AND suffix(_auth0, ':443') THEN regexp_replace(_auth0, ':443$', '')
              ELSE _auth0 END AS _auth,
         regexp_extract(_pq, '^([^?]*)', 1) AS _path0,
         strpos(_pq, '?') > 0 AS _hasq,
         list_sort(list_filter(string_split(regexp_extract(_pq, '^[^?]*\\?(.*)$', 1), '&'),
                               lambda x: x <> '' AND NOT starts_with(lower(x), 'utm_'))) AS _params
       FROM k3),
keyed AS (SELECT *,
         _scheme || '://' || _auth || CASE WHEN _path0 = '' THEN '/' ELSE _path0 END
           || CASE WHEN _hasq AND len(_params) > 0 THEN '?' || array_to_string(_params, '&') ELSE '' END AS url_key,
         regexp_replace(_auth, ':[^:@\\]]*$', '') AS host,
         sha256(body) AS content_hash
       FROM k4)"""

URL_VALIDATION_SQL = f"""
WITH r AS (SELECT DISTINCT record_id, url FROM crawl_records)
SELECT record_id, url, reason IS NULL AS valid, reason AS reject_reason
FROM (SELECT record_id, url, {_REASON_SQL} AS reason FROM r)
"""

CRAWL_INGEST_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
r AS (SELECT DISTINCT record_id, round_id, url FROM crawl_records),
v AS (SELECT record_id, round_id, {_REASON_SQL} AS reason FROM r)
SELECT v.record_id, v.round_id, v.reason IS NULL AS accepted, v.reason AS reject_reason, k.url_key, k.host
FROM v LEFT JOIN keyed k USING (record_id)
"""

URL_KEY_DERIVATION_SQL = f"""
WITH {_KEYED_RECORDS_SQL}
SELECT record_id, url_key, host FROM keyed
"""

_NEWEST = "fetched_at DESC NULLS LAST, content_hash DESC NULLS LAST, url DESC NULLS LAST, record_id DESC NULLS LAST"

CRAWL_DEDUP_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn,
                  count(*) OVER (PARTITION BY url_key) AS fetches FROM keyed)
SELECT url_key, record_id, fetched_at, content_hash, fetches FROM ranked WHERE rn = 1
"""

_MERGED_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn FROM keyed)
        WHERE rn = 1),
ex AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn
                      FROM curated_pages WHERE url_key IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT coalesce(i.url_key, e.url_key) AS url_key,
    CASE WHEN e.url_key IS NULL THEN 'inserted'
         WHEN i.url_key IS NULL THEN 'retained'
         WHEN i.fetched_at <= e.fetched_at THEN 'stale'
         WHEN i.content_hash IS DISTINCT FROM e.content_hash THEN 'updated'
         ELSE 'refreshed' END AS action,
    i.host AS i_host, e.host AS e_host, i.record_id AS i_record_id, e.record_id AS e_record_id,
    i.fetched_at AS i_fetched_at, e.fetched_at AS e_fetched_at,
    i.content_hash AS i_content_hash, e.content_hash AS e_content_hash
  FROM inc i FULL OUTER JOIN ex e ON i.url_key = e.url_key),
merged AS (
  SELECT url_key, action,
    CASE WHEN action IN ('inserted', 'updated', 'refreshed') THEN i_host ELSE e_host END AS host,
    CASE WHEN action IN ('inserted', 'updated', 'refreshed') THEN i_record_id ELSE e_record_id END AS record_id,
    CASE WHEN action IN ('inserted', 'updated', 'refreshed') THEN i_fetched_at ELSE e_fetched_at END AS fetched_at,
    CASE WHEN action IN ('inserted', 'updated', 'refreshed') THEN i_content_hash ELSE e_content_hash END
      AS content_hash
  FROM j)"""

CRAWL_UPSERT_SQL = f"""{_MERGED_SQL}
SELECT url_key, host, action, record_id, fetched_at, content_hash FROM merged
"""

UPSERT_ACTION_COUNTS_SQL = f"""{_MERGED_SQL}
SELECT host, action, count(*)::BIGINT AS n FROM merged GROUP BY host, action
"""

SNAPSHOT_PARTITIONED_WRITE_SQL = f"""{_MERGED_SQL}
SELECT url_key, host, fetched_at, content_hash, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
FROM merged
"""

CONTENT_DUPLICATES_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn FROM keyed)
         WHERE rn = 1 AND content_hash IS NOT NULL),
g AS (SELECT content_hash, min(url_key) AS kept_url_key, count(*)::BIGINT AS group_size FROM best
      GROUP BY content_hash HAVING count(*) >= 2)
SELECT b.url_key, b.content_hash, g.kept_url_key, g.group_size
FROM best b JOIN g USING (content_hash) WHERE b.url_key <> g.kept_url_key
"""

FETCH_STATUS_BY_HOST_SQL = f"""
WITH {_KEYED_RECORDS_SQL}
SELECT host,
  CASE WHEN status IS NULL THEN 'none' WHEN status BETWEEN 200 AND 299 THEN '2xx'
       WHEN status BETWEEN 300 AND 399 THEN '3xx' WHEN status BETWEEN 400 AND 499 THEN '4xx'
       WHEN status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class,
  count(*)::BIGINT AS fetches, sum(coalesce(octet_length(encode(body)), 0))::BIGINT AS bytes
FROM keyed GROUP BY ALL
"""

CRAWL_ROUND_SUMMARY_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
raw AS (SELECT round_id, count(*) AS n FROM crawl_records GROUP BY round_id),
d AS (SELECT *, ({_REASON_SQL}) IS NOT NULL AS rej FROM recs),
per AS (SELECT round_id, count(*) AS records, count(*) FILTER (WHERE rej) AS rejected,
               count(*) FILTER (WHERE fetched_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' + (round_id - 1) * INTERVAL 1 DAY)
                 AS late,
               coalesce(sum(octet_length(encode(body))), 0) AS bytes
        FROM d GROUP BY round_id),
h AS (SELECT round_id, count(DISTINCT host) AS hosts FROM keyed GROUP BY round_id)
SELECT raw.round_id, raw.n::BIGINT AS rows, per.records::BIGINT AS records, (raw.n - per.records)::BIGINT AS redelivered,
       per.rejected::BIGINT AS rejected, per.late::BIGINT AS late, coalesce(h.hosts, 0)::BIGINT AS hosts,
       per.bytes::BIGINT AS bytes
FROM raw JOIN per USING (round_id) LEFT JOIN h USING (round_id)
"""

# Z-value: bit i of hour_rank goes to bit 2i, bit i of host_rank to bit 2i+1, for i from 0 to 30.
_ZVALUE_SQL = " | ".join(
    f"(((hour_rank >> {i}) & 1) << {2 * i}) | (((host_rank >> {i}) & 1) << {2 * i + 1})" for i in range(31))

CURATED_ZORDER_LAYOUT_SQL = f"""
WITH r AS (SELECT url_key, (dense_rank() OVER (ORDER BY host) - 1)::BIGINT AS host_rank,
                  (dense_rank() OVER (ORDER BY date_trunc('hour', fetched_at)) - 1)::BIGINT AS hour_rank
           FROM curated_pages)
SELECT url_key, host_rank, hour_rank, ({_ZVALUE_SQL})::BIGINT AS z FROM r
"""

MULTI_ROUND_UPSERT_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
rounds AS (SELECT DISTINCT round_id FROM crawl_records),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY round_id, url_key ORDER BY {_NEWEST}) AS rn
                        FROM keyed) WHERE rn = 1),
ex AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn
                      FROM curated_pages WHERE url_key IS NOT NULL) WHERE rn = 1),
cand AS (SELECT url_key, (SELECT min(round_id) FROM rounds) - 1 AS rnd, fetched_at, content_hash FROM ex
         UNION ALL
         SELECT url_key, round_id, fetched_at, content_hash FROM best),
state AS (SELECT *, max({{'f': fetched_at, 'r': -rnd, 'h': content_hash}}) OVER (PARTITION BY url_key ORDER BY rnd
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM cand),
acted AS (SELECT rnd AS round_id,
            CASE WHEN prev IS NULL THEN 'inserted' WHEN fetched_at <= prev.f THEN 'stale'
                 WHEN content_hash IS DISTINCT FROM prev.h THEN 'updated' ELSE 'refreshed' END AS action
          FROM state WHERE rnd IN (SELECT round_id FROM rounds)),
first_seen AS (SELECT url_key, min(rnd) AS since FROM cand GROUP BY url_key),
retained AS (SELECT r.round_id, 'retained' AS action FROM rounds r JOIN first_seen f ON f.since < r.round_id
             WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.url_key = f.url_key AND b.round_id = r.round_id))
SELECT round_id::INTEGER AS round_id, action, count(*)::BIGINT AS n
FROM (SELECT * FROM acted UNION ALL SELECT * FROM retained) GROUP BY ALL
"""
