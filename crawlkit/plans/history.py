"""The curated table over time: quality checks, changes by round, page versions and the chance of change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.functions.text import sha256_hex
from crawlkit.functions.urls import key_host, reject_reason, url_key
from crawlkit.operators import curate
from crawlkit.plans.crawl import _KEYED_RECORDS_SQL, _NEWEST, _REASON_SQL
from crawlkit.session import new_output_dir
from crawlkit.sources.tables import read_table
from crawlkit.streaming.store import BatchTable

CHECKS = ["url", "key", "host", "hash", "time"]
# Last crawl round that the change model learns from; later ones measure it.
LEARNED_ROUND = 5

# ---------------------------------------------------------------- quality


def failed_checks(curated: DataFrame) -> DataFrame:
    """``curated`` with ``failed_checks``, the names of the checks that each row breaks.

    ``url``: the URL is usable.  ``key``: the key follows from the URL (only where that is usable).
    ``host``: the key is a usable URL and the host is its host.  ``hash``: the hash is that of the
    body, null for a null body.  ``time``: the fetch is not later than its arrival.
    """
    usable = reject_reason(F.col("url")).isNull()
    key = F.col("url_key")
    fails = {
        "url": ~usable,
        "key": usable & ~key.eqNullSafe(url_key(F.col("url"))),
        "host": reject_reason(key).isNotNull() | ~F.col("host").eqNullSafe(key_host(url_key(key))),
        "hash": ~F.col("content_hash").eqNullSafe(sha256_hex(F.col("body"))),
        "time": ~F.coalesce(F.col("fetched_at") <= F.col("written_at"), F.lit(False)),
    }
    return curated.withColumn("failed_checks", F.array_compact(F.array(*[F.when(fails[c], F.lit(c)) for c in CHECKS])))


def curated_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the curated table that each check applies to and that break it.

    Failing rows are written once to ``quarantine`` with the names of their failed checks, all
    others unchanged to ``passed``; the counts come from these outputs.
    """
    out = new_output_dir(spark, "curated_quality_audit")
    checked = failed_checks(read_table(spark, base_dir, "curated_pages"))
    checked.filter(F.size("failed_checks") > 0).write.parquet(f"{out}/quarantine")
    checked.filter(F.size("failed_checks") == 0).drop("failed_checks").write.parquet(f"{out}/passed")
    broken = spark.read.schema(checked.schema).parquet(f"{out}/quarantine").select("failed_checks")
    passed = spark.read.schema(schemas.schema("curated_pages")).parquet(f"{out}/passed").select(
        F.array().cast("array<string>").alias("failed_checks"))
    count = {c: F.count_if(F.array_contains("failed_checks", c)) for c in CHECKS}
    rows = F.count(F.lit(1))
    report = [F.struct(F.lit(c).alias("check_name"), (rows - count["url"] if c == "key" else rows).alias("checked"),
                       count[c].alias("failed")) for c in CHECKS]
    return broken.unionByName(passed).agg(F.array(*report).alias("r")).select(F.inline("r"))


# ---------------------------------------------------------------- changes by round


def changed_rows(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """The newest incoming row of each key that is new or later than the key's current row.

    Adds ``action`` (inserted, updated, refreshed) and ``previous_record_id``.  ``current`` needs
    only key, record id, fetch time and hash, so stored bodies are never read.
    """
    old = current.select("url_key", F.struct("record_id", "fetched_at", "content_hash").alias("_old"))
    rows = curate.deduplicate(incoming).join(old, "url_key", "left")
    rows = rows.filter(F.col("_old").isNull() | (F.col("fetched_at") > F.col("_old.fetched_at")))
    action = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("content_hash").eqNullSafe(F.col("_old.content_hash")), F.lit("refreshed"))
              .otherwise(F.lit("updated")))
    return rows.select(*schemas.CURATED_COLUMNS, action.alias("action"),
                       F.col("_old.record_id").alias("previous_record_id"))


def table_as_of(feed: BatchTable, curated: DataFrame, round_id: int,
                columns: Sequence[str] = schemas.CURATED_COLUMNS) -> DataFrame:
    """The curated table after ``round_id``: the feed's newest row per key over the starting table.

    ``columns`` must hold the key and the columns that rank fetches.
    """
    seed = curate.deduplicate(curated.select(*columns))
    changed = feed.latest_rows(before=round_id + 1)
    if changed is None:
        return seed
    changed = changed.select(*columns)
    return seed.join(changed.select("url_key"), "url_key", "left_anti").unionByName(changed)


def feed_round(feed: BatchTable, curated: DataFrame, crawl: DataFrame, round_id: int) -> None:
    """Add what crawl round ``round_id`` (0 or more) changed to the feed; a round already there is replaced by the same rows."""
    incoming = curate.keyed_records(crawl.filter(F.col("round_id") == round_id))
    current = table_as_of(feed, curated, round_id - 1, ["url_key", *curate.NEWEST_FIRST])
    feed.write(changed_rows(incoming, current), round_id)


def curated_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key that a crawl round inserted, updated or refreshed, with the stored and the replaced record."""
    feed = BatchTable(spark, new_output_dir(spark, "curated_change_feed"), ["url_key"])
    crawl, curated = read_table(spark, base_dir, "crawl_records"), read_table(spark, base_dir, "curated_pages")
    for r in sorted(r[0] for r in crawl.select("round_id").distinct().collect()):
        feed_round(feed, curated, crawl, r)
    columns = ["url_key", "action", "record_id", "previous_record_id", "fetched_at", "content_hash"]
    rows = feed.rows()
    if rows is None:
        return changed_rows(curated.limit(0), curated).select(F.lit(0).alias("round_id"), *columns)
    return rows.select(F.col("batch_id").cast("int").alias("round_id"), *columns)


# ---------------------------------------------------------------- page versions


def page_versions(fetches: DataFrame) -> DataFrame:
    """Versions of each page from ``fetches(url_key, fetched_at, content_hash)``, in order of fetch time.

    A version is a longest run of fetches with equal content, so content that returns later is a
    new version.  Fetches equal in all three columns count once.
    """
    order = Window.partitionBy("url_key").orderBy("fetched_at", "content_hash")
    starts = ~F.col("content_hash").eqNullSafe(F.lag("content_hash").over(order))
    rows = fetches.select("url_key", "fetched_at", "content_hash").distinct().withColumn("_new", starts.cast("int"))
    rows = rows.withColumn("version_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = rows.groupBy("url_key", "version_no").agg(
        F.min("content_hash").alias("content_hash"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("fetches"))
    following = Window.partitionBy("url_key").orderBy("version_no")
    return versions.withColumn("replaced_at", F.lead("first_seen").over(following))


def page_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content versions of every page over the curated table and all new fetches that returned a page."""
    crawl, curated = read_table(spark, base_dir, "crawl_records"), read_table(spark, base_dir, "curated_pages")
    new = crawl.filter(reject_reason(F.col("url")).isNull()).withColumn("url_key", url_key(F.col("url")))
    columns = ["url_key", "fetched_at", sha256_hex(F.col("body")).alias("content_hash")]
    page = (F.col("status") == 200) & F.col("body").isNotNull()
    return page_versions(new.filter(page).select(*columns).unionByName(curated.filter(page).select(*columns)))


# ---------------------------------------------------------------- chance of change


def change_observations(crawl: DataFrame, curated: DataFrame) -> DataFrame:
    """Later fetches of curated pages: ``url_key, round_id, stored_page, changed``.

    ``changed`` says that the content differs from the curated row's, ``stored_page`` that this
    row holds a page rather than an error or nothing.
    """
    rows = crawl.filter((F.col("status") == 200) & F.col("body").isNotNull() & reject_reason(F.col("url")).isNull())
    rows = curate.distinct_records(rows.select(
        "record_id", "round_id", url_key(F.col("url")).alias("url_key"), F.col("fetched_at").alias("_at"),
        sha256_hex(F.col("body")).alias("_hash")))
    known = curated.select("url_key", "fetched_at", "content_hash", _stored_page().alias("stored_page"))
    return rows.join(known, "url_key").filter(F.col("_at") > F.col("fetched_at")).select(
        "url_key", "round_id", "stored_page", (~F.col("_hash").eqNullSafe(F.col("content_hash"))).alias("changed"))


def _stored_page() -> Column:
    return F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("content_hash").isNotNull()


def _log_loss(p: Column) -> Column:
    return F.avg(-F.log(F.when(F.col("changed"), p).otherwise(1 - p)))


class ChangeModel:
    """Chance that a page's next fetch differs: its own share of changes, drawn towards that of its kind.

    Pages come in two kinds, by whether the stored row holds a page.  ``trust`` is the number of
    observations at which a page's own history weighs as much as its kind.
    """

    TRUSTS = (1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)

    def __init__(self, observations: DataFrame, trust: float) -> None:
        one = F.col("changed").cast("int")
        found = observations.groupBy("stored_page").agg(((F.sum(one) + 1) / (F.count(one) + 2)).alias("p")).collect()
        self.share = {r["stored_page"]: r["p"] for r in found}  # two kinds at most
        self.trust = trust

    def chance(self, trust: float | None = None) -> Column:
        """The chance for rows with ``stored_page``, ``observations`` and ``changes``."""
        kind = F.when(F.col("stored_page"), self.share.get(True, 0.5)).otherwise(self.share.get(False, 0.5))
        trust = trust or self.trust
        return (F.col("changes") + kind * trust) / (F.col("observations") + trust)

    @classmethod
    def fit(cls, observations: DataFrame, last_round: int) -> ChangeModel:
        """Learns from rounds up to ``last_round``; the last one decides how much a page's own history counts."""
        early = cls(observations.filter(F.col("round_id") < last_round), cls.TRUSTS[-1])
        rows = with_history(observations.filter(F.col("round_id") == last_round), observations, last_round - 1)
        losses = rows.agg(*[_log_loss(early.chance(t)) for t in cls.TRUSTS]).first()
        best = min(range(len(losses)), key=lambda i: losses[i]) if losses[0] is not None else -1
        return cls(observations.filter(F.col("round_id") <= last_round), cls.TRUSTS[best])


def with_history(pages: DataFrame, observations: DataFrame, last_round: int) -> DataFrame:
    """``pages`` with each key's ``observations`` and ``changes`` in rounds up to ``last_round``."""
    past = observations.filter(F.col("round_id") <= last_round).groupBy("url_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("changed").alias("_c"))
    none = F.lit(0).cast("long")
    return pages.join(past, "url_key", "left").withColumns(
        {"observations": F.coalesce("_n", none), "changes": F.coalesce("_c", none)}).drop("_n", "_c")


def score_pages(spark: SparkSession, base_dir: str, out: str, last_round: int = LEARNED_ROUND) -> DataFrame:
    """Curated pages with their chance of change, learned from crawl rounds up to ``last_round``.

    The log loss over the later rounds goes to ``report`` in the folder ``out``, beside that of
    one share for all pages.
    """
    crawl, curated = read_table(spark, base_dir, "crawl_records"), read_table(spark, base_dir, "curated_pages")
    change_observations(crawl, curated).write.parquet(f"{out}/observations")
    seen = spark.read.parquet(f"{out}/observations")
    model = ChangeModel.fit(seen, last_round)
    early, late = F.col("round_id") <= last_round, F.col("round_id") > last_round
    plain = seen.filter(early).agg(F.avg(F.col("changed").cast("int"))).first()[0]
    measured = with_history(seen.filter(late), seen, last_round)
    measured.agg(F.count(F.lit(1)).alias("observations"), _log_loss(model.chance()).alias("log_loss"),
                 _log_loss(F.lit(plain).cast("double")).alias("log_loss_of_one_share")).write.parquet(f"{out}/report")
    pages = with_history(curated.select("url_key", "host", _stored_page().alias("stored_page")), seen, last_round)
    return pages.select("url_key", "host", "observations", "changes", model.chance().alias("p_change"))


def url_change_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of change of every curated page, with the observations it rests on."""
    return score_pages(spark, base_dir, new_output_dir(spark, "url_change_model")).drop("host")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_AUDIT_KEY_SQL = _KEYED_RECORDS_SQL.replace("FROM crawl_records", "FROM source")

CURATED_QUALITY_AUDIT_SQL = f"""
WITH u AS (WITH source AS (SELECT DISTINCT url FROM curated_pages), {_AUDIT_KEY_SQL.replace("sha256(body)", "NULL")}
           SELECT url, url_key AS want_key FROM keyed),
h AS (WITH source AS (SELECT DISTINCT url_key AS url FROM curated_pages), {_AUDIT_KEY_SQL.replace("sha256(body)", "NULL")}
      SELECT url, host AS want_host FROM keyed),
c AS (SELECT u.url IS NULL AS url, u.url IS NOT NULL AND p.url_key IS DISTINCT FROM want_key AS key,
             h.url IS NULL OR p.host IS DISTINCT FROM want_host AS host,
             content_hash IS DISTINCT FROM sha256(body) AS hash, NOT coalesce(fetched_at <= written_at, false) AS time
      FROM curated_pages p LEFT JOIN u ON p.url = u.url LEFT JOIN h ON p.url_key = h.url)
SELECT 'url' AS check_name, count(*)::BIGINT AS checked, count(*) FILTER (WHERE url)::BIGINT AS failed FROM c
UNION ALL SELECT 'key', count(*) FILTER (WHERE NOT url), count(*) FILTER (WHERE key) FROM c
UNION ALL SELECT 'host', count(*), count(*) FILTER (WHERE host) FROM c
UNION ALL SELECT 'hash', count(*), count(*) FILTER (WHERE hash) FROM c
UNION ALL SELECT 'time', count(*), count(*) FILTER (WHERE time) FROM c
"""

CURATED_CHANGE_FEED_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY round_id, url_key ORDER BY {_NEWEST}) AS rn
                        FROM keyed) WHERE rn = 1),
ex AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY {_NEWEST}) AS rn
                      FROM curated_pages WHERE url_key IS NOT NULL) WHERE rn = 1),
cand AS (SELECT url_key, NULL::INTEGER AS round_id, -1000000 AS rnd, fetched_at, content_hash, record_id FROM ex
         UNION ALL SELECT url_key, round_id, round_id, fetched_at, content_hash, record_id FROM best),
state AS (SELECT *, max({{'f': fetched_at, 'r': -rnd, 'h': content_hash, 'id': record_id}}) OVER
                    (PARTITION BY url_key ORDER BY rnd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM cand)
SELECT round_id, url_key,
       CASE WHEN prev IS NULL THEN 'inserted' WHEN content_hash IS DISTINCT FROM prev.h THEN 'updated'
            ELSE 'refreshed' END AS action,
       record_id, prev.id AS previous_record_id, fetched_at, content_hash
FROM state WHERE round_id IS NOT NULL AND (prev IS NULL OR fetched_at > prev.f)
"""

PAGE_VERSION_HISTORY_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
f AS (SELECT url_key, fetched_at, sha256(body) AS h FROM keyed WHERE status = 200 AND body IS NOT NULL
      UNION SELECT url_key, fetched_at, sha256(body) FROM curated_pages WHERE status = 200 AND body IS NOT NULL),
s AS (SELECT *, h IS DISTINCT FROM lag(h) OVER (PARTITION BY url_key ORDER BY fetched_at, h) AS starts FROM f),
v AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY url_key ORDER BY fetched_at, h ROWS UNBOUNDED PRECEDING) AS n FROM s),
g AS (SELECT url_key, n::INTEGER AS version_no, min(h) AS content_hash, min(fetched_at) AS first_seen,
             max(fetched_at) AS last_seen, count(*)::BIGINT AS fetches FROM v GROUP BY url_key, n)
SELECT *, lead(first_seen) OVER (PARTITION BY url_key ORDER BY version_no) AS replaced_at FROM g
"""
