"""Jobs that keep the crawl frontier clean and spend the next round's fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.urls import key_host, reject_reason, url_key
from crawlkit.operators import frontier
from crawlkit.operators.urls import with_url_key
from crawlkit.plans.crawl import _KEYED_RECORDS_SQL
from crawlkit.plans.history import score_pages
from crawlkit.session import new_output_dir
from crawlkit.sources.seeds import write_seed_files
from crawlkit.sources.tables import read_table

SEEDS_PER_FILE = 10_000


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches of usable URLs by key; ``content_hash`` only where content came back."""
    log = with_url_key(read_table(spark, base_dir, "fetch_log").where(reject_reason(F.col("url")).isNull()))
    content = F.when(F.col("status") == 200, F.col("content_hash"))
    return log.select("url_key", "host", "fetched_at", F.to_date("fetched_at").alias("day"), content.alias("content_hash")).distinct()


def _aliases(fetches: DataFrame, out: str) -> DataFrame:
    frontier.parameter_evidence(fetches).write.parquet(f"{out}/parameters")
    return frontier.canonical_urls(fetches, fetches.sparkSession.read.parquet(f"{out}/parameters"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def url_alias_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical URL for all URLs of a page; the evidence for each parameter goes to ``parameters``."""
    out = new_output_dir(spark, "url_alias_map")
    return _aliases(_stored(_fetches(spark, base_dir), f"{out}/fetches"), out)


def crawl_traps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folders that keep yielding new URLs but hardly any new content."""
    return frontier.crawl_traps(_fetches(spark, base_dir).where("content_hash is not null"))


def domain_rule_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled hosts the domain rules allow, and by which rule."""
    urls = read_table(spark, base_dir, "crawl_records").select("url").union(read_table(spark, base_dir, "fetch_log").select("url"))
    hosts = urls.where(reject_reason(F.col("url")).isNull()).select(key_host(url_key(F.col("url"))).alias("host"))
    return frontier.decide_hosts(hosts, read_table(spark, base_dir, "domain_rules"))


def _write_seeds(rows: DataFrame, path: str, priority: str | None = None, lastmod: str | None = None) -> None:
    write_seed_files(rows.select(
        F.col("url_key").alias("url"), "host", (F.col(priority) if priority else F.lit(None)).cast("double").alias("priority"),
        (F.col(lastmod) if lastmod else F.lit(None)).cast("timestamp").alias("lastmod"), F.lit(False).alias("is_hidden")), path, SEEDS_PER_FILE)


def frontier_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frontier without denied domains, traps and second URLs of a page.

    The rows go to ``seed_files``, one folder for each host, and every dropped URL with its reason
    to ``dropped``.
    """
    out = new_output_dir(spark, "frontier_cleanup")
    fetches = _stored(_fetches(spark, base_dir), f"{out}/fetches")
    aliases = _aliases(fetches, out)
    traps = _stored(frontier.crawl_traps(fetches.where("content_hash is not null")).select("folder"), f"{out}/traps")
    rules = frontier.decide_hosts(fetches.select("host"), read_table(spark, base_dir, "domain_rules"))
    urls = fetches.groupBy("url_key", "host").agg(F.max("fetched_at").alias("last_fetched_at"))
    trapped = urls.select("url_key", F.explode(frontier.folders("url_key")).alias("folder")).join(traps, "folder").select(
        "url_key", F.lit(True).alias("trapped")).distinct()
    reason = F.when(~F.col("allowed"), F.lit("denied")).when(F.col("trapped"), F.lit("trap"))
    judged = _stored(urls.join(rules.select("host", "allowed"), "host").join(trapped, "url_key", "left").join(
        aliases.select("url_key", "canonical_key"), "url_key").select(
        "url_key", "host", "last_fetched_at", "canonical_key", reason.alias("reason")), f"{out}/judged")
    judged.where("reason is not null").select("url_key", "reason").write.parquet(f"{out}/dropped")
    kept = _stored(judged.where("reason is null").groupBy(F.col("canonical_key").alias("url_key"), "host").agg(
        F.count("*").alias("urls"), F.max("last_fetched_at").alias("last_fetched_at")), f"{out}/kept")
    _write_seeds(kept, f"{out}/seed_files", lastmod="last_fetched_at")
    return kept


def recrawl_budget(spark: SparkSession, base_dir: str, share: float = 0.1, host_share: float = 0.1) -> DataFrame:
    """The curated pages that the next round fetches again: ``share`` of all, and of those at most ``host_share`` from one host.

    The chosen URLs go to ``seed_files``, one folder for each host.
    """
    out = new_output_dir(spark, "recrawl_budget")
    pages = _stored(score_pages(spark, base_dir, out).select("url_key", "host", "p_change"), f"{out}/pages")
    part = lambda n, x: -int(-n * round(x * 1000) // 1000)
    budget = part(pages.count(), share)
    chosen = _stored(frontier.spend_budget(pages, budget, part(budget, host_share)), f"{out}/chosen")
    _write_seeds(chosen.where("chosen"), f"{out}/seed_files", priority="p_change")
    return chosen


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_KEYED_LOG_SQL = _KEYED_RECORDS_SQL.replace("FROM crawl_records", "FROM fetch_log").replace("sha256(body) AS content_hash", "fetched_at::DATE AS day")
_PARAMS_SQL = "CASE WHEN strpos(url_key, '?') > 0 THEN string_split(url_key[strpos(url_key, '?') + 1:], '&') ELSE [] END"
_WITH_PARAMS_SQL = "split_part(url_key, '?', 1) || CASE WHEN len({0}) > 0 THEN '?' || array_to_string({0}, '&') ELSE '' END"

URL_ALIAS_MAP_SQL = f"""
WITH {_KEYED_LOG_SQL},
keys AS (SELECT DISTINCT url_key, host, {_PARAMS_SQL} AS ps FROM keyed),
shown AS (SELECT DISTINCT url_key, host, ps, day, content_hash AS h FROM keyed JOIN keys USING (url_key, host) WHERE status = 200 AND content_hash IS NOT NULL),
named AS (SELECT DISTINCT host, unnest(list_transform(ps, lambda x: split_part(x, '=', 1))) AS p FROM shown),
cut AS (SELECT *, list_filter(ps, lambda x: split_part(x, '=', 1) <> p) AS rest FROM named JOIN shown USING (host)),
votes AS (SELECT host, p, count(DISTINCT h) = 1 AS same FROM (SELECT *, {_WITH_PARAMS_SQL.format("rest")} AS page FROM cut)
          GROUP BY host, p, day, page HAVING count(DISTINCT url_key) > 1),
idle AS (SELECT host, list(p) AS idle FROM (SELECT host, p FROM votes GROUP BY host, p HAVING bool_and(same) AND count(*) >= 5) GROUP BY host),
short AS (SELECT url_key, host, {_WITH_PARAMS_SQL.format("rest")} AS short FROM (
            SELECT *, list_filter(ps, lambda x: NOT list_contains(coalesce(idle, []), split_part(x, '=', 1))) AS rest FROM keys LEFT JOIN idle USING (host))),
differ AS (SELECT DISTINCT short FROM shown JOIN short USING (url_key, host) GROUP BY short, day HAVING count(DISTINCT h) > 1)
SELECT url_key, host, CASE WHEN short IN (SELECT short FROM differ) THEN url_key ELSE short END AS canonical_key FROM short
"""

_FOLDERS_SQL = "list_transform(range(3, len(string_split(split_part(url_key, '?', 1), '/'))), lambda n: array_to_string(string_split(split_part(url_key, '?', 1), '/')[1:n], '/') || '/')"

CRAWL_TRAPS_SQL = f"""
WITH RECURSIVE {_KEYED_LOG_SQL},
shown AS (SELECT *, min(fetched_at) OVER (PARTITION BY url_key) AS first_at FROM keyed WHERE status = 200 AND content_hash IS NOT NULL),
held AS (SELECT url_key, host, content_hash, first_at, unnest({_FOLDERS_SQL}) AS folder FROM shown),
traps AS (SELECT folder, min(host) AS host, count(DISTINCT url_key) AS url_keys, count(DISTINCT content_hash) AS contents, max(first_at) AS last_new_at
          FROM held GROUP BY folder
          HAVING count(DISTINCT url_key) >= 50 AND count(DISTINCT content_hash) * 20 <= count(DISTINCT url_key) AND count(DISTINCT first_at::DATE) >= 3),
walk AS (SELECT * FROM traps t WHERE NOT EXISTS (SELECT 1 FROM traps u WHERE u.folder <> t.folder AND starts_with(t.folder, u.folder))
         UNION ALL SELECT t.* FROM walk w JOIN traps t ON regexp_replace(t.folder, '[^/]*/$', '') = w.folder AND t.url_keys >= 0.9 * w.url_keys)
SELECT * FROM walk w WHERE NOT EXISTS (SELECT 1 FROM walk t WHERE regexp_replace(t.folder, '[^/]*/$', '') = w.folder)
"""

DOMAIN_RULE_DECISIONS_SQL = f"""
WITH hosts AS (SELECT DISTINCT host FROM (WITH {_KEYED_RECORDS_SQL} SELECT host FROM keyed) UNION SELECT host FROM (WITH {_KEYED_LOG_SQL} SELECT host FROM keyed)),
rules AS (SELECT lower(trim(domain, ' \t\r\n')) AS domain, bool_and(action = 'allow') AS allow FROM domain_rules
          WHERE action IN ('allow', 'deny') AND trim(domain, ' \t\r\n') <> '' GROUP BY 1),
best AS (SELECT host, arg_max(domain, length(domain)) AS domain, arg_max(allow, length(domain)) AS allow
         FROM hosts JOIN rules ON host = domain OR suffix(host, '.' || domain) GROUP BY host)
SELECT host, coalesce(allow, NOT EXISTS (SELECT 1 FROM domain_rules WHERE action = 'allow' AND trim(domain) <> '')) AS allowed, domain
FROM hosts LEFT JOIN best USING (host)
"""

FRONTIER_CLEANUP_SQL = f"""
WITH {_KEYED_LOG_SQL},
urls AS (SELECT url_key, host, max(fetched_at) AS last_at FROM keyed GROUP BY ALL),
kept AS (SELECT * FROM urls JOIN ({DOMAIN_RULE_DECISIONS_SQL}) USING (host) JOIN ({URL_ALIAS_MAP_SQL}) USING (url_key, host)
         WHERE allowed AND NOT EXISTS (SELECT 1 FROM ({CRAWL_TRAPS_SQL}) WHERE starts_with(url_key, folder)))
SELECT canonical_key AS url_key, host, count(*)::BIGINT AS urls, max(last_at) AS last_fetched_at FROM kept GROUP BY canonical_key, host
"""
