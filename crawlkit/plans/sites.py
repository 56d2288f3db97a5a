"""Sitemap, robots, WordPress and page stages of a crawl round, and the seed job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.urls import key_host, key_path, reject_reason, url_key
from crawlkit.operators import curate, extract
from crawlkit.operators.urls import DEFAULT_DOMAIN_RULES, domain_allowed, prioritize_urls
from crawlkit.session import new_output_dir
from crawlkit.sources.seeds import read_seed_files, write_seed_files
from crawlkit.sources.tables import read_table

SEEDS_PER_HOST = 50
# Instant at which page ages are measured: the end of the crawl span.
FRESHNESS_AS_OF = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_files")


def _crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crawl_records")


# ---------------------------------------------------------------- sitemaps and robots


def sitemap_decompress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site file with a body: whether it was gzip, the unpack error, output size and SHA-256."""
    files = _files(spark, base_dir).filter(F.col("body").isNotNull()).select("file_id", "body")
    return extract.unpack_digests(files).select("file_id", "compressed", "error", "n_bytes", "sha256")


def sitemap_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of every well-formed sitemap or sitemap index."""
    return extract.sitemap_entries(_files(spark, base_dir))


def robots_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped allow, disallow and sitemap rules of every fetched robots.txt."""
    return extract.parse_robots(_files(spark, base_dir))


def _urlset_candidates(files: DataFrame) -> DataFrame:
    entries = extract.sitemap_entries(files).filter(F.col("kind") == "urlset")
    entries = entries.filter(reject_reason(F.col("loc")).isNull()).withColumn("url_key", url_key(F.col("loc")))
    return entries.withColumn("host", key_host(F.col("url_key")))


def robots_allowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed verdict for every distinct URL key discovered in sitemaps (pages and child sitemaps)."""
    files = _files(spark, base_dir)
    entries = extract.sitemap_entries(files).filter(reject_reason(F.col("loc")).isNull())
    urls = entries.select(url_key(F.col("loc")).alias("url_key"))
    return extract.apply_robots(urls, files, extract.parse_robots(files))


def sitemap_fetch_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sitemap URLs named by robots files or indexes whose key has not been fetched yet."""
    files = _files(spark, base_dir)
    robots = extract.parse_robots(files).filter(F.col("directive") == "sitemap").select(
        F.col("value").alias("url"), F.lit("robots").alias("_src"))
    index = extract.sitemap_entries(files).filter(F.col("kind") == "sitemapindex").select(
        F.col("loc").alias("url"), F.lit("index").alias("_src"))
    cand = robots.unionByName(index).filter(reject_reason(F.col("url")).isNull())
    cand = cand.withColumn("url_key", url_key(F.col("url")))
    fetched = files.filter(reject_reason(F.col("url")).isNull()).select(url_key(F.col("url")).alias("url_key"))
    cand = cand.join(fetched.distinct(), "url_key", "left_anti")
    out = cand.groupBy("url_key").agg(
        F.min("url").alias("url"),
        F.max((F.col("_src") == "robots").cast("int")).alias("_r"),
        F.max((F.col("_src") == "index").cast("int")).alias("_i"),
    )
    source = F.when((F.col("_r") == 1) & (F.col("_i") == 1), F.lit("both")).when(
        F.col("_r") == 1, F.lit("robots")).otherwise(F.lit("index"))
    return out.select("url_key", key_host(F.col("url_key")).alias("host"), source.alias("source"), "url")


def sitemap_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sitemap stage: unpack, parse entries and robots files, mark URLs allowed; writes its tables."""
    out = new_output_dir(spark, "sitemap_stage")
    files = _files(spark, base_dir)
    extract.sitemap_documents(files).write.parquet(f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    extract.entries_of(documents).write.parquet(f"{out}/entries")
    extract.errors_of(documents).write.parquet(f"{out}/errors")
    extract.parse_robots(files).write.parquet(f"{out}/robots_rules")
    saved = spark.read.parquet(f"{out}/entries").filter(F.col("kind") == "urlset")
    saved = saved.filter(reject_reason(F.col("loc")).isNull()).withColumn("url_key", url_key(F.col("loc")))
    saved = saved.withColumn("host", key_host(F.col("url_key")))
    verdict = extract.apply_robots(saved, files, spark.read.parquet(f"{out}/robots_rules"))
    return saved.join(verdict.select("url_key", "allowed"), "url_key", "left").select(
        "file_id", "position", "url_key", "host", "allowed")


# ---------------------------------------------------------------- seeds


def domain_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow/deny verdict of the default domain rules for every crawled host."""
    rows = curate.distinct_records(_crawl(spark, base_dir).select("record_id", "url"))
    hosts = rows.filter(reject_reason(F.col("url")).isNull()).select(
        key_host(url_key(F.col("url"))).alias("host")).distinct()
    return hosts.select("host", domain_allowed(F.col("host"), DEFAULT_DOMAIN_RULES).alias("allowed"))


def _best_entry(cand: DataFrame) -> DataFrame:
    order = F.struct(
        F.col("priority"), F.col("lastmod"), (-F.col("file_id")).alias("_nf"), (-F.col("position")).alias("_np"))
    best = cand.groupBy("url_key").agg(F.max_by(F.struct(*cand.columns), order).alias("b"))
    return best.select("b.*")


def url_prioritization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 discovered sitemap URLs per host by priority, freshness and key."""
    cand = _urlset_candidates(_files(spark, base_dir)).select(
        "url_key", "host", "priority", "lastmod", "file_id", "position")
    ranked = prioritize_urls(_best_entry(cand), SEEDS_PER_HOST)
    return ranked.select("host", "url_key", "priority", "lastmod", F.col("rank").cast("int"))


def generate_seeds(files: DataFrame, curated: DataFrame, per_host: int = SEEDS_PER_HOST,
                   rules=DEFAULT_DOMAIN_RULES) -> DataFrame:
    """Next round's seeds: valid, allowed, not fresh in ``curated``, one entry per key, top ``per_host``."""
    hidden = files.select("file_id", F.col("is_hidden").alias("_file_hidden"))
    cand = _urlset_candidates(files).filter(domain_allowed(F.col("host"), rules))
    known = curated.select("url_key", F.col("fetched_at").alias("_known_at"))
    cand = cand.join(known, "url_key", "left").filter(
        F.col("_known_at").isNull() | (F.col("lastmod") > F.col("_known_at")))
    cand = cand.select("url_key", "host", F.col("loc").alias("url"), "priority", "lastmod", "file_id", "position")
    best = _best_entry(cand).join(hidden, "file_id", "left")
    ranked = prioritize_urls(best, per_host)
    return ranked.select(
        "host", "url_key", "url", "priority", "lastmod", F.col("_file_hidden").alias("is_hidden"),
        F.col("rank").cast("int"))


def sitemap_seed_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seed job: rank and cap sitemap URLs per host and write them as per-host CSV files."""
    out = new_output_dir(spark, "sitemap_seed_generation")
    seeds = generate_seeds(_files(spark, base_dir), read_table(spark, base_dir, "curated_pages"))
    seeds.write.parquet(f"{out}/seeds")
    saved = spark.read.parquet(f"{out}/seeds")
    write_seed_files(saved, f"{out}/seed_files", SEEDS_PER_HOST)
    return saved


def seed_files_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the seed list as per-host CSV files and read them back with the declared schema."""
    out = new_output_dir(spark, "seed_files_round_trip")
    seeds = generate_seeds(_files(spark, base_dir), read_table(spark, base_dir, "curated_pages"))
    write_seed_files(seeds, f"{out}/seed_files", SEEDS_PER_HOST)
    return read_seed_files(spark, f"{out}/seed_files")


# ---------------------------------------------------------------- WordPress


def _fetched_pages(crawl: DataFrame) -> DataFrame:
    return crawl.filter(F.col("stage").isin("dom", "urls") & (F.col("status") == 200) & F.col("body").isNotNull())


def _dom_pages(crawl: DataFrame) -> DataFrame:
    return curate.distinct_records(_fetched_pages(crawl), extract.python_parallelism(crawl.sparkSession))


def _wordpress_sites(crawl: DataFrame) -> DataFrame:
    pages = _fetched_pages(crawl).filter(reject_reason(F.col("url")).isNull()).select(
        "record_id", key_host(url_key(F.col("url"))).alias("host"),
        extract.wordpress_marked(F.col("body")).alias("marked"))
    return extract.detect_wordpress(curate.distinct_records(pages))


def wordpress_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawled host: pages, pages with WordPress markers, and the verdict."""
    return _wordpress_sites(_crawl(spark, base_dir)).select("host", "pages", "marked_pages", "is_wordpress")


def wordpress_api_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """REST API URLs (posts and pages, pages 1-3) for every detected WordPress site."""
    return extract.wordpress_api_targets(_wordpress_sites(_crawl(spark, base_dir)))


def _api_responses(crawl: DataFrame) -> DataFrame:
    rows = crawl.filter((F.col("stage") == "wp_api") & (F.col("status") == 200))
    return curate.distinct_records(rows, extract.python_parallelism(crawl.sparkSession))


def wordpress_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post records parsed from saved WordPress REST responses; responses that are no post array are reported.

    Each body is parsed once; the parsed table is written, then posts and the
    error report (record_id and why the body is not a JSON array) are read from it.
    """
    out = new_output_dir(spark, "wordpress_posts")
    responses = _api_responses(_crawl(spark, base_dir).select("record_id", "stage", "status", "body"))
    extract.parse_wordpress_responses(responses.select("record_id", "body")).drop("body").write.parquet(
        f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    parsed.filter(F.col("posts_error").isNotNull()).select(
        "record_id", F.col("posts_error").alias("error")).write.parquet(f"{out}/errors")
    return parsed.select("record_id", F.explode("posts").alias("p")).select("record_id", "p.*")


def wordpress_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The WordPress stage: sites, API targets, posts routed hidden or visible, and response errors."""
    out = new_output_dir(spark, "wordpress_stage")
    crawl = _crawl(spark, base_dir)
    _wordpress_sites(crawl).write.parquet(f"{out}/sites")
    detected = spark.read.parquet(f"{out}/sites")
    sites = detected.filter("is_wordpress").select("host")
    extract.wordpress_api_targets(detected).write.parquet(f"{out}/targets")
    responses = _api_responses(crawl.select("record_id", "url", "stage", "status", "body", "is_hidden"))
    responses = responses.filter(reject_reason(F.col("url")).isNull()).withColumn("_key", url_key(F.col("url")))
    responses = responses.filter(key_path(F.col("_key")) == "/wp-json/wp/v2/posts").withColumn(
        "host", key_host(F.col("_key")))
    responses = responses.join(sites, "host", "left_semi")
    parsed = extract.parse_wordpress_responses(responses.select("record_id", "host", "is_hidden", "body"))
    parsed = parsed.drop("body")
    parsed.write.parquet(f"{out}/parsed")
    saved = spark.read.parquet(f"{out}/parsed")
    saved.filter(F.col("posts_error").isNotNull()).select(
        "record_id", F.col("posts_error").alias("error")).write.parquet(f"{out}/errors")
    posts = saved.select("record_id", "host", extract.route().alias("route"), F.explode("posts").alias("p"))
    posts = posts.select("record_id", F.col("p.item").alias("item"), "host", F.col("p.post_id").alias("post_id"),
                         F.col("p.link").alias("link"), F.col("p.title").alias("title"), "route")
    posts.filter(F.col("route") == "hidden").write.parquet(f"{out}/hidden")
    posts.filter(F.col("route") == "visible").write.parquet(f"{out}/visible")
    return spark.read.parquet(f"{out}/hidden").unionByName(spark.read.parquet(f"{out}/visible"))


def current_posts(responses: DataFrame) -> DataFrame:
    """One record per host and post from parsed ``responses(record_id, host, fetched_at, posts)``.

    The post modified last wins, then the newest response.  Whole posts are chosen, so an older
    response that arrives late never fills in a value.  A post that repeats in a response counts
    as one response.
    """
    known = F.filter("posts", lambda p: p["post_id"].isNotNull())
    ids = F.transform("posts", lambda p: p["post_id"])
    posts = responses.withColumn("posts", known).select(
        "record_id", "host", "fetched_at", ids.alias("_ids"), F.posexplode("posts").alias("_at", "p"))
    first = F.array_position("_ids", F.col("p.post_id")) == F.col("_at") + 1
    newest = F.struct("p.modified", "fetched_at", "record_id", "p.item", "p.link", "p.title", "p.content", "p.date_gmt")
    best = posts.select("host", "p.post_id", newest.alias("b"), first.alias("first")).groupBy("host", "post_id").agg(
        F.max("b").alias("b"), F.count_if("first").alias("responses"))
    return best.select("host", "post_id", "b.record_id", "b.link", "b.title", "b.content", "b.date_gmt", "b.modified",
                       "responses")


def wordpress_post_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current record of every post in the saved WordPress API responses of each host."""
    crawl = _crawl(spark, base_dir).filter(reject_reason(F.col("url")).isNull()).withColumn("_key", url_key(F.col("url")))
    rows = crawl.filter(key_path(F.col("_key")) == "/wp-json/wp/v2/posts").withColumn("host", key_host(F.col("_key")))
    responses = _api_responses(rows.select("record_id", "host", "fetched_at", "stage", "status", "body"))
    parsed = extract.parse_wordpress_responses(responses.select("record_id", "host", "fetched_at", "body"))
    return current_posts(parsed.drop("body", "posts_error"))


def hidden_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route every distinct fetch to the hidden or visible output; both outputs are written."""
    out = new_output_dir(spark, "hidden_split")
    rows = curate.distinct_records(_crawl(spark, base_dir))
    hidden, visible = extract.split_hidden(rows)
    hidden.write.parquet(f"{out}/hidden")
    visible.write.parquet(f"{out}/visible")
    h = spark.read.parquet(f"{out}/hidden").select("record_id", F.lit("hidden").alias("route"))
    v = spark.read.parquet(f"{out}/visible").select("record_id", F.lit("visible").alias("route"))
    return h.unionByName(v)


# ---------------------------------------------------------------- pages


def _parsed_pages(crawl: DataFrame) -> DataFrame:
    pages = _dom_pages(crawl.select("record_id", "url", "stage", "status", "body", "is_hidden"))
    key = F.when(reject_reason(F.col("url")).isNull(), url_key(F.col("url")))
    pages = pages.withColumn("url_key", key).withColumn("host", key_host(F.col("url_key")))
    return extract.extract_pages(pages.select("record_id", "url_key", "host", "is_hidden", "body")).drop("body")


def page_own_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of the newest fetch of every page without the blocks that its host repeats on most pages."""
    out = new_output_dir(spark, "page_own_text")
    crawl = _fetched_pages(_crawl(spark, base_dir)).filter(reject_reason(F.col("url")).isNull())
    pages = crawl.select("record_id", "fetched_at", url_key(F.col("url")).alias("url_key"), "body")
    extract.page_blocks(pages).drop("body").write.parquet(f"{out}/blocks")
    newest = curate.keep_best(spark.read.parquet(f"{out}/blocks"), ["url_key"], ["fetched_at", "record_id"])
    newest.withColumn("host", key_host(F.col("url_key"))).write.parquet(f"{out}/newest")
    return extract.own_text(spark.read.parquet(f"{out}/newest")).select("url_key", "host", "record_id", "text", "removed")


def robots_compliance_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the robots file that a host had published at the time allowed each fetch."""
    crawl = _crawl(spark, base_dir).filter(reject_reason(F.col("url")).isNull())
    fetches = curate.distinct_records(crawl.select("record_id", url_key(F.col("url")).alias("url_key"), "fetched_at"))
    return extract.audit_robots(fetches, read_table(spark, base_dir, "robots_fetches"))


def page_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, language, visible text and markup-hidden text of every fetched HTML page."""
    return extract.page_content(_parsed_pages(_crawl(spark, base_dir)))


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing links of every fetched page, resolved and flagged internal or external."""
    return extract.extract_links(_parsed_pages(_crawl(spark, base_dir)))


def structured_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meta tags and JSON-LD members of every fetched page."""
    return extract.extract_structured_data(_parsed_pages(_crawl(spark, base_dir)))


def page_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page stage: parse every page once, write content, links, structured data and both routes."""
    out = new_output_dir(spark, "page_stage")
    _parsed_pages(_crawl(spark, base_dir)).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    extract.page_content(parsed).write.parquet(f"{out}/content")
    extract.extract_links(parsed).write.parquet(f"{out}/links")
    extract.extract_structured_data(parsed).write.parquet(f"{out}/structured")
    hidden, visible = extract.split_hidden(parsed.select("record_id", "is_hidden", "page"))
    hidden.write.parquet(f"{out}/hidden")
    visible.write.parquet(f"{out}/visible")
    links = F.coalesce(F.col("page.links"), F.array())
    return parsed.select(
        "record_id", F.col("page.title").alias("title"), F.col("page.lang").alias("lang"),
        F.size(links).cast("long").alias("n_links"),
        F.size(F.filter(links, lambda l: l["is_internal"])).cast("long").alias("n_internal"),
        F.size(F.coalesce(F.col("page.items"), F.array())).cast("long").alias("n_structured"),
        extract.route().alias("route"),
    )



def link_in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linked URL key: distinct crawled pages linking to it, and how many of them share its host.

    A priority signal for the next seed list.  Link pairs are made distinct
    on (target, source) first, which spreads a heavily linked target over many
    tasks; the per-target counts are then partial aggregates.
    """
    parsed = _parsed_pages(_crawl(spark, base_dir)).filter(F.col("url_key").isNotNull())
    links = parsed.select(F.col("url_key").alias("source"), F.col("host").alias("source_host"),
                          F.explode("page.links").alias("l"))
    links = links.filter(reject_reason(F.col("l.target")).isNull()).select(
        "source", "source_host", url_key(F.col("l.target")).alias("url_key"))
    pairs = links.withColumn("host", key_host(F.col("url_key"))).select("url_key", "host", "source", "source_host")
    pairs = pairs.dropDuplicates(["url_key", "source"])
    return pairs.groupBy("url_key", "host").agg(
        F.count(F.lit(1)).alias("linking_pages"),
        F.count_if(F.col("source_host") == F.col("host")).alias("internal_pages"),
    )


def robots_fetch_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts known from sitemaps or crawled pages that have no robots.txt fetch yet, with the URL to fetch.

    The URL uses https when any known key of the host does, else http;
    ``known_urls`` counts the host's distinct keys so the largest hosts can be
    fetched first.
    """
    files = _files(spark, base_dir)
    from_maps = extract.sitemap_entries(files).filter(reject_reason(F.col("loc")).isNull()).select(
        url_key(F.col("loc")).alias("url_key"))
    from_crawl = _crawl(spark, base_dir).select("url").filter(reject_reason(F.col("url")).isNull()).select(
        url_key(F.col("url")).alias("url_key"))
    keys = from_maps.unionByName(from_crawl).distinct().withColumn("host", key_host(F.col("url_key")))
    fetched = files.filter(reject_reason(F.col("url")).isNull()).select(url_key(F.col("url")).alias("_k"))
    fetched = fetched.filter(key_path(F.col("_k")) == "/robots.txt").select(key_host(F.col("_k")).alias("host"))
    hosts = keys.groupBy("host").agg(
        F.count(F.lit(1)).alias("known_urls"),
        F.max(F.col("url_key").startswith("https://").cast("int")).alias("_https"))
    hosts = hosts.join(fetched.distinct(), "host", "left_anti")
    scheme = F.when(F.col("_https") == 1, F.lit("https")).otherwise(F.lit("http"))
    return hosts.select("host", F.concat(scheme, F.lit("://"), F.col("host"), F.lit("/robots.txt")).alias("url"),
                        "known_urls")


def freshness_by_host(curated: DataFrame, files: DataFrame, as_of) -> DataFrame:
    """Per host of the curated table: how old its pages are and how many changed since they were fetched.

    A page has changed when its newest sitemap ``lastmod`` is later than its
    ``fetched_at``.  Sitemap dates are reduced to one row per URL key before the
    join, and age percentiles are bounded-memory sketches per host, so a hot
    host costs one partial aggregate per task.
    """
    lastmods = extract.sitemap_entries(files).filter(
        (F.col("kind") == "urlset") & reject_reason(F.col("loc")).isNull()).select(
        url_key(F.col("loc")).alias("url_key"), "lastmod").groupBy("url_key").agg(
        F.max("lastmod").alias("_lastmod"), F.lit(True).alias("_listed"))
    pages = curated.select("url_key", "host", "fetched_at").join(lastmods, "url_key", "left")
    age_hours = (F.unix_micros(F.lit(as_of)) - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    pages = pages.withColumn("_age", age_hours)
    out = pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.coalesce(F.col("_listed"), F.lit(False))).alias("in_sitemaps"),
        F.count_if(F.col("_lastmod") > F.col("fetched_at")).alias("changed_since_fetch"),
        F.min("fetched_at").alias("oldest_fetch"),
        F.percentile_approx("_age", [0.5, 0.9], 10000).alias("_q"),
    )
    return out.select("host", "pages", "in_sitemaps", "changed_since_fetch", "oldest_fetch",
                      F.col("_q")[0].alias("median_age_hours"), F.col("_q")[1].alias("p90_age_hours"))


def crawl_freshness_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age of each host's curated pages at the end of the crawl span, and pages whose sitemap shows a change."""
    return freshness_by_host(read_table(spark, base_dir, "curated_pages"), _files(spark, base_dir), FRESHNESS_AS_OF)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

# Hosts of valid fetches (the URL-key rule's host), over distinct records.
_HOSTS_SQL = """
recs AS (SELECT DISTINCT record_id, url, stage, status, body, is_hidden FROM crawl_records),
valid AS (SELECT * FROM recs WHERE url IS NOT NULL AND length(url) <= 2048
          AND NOT regexp_matches(url, '[\\t\\n\\x0B\\x0C\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
          AND regexp_matches(url, '^(?i)https?://') AND regexp_extract(url, '^(?i)https?://([^/?#:]*)', 1) <> ''),
hosted AS (SELECT *, regexp_replace(
             CASE WHEN lower(regexp_extract(url, '^([A-Za-z]+)://', 1)) = 'http'
                    THEN regexp_replace(lower(regexp_extract(regexp_replace(url, '#.*$', ''), '^[A-Za-z]+://([^/?]*)', 1)), ':80$', '')
                  ELSE regexp_replace(lower(regexp_extract(regexp_replace(url, '#.*$', ''), '^[A-Za-z]+://([^/?]*)', 1)), ':443$', '')
             END, ':[^:@\\]]*$', '') AS host FROM valid)"""

DOMAIN_FILTER_SQL = f"""
WITH {_HOSTS_SQL}
SELECT host,
  NOT regexp_matches(host, 'casino|pills|bets')
  AND (host = 'example' OR suffix(host, '.example') OR host = 'test' OR suffix(host, '.test')) AS allowed
FROM (SELECT DISTINCT host FROM hosted)
"""

HIDDEN_SPLIT_SQL = """
SELECT DISTINCT record_id, CASE WHEN is_hidden THEN 'hidden' ELSE 'visible' END AS route FROM crawl_records
"""

_WP_SITES_SQL = f"""
WITH {_HOSTS_SQL},
pages AS (SELECT host, lower(body) AS b FROM hosted WHERE stage IN ('dom', 'urls') AND status = 200 AND body IS NOT NULL),
sites AS (SELECT host, count(*)::BIGINT AS pages,
            count(*) FILTER (WHERE contains(b, '/wp-content/') OR contains(b, '/wp-includes/') OR contains(b, '/wp-json/')
              OR regexp_matches(b, '<meta\\b[^>]*\\bname\\s*=\\s*["'']?generator(?:["''\\s/>])[^>]*\\bcontent\\s*=\\s*["'']?wordpress')
              OR regexp_matches(b, '<meta\\b[^>]*\\bcontent\\s*=\\s*["'']?wordpress[^>]*\\bname\\s*=\\s*["'']?generator(?:["''\\s/>])'))::BIGINT
              AS marked_pages
          FROM pages GROUP BY host)"""

WORDPRESS_SITES_SQL = f"""{_WP_SITES_SQL}
SELECT host, pages, marked_pages, marked_pages > 0 AS is_wordpress FROM sites
"""

WORDPRESS_API_TARGETS_SQL = f"""{_WP_SITES_SQL}
SELECT host, resource, page::INTEGER AS page,
       'https://' || host || '/wp-json/wp/v2/' || resource || '?per_page=10&page=' || page AS url
FROM sites, (SELECT unnest(['posts', 'pages']) AS resource), (SELECT unnest(range(1, 4)) AS page)
WHERE marked_pages > 0
"""

_WS_RE2 = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ROBOTS_RULES_SQL = f"""
WITH f AS (
  SELECT file_id, body,
         regexp_extract(regexp_replace(url, '#.*$', ''), '^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)', 1) AS path
  FROM site_files
  WHERE status = 200 AND body IS NOT NULL AND url IS NOT NULL AND length(url) <= 2048
    AND NOT regexp_matches(url, '{_WS_RE2}') AND regexp_matches(url, '^(?i)https?://')
    AND regexp_extract(url, '^(?i)https?://([^/?#:]*)', 1) <> ''),
t AS (SELECT file_id, string_split(regexp_replace(decode(body), '^\\x{{FEFF}}', ''), chr(10)) AS ls
      FROM f WHERE path = '/robots.txt'),
l AS (SELECT file_id, unnest(range(1, len(ls) + 1))::INTEGER AS line_no, unnest(ls) AS raw FROM t),
c AS (SELECT file_id, line_no, regexp_replace(regexp_replace(raw, '\\r$', ''), '(?s)#.*$', '') AS line FROM l),
kv AS (SELECT file_id, line_no,
              lower(regexp_replace(split_part(line, ':', 1), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')) AS name,
              regexp_replace(substr(line, strpos(line, ':') + 1), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS value
       FROM c WHERE strpos(line, ':') > 0),
g0 AS (SELECT *, name = 'user-agent' AND NOT coalesce(lag(name = 'user-agent') OVER
              (PARTITION BY file_id ORDER BY line_no), false) AS starts FROM kv),
g AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS g FROM g0),
agents AS (SELECT file_id, g, list(lower(value) ORDER BY line_no) AS agents FROM g WHERE name = 'user-agent'
           GROUP BY file_id, g)
SELECT g.file_id, g.line_no, g.g::INTEGER AS group_no, a.agents, g.name AS directive, g.value
FROM g JOIN agents a USING (file_id, g) WHERE g.name IN ('allow', 'disallow') AND g.g > 0
UNION ALL
SELECT file_id, line_no, NULL::INTEGER, NULL::VARCHAR[], name, value FROM g WHERE name = 'sitemap'
"""

WORDPRESS_POSTS_SQL = """
WITH r AS (SELECT DISTINCT record_id, body FROM crawl_records
           WHERE stage = 'wp_api' AND status = 200 AND body IS NOT NULL),
v AS (SELECT record_id, json_extract(body::JSON, '$[*]') AS els FROM r
      WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
e AS (SELECT record_id, unnest(range(len(els)))::INTEGER AS item, unnest(els) AS el FROM v),
o AS (SELECT * FROM e WHERE json_type(el) = 'OBJECT')
SELECT record_id, item,
  CASE WHEN json_type(el, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.id') AS BIGINT) END
    AS post_id,
  CASE WHEN json_type(el, '$.link') = 'VARCHAR' THEN json_extract_string(el, '$.link') END AS link,
  CASE WHEN json_type(el, '$.slug') = 'VARCHAR' THEN json_extract_string(el, '$.slug') END AS slug,
  CASE WHEN json_type(el, '$.title.rendered') = 'VARCHAR' THEN json_extract_string(el, '$.title.rendered') END AS title,
  CASE WHEN json_type(el, '$.content.rendered') = 'VARCHAR' THEN json_extract_string(el, '$.content.rendered') END
    AS content,
  CASE WHEN json_type(el, '$.date_gmt') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(el, '$.date_gmt'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN timezone('UTC', try_strptime(json_extract_string(el, '$.date_gmt'), '%Y-%m-%dT%H:%M:%S')) END AS date_gmt,
  CASE WHEN json_type(el, '$.modified') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(el, '$.modified'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(json_extract_string(el, '$.modified'), '%Y-%m-%dT%H:%M:%S') END AS modified
FROM o
"""

WORDPRESS_POST_STORE_SQL = f"""
WITH {_HOSTS_SQL.replace("status, body", "status, fetched_at, body")},
posts AS ({WORDPRESS_POSTS_SQL}),
r AS (SELECT record_id, host, fetched_at FROM hosted
      WHERE regexp_extract(regexp_replace(url, '#.*$', ''), '^[A-Za-z]+://[^/?]*([^?]*)', 1) = '/wp-json/wp/v2/posts'),
p AS (SELECT *, row_number() OVER (PARTITION BY host, post_id ORDER BY modified DESC NULLS LAST, fetched_at DESC,
                                   record_id DESC, item DESC) AS rn
      FROM posts JOIN r USING (record_id) WHERE post_id IS NOT NULL),
n AS (SELECT host, post_id, count(DISTINCT record_id)::BIGINT AS responses FROM p GROUP BY host, post_id)
SELECT host, post_id, record_id, link, title, content, date_gmt, modified, responses
FROM p JOIN n USING (host, post_id) WHERE rn = 1
"""
