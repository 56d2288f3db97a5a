"""Laws of whole jobs on the test tables: round trips, pruned scans, merge sums, estimates, layouts."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from crawlkit.functions import parsers
from crawlkit.plans import crawl, documents, sites
from crawlkit.session import new_output_dir
from crawlkit.sources.seeds import read_seeds, write_seed_files
from crawlkit.sources.tables import read_table


def test_seed_files_read_back_equal_written(spark, sf01):
    seeds = sites.generate_seeds(read_table(spark, sf01, "site_files"), read_table(spark, sf01, "curated_pages"))
    written = seeds.select("url", "host", "priority", "lastmod", "is_hidden").collect()
    path = new_output_dir(spark, "test-seeds") + "/files"
    write_seed_files(seeds, path, 50)
    back = read_seeds(spark, path).collect()
    assert not any(r["malformed"] for r in back)
    assert collections.Counter(tuple(r)[:5] for r in back) == collections.Counter(tuple(r) for r in written)
    per_host = collections.Counter(r["host"] for r in written)
    assert max(per_host.values()) <= 50


def test_partitioned_snapshot_prunes_by_date(spark, sf01):
    rows = crawl.snapshot_partitioned_write(spark, sf01)
    all_rows = rows.collect()
    day = all_rows[0]["fetch_date"]
    one = rows.filter(F.col("fetch_date") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "fetch_date" in plan
    assert sorted(one.collect()) == sorted(r for r in all_rows if r["fetch_date"] == day)
    assert len({r["url_key"] for r in all_rows}) == len(all_rows)


def test_multi_round_sums_match_table_sizes(spark, sf01):
    out = crawl.multi_round_upsert(spark, sf01).collect()
    sizes = collections.defaultdict(int)
    for r in out:
        sizes[r["round_id"]] += r["n"]
        assert r["n"] > 0
    ordered = [sizes[k] for k in sorted(sizes)]
    assert ordered == sorted(ordered)
    final = crawl.crawl_upsert(spark, sf01).count()
    assert ordered[-1] == final


def test_approx_urls_per_host(spark, sf01):
    est = {r["host"]: (r["est_urls"], r["exact_small"]) for r in crawl.approx_urls_per_host(spark, sf01).collect()}
    exact = collections.Counter(r["host"] for r in crawl.crawl_dedup(spark, sf01).select(
        "url_key").withColumn("host", F.regexp_extract("url_key", "^[a-z]+://([^/?:]*)", 1)).collect())
    for host, n in exact.items():
        e, small = est[host]
        assert abs(e - n) <= 0.05 * n
        assert small == (n <= 100)
        if small:
            assert e == n


def test_zorder_layout_rows_and_ranks(spark, sf01):
    out = crawl.curated_zorder_layout(spark, sf01).collect()
    curated = read_table(spark, sf01, "curated_pages").select("url_key", "host", "fetched_at").collect()
    assert sorted(r["url_key"] for r in out) == sorted(r["url_key"] for r in curated)
    hosts = sorted({r["host"] for r in curated}, key=lambda h: h.encode())
    rank = {h: i for i, h in enumerate(hosts)}
    host_of = {r["url_key"]: r["host"] for r in curated}
    assert all(r["host_rank"] == rank[host_of[r["url_key"]]] for r in out)
    for r in out:
        z = 0
        for i in range(31):
            z |= ((r["hour_rank"] >> i) & 1) << (2 * i) | ((r["host_rank"] >> i) & 1) << (2 * i + 1)
        assert z == r["z"]


def test_page_jobs_match_direct_parsing(spark, sf01):
    crawl_rows = read_table(spark, sf01, "crawl_records").filter(
        F.col("stage").isin("dom", "urls") & (F.col("status") == 200) & F.col("body").isNotNull()).dropDuplicates(
        ["record_id"]).collect()
    keys = {r["record_id"]: r for r in crawl.url_key_derivation(spark, sf01).collect()}
    want_content, want_links = {}, collections.Counter()
    for r in crawl_rows:
        k = keys.get(r["record_id"])
        p = parsers.parse_page(r["body"], k["url_key"] if k else None, k["host"] if k else None)
        want_content[r["record_id"]] = (p["title"], p["lang"], p["text"], p["hidden_text"])
        for link in p["links"]:
            want_links[(r["record_id"], *link)] += 1
    got = {r["record_id"]: (r["title"], r["lang"], r["text"], r["hidden_text"])
           for r in sites.page_content(spark, sf01).collect()}
    assert got == want_content
    got_links = collections.Counter(tuple(r) for r in sites.page_links(spark, sf01).collect())
    assert got_links == want_links


def test_feed_jobs_match_direct_parsing(spark, sf01):
    rows = read_table(spark, sf01, "crawl_records").filter(
        (F.col("stage") == "wp_api") & (F.col("status") == 200)).dropDuplicates(["record_id"]).collect()
    want = collections.Counter()
    for r in rows:
        for item in parsers.flatten_array_items(r["body"]):
            want[(r["record_id"], *item)] += 1
    got = collections.Counter(tuple(r) for r in documents.json_flatten(spark, sf01).collect())
    assert got == want
    values = collections.defaultdict(list)
    for (_, _, path, kind, value), n in want.items():
        if kind == "number":
            values[path].extend([float(value)] * n)
    prof = {r["path"]: r for r in documents.numeric_profile(spark, sf01).collect()}
    assert set(prof) == set(values)
    for path, vs in values.items():
        vs.sort()
        n = len(vs)

        def q(p):
            pos = (n - 1) * p
            lo, hi = int(pos // 1), int(-(-pos // 1))
            return vs[lo] + (vs[hi] - vs[lo]) * (pos - lo)

        r = prof[path]
        assert r["count"] == n and abs(r["mean"] - sum(vs) / n) < 1e-9 * max(1, abs(r["mean"]))
        assert r["min"] == vs[0] and r["max"] == vs[-1]
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert abs(r[name] - q(p)) < 1e-9 * max(1.0, abs(q(p)))
        if n == 1:
            assert r["std"] is None


def test_sitemap_entries_match_direct_parsing(spark, sf01):
    files = read_table(spark, sf01, "site_files").filter(F.col("body").isNotNull()).collect()
    want = collections.Counter()
    for f in files:
        _, err, data = parsers.unpack_body(bytes(f["body"]))
        if err is None:
            kind, entries, _ = parsers.parse_sitemap(data)
            for e in entries:
                want[(f["file_id"], e[0], kind, e[1], e[2].replace(tzinfo=None) if e[2] else None, e[3], e[4])] += 1
    got = collections.Counter(tuple(r) for r in sites.sitemap_entries(spark, sf01).collect())
    assert got == want


def test_link_in_degree_matches_links(spark, sf01):
    from crawlkit.functions.urls import url_key as key_rule
    links = sites.page_links(spark, sf01).select("record_id", "target").collect()
    keys = {r["record_id"]: (r["url_key"], r["host"]) for r in crawl.url_key_derivation(spark, sf01).collect()}
    targets = spark.createDataFrame([(t,) for t in {r["target"] for r in links}], "t string")
    from crawlkit.functions.urls import key_host, reject_reason
    tkey = {r["t"]: (r["k"], r["h"]) for r in targets.select(
        "t", F.when(reject_reason(F.col("t")).isNull(), key_rule(F.col("t"))).alias("k")).withColumn(
        "h", key_host(F.col("k"))).collect()}
    pairs = set()
    for r in links:
        k, h = tkey[r["target"]]
        if k is not None:
            src, src_host = keys[r["record_id"]]
            pairs.add((k, h, src, src_host))
    want = collections.defaultdict(lambda: [0, 0])
    for k, h, src, src_host in pairs:
        want[(k, h)][0] += 1
        want[(k, h)][1] += int(src_host == h)
    got = {(r["url_key"], r["host"]): [r["linking_pages"], r["internal_pages"]]
           for r in sites.link_in_degree(spark, sf01).collect()}
    assert got == dict(want)


def test_robots_fetch_targets_exclude_fetched_hosts(spark, sf01):
    out = sites.robots_fetch_targets(spark, sf01).collect()
    rules_hosts = {r["host"] for r in sites.robots_allowed(spark, sf01).filter(F.col("rule").isNotNull()).collect()}
    assert all(r["url"].endswith(f"://{r['host']}/robots.txt") and r["known_urls"] > 0 for r in out)
    assert not ({r["host"] for r in out} & rules_hosts)


def test_freshness_by_host_matches_direct_computation(spark, sf01):
    import datetime as dt
    import math

    curated = read_table(spark, sf01, "curated_pages").select("url_key", "host", "fetched_at").collect()
    entries = sites.sitemap_entries(spark, sf01).filter("kind = 'urlset'").collect()
    from crawlkit.functions.urls import reject_reason, url_key as key_rule
    locs = spark.createDataFrame([(e["loc"], e["lastmod"]) for e in entries], "loc string, lastmod timestamp")
    keyed = locs.filter(reject_reason(F.col("loc")).isNull()).select(
        key_rule(F.col("loc")).alias("k"), "lastmod").collect()
    newest, listed = {}, set()
    for r in keyed:
        listed.add(r["k"])
        if r["lastmod"] is not None and (r["k"] not in newest or r["lastmod"] > newest[r["k"]]):
            newest[r["k"]] = r["lastmod"]
    as_of = sites.FRESHNESS_AS_OF.replace(tzinfo=None)
    by_host = collections.defaultdict(list)
    for r in curated:
        by_host[r["host"]].append(r)
    got = {r["host"]: r for r in sites.crawl_freshness_by_host(spark, sf01).collect()}
    assert set(got) == set(by_host)
    for host, rows in by_host.items():
        g = got[host]
        ages = sorted((as_of - r["fetched_at"]) / dt.timedelta(hours=1) for r in rows)
        assert g["pages"] == len(rows)
        assert g["in_sitemaps"] == sum(r["url_key"] in listed for r in rows)
        assert g["changed_since_fetch"] == sum(r["url_key"] in newest and newest[r["url_key"]] > r["fetched_at"]
                                               for r in rows)
        assert g["oldest_fetch"] == min(r["fetched_at"] for r in rows)
        for name, p in (("median_age_hours", 0.5), ("p90_age_hours", 0.9)):
            want = ages[max(0, math.ceil(p * len(ages)) - 1)]
            assert abs(g[name] - want) < 1e-6


def test_page_stage_agrees_with_its_parts(spark, sf01):
    stage = {r["record_id"]: r for r in sites.page_stage(spark, sf01).collect()}
    links = collections.Counter(r["record_id"] for r in sites.page_links(spark, sf01).collect())
    internal = collections.Counter(r["record_id"] for r in sites.page_links(spark, sf01).collect() if r["is_internal"])
    structured = collections.Counter(r["record_id"] for r in sites.structured_data(spark, sf01).collect())
    routes = {r["record_id"]: r["route"] for r in sites.hidden_split(spark, sf01).collect()}
    content = {r["record_id"]: (r["title"], r["lang"]) for r in sites.page_content(spark, sf01).collect()}
    assert set(stage) == set(content)
    for rid, r in stage.items():
        assert (r["title"], r["lang"]) == content[rid]
        assert r["n_links"] == links[rid] and r["n_internal"] == internal[rid]
        assert r["n_structured"] == structured[rid]
        assert r["route"] == routes[rid]


def test_wordpress_stage_posts_come_from_detected_sites(spark, sf01):
    posts = sites.wordpress_stage(spark, sf01).collect()
    wp_hosts = {r["host"] for r in sites.wordpress_sites(spark, sf01).collect() if r["is_wordpress"]}
    parsed = {(r["record_id"], r["item"]): r for r in sites.wordpress_posts(spark, sf01).collect()}
    assert posts and all(r["host"] in wp_hosts for r in posts)
    for r in posts:
        p = parsed[(r["record_id"], r["item"])]
        assert (p["post_id"], p["link"], p["title"]) == (r["post_id"], r["link"], r["title"])
        assert r["route"] in ("hidden", "visible")


def test_sitemap_fetch_targets_laws(spark, sf01):
    from crawlkit.functions.urls import reject_reason, url_key as key_rule
    targets = {r["url_key"]: r for r in sites.sitemap_fetch_targets(spark, sf01).collect()}
    files = read_table(spark, sf01, "site_files")
    fetched = {r[0] for r in files.filter(reject_reason(F.col("url")).isNull()).select(
        key_rule(F.col("url"))).collect()}
    assert not (set(targets) & fetched)
    robots = sites.robots_rules(spark, sf01).filter("directive = 'sitemap'").select(F.col("value").alias("u"))
    index = sites.sitemap_entries(spark, sf01).filter("kind = 'sitemapindex'").select(F.col("loc").alias("u"))

    def keys(df):
        return {r[0]: r[1] for r in df.filter(reject_reason(F.col("u")).isNull()).select(
            key_rule(F.col("u")), "u").collect()}

    from_robots, from_index = keys(robots), keys(index)
    for key, r in targets.items():
        want = "both" if key in from_robots and key in from_index else ("robots" if key in from_robots else "index")
        assert r["source"] == want
    assert set(targets) == (set(from_robots) | set(from_index)) - fetched
