"""Aliases, traps, domain rules and the fetch budget on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from crawlkit.operators import frontier
from crawlkit.plans import frontier as jobs

DAY = dt.date(2024, 3, 1)


def fetches(spark, rows):
    """``rows``: (url_key, content, day number)."""
    return spark.createDataFrame(
        [(u, u.split("/")[2], dt.datetime(2024, 3, 1 + d), DAY + dt.timedelta(d), c) for u, c, d in rows],
        "url_key string, host string, fetched_at timestamp, day date, content_hash string")


def test_idle_parameters_merge_urls_and_others_do_not(spark):
    rows = [(f"http://a.test/p{i}?sort={s}", f"c{i}", 0) for i in range(6) for s in "xy"]  # never changes the page
    rows += [(f"http://a.test/p{i}?id={s}", f"c{i}{s}", 0) for i in range(6) for s in "xy"]  # names the page
    rows += [(f"http://a.test/p{i}", f"c{i}", 0) for i in range(3)]
    rows += [("http://a.test/q?sort=x", "one", 1), ("http://a.test/q?sort=x&sort=y", None, 1), ("http://b.test/p0?sort=x", "c", 0)]
    table = fetches(spark, rows + rows[:5])
    evidence = {(r.host, r.param): (r.supporting, r.contradicting) for r in frontier.parameter_evidence(table).collect()}
    assert evidence == {("a.test", "sort"): (6, 0), ("a.test", "id"): (0, 6), ("b.test", "sort"): (0, 0)}
    found = {r.url_key: r.canonical_key for r in frontier.canonical_urls(table, frontier.parameter_evidence(table)).collect()}
    assert found["http://a.test/p5?sort=x"] == "http://a.test/p5" and found["http://a.test/q?sort=x&sort=y"] == "http://a.test/q"
    assert found["http://a.test/p5?id=x"] == "http://a.test/p5?id=x" and found["http://b.test/p0?sort=x"] == "http://b.test/p0?sort=x"


def test_an_endless_calendar_is_a_trap_and_a_catalogue_is_not(spark):
    rows = [(f"http://a.test/shop/cal/{y}/{m}", "empty", d) for d, y in enumerate((1, 2, 3)) for m in range(40)]
    rows += [(f"http://a.test/items/{i}", f"c{i}", i % 4) for i in range(400)]
    rows += [(f"http://b.test/{i}?next=a/b", "same", i % 2) for i in range(100)]  # on two days only
    found = frontier.crawl_traps(fetches(spark, rows)).collect()
    assert [(r.folder, r.url_keys, r.contents, r.last_new_at.day) for r in found] == [("http://a.test/shop/cal/", 120, 1, 3)]


def test_longest_domain_decides(spark):
    hosts = spark.createDataFrame([(h,) for h in ("site.test", "www.site.test", "badsite.test", "x.www.site.test", "other")], "host string")
    decide = lambda rules: {r.host: (r.allowed, r.domain) for r in frontier.decide_hosts(hosts, spark.createDataFrame(rules, "domain string, action string")).collect()}
    found = decide([(" Site.test", "deny"), ("www.site.test", "allow"), ("x.www.site.test", "allow"), ("X.www.site.test", "deny"), ("", "allow"), (None, "deny")])
    assert found == {"site.test": (False, "site.test"), "www.site.test": (True, "www.site.test"), "badsite.test": (False, None),
                     "x.www.site.test": (False, "x.www.site.test"), "other": (False, None)}
    assert decide([("site.test", "deny")])["other"] == (True, None) and decide([])["site.test"] == (True, None)


def greedy(rows, budget, per_host):
    taken, chosen = Counter(), set()
    for key, host, p in sorted(rows, key=lambda r: (-r[2], r[0])):
        if len(chosen) < budget and taken[host] < per_host:
            taken[host] += 1
            chosen.add(key)
    return chosen


def test_budget_equals_a_greedy_choice(spark, monkeypatch):
    monkeypatch.setattr(frontier, "SORTED_AT_ONCE", 20)
    rng = random.Random(8)
    rows = [(f"k{i}", rng.choice("aaaabc"), rng.choice((0.1, 0.5, 0.5, 0.9))) for i in range(500)]
    table = spark.createDataFrame(rows, "url_key string, host string, p_change double").cache()
    for budget, per_host in ((50, 20), (7, 7), (300, 60), (0, 0), (1, 1)):
        found = {r.url_key for r in frontier.spend_budget(table, budget, per_host).where("chosen").collect()}
        assert found == greedy(rows, budget, per_host)


def test_budget_job_keeps_its_laws(spark, sf01):
    rows = [tuple(r) for r in jobs.recrawl_budget(spark, sf01).select("url_key", "host", "p_change", "chosen").collect()]
    budget = -(-len(rows) // 10)
    assert {r[0] for r in rows if r[3]} == greedy([r[:3] for r in rows], budget, -(-budget // 10))
