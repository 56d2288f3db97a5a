"""Jobs that look at many fetches, feeds or exits together, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import random
import re
from collections import Counter, defaultdict

import pytest

from crawlkit.functions import parsers
from crawlkit.operators import abuse, extract, profile
from crawlkit.plans import documents, monitoring, sites
from crawlkit.sources.tables import read_table


def test_blocked_ranges_equal_brute_force(spark):
    rng = random.Random(9)
    for space in (32, 300, 5_000_000):
        rows = [(str(ipaddress.ip_address(0x0A000000 + rng.randrange(space))), rng.choice([2, 2, 2, 0, None])) for _ in range(60)]
        rows += [("10.0.0.01", 2), ("10.0.0", 2), ("10.0.0.256", 2), (None, 2), ("1.2.3.4\n", 2)]
        good = {a for a, _ in rows[:60]} - {a for a, c in rows[:60] if c == 2}
        expected = Counter()
        for address in {a for a, c in rows[:60] if c == 2}:
            widest = next(n for n in (ipaddress.ip_network(f"{address}/{k}", strict=False) for k in range(33)) if not any(ipaddress.ip_address(g) in n for g in good))
            expected[widest] += 1
        found = {r.cidr: r.blocked for r in abuse.blocked_ranges(spark.createDataFrame(rows, "node_ip string, exit_code int")).collect()}
        assert sorted(found.values()) == sorted(expected.values())
        for cidr, n in found.items():
            inside = [a for a, c in rows[:60] if c == 2 and ipaddress.ip_address(a) in ipaddress.ip_network(cidr)]
            wide = next(w for w in expected if ipaddress.ip_network(cidr).subnet_of(w))
            assert len(set(inside)) == n == expected[wide] and not any(ipaddress.ip_address(g) in ipaddress.ip_network(cidr) for g in good)
            halves = list(ipaddress.ip_network(cidr).subnets()) if n > 1 else []
            assert all(any(ipaddress.ip_address(a) in h for a in inside) for h in halves)


def test_bursts_below_the_threshold_are_found(spark, sf01):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    quiet = [i % 4 == 0 for i in range(2016)]
    burst = [n + (1000 <= i < 1010) * 2 for i, n in enumerate(quiet)]
    table = spark.createDataFrame([("quiet", [int(x) for x in quiet]), ("burst", [int(x) for x in burst])], "cluster string, counts array<long>")
    found = abuse.abuse_bursts(table, start).collect()
    assert {r.cluster for r in found} == {"burst"} and all(1000 <= (r.started_at.replace(tzinfo=dt.timezone.utc) - start).total_seconds() / 300 < 1010 for r in found)
    assert all(0 <= r.false_alarms < 20 for r in abuse.expected_false_alarms(table).collect())

    events = {r.event_id: r for r in read_table(spark, sf01, "monitor_events").where("kind = 'pod_exit' and exit_code = 2").collect()}
    counts = defaultdict(lambda: [0] * 2016)
    for r in events.values():
        at = int((r.ts.replace(tzinfo=dt.timezone.utc) - start).total_seconds() // 300)
        if 0 <= at < 2016:
            counts[r.cluster][at] += 1
    expected = {(c, b, a, sum(n[a : b + 1])) for c, n in counts.items() for a, b in abuse.burst_alarms(n, sum(n) / 2016)}
    minutes = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - start).total_seconds() // 300)
    assert {(r.cluster, minutes(r.raised_at) - 1, minutes(r.started_at), r.detections) for r in monitoring.abuse_bursts(spark, sf01).collect()} == expected


def test_own_text_leaves_out_what_a_host_repeats(spark, sf01):
    pages = [(f"k{i}", "a", ["Menu", f"text {i}", "Menu", "Shop" if i < 2 else "Cart"]) for i in range(4)] + [("z", "b", ["Menu", "only page"]), ("n", "c", [])]
    found = {r.url_key: (r.text, r.removed) for r in extract.own_text(spark.createDataFrame(pages, "url_key string, host string, blocks array<string>")).collect()}
    assert found == {f"k{i}": (f"text {i} {'Shop' if i < 2 else 'Cart'}", 2) for i in range(4)} | {"z": ("Menu only page", 0), "n": ("", 0)}
    whole = {r.record_id: r.text for r in sites.page_content(spark, sf01).collect()}
    rows = sites.page_own_text(spark, sf01).collect()
    assert len({r.url_key for r in rows}) == len(rows) > 50 and any(r.removed for r in rows)
    assert all(r.text == whole[r.record_id] for r in rows if not r.removed)


def test_robots_audit_uses_the_file_in_force(spark, sf01):
    rules = {r.file_id: [] for r in read_table(spark, sf01, "robots_fetches").collect()}
    files = read_table(spark, sf01, "robots_fetches")
    for r in extract.agent_rules(extract.parse_robots(files), extract.ROBOTS_AGENT).collect():
        rules[r.file_id].append((len(r.value), r.directive == "allow", r.value))
    by_host = defaultdict(list)
    for r in files.collect():
        by_host[(parsers.link_host(r.url or "") or "").lower()].append((r.fetched_at, r.file_id, r.status))
    times = {r.record_id: r.fetched_at for r in read_table(spark, sf01, "crawl_records").collect()}
    found = sites.robots_compliance_audit(spark, sf01).collect()
    assert len(found) == len({r.record_id for r in found}) > 100
    seen = Counter()
    for r in found:
        known = [f for f in by_host[parsers.link_host(r.url_key)] if f[0] <= times[r.record_id]]
        _, file_id, status = max(known, key=lambda f: f[:2], default=(None, None, 404))
        path = "/" + r.url_key.split("/", 3)[3]
        pattern = lambda v: ".*".join(map(re.escape, v.removesuffix("$").split("*"))) + ("$" if v.endswith("$") else "")
        best = max((x for x in rules.get(file_id, []) if status == 200 and re.match(pattern(x[2]), path)), default=(0, True, None))
        allowed = best[1] if status is not None and status < 500 else False
        assert (r.file_id, r.allowed, r.rule) == (file_id, allowed, best[2])
        seen[r.allowed] += 1
    assert len(seen) == 2


def test_feed_history_names_changes(spark, sf01):
    body = lambda *items: json.dumps(items)
    rows = [("f", 1, body({"a": 1, "b": {"c": "x"}}, {})), ("f", 2, "[1]"), ("f", 3, body({"a": "1"}, {"a": 2, "d": None})), ("f", 3, "{"), ("g", 1, None)]
    found = {tuple(r) for r in profile.schema_history(spark.createDataFrame(rows, "feed string, round_id int, body string")).collect()}
    assert found == {("f", 1, "a", 1, 0.5, "number", None), ("f", 1, "b.c", 1, 0.5, "string", None), ("f", 3, "a", 2, 1.0, "number,string", "changed"),
                     ("f", 3, "b.c", 0, 0.0, "", "lost"), ("f", 3, "d", 1, 0.5, "null", "new")}
    assert {r.change for r in documents.feed_schema_history(spark, sf01).collect()} >= {None, "new", "lost", "same"}


@pytest.mark.parametrize("html, text", [
    ("<div hidden/>secret</div>seen", "seen"),
    ("<template><a href='/t'>kept back</a></template>seen", "seen"),
    ("<svg><g hidden/><text>seen</text></svg>", "seen"),
])
def test_markup_like_browsers_read_it(html, text):
    page = parsers.parse_page(f"<html><body>{html}</body></html>", "http://a.test/", "a.test")
    assert page["text"] == text and page["links"] == []


def test_frames_sitemaps_and_dates():
    page = parsers.parse_page("<body><iframe><a href='/x'>x</a><meta name=a content=b></iframe><a href='/y'>y</a>", "http://a.test/", "a.test")
    assert [x[2] for x in page["links"]] == ["http://a.test/y"] and page["items"] == []
    loc = "<urlset><url><loc>http://x.test/é</loc></url></urlset>"
    for name in ("ISO-8859-1", "unknown-9"):
        assert parsers.parse_sitemap(f"<?xml version='1.0' encoding='{name}'?>{loc}".encode())[1][0][1] == "http://x.test/é"
    post = lambda date: parsers.parse_posts(json.dumps([{"id": 1, "date_gmt": date}]))[0][0]
    assert str(post("2024-01-01T00:00:00")) != str(post("2024-01-01T00:00:00\n")) == str(post("x"))
