"""Robots files: grouping rules and the allow verdict, on hand-written files."""

from __future__ import annotations

import datetime as dt

from crawlkit.operators import extract
from crawlkit import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

ROBOTS = ("\ufeffUser-agent: FrontierBot\r\nuser-agent: other\r\nDisallow: /private\r\nAllow: /private/ok$\r\n"
          "Disallow:\r\n# comment\r\nUser-Agent: *\r\nDisallow: /\r\nAllow: /*.html$\r\nNoindex: /x\r\n"
          "Sitemap: https://a.test/s.xml\r\njunk line\r\n")


def _files(spark, rows):
    return spark.createDataFrame(rows, schemas.schema("site_files"))


def test_parse_groups(spark):
    files = _files(spark, [(1, "https://a.test/robots.txt", T0, 200, "text/plain", ROBOTS.encode(), False)])
    rows = [(r["line_no"], r["group_no"], list(r["agents"]) if r["agents"] else None, r["directive"], r["value"])
            for r in extract.parse_robots(files).orderBy("line_no").collect()]
    assert rows == [
        (3, 1, ["frontierbot", "other"], "disallow", "/private"),
        (4, 1, ["frontierbot", "other"], "allow", "/private/ok$"),
        (5, 1, ["frontierbot", "other"], "disallow", ""),
        (8, 2, ["*"], "disallow", "/"),
        (9, 2, ["*"], "allow", "/*.html$"),
        (11, None, None, "sitemap", "https://a.test/s.xml"),
    ]


def _verdicts(spark, files, keys):
    urls = spark.createDataFrame([(k,) for k in keys], "url_key string")
    out = extract.apply_robots(urls, files, extract.parse_robots(files))
    return {r["url_key"]: (r["allowed"], r["rule"]) for r in out.collect()}


def test_named_group_longest_match_allow_wins_ties(spark):
    body = "User-agent: frontierbot\nDisallow: /a\nAllow: /a\nDisallow: /b*c\nAllow: /b\nDisallow: /d$\n"
    files = _files(spark, [(1, "https://a.test/robots.txt", T0, 200, None, body.encode(), False)])
    got = _verdicts(spark, files, ["https://a.test/a/x", "https://a.test/bxc", "https://a.test/b",
                                   "https://a.test/d", "https://a.test/dd", "https://a.test/"])
    assert got == {
        "https://a.test/a/x": (True, "/a"), "https://a.test/bxc": (False, "/b*c"), "https://a.test/b": (True, "/b"),
        "https://a.test/d": (False, "/d$"), "https://a.test/dd": (True, None), "https://a.test/": (True, None),
    }


def test_star_group_and_status_rules(spark):
    files = _files(spark, [
        (1, "https://a.test/robots.txt", T0, 200, None, ROBOTS.encode(), False),
        (2, "https://b.test/robots.txt", T0, 200, None, b"User-agent: *\nDisallow: /\nAllow: /*.html$\n", False),
        (3, "https://c.test/robots.txt", T0, 404, None, None, False),
        (4, "https://d.test/robots.txt", T0, 503, None, None, False),
        (5, "https://e.test/robots.txt", T0, None, None, None, False),
        (6, "https://f.test/robots.txt", T0, 200, None, b"User-agent: *\nDisallow: /\n", False),
        (7, "https://f.test/robots.txt", T0 + dt.timedelta(days=1), 200, None, b"User-agent: *\nAllow: /\n", False),
    ])
    got = _verdicts(spark, files, ["https://a.test/private/x", "https://a.test/private/ok", "https://b.test/p.html",
                                   "https://b.test/p.htm", "https://c.test/x", "https://d.test/x", "https://e.test/x",
                                   "https://f.test/x", "https://g.test/x"])
    assert got == {
        "https://a.test/private/x": (False, "/private"), "https://a.test/private/ok": (True, "/private/ok$"),
        "https://b.test/p.html": (True, "/*.html$"), "https://b.test/p.htm": (False, "/"),
        "https://c.test/x": (True, None), "https://d.test/x": (False, None), "https://e.test/x": (False, None),
        "https://f.test/x": (True, "/"), "https://g.test/x": (True, None),
    }
