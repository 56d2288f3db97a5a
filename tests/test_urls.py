"""URL validation, the URL-key rule and domain rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlkit.functions.urls import key_host, reject_reason, url_key
from crawlkit.operators.urls import DEFAULT_DOMAIN_RULES, domain_allowed


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "u string")
    return df.select(expr(F.col("u")).alias("r")).first()["r"]


@pytest.mark.parametrize("url,reason", [
    (None, "null"),
    ("https://a.test/" + "x" * 2040, "too_long"),
    ("http://a.test/ x", "whitespace"),
    ("http://a.test/　x", "whitespace"),
    ("http://a.test/\x1cx", "whitespace"),
    (" http://a.test/", "whitespace"),
    ("mailto:someone@a.test", "scheme"),
    ("ftp://a.test/", "scheme"),
    ("http:///path", "no_host"),
    ("https://:8080/", "no_host"),
    ("HTTPS://A.test/", None),
    ("http://a.test", None),
])
def test_reject_reason(spark, url, reason):
    assert _one(spark, reject_reason, url) == reason


def test_length_limit_is_inclusive(spark):
    url = "https://a.test/" + "x" * (2048 - len("https://a.test/"))
    assert len(url) == 2048
    assert _one(spark, reject_reason, url) is None


@pytest.mark.parametrize("url,key", [
    ("HTTP://WWW.A.Test:80/Path/?b=2&a=1#frag", "http://www.a.test/Path/?a=1&b=2"),
    ("https://a.test:443", "https://a.test/"),
    ("https://a.test:80/x", "https://a.test:80/x"),
    ("http://a.test:8080/x?", "http://a.test:8080/x"),
    ("http://a.test/x?utm_source=s&UTM_Medium=m&k=v&&", "http://a.test/x?k=v"),
    ("http://a.test/x?b=1&a=2&b=1", "http://a.test/x?a=2&b=1&b=1"),
    ("http://a.test/%7Euser/", "http://a.test/%7Euser/"),
    ("http://a.test?q=1", "http://a.test/?q=1"),
    ("http://a.test/#only-fragment", "http://a.test/"),
])
def test_url_key(spark, url, key):
    assert _one(spark, url_key, url) == key


def test_url_key_is_idempotent_and_case_blind(spark):
    urls = ["HTTP://Ex.Test:80/A?z=1&utm_x=2&a=b#f", "https://ex.test/a/b/?c&b=&a=1", "http://ex.test"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    once = df.select(url_key(F.col("u")).alias("k"))
    twice = once.select("k", url_key(F.col("k")).alias("k2"))
    assert all(r["k"] == r["k2"] for r in twice.collect())
    upper = spark.createDataFrame([("HTTP://EX.TEST/x",), ("http://ex.test/x",)], "u string")
    assert len({r[0] for r in upper.select(url_key(F.col("u"))).collect()}) == 1


def test_host_drops_port(spark):
    df = spark.createDataFrame([("http://a.test:8080/x",)], "u string")
    assert df.select(key_host(url_key(F.col("u")))).first()[0] == "a.test"


@pytest.mark.parametrize("host,allowed", [
    ("www.example", True),
    ("example", True),
    ("shop.a.test", True),
    ("badexample.test", True),
    ("badexample", False),
    ("casino.example", False),
    ("mybets.test", False),
    ("a.invalid", False),
])
def test_domain_rules(spark, host, allowed):
    df = spark.createDataFrame([(host,)], "host string")
    assert df.select(domain_allowed(F.col("host"), DEFAULT_DOMAIN_RULES)).first()[0] is allowed


def test_no_allow_rules_allows_all(spark):
    df = spark.createDataFrame([("a.invalid",), ("pills.test",)], "host string")
    rules = [("deny", "regex", "pills")]
    got = {r[0]: r[1] for r in df.select("host", domain_allowed(F.col("host"), rules)).collect()}
    assert got == {"a.invalid": True, "pills.test": False}


def test_suffix_does_not_match_inside_label(spark):
    df = spark.createDataFrame([("badexample.com",), ("www.example.com",)], "host string")
    rules = [("allow", "suffix", "example.com")]
    got = {r[0]: r[1] for r in df.select("host", domain_allowed(F.col("host"), rules)).collect()}
    assert got == {"badexample.com": False, "www.example.com": True}
