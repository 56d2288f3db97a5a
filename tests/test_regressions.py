"""Inputs that are legal but unusual: tables stored as folders, replayed batches, odd characters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crawlkit.functions.parsers import parse_page, resolve_link
from crawlkit.operators import markdown
from crawlkit.operators.extract import _robots_regex
from crawlkit.plans import sites
from crawlkit.sources.tables import read_snapshot, read_table, write_snapshot


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The streamed tables, each as a folder of two part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for table in ("crawl_records", "monitor_events", "curated_pages", "clusters"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_robots_rule_with_a_quote_end(spark):
    rows = spark.createDataFrame([(r"/a\Eb*c", r"/a\Eb-x-c"), (r"/a\Eb*c", "/aEbc")], "value string, url string")
    found = rows.select(_robots_regex(F.col("value")).alias("p"), "url")
    assert [r[0] for r in found.select(F.regexp_like("url", F.col("p"))).collect()] == [True, False]


def test_links_lose_dot_segments_and_keep_an_empty_query():
    assert resolve_link("http://x.test/a/../b", "http://x.test/") == "http://x.test/b"
    assert resolve_link("p?", "http://x.test/a/") == "http://x.test/a/p?"
    assert resolve_link("c/./d?q=1#f", "http://x.test/a/") == "http://x.test/a/c/d?q=1"


def test_spans_of_text_with_control_characters(spark):
    text = "one\u0001 **two\u0002a** `three\u0002` end"
    rows = spark.createDataFrame([(1, 1, "paragraph", text)], "doc_id long, block_no int, kind string, text string")
    found = markdown.inline_spans(rows).orderBy("span_no").collect()
    assert [(r.style, r.text) for r in found] == [
        ("plain", "one\u0001 "), ("bold", "two\u0002a"), ("plain", " "), ("code", "three\u0002"), ("plain", " end")]


def test_page_text_keeps_text_nodes_whole_and_hides_hidden_roots():
    page = parse_page
    assert page("<body>a<3 b</x>c<i>d</i></body>")["text"] == "a<3 bc d"
    assert page("<title>a<b>c &amp; d</title><p>t")["title"] == "a<b>c & d"
    assert page("<title>a<b>c &amp; d</title><p>t")["text"] == "t"
    assert page("<p>t<textarea>&lt;b>")["text"] == "t <b>"
    for html in ("<html hidden><body>x", "<body style='Display: none'>x", "<p>x<body hidden>"):
        assert (page(html)["text"], page(html)["hidden_text"]) == ("", "x")


def test_robots_targets_name_a_host_whose_robots_file_was_never_fetched(spark, sf001, tmp_path):
    host = sites.robots_allowed(spark, sf001).filter("rule is not null").agg(F.min("host")).first()[0]
    files = read_table(spark, sf001, "site_files")
    files.filter(~F.lower("url").rlike(rf"^https?://{re.escape(host)}(:\d+)?/robots\.txt")).write.parquet(
        f"{tmp_path}/site_files.parquet")
    read_table(spark, sf001, "crawl_records").write.parquet(f"{tmp_path}/crawl_records.parquet")
    rows = sites.robots_fetch_targets(spark, str(tmp_path)).collect()
    assert [r["host"] for r in rows] == [host]
    assert rows[0]["url"].endswith(f"://{host}/robots.txt") and rows[0]["known_urls"] > 0


def test_snapshot_partitioned_by_date_reads_back_whole(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "curated_pages")
    write_snapshot(rows.withColumn("day", F.to_date("fetched_at")), f"{tmp_path}/s", partition_by=["day"])
    back = read_snapshot(spark, f"{tmp_path}/s")
    assert back.columns == rows.columns
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
