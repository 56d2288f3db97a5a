"""Replayed rounds, change feed, page versions, quality checks, link authority, the crawl cycle and silence alarms on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.operators import curate
from crawlkit.plans import history
from crawlkit.plans.crawl import multi_round_upsert

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _fetch(record_id, url, hours, body, round_id=1, status=200):
    at = T0 + dt.timedelta(hours=hours)
    return (record_id, url, "s.test", "dom", at, at, status, "text/html", body, False, None, round_id)


def _crawl(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.schema("crawl_records"))


def _curated(spark, *rows):
    out = []
    for r in rows:
        body = r[8]
        out.append((r[1], *r, "s.test", None if body is None else hashlib.sha256(body.encode()).hexdigest()))
    return spark.createDataFrame(out, schemas.schema("curated_pages"))


def test_replayed_rounds_shuffle_their_own_fetches_only(spark, tmp_path, monkeypatch):
    _curated(spark, _fetch(1, "http://s.test/a", 0, "old", 0), _fetch(2, "http://s.test/b", 9, "b", 0)).write.parquet(
        f"{tmp_path}/curated_pages.parquet")
    _crawl(spark, _fetch(3, "http://s.test/a", 1, "new", 1), _fetch(4, "http://s.test/b", 8, "late", 1),
           _fetch(5, "http://s.test/a", 2, "new", 2), _fetch(6, "http://s.test/c", 2, None, 2),
           _fetch(7, "http://s.test/c", 3, "c", 3)).write.parquet(f"{tmp_path}/crawl_records.parquet")
    shuffles, upsert = [], curate.upsert

    def watched(existing, incoming):
        merged = upsert(existing, incoming)
        shuffles.append(merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return merged

    monkeypatch.setattr(curate, "upsert", watched)
    got = {(r["round_id"], r["action"]): r["n"] for r in multi_round_upsert(spark, str(tmp_path)).collect()}
    assert got == {(1, "updated"): 1, (1, "stale"): 1, (2, "refreshed"): 1, (2, "inserted"): 1, (2, "retained"): 1,
                   (3, "updated"): 1, (3, "retained"): 2}
    assert shuffles == [2, 1, 1]  # only the first merge moves the stored pages
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("snapshot_")]


def test_content_that_returns_is_a_new_version(spark):
    rows = [("k", T0 + dt.timedelta(hours=h), c) for h, c in ((3, "x"), (0, "x"), (1, "x"), (1, "x"), (2, "y"))]
    got = history.page_versions(spark.createDataFrame(rows, "url_key string, fetched_at timestamp, content_hash string"))
    assert [(r["version_no"], r["content_hash"], r["fetches"], r["replaced_at"] is None) for r in got.orderBy("version_no").collect()] == [
        (1, "x", 2, False), (2, "y", 1, False), (3, "x", 1, True)]


def test_broken_rows_name_their_failed_checks(spark):
    good = _curated(spark, _fetch(1, "http://s.test/a", 0, "x"))
    cases = {
        (): good,
        ("url",): good.withColumn("url", F.lit("ftp://s.test/a")),
        ("key",): good.withColumn("url", F.lit("http://s.test/b")),
        ("host",): good.withColumn("host", F.lit("S.test")),
        ("hash",): good.withColumn("body", F.lit(None).cast("string")),
        ("time",): good.withColumn("written_at", F.col("fetched_at") - F.expr("INTERVAL 1 SECOND")),
        ("key", "host"): good.withColumn("url_key", F.lit(None).cast("string")),
    }
    for names, rows in cases.items():
        assert history.failed_checks(rows).first()["failed_checks"] == list(names)


def test_change_model_counts_the_rounds_it_learns_from(spark, sf01):
    crawl, curated = (history.read_table(spark, sf01, name) for name in ("crawl_records", "curated_pages"))
    seen = history.change_observations(crawl, curated)
    expected = {r.url_key: (r.n, r.c) for r in seen.where("round_id <= 5").groupBy("url_key").agg(F.count("*").alias("n"), F.count_if("changed").alias("c")).collect()}
    found = history.url_change_model(spark, sf01).collect()
    assert all((r.observations, r.changes) == expected.get(r.url_key, (0, 0)) and 0 < r.p_change < 1 for r in found)
