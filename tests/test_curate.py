"""Deduplication and upsert laws on hand-built crawl rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.operators import curate

UTC = dt.timezone.utc


def _ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, 0, 0, sec, tzinfo=UTC)


def _curated(spark, rows):
    """Curated-table rows: (url_key, record_id, fetched_at, body, host)."""
    full = []
    for key, rid, ts, body, host in rows:
        h = None if body is None else __import__("hashlib").sha256(body.encode()).hexdigest()
        full.append((key, rid, key, "s", "dom", ts, ts, 200, "text/html", body, False, None, 1, host, h))
    return spark.createDataFrame(full, schemas.schema("curated_pages"))


def _actions(df):
    return {r["url_key"]: (r["action"], r["record_id"]) for r in df.collect()}


def test_upsert_actions(spark):
    existing = _curated(spark, [
        ("http://a.test/1", 1, _ts(1), "x", "a.test"),   # newer incoming, new body -> updated
        ("http://a.test/2", 2, _ts(1), "y", "a.test"),   # newer incoming, same body -> refreshed
        ("http://a.test/3", 3, _ts(5), "z", "a.test"),   # older incoming -> stale
        ("http://a.test/4", 4, _ts(1), "w", "a.test"),   # no incoming -> retained
        ("http://a.test/6", 6, _ts(2), "v", "a.test"),   # equal time -> stale
    ])
    incoming = _curated(spark, [
        ("http://a.test/1", 11, _ts(2), "x2", "a.test"),
        ("http://a.test/2", 12, _ts(2), "y", "a.test"),
        ("http://a.test/3", 13, _ts(2), "z2", "a.test"),
        ("http://a.test/5", 15, _ts(2), None, "a.test"),  # new key -> inserted
        ("http://a.test/6", 16, _ts(2), "v2", "a.test"),
    ])
    got = _actions(curate.upsert(existing, incoming))
    assert got == {
        "http://a.test/1": ("updated", 11), "http://a.test/2": ("refreshed", 12),
        "http://a.test/3": ("stale", 3), "http://a.test/4": ("retained", 4),
        "http://a.test/5": ("inserted", 15), "http://a.test/6": ("stale", 6),
    }


def test_null_hash_is_compared_null_safe(spark):
    existing = _curated(spark, [("http://a.test/1", 1, _ts(1), None, "a.test")])
    incoming = _curated(spark, [("http://a.test/1", 2, _ts(2), None, "a.test")])
    assert _actions(curate.upsert(existing, incoming))["http://a.test/1"] == ("refreshed", 2)


def test_newest_wins_with_ties_broken_by_hash_url_and_id(spark):
    rows = _curated(spark, [
        ("k", 1, _ts(1), "a", "h"), ("k", 2, _ts(1), "b", "h"), ("k", 3, _ts(1), None, "h"),
    ])
    best = curate.deduplicate(rows).collect()
    import hashlib
    want = max([(1, "a"), (2, "b")], key=lambda t: hashlib.sha256(t[1].encode()).hexdigest())[0]
    assert len(best) == 1 and best[0]["record_id"] == want


def test_null_keys_are_rejected_and_empty_sides_work(spark):
    rows = _curated(spark, [(None, 1, _ts(1), "a", "h"), ("k", 2, _ts(1), "b", "h")])
    empty = rows.limit(0)
    assert {r["url_key"] for r in curate.upsert(empty, rows).collect()} == {"k"}
    assert [r["action"] for r in curate.upsert(rows, empty).collect()] == ["retained"]


def test_replaying_a_batch_changes_nothing(spark):
    existing = _curated(spark, [("k1", 1, _ts(1), "a", "h"), ("k2", 2, _ts(1), "b", "h")])
    incoming = _curated(spark, [("k1", 3, _ts(3), "c", "h"), ("k3", 4, _ts(3), "d", "h")])
    first = curate.upsert(existing, incoming).drop("action")
    second = curate.upsert(first, incoming)
    assert {r["action"] for r in second.collect()} <= {"stale", "retained"}
    assert sorted(first.collect()) == sorted(second.drop("action").collect())


def test_newer_row_with_null_column_keeps_its_nulls(spark):
    existing = _curated(spark, [("k", 1, _ts(1), "old", "h")])
    incoming = _curated(spark, [("k", 2, _ts(2), None, "h")])
    row = curate.upsert(existing, incoming).first()
    assert row["body"] is None and row["content_hash"] is None and row["record_id"] == 2


def test_result_does_not_depend_on_partitioning(spark):
    rows = _curated(spark, [(f"k{i % 7}", i, _ts(1 + i % 3, i), f"b{i % 5}", "h") for i in range(60)])
    a = sorted(curate.deduplicate(rows).collect())
    b = sorted(curate.deduplicate(rows.repartition(13)).collect())
    c = sorted(curate.deduplicate(rows.union(rows).coalesce(1)).collect())
    assert a == b == c


def test_content_duplicates_names_smallest_key(spark):
    dedup = spark.createDataFrame(
        [("b", "h1"), ("a", "h1"), ("c", "h1"), ("d", "h2"), ("e", None), ("f", None)],
        "url_key string, content_hash string")
    got = sorted(tuple(r) for r in curate.content_duplicates(dedup).collect())
    assert got == [("b", "h1", "a", 3), ("c", "h1", "a", 3)]


def test_zorder_interleaves_bits(spark):
    df = spark.createDataFrame([(a, b) for a in range(9) for b in range(9)], "a long, b long")

    def z(a, b):
        out = 0
        for i in range(31):
            out |= ((b >> i) & 1) << (2 * i) | ((a >> i) & 1) << (2 * i + 1)
        return out

    got = df.select("a", "b", curate.interleave_bits("a", "b").alias("z")).collect()
    assert all(r["z"] == z(r["a"], r["b"]) for r in got)


def test_dense_rank_global_is_dense_and_ordered(spark):
    vals = ["b", "a", "c", "a", "é", "B"] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v string").repartition(4)
    ranks = {r["v"]: r["rank"] for r in curate.dense_rank_global(df, "v", "rank").collect()}
    order = sorted(set(vals), key=lambda s: s.encode("utf-8"))
    assert ranks == {v: i for i, v in enumerate(order)}


def test_accepted_records_hash_and_key(spark):
    rows = [(1, "HTTP://A.test/x#f", "a.test", "dom", dt.datetime(2024, 3, 1, tzinfo=UTC),
             dt.datetime(2024, 3, 1, tzinfo=UTC), 200, "text/html", "héllo", False, None, 1)]
    crawl = spark.createDataFrame(rows + rows + [(2, "mailto:x", "a.test", "dom", rows[0][4], rows[0][5], 200,
                                                  None, None, None, None, 1)], schemas.schema("crawl_records"))
    out = curate.accepted_records(crawl).collect()
    assert len(out) == 1
    import hashlib
    assert out[0]["url_key"] == "http://a.test/x"
    assert out[0]["content_hash"] == hashlib.sha256("héllo".encode()).hexdigest()
    assert F is not None
