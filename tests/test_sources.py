"""Sources and sinks: seed CSV round trip, JSON list responses, idempotent ingest, partitioned and Z-ordered writes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.operators import curate
from crawlkit.plans.crawl import ingest_batch
from crawlkit.sources.json_records import read_json_records, write_json_documents
from crawlkit.sources.seeds import read_seeds, write_seed_files

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 30, 15, 123456, tzinfo=UTC)


def test_seed_files_round_trip(spark, tmp_path):
    rows = [("https://a.test/x,y?q=\"1\"", "a.test", 0.8, T0, True),
            ("https://a.test/ünï/", "a.test", 0.5, None, None),
            ("https://b.test/'q'", "b.test", 1.0, T0, False)]
    df = spark.createDataFrame(rows, "url string, host string, priority double, lastmod timestamp, is_hidden boolean")
    path = str(tmp_path / "seeds")
    write_seed_files(df, path, 50)
    assert sorted(f for f in os.listdir(path) if f.startswith("host_dir=")) == ["host_dir=a.test", "host_dir=b.test"]
    back = read_seeds(spark, path).collect()
    assert not any(r["malformed"] for r in back)
    assert sorted(tuple(r)[:5] for r in back) == sorted(
        tuple(r) for r in df.collect())


def test_malformed_seed_lines_are_flagged(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # Made-up seed file with one line that does not fit the schema.
    (path / "part.csv").write_text("url,host,priority,lastmod,is_hidden\nhttps://a.test/,a.test,high,,true\n"
                                   "https://a.test/2,a.test,0.5,,false\n")
    rows = {r["url"]: r for r in read_seeds(spark, str(path)).collect()}
    assert rows["https://a.test/"]["malformed"] and rows["https://a.test/"]["priority"] is None
    assert not rows["https://a.test/2"]["malformed"]


def test_json_list_responses(spark, tmp_path):
    docs = spark.createDataFrame([
        (1, '{"items": [{"metadata": {"name": "n1"}, "status": {"conditions": [{"type": "Ready", "status": "True"}]}},'
            ' {"metadata": {}}]}'),
        (2, '{"items": []}'),
    ], "snapshot_id bigint, doc string")
    path = str(tmp_path / "json")
    write_json_documents(docs, path, "snapshot_id", "doc")
    ddl = "metadata struct<name:string>, status struct<conditions:array<struct<type:string,status:string>>>"
    rows = read_json_records(spark, path, "items", ddl, key="snapshot_id").orderBy("snapshot_id", "item").collect()
    assert [(r["snapshot_id"], r["item"], r["metadata"]["name"]) for r in rows] == [(1, 0, "n1"), (1, 1, None)]
    assert rows[1]["status"] is None


def _crawl_file(spark, folder):
    rows = []
    for i in range(6):
        url = "mailto:x" if i == 5 else f"https://a.test/{i}"
        rows.append((i, url, "a.test", "dom", T0, T0, 200, None, "b", False, None, 1 + i % 2))
    rows.append(rows[0])
    spark.createDataFrame(rows, schemas.schema("crawl_records")).write.parquet(folder)


def test_ingest_is_idempotent(spark, tmp_path):
    batch, raw, quarantine = str(tmp_path / "batch"), str(tmp_path / "raw"), str(tmp_path / "q")
    _crawl_file(spark, batch)
    first = sorted(tuple(r) for r in ingest_batch(spark, batch, raw, quarantine).collect())
    stored = spark.read.parquet(raw).count()
    second = sorted(tuple(r) for r in ingest_batch(spark, batch, raw, quarantine).collect())
    assert first == second and len(first) == 6
    assert spark.read.parquet(raw).count() == stored == 5
    assert spark.read.parquet(quarantine).count() == 1
    assert sorted(f for f in os.listdir(raw) if f.startswith("round_id=")) == ["round_id=1", "round_id=2"]


def test_zorder_files_hold_contiguous_ranges(spark, tmp_path):
    rows = [(f"https://h{i % 9}.test/{i}", i, f"u{i}", "s", "dom", T0 + dt.timedelta(hours=i % 17), T0, 200, None,
             None, False, None, 0, f"h{i % 9}.test", None) for i in range(300)]
    curated = spark.createDataFrame(rows, schemas.schema("curated_pages"))
    z = curate.zorder(curated)
    path = str(tmp_path / "z")
    curate.write_zordered(z, path, 4)
    files = [f for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    ranges = []
    for f in files:
        d = spark.read.parquet(os.path.join(path, f)).agg(F.min("z"), F.max("z")).first()
        ranges.append((d[0], d[1]))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == 300
    hosts = spark.read.parquet(path).select("host", "host_rank").distinct().orderBy("host").collect()
    assert [r["host_rank"] for r in hosts] == list(range(9))
