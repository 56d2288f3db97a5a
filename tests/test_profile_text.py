"""Wide JSON flattening, numeric description edge cases and text-file sources."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlkit.operators import profile
from crawlkit.sources.text import read_text, to_lines


def test_flatten_struct_wide_form(spark):
    df = spark.createDataFrame(
        [(1, {"a": {"b": 2, "c.d": "x"}, "arr": [1, 2]})],
        "id bigint, doc struct<a:struct<b:int,`c.d`:string>,arr:array<int>>")
    flat = profile.flatten_struct(df)
    assert flat.columns == ["id", "doc.a.b", "doc.a.c.d", "doc.arr"]
    assert tuple(flat.first()) == (1, 2, "x", [1, 2])


def test_describe_numeric_edge_cases(spark):
    vals = spark.createDataFrame([("one", 5.0), ("all_null", None), ("four", 1.0), ("four", 2.0), ("four", 3.0),
                                  ("four", 10.0)], "path string, v double")
    out = {r["path"]: r for r in profile.describe_numeric(vals).collect()}
    assert "all_null" not in out
    assert out["one"]["std"] is None and out["one"]["q25"] == 5.0 and out["one"]["count"] == 1
    four = out["four"]
    assert (four["min"], four["q25"], four["q50"], four["q75"], four["max"]) == (1.0, 1.75, 2.5, 4.75, 10.0)


def test_read_text_and_lines(spark, tmp_path):
    # Spark's file scans skip zero-length files, so b.log yields no row.
    (tmp_path / "a.md").write_text("x\r\ny\n", encoding="utf-8")
    (tmp_path / "b.log").write_text("", encoding="utf-8")
    docs = read_text(spark, str(tmp_path))
    lines = to_lines(docs).withColumn("name", F.regexp_extract("path", r"([^/]+)$", 1)).select(
        "name", "line_no", "line").orderBy("name", "line_no").collect()
    assert [tuple(r) for r in lines] == [("a.md", 1, "x"), ("a.md", 2, "y"), ("a.md", 3, "")]


def test_quartiles_of_a_group_spread_over_many_partitions(spark):
    rng = np.random.default_rng(5)
    groups = {"hot": rng.integers(0, 900, 5000) / 7, "ties": np.repeat(3.0, 500), "few": np.array([1.0, 9.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    out = {r["path"]: r for r in profile.describe_numeric(spark.createDataFrame(rows, "path string, v double")).collect()}
    for k, vs in groups.items():
        assert [out[k][q] for q in ("q25", "q50", "q75")] == pytest.approx(np.quantile(vs, [0.25, 0.5, 0.75]).tolist())
