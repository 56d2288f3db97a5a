"""Source mixing and sharding over rows made for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from crawlkit.llm import mixing, sharding


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37), "big" if i % 3 else ("small" if i % 2 else None)) for i in range(600)]
    documents, pieces = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=16)
    taken = documents.join(pieces.groupBy("row_id").agg(F.sum("words").alias("taken")), "row_id", "left").fillna(0, ["taken"]).collect()
    assert len(taken) == 600 and all(r.taken <= 2 * r.size for r in taken)
    got, target = Counter(), {}
    for r in taken:
        got[rows[r.doc_id][2]] += r.taken
        target[rows[r.doc_id][2]] = r.target
    assert all(abs(got[s] - target[s]) < 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in taken)) < 1e-6


def test_a_new_shard_takes_keys_only_into_itself(spark):
    rows = spark.range(4000)
    for n in (1, 5, 8, 9):
        before, after = (sharding.choose_shard(F.col("id"), sharding.even_tree(k)) for k in (n, n + 1))
        moved = rows.select(before.alias("a"), after.alias("b")).where("a <> b").groupBy("b").count().collect()
        assert [r.b for r in moved] == [n] and abs(moved[0]["count"] - 4000 / (n + 1)) < 250


def test_weights_and_slots(spark):
    tree = {"r": {"a": {0: 3.0, 1: 1.0}, "b": {2: 0.0}}}
    rows = spark.range(4000).withColumn("shard", F.lit("old")).union(spark.createDataFrame([(None, "x"), (5, "y")], "id long, shard string"))
    found = sharding.assign_shards(rows, "id", tree).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in (0, 1)}
    assert sum(map(len, slots.values())) == 4002 and all(v == list(range(len(v))) for v in slots.values())
    assert abs(len(slots[0]) - 3000) < 150


def test_empty_tables(spark):
    documents, pieces = mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert documents.count() == pieces.count() == 0
    assert sharding.assign_shards(spark.createDataFrame([], "id long"), "id", sharding.even_tree(4)).count() == 0
