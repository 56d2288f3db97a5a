"""The corpus pipeline over documents made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

ITEM = "A baker sells 12 loaves in the morning and 30 in the afternoon. How many loaves does the baker sell in total?"


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    english = "the house stands near a quiet river where people walk their dogs and talk about the weather every day".split()
    german = "das haus steht an einem ruhigen fluss wo leute mit ihren hunden gehen und jeden tag vom wetter reden".split()
    text = lambda words: " ".join(rng.choices(words, k=80))
    rows = [(i, text(english if i % 2 else german), "en" if i % 2 else "de", "web" if i % 3 else "books", 0, "own", 0.5) for i in range(120)]
    rows += [(200 + i, rows[7][1], "en", "web", 0, "own", 0.5) for i in range(5)]  # copies
    rows += [(300, f"{text(english)} {ITEM} {text(english)}", "en", "web", 0, "own", 0.5), (301, "12 34 !", None, None, 0, "own", 0.5), (302, None, "en", "web", 0, "own", 0.5)]
    names = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, score double"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.names == [c.split()[0] for c in names.split(", ")]
        assert {(r.lang_pred, r.score) for r in docs.collect()} == {("own", 0.5)}
        kept[name] = Counter(r.doc_id for r in docs.collect())
    clean = set(range(120))
    assert set(kept["language"]) == clean | {200, 201, 202, 203, 204, 300}
    assert set(kept["near_duplicates"]) == clean | {300} and set(kept["decontamination"]) == clean
    assert set(kept["mixing"]) <= clean and max(kept["mixing"].values()) == 2
    shards = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in shards) == kept["mixing"] and all(0 <= r.shard < 8 for r in shards)
