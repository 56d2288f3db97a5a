"""Licence statements in texts, found through a positional index of their rarest words."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from crawlkit.llm.tables import kept, let


@dataclass(frozen=True)
class Template:
    """A licence statement: its label, its words, and the phrase that has to be there in full."""

    label: str
    text: str
    phrase: str
    base: bool = False


#: Short names of common licences, then opening sentences of their texts and notices.
TEMPLATES = (
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("apache-2.0", "apache 2 0", "apache 2 0"),
    Template("gpl-3.0", "gnu gpl v3", "gnu gpl v3"),
    Template("gpl-2.0", "gnu gpl v2", "gnu gpl v2"),
    Template("bsd", "bsd 3 clause", "bsd 3 clause"),
    Template("bsd", "bsd 2 clause", "bsd 2 clause"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("isc", "isc license", "isc license"),
    Template("cc-by", "cc by 4 0", "cc by 4 0"),
    Template("cc-by-sa", "cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-nc", "cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0"),
    Template("spdx-mit", "spdx license identifier mit", "spdx license identifier mit"),
    Template("spdx-apache", "spdx license identifier apache", "spdx license identifier apache"),
    Template("spdx-bsd", "spdx license identifier bsd", "spdx license identifier bsd"),
    Template("spdx-gpl", "spdx license identifier gpl", "spdx license identifier gpl"),
    Template("spdx-lgpl", "spdx license identifier lgpl", "spdx license identifier lgpl"),
    Template("spdx-mpl", "spdx license identifier mpl", "spdx license identifier mpl"),
    Template("spdx-isc", "spdx license identifier isc", "spdx license identifier isc"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least_score: float = 0.6) -> DataFrame:
    """Licence statements of every row of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``n_words`` and ``matches``, an array of (label, base, start, score)
    by start word.  Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z.  A null text has no words.

    The templates' words are first counted over all documents.  Each template is looked up by
    the word of its key phrase that the fewest documents have, as no match lacks that word.
    The words around such places are then met with an index of the templates' words and
    positions: each proposes where its template would start, the proposals of one start are
    added up by inverse document frequency, and a template matches where at least
    ``least_score`` of its weight agrees and its key phrase is there word by word.
    Templates marked ``base`` are a phrase alone, so all places count.

    Repeated rows are returned as often as they come, an empty table gives an empty result,
    and other columns of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    spoken = sorted({w for t in templates for w in t.text.split()})
    reach = max(len(t.text.split()) for t in templates)
    low = lambda w: F.translate(w, UPPER, LOWER)
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([0-9A-Za-z\x{80}-\x{10FFFF}]+)"), F.lit(1))

    total = documents.count()
    own_words = F.array_distinct(F.transform(tokens, low))
    counted = documents.select(F.explode(F.array_intersect(own_words, F.array(*map(F.lit, spoken)))).alias("word")).groupBy("word").count()
    seen = dict(counted.collect())  # has a row for each word of the templates and no more
    idf = {w: math.log((total + 2) / (seen.get(w, 0) + 1)) for w in spoken}
    rare = sorted({max(t.phrase.split(), key=idf.get) for t in templates})

    def near(words):
        """The words around every place of a rare one; positions count from 0."""
        found = F.array_compact(F.transform(words, lambda w, i: F.when(F.lower(w).isin(rare), i)))
        around = let(found, lambda at: F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(F.greatest(i - reach, F.lit(0)), F.least(i + reach, F.size(words) - 1))))))
        return F.transform(around, lambda i: F.struct(i.alias("at"), low(words[i]).alias("word")))

    files = kept(
        documents.select("doc_id", let(tokens, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.filter(near(w), lambda x: x["word"].isin(spoken)).alias("hits"))).alias("x"))
        .select("doc_id", "x.*").withColumn("row_id", F.monotonically_increasing_id())
    )
    hits = files.where(F.size("hits") > 0).select("row_id", F.inline("hits"))
    entries = []
    for n, t in enumerate(templates):
        words, phrase = t.text.split(), t.phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        weight = sum(idf[w] for w in words)
        entries += [(n, t.label, t.base, w, i, at <= i < at + len(phrase), len(phrase), idf[w], weight) for i, w in enumerate(words)]
    index = spark.createDataFrame(entries, "template int, label string, base boolean, word string, place int, key boolean, n_key int, idf double, weight double")
    starts = (
        hits.join(F.broadcast(index), "word")
        .groupBy("row_id", "template", "label", "base", "n_key", "weight", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.sum("idf").alias("found"), F.sum(F.col("key").cast("int")).alias("keys"))
        .withColumn("score", F.least(F.lit(1.0), F.col("found") / F.col("weight")))
        .where((F.col("keys") == F.col("n_key")) & (F.col("score") >= least_score))
    )
    found = starts.groupBy("row_id").agg(F.array_sort(F.collect_list(
        F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "base", "score"))).alias("matches"))
    return files.select("row_id", "doc_id", "n_words").join(found, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array().cast(found.schema["matches"].dataType)).alias("matches"))
