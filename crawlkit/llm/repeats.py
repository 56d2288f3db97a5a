"""Finds byte passages that occur more than once in a corpus, by a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from crawlkit.llm.suffixes import sort_strings
from crawlkit.llm.tables import kept

#: Bytes of text that an anchor is known by.
ANCHOR = 64
#: Texts around one anchor that a task sorts; more are compared window by window.
CROWD = 20_000
#: Windows of a text that are looked at together.
STRETCH = 1 << 20
PLACE = "id1 long, id2 long, key long, whole long, start long, windows int, anchor int"


def _text_id() -> list[Column]:
    """Two hashes that name a text, so equal texts share one name."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return [F.xxhash64(text).alias("id1"), F.xxhash64(F.lit(1), text).alias("id2")]


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of the windows of ``length`` bytes, grouped by their anchor.

    A window's anchor is its eight bytes with the smallest hash, of those that ``ANCHOR``
    bytes follow inside the window; the leftmost if several are equal.  It depends on the
    window alone, so equal windows have equal anchors at the same place.
    """
    n = len(text) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    spots = len(text) - ANCHOR + 1
    grams = np.ndarray(spots, "<u8", text, strides=(1,))
    low = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    low &= np.uint64(0xFFFFFFFF00000000)
    low |= np.arange(spots, dtype=np.uint64)
    span, reach = length - ANCHOR + 1, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[: n], low[span - reach : span - reach + n])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    return at[first], first, np.append(first[1:], n) - 1


def _places(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row in range(batch.num_rows):
                text = (batch["text"][row].as_py() or "").encode("utf-8", "replace")
                for part in range(0, max(len(text) - length + 1, 0), STRETCH):
                    a, f, e = (x + part for x in anchors(text[part : part + STRETCH + length - 1], length))
                    keys = np.array([digest(text[i : i + ANCHOR]) for i in a.tolist()], np.uint64).view(np.int64)
                    wholes = np.array([digest(text[i:j]) for i, j in zip(f.tolist(), (e + length).tolist())], np.uint64).view(np.int64)
                    ids = [np.full(len(a), batch[c][row].as_py()) for c in ("id1", "id2")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (*ids, keys, wholes, f, (e - f + 1).astype(np.int32), (a - f).astype(np.int32))],
                        ["id1", "id2", "key", "whole", "start", "windows", "anchor"])

    return run


def repeated_windows(keys: np.ndarray, texts: list[bytes], anchor: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``texts`` occur in another one with the same key; a row for each text, a column for each start.

    Sorting the texts from their anchors on, and backwards from their anchors, shows how
    many bytes any two share on both sides.  Windows that lie equally around their anchors
    are equal if they are on both sides.
    """
    windows = np.array([len(t) for t in texts]) - length + 1
    found = np.zeros((len(texts), int(windows.max())), bool)
    prefix = [int(k).to_bytes(8, signed=True) for k in keys]
    shift = len(prefix[0])
    sides = []
    for side in ([t[a:] for t, a in zip(texts, anchor)], [t[:a][::-1] for t, a in zip(texts, anchor)]):
        order, common = sort_strings([p + s for p, s in zip(prefix, side)])
        sides.append((order, common - shift))
    for before in range(int(anchor.max()) + 1):  # bytes of the window before its anchor
        own = np.flatnonzero((before <= anchor) & (anchor - before < windows))
        if len(own) < 2:
            continue
        same = []
        for (order, common), need in zip(sides, (length - before, before)):
            group = np.empty(len(texts), np.int64)
            group[order] = np.cumsum(common < need)
            same.append(group[own])
        _, group, count = np.unique(same[0] * (len(texts) + 1) + same[1], return_inverse=True, return_counts=True)
        again = own[count[group] > 1]
        found[again, anchor[again] - before] = True
    return found


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


SPAN = "id1 long, id2 long, low long, high long"


def _sort_crowds(length: int):
    """Spans of repeated windows among texts that come sorted by key."""

    def spans(rows: list[dict]) -> pa.RecordBatch:
        texts = [r["text"] for r in rows]
        marks = repeated_windows(np.array([r["key"] for r in rows]), texts, np.array([r["anchor"] for r in rows]), length)
        out = [(r["id1"], r["id2"], r["start"] + a, r["start"] + b + length) for r, m in zip(rows, marks) if r["copies"] == 1 for a, b in _runs(m)]
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 4, ["id1", "id2", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if len(rows) >= CROWD // 4 and r["key"] != rows[-1]["key"]:
                    yield spans(rows)
                    rows = []
                rows.append(r)
        if rows:
            yield spans(rows)

    return run


def find_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Spans of ``documents(text)`` covered by strings of ``length`` bytes that also start elsewhere.

    Returns ``id1`` and ``id2``, which name a text, and ``low`` and ``high`` in its UTF-8
    bytes, end exclusive.  Spans may overlap, and texts without any have no row.

    The suffix array is sparse: it holds the suffixes that start at anchors.  Windows that
    share an anchor form one text of up to twice ``length`` bytes.  An anchor whose bytes
    occur once repeats nothing and is dropped.  Where all texts around an anchor are equal,
    all their windows repeat.  Only where some differ are the texts themselves fetched, one
    of each kind, and sorted deep-shallow on both sides of the anchor.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), *_text_id())
    places = kept(texts.mapInArrow(_places(length), PLACE))
    known = places.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    known = kept(known.where("n > 1").select(F.col("key").alias("known"), (F.col("least") != F.col("most")).alias("mixed")))
    shared = kept(places.join(known, F.col("key") == F.col("known")).drop("known"))
    end = F.col("start") + F.col("windows") + (length - 1)
    spans = shared.where("not mixed").select("id1", "id2", F.col("start").alias("low"), end.alias("high"))

    mixed = shared.where("mixed")
    kinds = kept(mixed.groupBy("key", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id1", "id2", "start", "windows", "anchor")).alias("one")))
    copied = kinds.where("copies > 1").select(F.col("key").alias("known"), F.col("whole").alias("kind"))
    spans = spans.union(mixed.join(copied, (F.col("key") == F.col("known")) & (F.col("whole") == F.col("kind"))).select(
        "id1", "id2", F.col("start").alias("low"), end.alias("high")))

    crowds = kinds.groupBy("key").agg(F.count("*").alias("crowd"), F.min("copies").alias("fewest")).where("fewest = 1")
    wanted = kept(kinds.join(crowds, "key").select("key", "copies", "crowd", "one.*"))
    by_text = wanted.groupBy("id1", "id2").agg(F.collect_list(F.struct("key", "copies", "crowd", "start", "windows", "anchor")).alias("cuts"))
    one_each = texts.join(by_text, ["id1", "id2"])
    pieces = one_each.select("id1", "id2", F.col("text").cast("binary").alias("bytes"), F.explode("cuts").alias("c")).select(
        "id1", "id2", "c.*", F.substring("bytes", F.col("c.start").cast("int") + 1, F.col("c.windows") + (length - 1)).alias("text"))
    pieces = kept(pieces.dropDuplicates(["key", "id1", "id2", "start"]))
    sorted_texts = pieces.where(F.col("crowd") <= CROWD).repartition("key").sortWithinPartitions("key")
    spans = spans.union(sorted_texts.select("id1", "id2", "key", "copies", "start", "anchor", "text").mapInArrow(_sort_crowds(length), SPAN))

    at = F.col("start") + F.col("i")
    window = pieces.where(F.col("crowd") > CROWD).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))).withColumn(
        "window", F.substring("text", F.col("i") + 1, F.lit(length))).select(
        "id1", "id2", "copies", at.alias("low"), (at + length).alias("high"), F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(1), "window").alias("h2"))
    again = window.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    spans = spans.union(window.where("copies = 1").join(again, ["h1", "h2"]).select("id1", "id2", "low", "high"))

    return spans


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents(doc_id, text)`` without the bytes that :func:`find_repeats` covers.

    Returns ``doc_id``, ``n_bytes`` of the whole text in UTF-8, ``spans`` (the maximal runs
    taken out, as ``low`` and ``high`` in bytes, end exclusive) and ``kept``, the other bytes
    joined.  A run may end inside a character, so ``kept`` is binary.  Spans follow from the
    texts as given: of two equal passages both go.  Null texts count as empty, repeated rows
    repeat each other, and an empty table gives an empty result.  Other columns are ignored.
    """
    spans = kept(find_repeats(documents, length).groupBy("id1", "id2").agg(F.collect_set(F.struct("low", "high")).alias("spans")))
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *_text_id()).join(spans, ["id1", "id2"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        for batch in batches:
            sizes, runs, rests = [], [], []
            for row in range(batch.num_rows):
                text = batch["text"][row].as_py().encode("utf-8", "replace")
                merged: list[dict] = []
                for s in sorted(batch["spans"][row].as_py() or [], key=lambda s: s["low"]):
                    if merged and s["low"] <= merged[-1]["high"]:
                        merged[-1]["high"] = max(merged[-1]["high"], s["high"])
                    else:
                        merged.append(s)
                edges = [0, *[x for s in merged for x in (s["low"], s["high"])], len(text)]
                sizes.append(len(text))
                runs.append(merged)
                rests.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, run_type), pa.array(rests, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return whole.select("doc_id", "text", "spans").mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<struct<low:long,high:long>>, kept binary")
