"""Near-duplicate texts by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crawlkit.llm.graph import components, stars
from crawlkit.llm.tables import kept


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as a-z and words end at ASCII white space.  A text shorter than one shingle
    is one shingle.  A bit is 1 if more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    cuts = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in cuts], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _gray_rank(x: F.Column) -> F.Column:
    """Place of a bit pattern in the Gray sequence, where neighbours differ in one bit."""
    for by in (1, 2, 4, 8, 16, 32):
        x = x.bitwiseXOR(F.shiftrightunsigned(x, by))
    return x


def link_fingerprints(marks: DataFrame, max_bits: int = 4, leaf_rows: int = 1024) -> DataFrame:
    """Links ``(a, b)`` that connect all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``marks(id, fingerprint)`` holds each fingerprint once.  The index has three levels:

    * upper nodes share a masked bit pattern.  The 64 bits form ``max_bits + 1`` blocks, so
      two fingerprints within the distance agree in one block at least, and each
      fingerprint sits under one node for each block.  Nothing outside a node is compared.
    * leaves hold up to ``leaf_rows`` fingerprints of a node that follow each other by Gray
      rank, and keep the bits that all of them share.  A crowded node has many leaves.
    * two leaves of a node are compared only if their shared bits differ in at most
      ``max_bits`` places, which drops whole groups at once.

    The search is exact.  No task holds more than two leaves at a time.
    """
    blocks = max_bits + 1
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    nodes = marks.select(
        "id", "fingerprint", _gray_rank(fp).alias("rank"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("block"), fp.bitwiseAND(F.lit(m)).alias("pattern"))
                            for i, m in enumerate(signed)])).alias("node"),
    )
    order = ["node", "rank"]
    leaves = kept(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("leaf", F.floor(F.monotonically_increasing_id() / leaf_rows))
        .groupBy("node", "leaf")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("marks"),
             F.bit_and("fingerprint").alias("all"), F.bit_or("fingerprint").alias("any"))
        .withColumn("shared", F.bitwise_not(F.col("all").bitwiseXOR(F.col("any"))))
        .drop("any")
    )
    x, y = leaves.alias("x"), leaves.alias("y")
    apart = F.bit_count(F.col("x.all").bitwiseXOR(F.col("y.all")).bitwiseAND(F.col("x.shared")).bitwiseAND(F.col("y.shared")))
    pairs = x.join(y, F.col("x.node") == F.col("y.node")).where(
        (F.col("x.leaf") < F.col("y.leaf")) & (apart <= max_bits)
        | (F.col("x.leaf") == F.col("y.leaf")) & (F.size("x.ids") > 1)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                a, p, b, q = (batch[i][row].values.to_numpy() for i in range(4))
                near = np.bitwise_count(p.view(np.uint64)[:, None] ^ q.view(np.uint64)[None, :]) <= max_bits
                near &= a[:, None] != b[None, :]
                if near.any():
                    found.append(stars(near, a, b))
            if found:
                ends = [pa.array(np.concatenate(side)) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return pairs.select("x.ids", "x.marks", F.col("y.ids").alias("ids2"), F.col("y.marks").alias("marks2")).mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    doc_id that a document reaches over links, itself included.  Equal fingerprints always
    link, also those of texts without words (null or empty).  Copies collapse to one
    fingerprint before the search.  Repeated rows are returned as often as they come.  An
    empty table gives an empty result; other columns of ``documents`` are ignored.
    """
    marks = kept(fingerprints(documents, shingle_words))
    first = kept(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = components(link_fingerprints(first.where("id is not null"), max_bits))
    named = first.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("component", "id").alias("component_id"))
    return marks.join(named, F.col("fingerprint") == F.col("mark")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with only the smallest doc_id of each near-duplicate group, all columns kept.

    Documents without words share fingerprint 0 and count as one group.  Documents without a
    doc_id can't be told apart and all stay.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_keep")).distinct()
    named = documents.join(keep, F.col("doc_id") == F.col("_keep"), "left_semi")
    return named.union(documents.where("doc_id is null"))
