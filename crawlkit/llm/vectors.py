"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crawlkit.llm.graph import components, stars
from crawlkit.llm.tables import kept

#: Sign hashes in a sort key; a key is one 64-bit number.
BITS = 62


def _units(vectors: pa.ListArray) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def link_by_passes(vectors: DataFrame, cosine: float, passes: range, window: int) -> DataFrame:
    """Links ``(a, b)`` between near vectors found by sorting them once for each of ``passes``.

    ``vectors`` has ``id``, ``part`` (vectors of different parts never link) and
    ``vector``.  In each pass a vector's key is the signs of its products with 62 random
    directions of the pass, first sign first.  Near vectors share a long beginning of the key, so they
    sort close together.  Each row is compared with at least the ``window`` rows before
    it, and a pair links only if its exact cosine reaches ``cosine``.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"]])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                rows = _units(own["vector"])
                for n in passes:
                    directions = np.random.default_rng((n, int(size))).standard_normal((int(size), BITS))
                    signs = (rows @ directions > 0).astype(np.int64)
                    key = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), n, np.int32)), own["part"], pa.array(key), own["id"], own["vector"]], ["pass", "part", "key", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * window):
                rows = batch.slice(at, 4 * window)
                both = pa.Table.from_batches([before, rows] if before is not None else [rows]).combine_chunks().to_batches()[0]
                before = both.slice(max(0, both.num_rows - window))
                groups = [f"{p}/{g}" for p, g in zip(both["pass"].to_pylist(), both["part"].to_pylist())]
                cuts = [0, *(i for i in range(1, len(groups)) if groups[i] != groups[i - 1]), len(groups)]
                for lo, hi in zip(cuts, cuts[1:]):
                    if hi - lo > 1:
                        own = both.slice(lo, hi - lo)
                        ids, unit = own["id"].to_numpy(), _units(own["vector"])
                        near = unit @ unit.T >= cosine
                        np.fill_diagonal(near, False)
                        if near.any():
                            a, b = stars(near, ids, ids)
                            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    kind = vectors.schema["vector"].dataType.simpleString()
    keyed = vectors.select("id", "part", "vector").mapInArrow(keys, f"pass int, part string, key long, id long, vector {kind}")
    order = ["pass", "part", "key", "id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long").distinct()


def count_links(members: DataFrame, cosine: float, block: int = 512) -> DataFrame:
    """``(id, n)``: how many vectors link to each member inside its group, exactly.

    ``members`` has ``id``, ``group``, ``vector`` and ``copies``, the number of equal
    vectors that the row stands for.  Groups are cut into blocks of at most ``block``
    vectors and compared block by block, so tasks stay small however large a group is, and
    only sums leave them.
    """
    order = ["group", "id"]
    blocks = kept(
        members.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("block", F.floor(F.monotonically_increasing_id() / block))
        .groupBy("group", "block")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors"), F.collect_list("copies").alias("copies"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, own, others, copies, other_ids = (batch[i][row].values for i in range(5))
                near = _units(own) @ _units(others).T >= cosine
                near &= ids.to_numpy()[:, None] != other_ids.to_numpy()[None, :]
                yield pa.RecordBatch.from_arrays([ids, pa.array(near @ copies.to_numpy())], ["id", "n"])

    x, y = blocks.alias("x"), blocks.alias("y")
    pairs = x.join(y, F.col("x.group") == F.col("y.group")).select(
        "x.ids", "x.vectors", F.col("y.vectors").alias("others"), "y.copies", F.col("y.ids").alias("other_ids"))
    return pairs.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def link_all(vectors: DataFrame, cosine: float, passes: int, window: int, least_gain: float = 0.001) -> DataFrame:
    """``(node, component)`` of near vectors, from as many sorted passes as the table needs.

    Goes on with ``passes`` new ones at a time until they join no more than ``least_gain``
    of all that is joined.
    """
    joined, links, done = 0, None, 0
    while True:
        new = link_by_passes(vectors, cosine, range(done, done + passes), window)
        links = components(new if links is None else new.union(links))
        before, joined, done = joined, links.count(), done + passes
        if done > passes and joined - before <= least_gain * joined:
            return links


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98, passes: int = 12, window: int = 64) -> DataFrame:
    """Links ``embeddings(vec_id, embedding, label)`` of equal labels at ``cosine`` or more.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (it is that vec_id).
    Vectors that are null, empty or zero, hold null or non-finite numbers, or have no label
    link with nothing; so do vectors of different lengths.

    Equal vectors collapse first, which keeps large groups of copies cheap.  Sorted passes
    then find the groups, and links are counted exactly inside each.  No pair below
    ``cosine`` links.  A pair is missed only if no pass brings any chain between its
    ends into one window.  That gets likelier the more vectors a label has and the closer
    they lie together, so ``passes`` at a time are added until they join almost nothing new.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string").alias("part"))
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    marks = [F.xxhash64(x, F.size(x)).alias("h1"), F.xxhash64(F.lit("again"), x).alias("h2")]
    usable = rows.where(x.isNotNull() & (F.size(x) > 0) & F.col("part").isNotNull() & F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull())
    same = ["part", "h1", "h2"]
    copies = kept(usable.select("vec_id", "part", *marks))
    first = kept(copies.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    vectors = kept(
        usable.select("vec_id", F.col("embedding").alias("vector"), F.col("part").alias("p"), *[m.alias(n) for m, n in zip((F.xxhash64(x, F.size(x)), F.xxhash64(F.lit("again"), x)), ("g1", "g2"))])
        .join(first, (F.col("vec_id") == F.col("id")) & (F.col("p") == F.col("part")) & (F.col("g1") == F.col("h1")) & (F.col("g2") == F.col("h2")))
        .select("id", "part", "vector", "copies").dropDuplicates(["id", "part"])
    )
    links = link_all(vectors, cosine, passes, window)
    groups = kept(links.union(links.select("component", "component").distinct()))
    members = vectors.join(groups, F.col("id") == F.col("node")).select("id", F.col("component").alias("group"), "vector", "copies")
    linked = count_links(members, cosine)
    known = (
        first.join(links.withColumnRenamed("node", "id"), "id", "left").join(linked, "id", "left")
        .select(*same, F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    )
    found = copies.join(known, same).select(F.col("vec_id").alias("_id"), "component_id", "n_links").distinct()
    return rows.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
