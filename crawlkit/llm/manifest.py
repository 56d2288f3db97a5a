"""A Merkle manifest of a dataset, stored as aligned subtrees in van Emde Boas order."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crawlkit.llm.tables import kept

#: Nodes that share a parent.
RUN = 8
#: Levels between the leaves and the root of a stored subtree.
HEIGHT = 3
#: Characters of a digest.
HEX = 64
BLOCK = "tree string, size long, block long, keys array<long>, shown array<string>, nodes binary, root string"
PATH = "siblings array<string>, places array<int>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over a row's values: each ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*[part(c.cast("string")) for c in columns]), 256)


def address(height: int, depth: int, index: int) -> int:
    """Place of a node in a stored subtree: ``index`` counts the nodes of its ``depth`` from the left.

    The subtree is cut at half its levels.  The upper part comes first, then the lower
    parts from left to right, each laid out in the same way.  A walk from a leaf to the
    root thus stays within few neighbouring stretches, whatever the size of a page.
    """
    levels = height + 1
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return address(upper - 1, depth, index)
    lower = levels - upper
    part, inside = divmod(index, RUN ** (depth - upper))
    return _count(upper - 1) + part * _count(lower - 1) + address(lower - 1, depth - upper, inside)


def _count(height: int) -> int:
    return (RUN ** (height + 1) - 1) // (RUN - 1)


@functools.cache
def _addresses(height: int, depth: int) -> list[int]:
    return [address(height, depth, i) for i in range(RUN**depth)]


def _height(size: int) -> int:
    """Levels above the stored nodes of a tree of ``size`` nodes, or of one of its blocks."""
    return next((h for h in range(HEIGHT) if RUN**h >= size), HEIGHT)


def _level(nodes: bytes, height: int, depth: int, count: int) -> list[bytes]:
    return [nodes[a * HEX : (a + 1) * HEX] for a in _addresses(height, depth)[:count]]


def digest(parts: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


def store(leaves: list[bytes], height: int) -> bytes:
    """The subtree over ``leaves``, every node's digest at its :func:`address`."""
    nodes = bytearray(HEX * _count(height))
    for depth in range(height, -1, -1):
        for a, leaf in zip(_addresses(height, depth), leaves):
            nodes[a * HEX : (a + 1) * HEX] = leaf
        leaves = [digest(leaves[i : i + RUN]) for i in range(0, len(leaves), RUN)]
    return bytes(nodes)


def walks(nodes: bytes, height: int, count: int, above: list[tuple[bytes, int]]) -> list[list[tuple[bytes, int]]]:
    """For each of ``count`` leaves its siblings on every level up to the root, and its place among them."""
    paths = [above]
    for depth in range(1, height + 1):
        level = _level(nodes, height, depth, -(-count // RUN ** (height - depth)))
        runs = [b"".join(level[i : i + RUN]) for i in range(0, len(level), RUN)]
        paths = [
            [(runs[i // RUN][: i % RUN * HEX] + runs[i // RUN][(i % RUN + 1) * HEX :], i % RUN), *paths[i // RUN]]
            for i in range(len(level))
        ]
    return paths


def fold(leaf: bytes, path: list[tuple[bytes, int]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for siblings, place in path:
        leaf = digest([siblings[: place * HEX], leaf, siblings[place * HEX :]])
    return leaf


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` by ``key`` and ``digest``, and the ``size`` of the tree.

    Rows are dealt by range, so a tree of any size is spread over tasks; each task numbers
    its own and starts where the tasks before it end.
    """
    order = ["tree", "key", "digest"]
    dealt = kept(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees over ``nodes(tree, size, place, key, digest, shown)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                leaves = [x["digest"].encode() for x in r["nodes"]]
                r["keys"], r["shown"] = ([x[c] for x in r["nodes"]] for c in ("key", "shown"))
                r["nodes"] = store(leaves, _height(r["size"]))
                r["root"] = r["nodes"][:HEX].decode()
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("tree", pa.string()), ("size", pa.int64()), ("block", pa.int64()), ("keys", pa.list_(pa.int64())),
                ("shown", pa.list_(pa.string())), ("nodes", pa.binary()), ("root", pa.string())]))

    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN**HEIGHT).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "key", "digest", "shown"))).alias("nodes"))
    return grouped.mapInArrow(run, BLOCK)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Subtrees over ``nodes``, then over the roots of those, until every tree has one root."""
    tiers = []
    while True:
        tiers.append(kept(_blocks(nodes)))
        many = tiers[-1].where(F.col("size") > RUN**HEIGHT)
        if many.isEmpty():
            return tiers
        nodes = many.select("tree", F.ceil(F.col("size") / RUN**HEIGHT).alias("size"), F.col("block").alias("place"),
                            F.lit(None).cast("long").alias("key"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("shown"))


def _roots(tiers: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, [t.where(F.col("size") <= RUN**HEIGHT).select("tree", "root") for t in tiers])


def _above(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest subtrees with the siblings above their roots; ``tops(tree, siblings, places)`` has those above each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                above = list(zip([s.encode() for s in r["siblings"]], r["places"]))
                for i, path in enumerate(walks(r["nodes"], _height(r["size"]), len(r["keys"]), above)):
                    rows.append({"tree": r["tree"], "block": r["block"] * RUN**HEIGHT + i, "siblings": [s.decode() for s, _ in path], "places": [p for _, p in path]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("tree", pa.string()), ("block", pa.int64()), ("siblings", pa.list_(pa.string())), ("places", pa.list_(pa.int32()))]))

    opened = None
    for blocks in reversed(tiers):
        whole = F.col("size") <= RUN**HEIGHT
        found = blocks.where(whole).join(tops, "tree")
        if opened is not None:
            found = found.unionByName(blocks.where(~whole).join(opened, ["tree", "block"]))
        opened = found.mapInArrow(run, f"tree string, block long, {PATH}")
    return found


def prove(rows: DataFrame) -> DataFrame:
    """Builds the manifest of ``rows(key, part, digest, shown)`` and checks each row against it.

    ``digest`` is a row's digest and ``shown`` that of the copy to check, null if the copy
    is the row itself.  The rows of a ``part`` form one tree in the order of ``key``, nulls
    first; the roots of the parts, null part first, form the tree above.  In both, every
    eight nodes that follow each other become one, also a last run of fewer, until one
    node is left.  A tree is stored as subtrees of up to 512 leaves in van Emde Boas order;
    the roots of those are the leaves of the next ones.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (SHA-256 over the row's
    siblings from its leaf to the root) and ``folded``, the root that follows from the copy
    and these siblings.  A copy that differs from its row folds to another root.  Repeated
    rows are leaves of their own.  An empty table gives an empty result.
    """
    # a prefix keeps the null part apart from an empty name and sorts it first
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col("key").cast("long").alias("key"), "digest", "shown"))
    tiers = _tiers(leaves)
    subroots = _roots(tiers)
    parts = subroots.select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("key"), F.col("root").alias("digest"), F.col("tree").alias("shown"))
    order = Window.orderBy("shown")
    top = _tiers(kept(parts.withColumn("place", (F.row_number().over(order) - 1).cast("long")).withColumn("size", F.count("*").over(Window.partitionBy("tree")))))
    above = _above(top, _roots(top).select("tree", F.array().cast("array<string>").alias("siblings"), F.array().cast("array<int>").alias("places")))

    def open_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                higher = list(zip([s.encode() for s in r["siblings"]], r["places"]))
                height = _height(r["size"])
                own = _level(r["nodes"], height, height, len(r["keys"]))
                for name, leaf, path in zip(r["shown"], own, walks(r["nodes"], height, len(own), higher)):
                    rows.append({"tree": name, "subroot": leaf.decode(), "whole": fold(leaf, path).decode(),
                                 "siblings": [s.decode() for s, _ in path], "places": [p for _, p in path]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("tree", pa.string()), ("subroot", pa.string()), ("whole", pa.string()), ("siblings", pa.list_(pa.string())), ("places", pa.list_(pa.int32()))]))

    tops = kept(above.mapInArrow(open_parts, f"tree string, subroot string, whole string, {PATH}"))
    lowest = _above(tiers, tops.select("tree", "siblings", "places")).join(tops.select("tree", "subroot", "whole"), "tree")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {c: [] for c in ("key", "leaf", "subroot", "root", "proof", "folded")}
            for r in batch.to_pylist():
                higher = list(zip([s.encode() for s in r["siblings"]], r["places"]))
                height = _height(r["size"])
                own = _level(r["nodes"], height, height, len(r["keys"]))
                paths = walks(r["nodes"], height, len(own), higher)
                out["key"] += r["keys"]
                out["leaf"] += [x.decode() for x in own]
                out["subroot"] += [r["subroot"]] * len(own)
                out["root"] += [r["whole"]] * len(own)
                out["proof"] += [digest([s for s, _ in path]).decode() for path in paths]
                out["folded"] += [fold(shown.encode() if shown else leaf, path).decode() for leaf, shown, path in zip(own, r["shown"], paths)]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64() if c == "key" else pa.string()) for c, v in out.items()], list(out))

    return lowest.mapInArrow(check, "key long, leaf string, subroot string, root string, proof string, folded string")
