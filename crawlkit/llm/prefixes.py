"""A trie of the turns that conversations begin with, built from sorted shards and a small skeleton between them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crawlkit.llm.tables import kept
from crawlkit.session import shared_base

#: Hex characters that stand for a turn in a conversation's path.
STEP = 32
#: Ids that one row carries of the conversations that end at a node of the skeleton.
ENDS = 10_000
NODE = ("id binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "words long, open boolean, ends string, shard int, piece int")
SCHEMA = pa.schema([
    ("id", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("open", pa.bool_()),
    ("ends", pa.string()), ("shard", pa.int32()), ("piece", pa.int32())])
EMPTY = hashlib.sha256(b"").hexdigest()


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.size(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")).cast("long")


class _Node:
    """A prefix while its conversations stream by."""

    __slots__ = ("children", "conv", "convs", "depth", "ends", "hash", "id", "leaves", "open", "parent", "pieces", "saved", "words")

    def __init__(self, id: bytes, parent: bytes | None, depth: int, words: int):
        self.id, self.parent, self.depth, self.words = id, parent, depth, words
        self.conv, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.open, self.hash, self.ends, self.pieces = False, None, [], 0

    def row(self, shard: int) -> dict:
        return {"id": self.id, "parent": self.parent, "depth": self.depth, "conv_id": self.conv, "n_convs": self.convs, "n_children": self.children,
                "n_leaves": self.leaves, "saved_tokens": self.saved, "words": self.words, "open": self.open, "shard": shard}


def _climb(rows: Iterator[tuple[int, str, list[int]]], shard: int, up: int, down: int) -> Iterator[dict]:
    """Nodes of one shard, whose conversations come sorted by path and id.

    Its first ``up`` turns are shared with the shard before it and its last ``down`` turns
    with the one after it, -1 where there is none.  Nodes on these two paths stay open:
    they leave with what this shard adds to them.
    """
    stack, past = [], ""

    def close(node: _Node, after: _Node | None) -> Iterator[dict]:
        if after is not None:
            after.conv = node.conv if after.conv is None else min(after.conv, node.conv)
            after.convs += node.convs
        if node.open:
            yield from flush(node)
            yield node.row(shard)
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.words
        if after is not None:
            after.children += 1
            after.leaves += node.leaves
            after.saved += node.saved
        yield node.row(shard) | {"ends": node.hash.hexdigest() if node.hash else EMPTY}

    def flush(node: _Node) -> Iterator[dict]:
        if node.ends:
            yield {"id": node.id, "ends": ",".join(node.ends), "shard": shard, "piece": node.pieces}
            node.ends, node.pieces = [], node.pieces + 1

    for conv, path, words in rows:
        turns = len(path) // STEP
        same = -1 if not stack else sum(1 for _ in takewhile(lambda i: path[i : i + STEP] == past[i : i + STEP], range(0, min(len(path), len(past)), STEP)))
        first = not stack
        while len(stack) > same + 1:
            node = stack.pop()
            yield from close(node, stack[-1] if stack else None)
        for depth in range(same + 1, turns + 1):
            above = stack[-1].id if stack else None
            id = hashlib.md5((above or b"") + path[(depth - 1) * STEP : depth * STEP].encode() if depth else b"").digest()
            stack.append(_Node(id, above, depth, words[depth - 1] if depth else 0))
            stack[-1].open = first and depth <= up
        node, past = stack[-1], path
        node.convs += 1
        node.conv = conv if node.conv is None else min(node.conv, conv)
        if node.open or turns <= down:  # it may turn out to be open at the end of the shard
            node.ends.append(str(conv))
            if node.open and len(node.ends) >= ENDS:
                yield from flush(node)
        if not node.open:
            node.hash = node.hash or hashlib.sha256()
            node.hash.update(f",{conv}".encode() if node.convs > 1 else str(conv).encode())
    for node in stack:
        node.open = node.open or node.depth <= down
    while stack:
        node = stack.pop()
        yield from close(node, stack[-1] if stack else None)


def _batches(rows: Iterator[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, SCHEMA)
            part = []
    if part:
        yield pa.RecordBatch.from_pylist(part, SCHEMA)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Closes the skeleton's nodes, which come deepest first, and adds each to its parent."""
    below: dict[bytes, list[int]] = {}

    def rows() -> Iterator[dict]:
        for batch in batches:
            for r in batch.to_pylist():
                children, leaves, saved = below.pop(r["id"], (0, 0, 0))
                r["n_children"] += children
                r["n_leaves"] = r["n_leaves"] + leaves or 1
                r["saved_tokens"] += saved + (r["n_convs"] - 1) * r["words"]
                above = below.setdefault(r["parent"], [0, 0, 0])
                for i, x in enumerate((1, r["n_leaves"], r["saved_tokens"])):
                    above[i] += x
                yield r

    yield from _batches(rows())


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its pieces, which come in order."""
    schema = pa.schema([("id", pa.binary()), ("ends", pa.string())])
    now, whole = None, None
    for batch in batches:
        for r in batch.to_pylist():
            if r["id"] != now:
                if whole:
                    yield pa.RecordBatch.from_pylist([{"id": now, "ends": whole.hexdigest()}], schema)
                now, whole = r["id"], hashlib.sha256(r["ends"].encode())
            else:
                whole.update(b"," + r["ends"].encode())
    if whole:
        yield pa.RecordBatch.from_pylist([{"id": now, "ends": whole.hexdigest()}], schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns(conv_id, turn, role, text)``: a node for each distinct sequence of first turns.

    Turns are ordered by ``turn``, null first, then role and a digest of the text; null
    roles and texts count as empty.  ``conversations(conv_id)`` may name further
    conversations without turns; they belong to the root only.  Repeated turns count each.
    Rows without a conv_id are ignored, and an empty table has no node, not even a root.

    Conversations are dealt by range of their paths, so each shard holds neighbouring
    branches and finishes all nodes that end inside it.  The paths on which two shards meet
    form the skeleton; every task gets its own part of it, as the number of turns shared
    with the shards beside it.  Nodes of the skeleton leave each shard as partial sums,
    which are added up and closed from the deepest one to the root.  A task keeps one path,
    never a group of conversations, so any number of them may be equal.

    Returns for each node ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id`` (that of its parent, null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words not stored again because conversations share the nodes of its
    subtree) and ``ends_sha256`` (of the ids that end here, ascending, with commas).
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    own = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), step.alias("step"), count_words(text).alias("words")).alias("t"))
    if conversations is not None:
        own = own.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join("t.step", "").alias("path"), F.col("t.words").alias("words"))
    shared_base(spark)
    shards = (
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("shard", F.spark_partition_id()).checkpoint()
    )
    order = Window.orderBy("shard")
    meets = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).withColumn("before", F.lag("high").over(order))
    # turns that both paths begin with: of all their whole steps, those up to which they agree
    shared = F.size(F.filter(F.sequence(F.lit(0), (F.least(F.length("before"), F.length("low")) / STEP).cast("int")), lambda i: F.substr("before", F.lit(1), (i * STEP).cast("int")) == F.substr("low", F.lit(1), (i * STEP).cast("int")))) - 1
    skeleton = {r["shard"]: r["n"] for r in meets.where("before is not null").select("shard", shared.cast("int").alias("n")).collect()}
    used = sorted(r["shard"] for r in meets.select("shard").collect())
    cuts = {s: (skeleton.get(s, -1), skeleton.get(after, -1)) for s, after in zip(used, [*used[1:], None])}

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        for first in rows:  # a task has one shard or none
            shard = first["shard"]
            whole = ((r["conv_id"], r["path"], r["words"]) for r in chain([first], rows))
            yield from _batches(_climb(whole, shard, *cuts[shard]))

    found = kept(shards.mapInArrow(finish, NODE))
    total = found.where("open").groupBy("id", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    names = [f.name for f in found.schema]
    upper = total.withColumns({"open": F.lit(True), "ends": F.lit(None).cast("string"), "shard": F.lit(0), "piece": F.lit(0)}).select(names)
    upper = kept(upper.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_sum_up, NODE))
    pieces = found.where("open is null").select("id", "shard", "piece", "ends").repartition("id").sortWithinPartitions("id", "shard", "piece")
    ends = pieces.mapInArrow(_hash_ends, "id binary, ends string")
    upper = upper.drop("ends").join(ends, "id", "left").withColumn("ends", F.coalesce("ends", F.lit(EMPTY))).select(names)
    inner = found.where("not open")
    # the skeleton's nodes may have any number of children, others have their children in the same shard
    parent = lambda nodes: nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    of_skeleton = inner.union(upper).join(parent(upper), "parent", "left")
    other = inner.join(parent(inner), "parent")
    nodes = of_skeleton.where("parent_conv_id is not null or parent is null").unionByName(other)
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
