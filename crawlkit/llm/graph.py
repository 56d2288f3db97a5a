"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from crawlkit.llm.tables import kept


def stars(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix ``linked`` connects, at most one for each member.

    ``linked[i, j]`` says that ``left[i]`` and ``right[j]`` link.  Every member is linked
    to the smallest id that it reaches inside the matrix, so a dense block of n x n links
    leaves as 2n rows.
    """
    rows, cols = linked.any(1), linked.any(0)
    linked, left, right = linked[rows][:, cols], left[rows], right[cols]
    if not linked.size:
        return left[:0], left[:0]
    most = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        b2 = np.minimum(b, np.where(linked, a[:, None], most).min(0))
        a2 = np.minimum(a, np.where(linked, b2[None, :], most).min(1))
        if (a2 == a).all() and (b2 == b).all():
            break
        a, b = a2, b2
    ids, roots = np.concatenate([left, right]), np.concatenate([a, b])
    far = ids != roots
    return ids[far], roots[far]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that isn't itself the smallest of its component.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then each node's smaller neighbours likewise.  The number of
    rounds grows with the logarithm of the longest path.  Both steps aggregate to a small
    table of minima first and join it back, so a node with very many links is split by
    adaptive execution and never gathered.  Null ends are ignored.
    """
    edges = kept(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = edges.union(edges.select("v", "u"))
        low = kept(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = kept(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = kept(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = kept(small.union(low.select("u", "m")).distinct())
