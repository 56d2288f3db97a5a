"""Shards from a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crawlkit.llm.tables import with_offset

#: Region -> rack -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> Tree:
    """A tree of ``shards`` equal shards, filled rack by rack and region by region."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def choose_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to: at each level the branch with the smallest weighted draw.

    A shard's draw is exponential with its weight as rate, from a hash of key and shard
    number.  A rack's draw is the smallest of its shards' draws and a region's the smallest
    of its racks', which is again exponential with the sum of weights: each branch gets
    its share.  Since a branch's draw depends on nothing outside it, a changed weight moves
    keys only into or out of that shard; all others stay.  Shards with weight 0 get none.
    """
    def draw(shard: int, weight: float) -> Column:
        unit = (F.xxhash64(key, F.lit(shard)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(unit) / F.lit(weight)).alias("draw"), F.lit(shard).alias("shard"))

    def smallest(branches: list[Column]) -> Column:
        return F.least(*branches) if len(branches) > 1 else branches[0]

    regions = []
    for racks in tree.values():
        drawn = [smallest(own) for rack in racks.values() if (own := [draw(s, w) for s, w in rack.items() if w > 0])]
        if drawn:
            regions.append(smallest(drawn))
    return smallest(regions)["shard"]


def assign_shards(rows: DataFrame, key: str, tree: Tree) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Places follow a hash of the key; equal keys come in any order but get places of their
    own.  A null key counts as one more key.  Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = rows.drop("shard", "slot").withColumn("shard", choose_shard(F.col(key), tree))
    return with_offset(placed, ["shard"], [F.xxhash64(F.col(key), F.lit("slot")), F.col(key)], F.lit(1), "slot")
