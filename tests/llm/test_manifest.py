"""The Merkle manifest against a plain recursive one, over rows made for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from crawlkit.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, int]]]]:
    """Root of ``leaves`` and for each the siblings on the way up."""
    level, at = leaves, list(range(len(leaves)))
    paths = [[] for _ in leaves]
    while len(level) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 8
            paths[leaf].append(("".join(x for j, x in enumerate(level[first : first + 8], first) if j != i), i % 8))
        level, at = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


def expected(rows):
    parts = defaultdict(list)
    for key, part, digest, shown in rows:
        parts[part].append((key is not None, key or 0, digest, shown))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [climb([r[2] for r in sorted(parts[n], key=lambda r: r[:3])]) for n in names]
    root, above = climb([t[0] for t in trees])
    out = []
    for name, (subroot, paths), higher in zip(names, trees, above):
        for (has, key, digest, shown), path in zip(sorted(parts[name], key=lambda r: r[:3]), paths):
            node = shown or digest
            for siblings, i in path + higher:
                node = sha(siblings[: 64 * i] + node + siblings[64 * i :])
            out.append((key if has else None, digest, subroot, root, sha("".join(s for s, _ in path + higher)), node))
    return out


def check(spark, rows):
    table = spark.createDataFrame(rows, "key long, part string, digest string, shown string")
    found = [tuple(r) for r in manifest.prove(table).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    return found


def test_equals_a_plain_tree(spark):
    sizes = {"a": 700, "b": 1, "c": 8, "d": 9, "é": 65, "z": 512, None: 3, "": 2}
    rows = [(i * 7 % 1000, part, sha(f"{part}{i}"), sha("changed") if i % 5 == 0 else None) for part, n in sizes.items() for i in range(n)]
    rows += [(None, "c", sha("x"), None), (3, "c", sha("y"), None), (3, "c", sha("y"), None)]
    found = check(spark, rows)
    changed = {r[2] for r in rows if r[3]}
    assert all((folded != root) == (leaf in changed) for _, leaf, _, root, _, folded in found)


def test_one_row_and_none(spark):
    assert check(spark, [(1, None, sha("only"), None)])[0][3] == sha("only")
    assert manifest.prove(spark.createDataFrame([], "key long, part string, digest string, shown string")).count() == 0


def test_every_node_has_its_own_address():
    for height in range(4):
        places = [manifest.address(height, d, i) for d in range(height + 1) for i in range(8**d)]
        assert sorted(places) == list(range(len(places)))


def test_leaf_digest_tells_values_apart(spark):
    row = spark.createDataFrame([(1, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0] == sha("1:1-2:é0:")
