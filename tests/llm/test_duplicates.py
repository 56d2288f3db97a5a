"""Near-duplicate texts and vectors against brute force, over rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from crawlkit.llm import graph, simhash, vectors


def reach(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest id that each id reaches."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def test_components_of_paths_stars_and_pairs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 60)
    links = list(zip(path, path[1:])) + [(500, i) for i in range(501, 620)] + [(700, 701), (702, 702)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = reach(sorted({x for pair in links for x in pair}), links)
    assert found == {k: v for k, v in expected.items() if k != v}


def test_texts_link_like_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, texts = [], [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    for n in range(300):
        base = texts[n % 12].split()
        base[rng.randrange(len(base))] = "changed"
        rows.append((n, " ".join(base), n))
    rows += [(300, None, 1), (301, "", 1), (302, "One", 1), (303, "one\t", 1), (304, "straße é " * 5000, 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    marks = {i: simhash.fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    assert len(links) > 200
    assert {r.doc_id: r.component_id for r in found} == reach(list(marks), links)
    assert marks[300] == marks[301] == 0 and marks[302] == marks[303]


def test_small_leaves_find_the_same_links(spark):
    rng = random.Random(7)
    marks = list({(1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(150)})
    table = spark.createDataFrame(list(enumerate(marks)), "id long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.link_fingerprints(table, max_bits=2, leaf_rows=8).collect()]
    expected = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 2]
    assert reach(list(range(len(marks))), links) == reach(list(range(len(marks))), expected)


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for n in range(900):  # one group of 400 near copies, several of 10, and strangers
        center = np.random.default_rng(0 if n < 400 else n // 10).standard_normal(64)
        spread = 0.12 if n < 700 else 3.0
        rows.append((n, (center + spread * rng.standard_normal(64)).astype(np.float32).tolist(), 1 if n % 50 else 2))
    rows += [(1000 + i, rows[3][1], 1) for i in range(5)]
    odd = [(2000, None, 1), (2001, [0.0] * 64, 1), (2002, [float("nan")] * 64, 1), (2003, rows[3][1], None), (2004, [], 1), (2005, [None, 1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    assert near.sum() > 50_000
    low = reach(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(near) if a < b])
    assert {i: found[i].component_id for i in low} == low
    assert [found[int(i)].n_links for i in ids] == near.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)


def test_pairs_are_found_in_a_large_label_of_close_vectors(spark):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows = unit(np.sqrt(0.9) * unit(rng.standard_normal(128)) + np.sqrt(0.1) * unit(rng.standard_normal((20_000, 128))))
    rows[:300] = unit(rows[300:600] + 0.19 * unit(rng.standard_normal((300, 128))))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.array(list(rows.astype(np.float32))), "label": np.ones(len(rows), int)}))
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).where("vec_id < 300").collect()}
    queries = rows[:300].astype(np.float32)
    links = (queries @ rows.astype(np.float32).T >= 0.98).sum(1) - 1  # against the whole label
    assert links.sum() > 250
    assert sum(found[i] == n for i, n in enumerate(links)) >= 299


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
