"""Repeated passages against a plain count of all windows, over rows made for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings, strategies as st

from crawlkit.llm import repeats, suffixes


def expected(rows: list[tuple[int, str | None]], length: int) -> list[tuple]:
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        runs = [k for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1])]
        out.append((i, len(t), sum(gone), len(runs), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def check(spark, rows):
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [(r.doc_id, r.n_bytes, sum(s.high - s.low for s in r.spans), len(r.spans), bytes(r.kept)) for r in found.collect()]
    assert sorted(got, key=str) == expected(rows, 200)
    return got


@pytest.fixture
def rows():
    rng = random.Random(6)
    letters = "abcdefgh éß\n"
    text = lambda n: "".join(rng.choices(letters, k=n))
    shared = [text(n) for n in (120, 190, 199, 200, 230, 400, 900)]
    rows = [(i, text(rng.randrange(300)) + rng.choice(shared) + text(rng.randrange(200)) + rng.choice(shared)[rng.randrange(60) :]) for i in range(150)]
    for i in range(40):  # near copies
        copy = list(shared[-1])
        copy[rng.randrange(len(copy))] = "X"
        rows.append((1000 + i, "".join(copy)))
    rows += [(2000 + i, rows[3][1]) for i in range(30)]
    rows += [(3000, None), (3001, ""), (3002, "short"), (3003, "a" * 5000), (3004, "ab" * 300), (3005, "x" * 199), (3006, "x" * 199), (None, shared[-1])]
    return rows


def test_equals_a_count_of_all_windows(spark, rows):
    assert sum(r[2] for r in check(spark, rows)) > 50_000


def test_crowds_and_long_texts_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 5)
    monkeypatch.setattr(repeats, "STRETCH", 97)
    check(spark, rows)


def test_empty_table(spark):
    assert check(spark, []) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=40) | st.text("ab\0", max_size=40).map(str.encode), max_size=30))
def test_strings_sort_with_common_prefixes(texts):
    order, common = suffixes.sort_strings(texts)
    assert [texts[i] for i in order] == sorted(texts)
    for k in range(1, len(texts)):
        a, b = texts[order[k - 1]], texts[order[k]]
        assert common[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
