"""The trie of conversations against a plain dictionary of prefixes, over made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from crawlkit.llm import prefixes


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ids = ",".join(map(str, sorted(ends[node])))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return out


def build(spark, conversations):
    turns = [(c, i, role, text) for c, t in conversations.items() for i, (role, text) in enumerate(t)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = [tuple(r) for r in prefixes.prefix_trie(table, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_dictionary_of_prefixes(spark):
    rng = random.Random(4)
    texts = ["hello there", "yes", "no", "", "one two  three"]
    conversations = {i * 3: [(rng.choice(["user", "tool"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 4, 6]))] for i in range(700)}
    same = [("user", "hello there"), ("tool", "yes")]
    conversations |= {10_000 + i: list(same) for i in range(600)}  # one conversation many times over
    conversations |= {20_000 + i: same + [("user", f"word {i}")] for i in range(300)}
    conversations |= {30_000 + i: [("user", "long")] * (200 + i) for i in range(3)}
    assert build(spark, conversations) == expected(conversations)


def test_one_conversation(spark):
    assert build(spark, {5: [("user", "a b")]}) == expected({5: [("user", "a b")]})
    assert build(spark, {5: []}) == expected({5: []})


def test_nulls_repeated_turns_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, depth int"
    rows = [(1, None, None, None, 0), (1, 0, "user", "x y", 0), (1, 0, "user", "x y", 0), (None, 0, "user", "lost", 0)]
    found = {tuple(r) for r in prefixes.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == expected({1: [("", ""), ("user", "x y"), ("user", "x y")]})
    assert prefixes.prefix_trie(spark.createDataFrame([], schema)).count() == 0
