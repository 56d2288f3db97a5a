"""Sorts strings deep-shallow: quicksort by eight bytes at a time, then blind tries for what is still equal."""

from __future__ import annotations

import numpy as np

#: Bytes that the quicksort looks at before the tries take over.
SHALLOW = 16


def _sort_shallow(ids: np.ndarray, words: np.ndarray, column: int = 0) -> list[np.ndarray]:
    """Groups of ``ids`` equal in all columns of ``words``, in ascending order (multikey quicksort)."""
    done, todo = [], [(ids, column)]
    while todo:
        ids, column = todo.pop()
        if len(ids) == 1 or column == words.shape[1]:
            done.append(ids)
            continue
        keys = words[ids, column]
        pivot = keys[len(keys) // 2]
        less, more = keys < pivot, keys > pivot
        for part, at in ((ids[more], column), (ids[~less & ~more], column + 1), (ids[less], column)):
            if len(part):
                todo.append((part, at))
    return done


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _sort_deep(ids: list[int], texts: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of long-prefix strings and common bytes of neighbours, by a blind trie.

    An inner node holds only the place where its strings first differ and a child for each
    byte there (-1 for a string that ends).  A string walks down by these bytes alone, is
    compared once with the leaf that it reaches, and branches off where they differ.
    """
    root = [ids[0]]  # leaves are lists of equal strings, inner nodes are (place, children)
    byte = lambda s, at: s[at] if at < len(s) else -1
    for i in ids[1:]:
        text, node = texts[i], root
        while isinstance(node, tuple):
            node = node[1].get(byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        if text == other:
            node.append(i)
            continue
        at = common_bytes(text, other)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < at:
            above, node = node, node[1][byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == at:
            node[1][byte(text, at)] = [i]
            continue
        new = (at, {byte(other, at): node, byte(text, at): [i]})
        if above is None:
            root = new
        else:
            above[1][byte(text, above[0])] = new
    order, common, todo = [], [], [(root, 0)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, tuple):
            at, children = node
            for k, b in reversed(list(enumerate(sorted(children)))):
                todo.append((children[b], at if k else shared))
        else:
            order += node
            common += [shared] + [len(texts[node[0]])] * (len(node) - 1)
    return order, common


def sort_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending order of ``texts`` and for each place in it the bytes shared with the one before (0 at first)."""
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    heads = b"".join(t[:SHALLOW].ljust(SHALLOW, b"\0") for t in texts)
    words = np.frombuffer(heads, ">u8").reshape(len(texts), -1).astype(np.uint64)
    order, common = [], []
    for group in _sort_shallow(np.arange(len(texts)), words):
        ids, shared = _sort_deep(group.tolist(), texts)
        if order:
            shared[0] = common_bytes(texts[order[-1]], texts[ids[0]])
        order += ids
        common += shared
    return np.array(order), np.array(common)
