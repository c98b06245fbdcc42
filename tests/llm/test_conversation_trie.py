"""The conversation trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from lotlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def by_dictionary(lists: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in lists.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[:-1] == s for t in members)]
        saved = sum((len(members[s]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) for s in below if s)
        ends = ",".join(map(str, sorted(c for c in convs if len(lists[c]) == len(start))))
        rows.append((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                     sum(len(s) == len(start) + 1 for s in below), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(n, seed=0):
    """Made-up conversations over few turns, so that many share beginnings; a third are equal."""
    rng = np.random.default_rng(seed)
    said = [("user", "hello there"), ("user", " a\tb  c "), ("assistant", "hello there"), ("", ""), ("user", "ü x")]
    same = [said[i] for i in (0, 2, 1)]
    return {c * 700: same if c % 3 == 0 else [said[i] for i in rng.integers(0, 5, rng.integers(1, 9))] for c in range(n)}


@pytest.mark.parametrize("tree_turns", [200_000, 60, 7])
def test_trie_equals_a_dictionary_of_beginnings(spark, tree_turns):
    lists = made_up(90)
    # A missing role or text counts as empty; the first turn may lack its number.
    rows = [(c, i or None, r or None, t or None, "mine") for c, turns in lists.items() for i, (r, t) in enumerate(turns)]
    found = trie.trie_nodes(trie.turn_lists(spark.createDataFrame(rows[::-1], SCHEMA)), tree_turns)
    assert sorted(map(tuple, found.collect()), key=str) == by_dictionary(lists)


def test_conversations_without_turns_end_at_the_root(spark):
    lists = trie.turn_lists(spark.createDataFrame([(7, 0, "user", "a b", ""), (8, 0, "user", "a b", "")], SCHEMA))
    empty = lists.limit(1).selectExpr("3L conv_id", "slice(turns, 1, 0) turns")
    got = sorted(map(tuple, trie.trie_nodes(lists.union(empty)).collect()))
    assert got == by_dictionary({3: [], 7: [("user", "a b")], 8: [("user", "a b")]})
    assert trie.trie_nodes(lists.limit(0)).count() == 0


def test_rows_without_conversation_and_repeated_rows(spark):
    rows = [(None, 0, "user", "x", ""), (1, 0, "user", "x", ""), (1, 0, "user", "x", "")]
    got = sorted(map(tuple, trie.trie_nodes(trie.turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()))
    assert got == by_dictionary({1: [("user", "x")] * 2})


def test_a_long_conversation_and_balanced_siblings():
    digests = [b"%08d" % i for i in range(3000)]
    rows = [([d], [1], i, 1, "") for i, d in enumerate(digests)] + [(digests, [1] * 3000, 9999, 1, "")]
    nodes = trie.range_nodes(sorted(rows), None, None)
    assert len(nodes) == 1 + 3000 + 2999 and nodes[0][5:8] == (3001, 3000, 3000)
    tree = trie.TernaryTree()
    for i in trie.medians_first(1000):
        tree.insert([i])
    steps = []
    for i in range(1000):
        at, n = tree.down[0], 1
        while tree.code[at] != i:
            at, n = (tree.low if i < tree.code[at] else tree.high)[at], n + 1
        steps.append(n)
    assert max(steps) == 10
