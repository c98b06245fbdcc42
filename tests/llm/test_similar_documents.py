"""The Jaccard join against brute force on made-up near copies."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lotlens.llm import similar_documents
from lotlens.llm.components import components
from lotlens.llm.similar_documents import similar_groups, similar_links


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w)} if 0 < len(w) < 4 else {tuple(w[i:i + 4]) for i in range(len(w) - 3)}


def brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("few,block", [(32, 1_000_000), (2, 500)])
def test_groups_equal_brute_force(spark, monkeypatch, few, block):
    monkeypatch.setattr(similar_documents, "FEW", few)
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similar_documents, "BLOCK_ENTRIES", block)
    rng = np.random.default_rng(0)
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: "one two three", 5: " \n", 6: "É b c d", 7: "é b c d"}
    for family in range(3):  # made-up texts and copies with more and more words changed
        base = ["w%d" % x for x in rng.integers(0, 500, 90)]
        for copy in range(25):
            w = list(base)
            for at in rng.integers(0, len(w), copy % 9 // 2):
                w[at] = "x%d" % rng.integers(0, 9)
            texts[100 * family + 50 + copy] = " ".join(w)
    rows = [(i, t, i) for i, t in texts.items()] + [(None, "one two", 0), (2, "One two", 2)]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string, n_shingles long")).collect()
    assert len(got) == len(rows)
    want = brute_force(texts) | {None: (1, None)}
    assert len({c for _, c in want.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


@pytest.mark.parametrize("few,block", [(32, 1_000_000), (2, 500)])
def test_links_equal_brute_force(spark, monkeypatch, few, block):
    monkeypatch.setattr(similar_documents, "FEW", few)
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similar_documents, "BLOCK_ENTRIES", block)
    rng = np.random.default_rng(1)
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one TWO"), (None, "one two")]
    for family in range(2):  # made-up texts and copies with up to four words changed
        base = ["w%d" % x for x in rng.integers(0, 500, 180)]
        for copy in range(20):
            w = list(base)
            for at in rng.integers(0, len(w), copy % 5):
                w[at] = "x%d" % rng.integers(0, 9)
            rows.append((100 * family + 50 + copy, " ".join(w)))
    rows.append((155, rows[6][1] + " more"))  # a second text under one doc_id
    first = {}
    for i, t in rows:
        s = frozenset(shingle_set(t))
        if s and i is not None:
            first[s] = min(i, first.get(s, i))
    want = {(i, j) for x, i in first.items() for y, j in first.items() if i < j and 100 * len(x & y) >= 85 * len(x | y)}
    got = [tuple(r) for r in similar_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 40


def test_frequent_phrases_alone_bring_no_texts_together(spark, monkeypatch):
    searched, search = [], similar_documents.crowd_links

    def counted(members, *rest):
        searched.append(members.count())
        return search(members, *rest)

    monkeypatch.setattr(similar_documents, "FEW", 2)
    monkeypatch.setattr(similar_documents, "crowd_links", counted)
    # Made-up texts of three phrases each. Five texts have a phrase, but any two share one at most.
    phrases = [" ".join(f"p{p}w{i}" for i in range(20)) for p in range(15)]
    texts = [(5 * i + j, " ".join([phrases[i], phrases[5 + j], phrases[10 + (i + j) % 5]])) for i in range(5) for j in range(5)]
    got = similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert searched == [0] and all(r.component_id == r.doc_id for r in got) and len(got) == 25


def test_lists_are_shuffled_once(spark, monkeypatch):
    plans, store = {}, similar_documents.stored

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(similar_documents, "stored", kept)
    similar_groups(spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e f")], "doc_id long, text string"))
    assert plans["similar-lists"].count("hashpartitioning(shingle") == 1


def test_list_lengths_count_every_shingle(spark):
    texts = [(i, "a b c d e%d" % i) for i in range(300)] + [(None, None)]
    lengths = similar_documents.list_lengths(spark.createDataFrame(texts, "doc_id long, text string"), 4)
    at = similar_documents.shingles(b"a b c d", 4)[0] % np.uint64(similar_documents.CELLS)
    assert lengths.sum() == 600 and lengths[at] >= 300


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(1, 2), (2, 1), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {1: 1, 2: 1}
