"""Removal of repeated passages against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lotlens.llm.repeated_passages import remove_repeats


def brute_force(docs, window):
    first, out = {}, {}
    for doc, text in sorted(docs.items()):
        w = (text or "").encode().split()
        gone = set()
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            if first.setdefault(key, (doc, i)) != (doc, i):
                gone |= set(range(i, i + window))
        out[doc] = len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
    return out


@pytest.mark.parametrize("window,vocabulary", [(20, 300), (6, 4), (3, 30)])
def test_equals_brute_force(spark, window, vocabulary):
    rng = np.random.default_rng(2)

    def words(n):
        return ["w%d" % x for x in rng.integers(0, vocabulary, n)]

    # Made-up texts: shared passages between own words, exact copies, one text that repeats itself.
    passages = [words(n) for n in (19, 20, 21, 35, 60)]
    docs = {0: None, 1: "", 2: " \t\n", 3: "é " * 50, 4: "Same\x0btext"}
    for i in range(5, 45):
        parts = sum(([*words(rng.integers(0, 9)), *passages[rng.integers(0, 5)]] for _ in range(rng.integers(1, 4))), [])
        docs[i] = "\n".join(parts)
    docs[50], docs[51] = docs[7], docs[7].upper()
    rows = [(i, t, "x") for i, t in docs.items()]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n string"), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_force(docs, window) and len(got) == len(rows)


def test_rows_without_id_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(df, 3).collect()] == [0] * 4
    assert remove_repeats(df.limit(0)).count() == 0
