"""Licence search, decontamination and the trained models on small made-up rows and held-out data."""

from __future__ import annotations

import re

import numpy as np
import pytest

from lotlens.llm import decontaminate, jobs, language_id, licenses, quality_model
from lotlens.llm.suffix_automaton import SuffixAutomaton

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_automaton_tracks_the_longest_match():
    rng = np.random.default_rng(0)
    for _ in range(30):
        known = [rng.integers(0, 3, rng.integers(0, 12)).tolist() for _ in range(4)]
        text = rng.integers(0, 4, 30).tolist()
        held = {tuple(s[a:b]) for s in known for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
        got = {i: n for i, _, n in SuffixAutomaton(known).matches(text, 5)}
        for i in range(len(text)):
            want = max((n for n in range(1, 6) if n <= i + 1 and tuple(text[i + 1 - n:i + 1]) in held), default=0)
            assert got.get(i, 0) == want


def words(rng, n):
    return " ".join("w%d" % x for x in rng.integers(0, 6, n))


@pytest.mark.parametrize("block_words", [60_000, 40])
def test_hit_words_equal_brute_force(spark, block_words):
    # Made-up words from a tiny vocabulary, so that windows overlap often.
    rng = np.random.default_rng(1)
    items = [(1, words(rng, 8)), (2, words(rng, 3)), (2, words(rng, 3)), (3, None), (4, " ,. "), (5, "w1"), (6, words(rng, 2000))]
    docs = [(0, None), (1, ""), (2, "W1, w2!"), (3, items[0][1].upper()), (4, "é w9"), (5, items[6][1][30:300])]
    docs += [(i, words(rng, 60)) for i in range(6, 16)]
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 3) if w else 0):
            windows.setdefault(tuple(w[i:i + 4]), set()).add(str(item))
    found = decontaminate.find_items(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, hits string"),
        spark.createDataFrame(items, "item_id long, text string"), window=4, block_words=block_words)
    rows = {r.doc_id: r for r in found.collect()}
    for doc, text in docs:
        w, hit, names = plain_words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= ids
        got = rows[doc]
        assert got.n_words == len(w) and set(got["items"]) == names
        assert {x for a, b in got.hits for x in range(a, b)} == hit


def test_decontaminate_cuts_passages_and_keeps_the_rest(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "Other words, that stay as they are. " * 4
    docs = spark.createDataFrame([(1, rest + item.title() + "! " + rest, "a"), (2, item, "b"), (3, rest, None),
                                  (4, None, "d"), (4, None, "d")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontaminate.decontaminate(docs, items)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted(
        [(1, rest + "! " + rest, "a"), (3, rest, None), (4, None, "d"), (4, None, "d")], key=str)
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == 5
    assert decontaminate.decontaminate(docs.limit(0), items).count() == 0


def test_license_names_and_edited_notices(spark):
    texts = [None, "", "MIT license, MIT-License; submit license", "Apache\nLicense apache licenses",
             "Permision is hereby granted, free of charge to any person obtaining a copie", "All rights served here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.summarize(licenses.find_licenses(docs)).collect()}
    for doc, text in enumerate(texts):
        w = plain_words(text)
        places = {n.label: [i for i in range(len(w)) if w[i:i + len(n.text.split())] == n.text.split()]
                  for n in licenses.BASE}
        every = sorted(sum(places.values(), []))
        r = rows[doc]
        assert (r.n_words, r.n_base) == (len(w), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.base_labels == ",".join(sorted(k for k, v in places.items() if v))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert rows[4].labels == "mit" and 0.9 < rows[4].score < 1
    spans = licenses.scan([x.encode() for x in plain_words("x y all rights reserved z")], licenses.NOTICES)
    assert [(licenses.NOTICES[k].label, e, a, b) for k, e, a, b in spans] == [("proprietary", 0, 2, 5)]


def slopes_agree(model, loss, grads, pick):
    for name, w in model.w.items():
        i = pick(name, w)
        old, step, values = w[i], 1e-4, []
        for sign in (1, -1):
            w[i] = old + sign * step
            values.append(loss())
        w[i] = old
        assert (values[0] - values[1]) / 2 / step == pytest.approx(grads[name][i], rel=1e-3, abs=1e-7)


def test_gradients_of_both_models():
    rng = np.random.default_rng(0)
    gru = language_id.LanguageModel(["a", "b", "c"], hidden=3)
    gru.w = {k: v.astype(float) for k, v in gru.w.items()}
    x, y = rng.integers(0, 256, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    slopes_agree(gru, lambda: gru.gradients(x, y)[0], gru.gradients(x, y)[1],
                 lambda k, w: (int(x[2, 1]), 1) if k[0] == "x" else (0, 0))
    bags = quality_model.BagModel()
    bags.w = {k: rng.normal(0, 0.3, v.shape) for k, v in bags.w.items()}
    x, n = quality_model.encode([b"Some text. " * 300, None, b"X"])
    args = x.astype(float), n, np.array([1.0, 0, 1])
    slopes_agree(bags, lambda: bags.gradients(*args)[0], bags.gradients(*args)[1],
                 lambda k, w: (1, 2) if k == "e" else (0,) * w.ndim)


def test_held_out_language(spark, sf001):
    rows = jobs.languages(spark, sf001).collect()
    lang = {r.doc_id: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(lang) and len(held) > 100
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.97


def test_held_out_quality(spark, sf001):
    rows = {r.doc_id: r for r in jobs.quality_scores(spark, sf001).collect()}
    labels = [(rows[r.doc_id], r.quality) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    held = [(r.predicted, q) for r, q in labels if r.held_out]
    assert len(held) > 40 and np.mean([p == q for p, q in held]) > 0.95


def test_models_take_odd_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "en", None), (3, "12 !", "en", 0), (None, "é", None, 1)],
                                 "doc_id long, text string, lang string, quality int")
    for model in (language_id.train(docs, steps=2), language_id.train(docs.limit(0))):
        rows = language_id.identify(docs.withColumn("score", docs.lang), model).collect()
        assert len(rows) == 4 and all(r.lang_pred == "und" and r.score == 0 for r in rows if r.doc_id)
    for model in (quality_model.train(docs), quality_model.train(docs.limit(0))):
        assert all(0 <= r.score <= 1 for r in quality_model.score(docs, model).collect())


def test_jobs_return_a_row_for_each_document(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    for job in (jobs.license_notices, jobs.benchmark_overlap, jobs.quality_scores, jobs.languages):
        assert job(spark, odd).count() == n


def test_a_notice_repeated_in_a_very_long_text():
    # A million words; time that grew with the square of the matches would take hours.
    found = licenses.scan([b"mit", b"license"] * 500_000, licenses.BASE)
    assert len(found) == 500_000 and found[-1][2:] == (999_998, 1_000_000)
