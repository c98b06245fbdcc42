"""Patterns against plain regular expressions, and the labeller on held-out made-up data."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from lotlens.llm import personal_data as pii


def plainly_written(text):
    """The patterns as they read, with every match checked afterwards."""
    def digits(m):
        return [int(c) for c in m[0] if c in "0123456789"]

    def luhn(d):
        return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m)]


def test_patterns_equal_plain_regular_expressions():
    rng = np.random.default_rng(0)
    signs = ["@", ".", "-", " ", "+", "(", ")", "%", "a", "é", "Z", "\n", "0", "1", "25", "255", "256", "4111", "00"]
    for size in (3, 8, 20, 60):
        for _ in range(3000):
            text = "".join(rng.choice(signs, size))
            assert pii.written(text) == plainly_written(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 2_000_000 + "@", "1" * 2_000_000, "a@" * 500_000, "1.2." * 500_000, "+1 " * 500_000):
        pii.written(text)


def made_up_texts(n, seed):
    """Made-up sentences with made-up addresses and numbers in them."""
    rng = np.random.default_rng(seed)

    def card():
        d = rng.integers(0, 10, 15).tolist()
        return "".join(map(str, d + [next(x for x in range(10) if pii.luhn(d + [x]))]))

    out = []
    for _ in range(n):
        words = ["".join(rng.choice(list("abcdefghilmnoprstué"), rng.integers(2, 9))) for _ in range(40)]
        made = [f"{words[0]}.{rng.integers(100)}@mail{rng.integers(9)}.example.org".replace("é", "e"),
                ".".join(map(str, rng.integers(0, 256, 4))), card(), f"+1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)}",
                f"version {rng.integers(9)}.{rng.integers(9)}"]
        words.insert(int(rng.integers(5, 35)), made[rng.integers(5)])
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def labeller(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(400, 0))] + [(None, None), (1, "")],
                                 "doc_id long, text string")
    return pii.train(docs)


def test_labeller_finds_unseen_spellings(labeller):
    rng = np.random.default_rng(5)
    texts = made_up_texts(200, 9)
    respelled = [pii.other_spellings(t, pii.written(t), rng) for t in texts]
    found = pii.find_spans([t for t, _ in respelled], labeller)
    pairs = [(w, w in b + a) for (_, want), (b, a) in zip(respelled, found) for w in want]
    assert len(pairs) > 100 and np.mean([hit for _, hit in pairs]) >= 0.9
    # What has its usual form needs no additions, and version numbers are none.
    assert sum(len(a) for _, a in pii.find_spans(texts, labeller)) <= 4


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = pii.Labeller(hidden=3)
    model.w, model.rules = {k: a.astype(float) for k, a in model.w.items()}, model.rules.astype(float)
    x = rng.integers(0, 130, (7, 3))
    y = np.array([[0, 1, 3], [1, 2, 4], [2, 2, 4], [0, 0, 0], [5, 0, 7], [6, 3, 8], [6, 0, 8]])
    grads = model.gradients(x, y)[1]
    for name, w in model.w.items():
        for _ in range(8):
            at = tuple(int(rng.integers(s)) for s in w.shape)
            at = (int(x[rng.integers(7), rng.integers(3)]), at[1]) if name[0] == "x" else at
            value, sides = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = value + step
                sides.append(model.gradients(x, y)[0])
            w[at] = value
            assert abs((sides[0] - sides[1]) / 2e-5 - grads[name][at]) < 1e-6


def test_reconciled_spans_lead_most():
    rng = np.random.default_rng(1)
    for _ in range(200):
        spans = [(float(rng.integers(-1, 9)), int(rng.integers(4)), a, a + int(rng.integers(1, 6)))
                 for a in rng.integers(0, 12, rng.integers(0, 7)).tolist()]
        taken = [(0, a, a + 2) for a in rng.integers(0, 15, rng.integers(0, 2)).tolist()]

        def apart(chosen):
            ends = sorted([s[2:] for s in chosen] + [t[1:] for t in taken])
            return all(b <= c for (_, b), (c, _) in zip(ends, ends[1:]))

        best = max(sum(s[0] for s in c) for n in range(len(spans) + 1) for c in combinations(spans, n) if apart(c))
        got = pii.reconcile(spans, taken)
        lead = {s[1:]: max(q[0] for q in spans if q[1:] == s[1:]) for s in spans}
        assert sum(lead[s] for s in got) == best and apart([(0, *s) for s in got])


def test_job_on_odd_rows(spark, tmp_path):
    from lotlens.llm import jobs
    # Made-up data; the last text is long.
    texts = ["é 💡 a.b@c.de, 1.2.3.4", None, "", "no data", "a.b@c.de", "x " * 300_000 + "+1 (017) 555-7713"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = [tuple(r) for r in jobs.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert rows[0] == rows[1] and rows[0][1:5] == (1, 1, 0, 0) and "email:4:12,ip:14:21" in rows[0][6]
    assert [r[1:5] for r in rows[2:]] == [(0,) * 4, (0,) * 4, (0,) * 4, (1, 0, 0, 0), (0, 0, 0, 1)]
    assert rows[6][6].endswith("phone:600000:600017") and rows[2][5] == rows[3][5]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.personal_data_spans(spark, str(tmp_path / "none")).count() == 0
