"""The bucketed rank selection equals a brute-force sort, including a hot key,
ties, zero and negative values, and any number of shuffle partitions."""

from __future__ import annotations

import math
import random

import pytest

from lotlens.functions.ranks import nearest_rank


def brute(rows, p):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    out = {}
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        r = min(max(math.ceil(round(n * p, 12)), 1), n)
        out[k] = (n, vs[r - 1])
    return out


def make_rows(seed):
    rnd = random.Random(seed)
    rows = [("hot", float(rnd.choice([rnd.randint(1, 500), rnd.uniform(0.01, 1e6)]))) for _ in range(4000)]
    for k in range(50):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"k{k}", rnd.choice([0.0, -3.5, 7.25, float(rnd.randint(-100, 100)), rnd.uniform(-1e3, 1e3)])))
    return rows


@pytest.mark.parametrize("p", [0.0, 0.1, 0.5, 0.55, 0.9, 1.0])
@pytest.mark.parametrize("partitions", [1, 8])
def test_nearest_rank_matches_sort(spark, p, partitions):
    rows = make_rows(7)
    df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
    got = {r.k: (r.n, r.value) for r in nearest_rank(df, ["k"], "v", p).collect()}
    assert got == brute(rows, p)


def test_monotone_in_p(spark):
    df = spark.createDataFrame(make_rows(3), "k string, v double")
    prev = None
    for p in [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]:
        cur = {r.k: r.value for r in nearest_rank(df, ["k"], "v", p).collect()}
        if prev:
            assert all(cur[k] >= prev[k] for k in cur)
        prev = cur


def test_upper_median_counts_missing_values(spark):
    from lotlens.operators.profile import upper_median
    for values, want in (([10, 20, 30, 40], 30), ([None, None, 10, 20, 30], 10), ([None, None, 10], None), ([5], 5),
                         ([-1, 0, 0, 7], 0), ([], None)):
        asks = spark.createDataFrame([(None if v is None else float(v),) for v in values], "min_price double")
        assert [r[0] for r in upper_median(asks).collect()] == [want]
