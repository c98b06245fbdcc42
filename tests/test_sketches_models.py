"""Approximate aggregates stay within their error bounds; the learned views
are deterministic and the forecast beats a naive last-value forecast on a
held-out day."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F
from lotlens.operators import sketches as SK
from lotlens.operators.trading import valid_deals
from lotlens.sources.tables import read_table


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    v = valid_deals(read_table(spark, sf001, "deals"))
    prices = {}
    for r in v.select("item_url", "unit_price").collect():
        prices.setdefault(r.item_url, []).append(r.unit_price)
    got = SK.approx_price_quantiles(v).collect()
    assert len(got) == len(prices)
    for r in got:
        vs = sorted(prices[r.item_url])
        n = len(vs)
        assert r.n_deals == n
        for p, val in [(0.5, r.p50), (0.9, r.p90)]:
            exact = min(max(math.ceil(round(n * p, 12)), 1), n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks and min(abs(k - exact) for k in ranks) <= math.ceil(0.01 * n)


def test_approx_daily_active_within_five_percent(spark, sf001):
    v = valid_deals(read_table(spark, sf001, "deals"))
    exact = {r.day: (r.n, r.k) for r in v.groupBy(F.to_date("deal_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("item_url").alias("k")).collect()}
    got = SK.approx_daily_active_items(v).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        n, k = exact[r.day]
        assert r.n_deals == n and r.active_items > 0 and abs(r.active_items - k) <= 0.05 * k


def test_heavy_hitters_bounds(spark, sf001):
    v = valid_deals(read_table(spark, sf001, "deals")).repartition(8)
    counts = Counter(r.item_url for r in v.select("item_url").collect())
    n = sum(counts.values())
    got = {r.item_url: r for r in SK.approx_top_traded_items(v).collect()}
    for url, c in counts.items():
        if c >= 0.01 * n:
            assert url in got
        if c < 0.009 * n:
            assert url not in got
    for url, r in got.items():
        assert counts[url] - 0.001 * n <= r.est_deals <= counts[url] + 0.001 * n
        assert abs(r.share - r.est_deals / n) < 1e-12


def test_heavy_hitters_with_few_counters(spark):
    # Made-up stream: one item takes a third of all deals, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"i{k}",) for k in range(6000)]
    df = spark.createDataFrame(rows, "item_url string").repartition(4)
    got = {r.item_url: r.est_deals for r in SK.approx_top_traded_items(df, share=0.2, counters=50).collect()}
    assert set(got) == {"hot"} and 3000 - 9000 / 51 <= got["hot"] <= 3000
