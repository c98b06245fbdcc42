"""The as-of join of deals to asks and the back-tested signal equal brute-force
Python versions over the stored tables."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest

from lotlens.operators.trading import deals_with_prior_ask
from lotlens.plans import trading
from lotlens.sources import pages as P
from lotlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prior_ask_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    asks = {}
    for r in P.extract_quotes(read_table(spark, base, "item_pages")).where("price_ok").collect():
        asks.setdefault(r.url, []).append((r.fetched_at, r.price))
    for v in asks.values():
        v.sort()
    got = {r.id: r for r in trading.deals_with_prior_ask(spark, base).collect()}
    sentinels = {dt.datetime(2025, 1, 1), dt.datetime(1970, 1, 1)}
    valid = [d for d in read_table(spark, base, "deals").collect()
             if d.quantity > 0 and d.price > 0 and d.deal_ts not in sentinels]
    assert set(got) == {d.id for d in valid}
    for d in valid:
        seq = asks.get(d.item_url, [])
        i = bisect.bisect_right([t for t, _ in seq], d.deal_ts) - 1
        g = got[d.id]
        if i < 0:
            assert g.prior_ask is None and g.ask_fetched_at is None and g.ask_ratio is None
        else:
            t, price = seq[i]
            assert (g.ask_fetched_at, g.prior_ask) == (t, price)
            unit = d.price / d.quantity
            assert g.ask_ratio == (None if price == 0 else pytest.approx(unit / price))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_signal_history_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = read_table(spark, base, "item_pages")
    asks = [r for r in P.quotes_with_status(pages).collect() if r.status == "ok" and r.price_ok]
    by_url = {}
    for d in read_table(spark, base, "deals").where("quantity > 0").collect():
        by_url.setdefault(d.item_url, []).append((d.deal_ts, d.price / d.quantity))
    got = {(r.url, r.fetched_at): r for r in trading.signal_history(spark, base).collect()}
    assert set(got) == {(a.url, a.fetched_at) for a in asks}
    for a in asks:
        window = sorted(u for t, u in by_url.get(a.url, [])
                        if a.fetched_at - dt.timedelta(hours=24) <= t <= a.fetched_at)
        g = got[(a.url, a.fetched_at)]
        assert g.n_deals == len(window) and g.ask == a.price
        if not window:
            assert (g.signal, g.percentile_price, g.buy_below) == ("NO_DATA", None, None)
            continue
        n = len(window)
        pct = window[min(max(math.ceil(round(n * 0.9, 12)), 1), n) - 1]
        assert g.percentile_price == pct
        assert g.signal == ("BUY" if a.price < pct * 0.9 else "WAIT")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_signal_changes(spark, request, folder):
    base = request.getfixturevalue(folder)
    hist = sorted((r.url, r.fetched_at, r.signal) for r in trading.signal_history(spark, base).collect())
    want = set()
    for (u0, t0, s0), (u1, t1, s1) in zip(hist, hist[1:]):
        if u0 == u1 and s0 != s1:
            want.add((u1, t1, t0, s0, s1))
    got = {(r.url, r.fetched_at, r.previous_fetched_at, r.previous_signal, r.signal)
           for r in trading.signal_changes(spark, base).collect()}
    assert got == want


def test_prior_ask_with_a_deal_in_the_far_future(spark):
    # Made-up rows: asks are carried over thousands of years, and an ask at the time of a deal counts.
    t = dt.datetime(2026, 11, 1, 12)
    asks = spark.createDataFrame([("a", t, 10.0), ("a", t + dt.timedelta(hours=1), 20.0), (None, t, 5.0)],
                                 "url string, fetched_at timestamp_ntz, price double")
    deals = spark.createDataFrame(
        [(1, "a", dt.datetime(9000, 1, 1), 40.0), (2, "a", t, 5.0), (3, "a", t - dt.timedelta(seconds=1), 5.0),
         (4, "b", t, 5.0), (5, None, t, 5.0)], "id long, item_url string, deal_ts timestamp_ntz, unit_price double")
    joined = deals_with_prior_ask(deals, asks)
    assert {r.id: (r.prior_ask, r.ask_ratio) for r in joined.collect()} == {
        1: (20.0, 2.0), 2: (10.0, 0.5), 3: (None, None), 4: (None, None), 5: (None, None)}
