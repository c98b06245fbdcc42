"""The price index, the back-test and the near misses against brute force over the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from lotlens.operators import watch
from lotlens.plans import market, trading
from lotlens.sources import pages as P
from lotlens.sources.tables import read_table

SENTINELS = {dt.datetime(2025, 1, 1), dt.datetime(1970, 1, 1)}


def rank(values, percent):
    values = sorted(values)
    return values[max(1, -(-len(values) * percent // 100)) - 1]


def valid(rows):
    return [r for r in rows if r.quantity > 0 and r.price > 0 and r.deal_ts not in SENTINELS]


@pytest.fixture(scope="module")
def deals(spark, odd):
    return read_table(spark, odd, "deals").collect()


def test_price_index(spark, odd, deals):
    prices = defaultdict(lambda: defaultdict(list))
    for r in valid(deals):
        if r.enchant_level:
            prices[r.deal_ts.date()][r.item_url].append(r.price / r.quantity)
    got, before, value = trading.market_price_index(spark, odd).orderBy("day").collect(), {}, 100.0
    assert [r.day for r in got] == sorted(prices)
    for r in got:
        today = {u: rank(p, 50) for u, p in prices[r.day].items()}
        changes = [math.log(today[u] / before[u]) for u in today if u in before]
        assert r.n_items == len(changes)
        if changes:
            assert math.isclose(r.mean_change, sum(changes) / len(changes), rel_tol=1e-9, abs_tol=1e-12)
            value *= math.exp(r.mean_change)
        else:
            assert r.mean_change is None
        assert math.isclose(r.index_value, value, rel_tol=1e-9)
        before = today


def test_backtest(spark, odd, deals):
    day, sold, good = dt.timedelta(days=1), defaultdict(list), defaultdict(list)
    for r in deals:
        if r.quantity > 0:
            sold[r.item_url].append((r.deal_ts, r.price / r.quantity))
    for r in valid(deals):
        good[r.item_url].append((r.deal_ts, r.price / r.quantity))
    want = defaultdict(lambda: [0, 0, 0, []])
    for a in P.quotes_with_status(read_table(spark, odd, "item_pages")).where("status = 'ok' AND price_ok").collect():
        past = [p for ts, p in sold[a.url] if a.fetched_at - day <= ts <= a.fetched_at]
        later = [p for ts, p in good[a.url] if a.fetched_at < ts <= a.fetched_at + day]
        for percent in (80, 90) if past else ():
            row = want[percent, "BUY" if a.price < rank(past, percent) * 0.9 else "WAIT"]
            row[0] += 1
            if a.price > 0 and later:
                row[1] += 1
                row[2] += rank(later, 50) > a.price
                row[3].append(rank(later, 50) / a.price - 1)
    got = {(r.percentile, r.signal): r for r in trading.backtest_buy_rule(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, (n, judged, gain, gains) in want.items():
        r = got[key]
        assert (r.n_asks, r.n_judged, r.n_gain) == (n, judged, gain)
        assert r.mean_gain is None if not gains else math.isclose(r.mean_gain, sum(gains) / len(gains), rel_tol=1e-9)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(r"\s+", " ", name.lower().replace("ё", "е")).strip(" ")


def expected_misses(watched, names):
    out = []
    for w in set(watched):
        for n in set(names) - set(watched):
            a, b = plain(w), plain(n)
            if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
                out.append((w, n, edits(a, b), names.count(n)))
    return sorted(out)


def test_near_misses_of_made_up_names(spark):
    # Made-up names, short ones included.
    watched = ["Ёлка", "Ёлка ", "ab", "", "Sword of the Sea", "💡x"]
    names = ["елка", "Елкa", "ёл ка", "a", "b", "abcd", "abcde", "sword  of the sea", "Swrd of he Sea", "words of the sea",
             "Sword of Sea", "Ёлка", "x", "xy💡", "", "елка", "Sea of the Sword"]
    got = watch.near_misses(spark.createDataFrame([(w,) for w in watched], "name string"),
                            spark.createDataFrame([(n,) for n in names], "name string"))
    assert sorted(map(tuple, got.collect())) == expected_misses(watched, names)


def test_near_misses_of_stored_names(spark, odd):
    watched = [r.name for r in read_table(spark, odd, "watchlist").collect()]
    names = [r.name for r in read_table(spark, odd, "market_items").collect()]
    assert sorted(map(tuple, market.watchlist_near_misses(spark, odd).collect())) == expected_misses(watched, names)
