"""The price report on a hand-made item with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from lotlens.operators import market as M
from lotlens.schemas import DEALS, ITEMS

AS_OF = dt.datetime(2024, 1, 31)
URL = "https://example.net/lot/w"
QTY = [1, 1, 1, 1, 1, 1, 1, 10, 5, 1]
PRICE = [100, 110, 120, 130, 140, 150, 160, 2000, 1000, 300]


def deals_df(spark, extra=()):
    rows = [(i + 1, URL, AS_OF - dt.timedelta(hours=1, minutes=i), q, float(p), 1, "rgb(238, 238, 238)", None)
            for i, (q, p) in enumerate(zip(QTY, PRICE))]
    # One second too old: outside the trailing day.
    rows.append((11, URL, AS_OF - dt.timedelta(hours=24, seconds=1), 1, 1.0, 1, "x", None))
    rows += list(extra)
    return spark.createDataFrame(rows, DEALS)


def items_df(spark, ask):
    return spark.createDataFrame([(URL, "Widget", ask, None, None),
                                  ("https://example.net/lot/none", "Nothing", 5.0, None, None)], ITEMS)


@pytest.mark.parametrize("ask,signal", [(150.0, "BUY"), (180.0, "WAIT"), (None, "NO_QUOTE")])
def test_buy_signal(spark, ask, signal):
    rows = {r.url: r for r in M.buy_signals(items_df(spark, ask), deals_df(spark), AS_OF).collect()}
    r = rows[URL]
    assert (r.n_deals, r.percentile_price, r.typical_quantity, r.signal) == (10, 200.0, 10, signal)
    assert r.buy_below == pytest.approx(180.0)
    nd = rows["https://example.net/lot/none"]
    assert (nd.signal, nd.n_deals, nd.percentile_price, nd.buy_below) == ("NO_DATA", 0, None, None)


@pytest.mark.parametrize("p,value", [(0.0, 100.0), (0.5, 140.0), (1.0, 300.0), (0.9, 200.0), (0.8, 200.0)])
def test_percentile_levels(spark, p, value):
    recent = M.recent_unit_prices(deals_df(spark), AS_OF)
    assert M.price_percentile(recent, p).collect()[0].percentile_price == value


def test_exactly_24h_old_is_recent(spark):
    edge = [(12, URL, AS_OF - dt.timedelta(hours=24), 1, 50.0, 1, "x", None),
            (13, URL, AS_OF + dt.timedelta(hours=3), 1, 60.0, 1, "x", None),
            (14, URL, AS_OF, 0, 70.0, 1, "x", None)]
    ids = {r.id for r in M.recent_unit_prices(deals_df(spark, edge), AS_OF).collect()}
    assert 12 in ids and 13 in ids and 14 not in ids and 11 not in ids


def test_typical_lot_falls_back_without_band(spark):
    recent = M.recent_unit_prices(deals_df(spark), AS_OF)
    r = M.typical_lot_size(recent, M.price_percentile(recent), tol=0.0).collect()[0]
    assert (r.band_deals, r.typical_quantity) == (0, 1)


def test_report_lines(spark):
    s = M.buy_signals(items_df(spark, 150.0), deals_df(spark), AS_OF)
    lines = {r.url: r.line for r in M.render_report(s).collect()}
    assert lines[URL] == ("Аук 150.00 ₽, покупали 200.00 ₽ х 10 штук. |Widget| "
                          "Покупай ниже 180.00 ₽. Есть варианты")
    assert lines["https://example.net/lot/none"] == "Нет данных за последние сутки для Nothing."


def test_stale_boundary(spark):
    items = spark.createDataFrame([
        ("a", "A", None, None, AS_OF - dt.timedelta(minutes=59, seconds=59)),
        ("b", "B", None, None, AS_OF - dt.timedelta(minutes=60)),
        ("c", "C", None, None, None),
        ("d", "D", None, None, AS_OF + dt.timedelta(hours=1))], ITEMS)
    assert sorted(r.url for r in M.select_stale_items(items, AS_OF).collect()) == ["b", "c"]
