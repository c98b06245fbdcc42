"""Jobs over captured pages equal brute-force Python computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lotlens.plans import maintenance, pages
from lotlens.sources.tables import read_table
from tests import html_reference as H
from tests import rules_reference as R

AS_OF_PAGES = dt.datetime(2026, 12, 2)


def captures(spark, base):
    out = {}
    for r in read_table(spark, base, "item_pages").collect():
        out[(r.url, r.fetched_at)] = r.html
    return out


def good_rows(html):
    rows = []
    for pos, (info, price_text, style) in enumerate(H.history(H.parse(html)), start=1):
        ts, qty, lvl, status = R.deal_info(info)
        price, ok = R.lenient_price(price_text)
        rows.append((pos, ts, qty, lvl, status, price, ok, style))
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_page_ingest_audit(spark, request, folder):
    base = request.getfixturevalue(folder)
    stored = {(d.item_url, d.deal_ts, d.price) for d in read_table(spark, base, "deals").collect()}
    got = {(r.url, r.fetched_at): (r.status, r.n_rows, r.n_ok, r.n_stored, r.n_new)
           for r in pages.page_ingest_audit(spark, base).collect()}
    want = {}
    for (url, t), html in captures(spark, base).items():
        rows = good_rows(html) if html else []
        ok = [r for r in rows if r[4] == "ok" and r[6]]
        n_stored = sum((url, r[1], r[5]) in stored for r in ok)
        want[(url, t)] = (H.status(html), len(rows), len(ok), n_stored, len(ok) - n_stored)
    assert got == want


def test_capture_status_by_hour(spark, sf001):
    caps = captures(spark, sf001)
    per = Counter((t.replace(minute=0, second=0, microsecond=0), H.status(h)) for (u, t), h in caps.items())
    tot = Counter(t.replace(minute=0, second=0, microsecond=0) for (u, t) in caps)
    got = {(r.hour, r.status): (r.n_pages, r.share) for r in pages.capture_status_by_hour(spark, sf001).collect()}
    assert got == {k: (n, pytest.approx(n / tot[k[0]])) for k, n in per.items()}


def test_item_liquidity(spark, sf001):
    caps = captures(spark, sf001)
    latest = {}
    for (url, t), html in caps.items():
        if H.status(html) == "ok" and (url not in latest or t > latest[url][0]):
            latest[url] = (t, html)
    got = {r.url: r.liquidity for r in pages.item_liquidity(spark, sf001).collect()}
    items = [r.url for r in read_table(spark, sf001, "market_items").collect()]
    assert set(got) == set(items)
    for url in items:
        want = 24.0
        if url in latest:
            ok = [r for r in good_rows(latest[url][1]) if r[4] == "ok"]
            if ok:
                last = max(ok, key=lambda r: r[0])
                want = min((AS_OF_PAGES - last[1]).total_seconds() / 3600, 24.0)
        assert got[url] == pytest.approx(want), url


def test_update_item_quotes(spark, sf001):
    caps = captures(spark, sf001)
    best = {}
    for (url, t), html in caps.items():
        if H.status(html) in ("ok", "no_history"):
            price, ok = R.lenient_price(H.ask_text(html))
            if ok and (url not in best or t > best[url][0]):
                best[url] = (t, price)
    got = {r.url: r for r in maintenance.update_item_quotes(spark, sf001).collect()}
    for it in read_table(spark, sf001, "market_items").collect():
        g = got[it.url]
        if it.url in best:
            assert (g.min_price, g.last_updated) == (best[it.url][1], AS_OF_PAGES)
        else:
            assert (g.min_price, g.last_updated) == (it.min_price, it.last_updated)
        assert g.liquidity == it.liquidity and g.name == it.name
    assert len(got) == read_table(spark, sf001, "market_items").count()


def test_append_deals_ids_and_rows(spark, sf001):
    caps = captures(spark, sf001)
    want = []
    for (url, t), html in sorted(caps.items()):
        if H.status(html) != "ok":
            continue
        for pos, ts, qty, lvl, status, price, ok, style in good_rows(html):
            if status == "ok" and ok:
                color = None if style is None else style.replace("color: ", "").replace(";", "").strip(" ")
                want.append((t, url, pos, ts, qty, price, lvl, color))
    want.sort(key=lambda r: (r[0], r[1], r[2]))
    start = read_table(spark, sf001, "deals").agg({"id": "max"}).first()[0]
    got = maintenance.append_deals(spark, sf001).orderBy("id").collect()
    assert [r.id for r in got] == list(range(start + 1, start + 1 + len(want)))
    assert [(r.item_url, r.deal_ts, r.quantity, r.price, r.enchant_level, r.row_color) for r in got] == \
        [(u, ts, q, p, lv, c) for _, u, _, ts, q, p, lv, c in want]


def test_history_gaps(spark, odd):
    covered, stored = {}, {}
    for (url, fetched_at), html in captures(spark, odd).items():
        if H.status(html) == "ok":
            times = [r[1] for r in good_rows(html) if r[4] == "ok"]
            if times and min(times) <= fetched_at:
                covered.setdefault(url, []).append((min(times), fetched_at))
    for d in read_table(spark, odd, "deals").select("item_url", "deal_ts").collect():
        stored.setdefault(d.item_url, []).append(d.deal_ts)
    want = []
    for url, spans in covered.items():
        end = None
        for a, b in sorted(spans):
            if end and end < a:
                want.append((url, end, a, sum(end < ts < a for ts in stored.get(url, []))))
            end = max(b, end or b)
    assert sorted(map(tuple, pages.history_gaps(spark, odd).collect())) == sorted(want) and want


def test_item_versions_hold_the_state_of_every_moment(spark, odd):
    from lotlens.operators.items import usable_quotes
    from lotlens.sources import pages as P
    seen = {}
    for e in P.extract_catalog(read_table(spark, odd, "catalog_pages")).orderBy("page_url", "pos").collect():
        seen.setdefault(e.url, {}).setdefault(e.fetched_at, {})["name"] = e.name
    for q in usable_quotes(P.quotes_with_status(read_table(spark, odd, "item_pages"))).collect():
        seen.setdefault(q.url, {}).setdefault(q.fetched_at, {})["price"] = q.price
    want = []
    for url, times in seen.items():
        rows, state = [], {}
        for at in sorted(times):
            state = state | times[at]
            now = (state.get("name"), state.get("price"))
            if not rows or rows[-1][1] != now:
                rows.append((at, now))
        want += [(url, at, after, *now) for (at, now), after in zip(rows, [*[r[0] for r in rows[1:]], None])]
    got = {(r[0], r[1]): tuple(r) for r in pages.item_versions(spark, odd).collect()}
    assert got == {(r[0], r[1]): r for r in want} and len(got) == len(want)
