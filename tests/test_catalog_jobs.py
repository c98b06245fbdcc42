"""Catalog jobs, snapshot appends and the refresh run on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotlens.plans import maintenance, refresh
from lotlens.schemas import TABLES
from lotlens.sources import versions
from lotlens.sources.tables import read_table, table_path
from tests import html_reference as H
from tests import rules_reference as R

PREFIX = "https://auction.example.net/lot/"


def entries(spark, base):
    out = []
    for r in read_table(spark, base, "catalog_pages").collect():
        if r.html:
            out += [(r.fetched_at, r.url, pos, iid, name, PREFIX + iid) for pos, iid, name in H.catalog(r.html)]
    return sorted(out)


def test_catalog_changes_and_load(spark, odd):
    items = {r.url: r for r in read_table(spark, odd, "market_items").collect()}
    listed = {}
    for t, page, pos, iid, name, url in entries(spark, odd):
        listed[url] = name
    got = {r.url: (r.item_name, r.listed_name, r.change) for r in maintenance.catalog_changes(spark, odd).collect()}
    for url in set(items) | set(listed):
        i = items[url].name if url in items else None
        li = listed.get(url)
        change = "new" if i is None else "unlisted" if li is None else "renamed" if i != li else "same"
        assert got[url] == (i, li, change)
    loaded = {r.url: r for r in maintenance.load_catalog(spark, odd).collect()}
    assert set(loaded) == set(items) | set(listed)
    first = {}
    for t, page, pos, iid, name, url in entries(spark, odd):
        first.setdefault(url, name)
    for url, r in loaded.items():
        assert r.name == (items[url].name if url in items else first[url])


def test_load_item_links(spark, odd):
    stored = {r.item_id for r in read_table(spark, odd, "item_links").collect()}
    seen, want = set(), {}
    for t, page, pos, iid, name, url in entries(spark, odd):
        want[(page, t, pos)] = "loaded" if iid not in stored and iid not in seen else "conflict"
        seen.add(iid)
    got = {(r.page_url, r.fetched_at, r.pos): r.status for r in maintenance.load_item_links(spark, odd).collect()}
    assert got == want


def test_append_price_snapshots(spark, sf001):
    names = {r.url: r.name for r in read_table(spark, sf001, "market_items").collect()}
    want = []
    for r in read_table(spark, sf001, "item_pages").distinct().collect():
        text = H.ask_text(r.html) if r.html else None
        if text and r.url in names:
            price, ok = R.lenient_price(text)
            if ok:
                want.append((r.fetched_at, r.url, names[r.url], price))
    want.sort()
    start = read_table(spark, sf001, "price_snapshots").agg(F.max("id")).first()[0]
    got = maintenance.append_price_snapshots(spark, sf001).orderBy("id").collect()
    assert [(r.id, r.item_name, r.price, r.ts) for r in got] == \
        [(start + 1 + i, n, p, t) for i, (t, u, n, p) in enumerate(want)]


def test_refresh_cycle_writes_its_tables(spark, sf001, tmp_path):
    root = str(tmp_path / "market")
    versions.create(spark, root, {t: table_path(sf001, t) for t in TABLES})
    new = refresh.refresh_cycle(spark, root)
    left = versions.latest(spark, root)
    report = [r.line for r in left.read("report").collect()]
    watched = {r.name for r in read_table(spark, sf001, "watchlist").collect()}
    items = read_table(spark, sf001, "market_items")
    n_watched = items.where(F.col("name").isin(*watched)).count()
    assert len(report) == n_watched
    stored = read_table(spark, sf001, "deals")
    assert new.join(stored, ["item_url", "deal_ts", "price"], "left_semi").count() == 0
    assert new.select("item_url", "deal_ts", "price").distinct().count() == new.count()
    ids = [r.id for r in new.orderBy("id").collect()]
    start = stored.agg(F.max("id")).first()[0]
    assert ids == list(range(start + 1, start + 1 + len(ids)))
    assert left.read("deals").count() == stored.count() + len(ids)


def test_refresh_cycle_appends_exactly_the_new_sales(spark, odd):
    import datetime as dt
    as_of = dt.datetime(2026, 12, 2)
    items = read_table(spark, odd, "market_items").collect()
    watch = {r.name for r in read_table(spark, odd, "watchlist").collect()}
    stale = {i.url for i in items if i.name in watch
             and (i.last_updated is None or i.last_updated <= as_of - dt.timedelta(minutes=60))}
    deals = read_table(spark, odd, "deals").collect()
    stored = {(d.item_url, d.deal_ts, d.price) for d in deals}
    marks = {}
    for d in deals:
        marks[d.item_url] = max(marks.get(d.item_url, d.deal_ts), d.deal_ts)
    caps = {(r.url, r.fetched_at): r.html for r in read_table(spark, odd, "item_pages").collect()}
    cands = []
    for (url, t), html in sorted(caps.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        if url not in stale or t > as_of or H.status(html) != "ok":
            continue
        for pos, (info, price_text, style) in enumerate(H.history(H.parse(html)), start=1):
            ts, qty, lvl, status = R.deal_info(info)
            price, ok = R.lenient_price(price_text)
            if status == "ok" and ok and (url not in marks or ts >= marks[url]):
                cands.append(((t, url, pos), (url, ts, price), qty))
    seen, want = set(), []
    for order, key, qty in sorted(cands):
        if key not in stored and key not in seen:
            seen.add(key)
            want.append((*key, qty))
    assert want
    got = refresh.refresh_cycle(spark, odd).orderBy("id").collect()
    assert [(r.item_url, r.deal_ts, r.price, r.quantity) for r in got] == want


def test_refresh_worklist(spark, odd):
    import datetime as dt
    as_of = dt.datetime(2026, 12, 2)
    watch = {r.name for r in read_table(spark, odd, "watchlist").collect()}
    items = [i for i in read_table(spark, odd, "market_items").collect() if i.name in watch]
    caps = {(r.url, r.fetched_at): r.html for r in read_table(spark, odd, "item_pages").collect()}
    got = {r.url: r for r in refresh.refresh_worklist(spark, odd).collect()}
    assert set(got) == {i.url for i in items}
    for i in items:
        ok = [t for (u, t), h in caps.items() if u == i.url and t <= as_of and H.status(h) == "ok"]
        stale = i.last_updated is None or i.last_updated <= as_of - dt.timedelta(minutes=60)
        g = got[i.url]
        assert (g.stale, g.n_ok_captures, g.latest_ok_capture, g.will_refresh) == \
            (stale, len(ok), max(ok) if ok else None, stale and bool(ok))
