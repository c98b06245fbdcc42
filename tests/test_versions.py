"""Updates that last: versions of tables, and jobs that start from what earlier ones left."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotlens.operators.deals import DEAL_KEY, deal_candidates
from lotlens.plans import maintenance, market, refresh
from lotlens.plans.context import Tables
from lotlens.schemas import TABLES
from lotlens.sources import pages as P
from lotlens.sources import versions
from lotlens.sources.tables import read_table, table_path


def start(spark, base, root):
    return versions.create(spark, str(root), {t: table_path(base, t) for t in TABLES})


def test_versions_change_all_tables_at_once(spark, odd, tmp_path):
    first = start(spark, odd, tmp_path / "m")
    n = first.read("deals").count()
    more = first.write(first.read("deals").limit(5), "deals")
    assert versions.latest(spark, str(tmp_path / "m")).read("deals").count() == n  # not committed yet
    second = first.commit(appended={"deals": more}, replaced={"colors": first.write(first.read("colors").limit(1), "colors")})
    now = versions.latest(spark, str(tmp_path / "m"))
    assert now.number == second.number == 1
    assert (now.read("deals").count(), now.read("colors").count()) == (n + 5, 1)
    assert (first.read("deals").count(), first.read("colors").count()) == (n, read_table(spark, odd, "colors").count())
    with pytest.raises(versions.ConcurrentUpdate):
        first.commit(appended={"deals": more})
    with pytest.raises(versions.ConcurrentUpdate):
        start(spark, odd, tmp_path / "m")
    assert versions.latest(spark, str(tmp_path / "m")).read("deals").count() == n + 5


def test_a_second_run_starts_where_the_first_ended(spark, odd, tmp_path):
    root = str(tmp_path / "m")
    start(spark, odd, root)
    old = read_table(spark, odd, "deals").agg(F.max("id")).first()[0]
    one, two = (maintenance.append_deals(spark, root) for _ in range(2))
    ids = sorted(r.id for r in one.select("id").union(two.select("id")).collect())
    assert ids == list(range(old + 1, old + 1 + 2 * one.count()))
    assert Tables(spark, root).deals.count() == read_table(spark, odd, "deals").count() + len(ids)
    assert maintenance.load_item_links(spark, root).where("status = 'loaded'").count() > 0
    assert maintenance.load_item_links(spark, root).where("status = 'loaded'").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scheduled_refreshes_follow_each_other(spark, request, folder, tmp_path):
    base, root = request.getfixturevalue(folder), str(tmp_path / "m")
    start(spark, base, root)
    log = refresh.scheduled_refreshes(spark, root).orderBy("as_of").collect()
    assert [str(r.as_of) for r in log] == refresh.SCHEDULE
    t, stored = Tables(spark, root), read_table(spark, base, "deals")
    last = stored.agg(F.max("id")).first()[0]
    for row in log:
        assert row.last_id == last + row.n_new_deals
        last = row.last_id
    new = t.deals.join(stored.select("id"), "id", "left_anti")
    assert new.count() == sum(r.n_new_deals for r in log) > 0
    assert new.groupBy(*DEAL_KEY).count().where("count > 1").count() == 0
    assert new.join(stored, DEAL_KEY, "left_semi").count() == 0
    signals = market.watched_signals(t, refresh.SCHEDULE[-1])
    assert signals.where("signal = 'BUY'").count() == log[-1].n_buy

    # The same day item by item: who is due, and what its pages add.
    ok = defaultdict(list)
    for r in P.classify_pages(t.item_pages).where("status = 'ok'").collect():
        ok[r.url].append(r.fetched_at)
    names = {r.name for r in t.watchlist.collect()}
    watched = {r.url: r.last_updated for r in read_table(spark, base, "market_items").collect() if r.name in names}
    priced = defaultdict(list)
    for r in P.quotes_with_status(t.item_pages).where("status IN ('ok', 'no_history') AND price_ok").collect():
        priced[r.url].append(r.fetched_at)
    sales = defaultdict(list)
    for r in deal_candidates(P.history_with_status(t.item_pages)).collect():
        sales[r.item_url].append((r.fetched_at, r.deal_ts, r.price))
    have, mark = defaultdict(set), {}
    for r in stored.where(F.col("item_url").isin(*watched)).collect():
        have[r.item_url].add((r.deal_ts, r.price))
        mark[r.item_url] = max(mark.get(r.item_url, r.deal_ts), r.deal_ts)
    before = dt.datetime.min
    for row in log:
        due = {u for u, at in watched.items() if at is None or at <= row.as_of - dt.timedelta(hours=1)}
        due = {u for u in due if any(before < at <= row.as_of for at in ok[u])}
        n = 0
        for u in due:
            fresh = {(ts, p) for at, ts, p in sales[u] if before < at <= row.as_of and (u not in mark or ts >= mark[u])}
            fresh -= have[u]
            n += len(fresh)
            have[u] |= fresh
            mark[u] = max([ts for ts, _ in fresh] + ([mark[u]] if u in mark else []), default=None)
            if mark[u] is None:
                del mark[u]
            if any(before < at <= row.as_of for at in priced[u]):
                watched[u] = row.as_of
        assert (row.n_refreshed, row.n_new_deals) == (len(due), n)
        before = row.as_of


def test_reconciled_deals_hold_what_pages_show(spark, odd, tmp_path):
    root = str(tmp_path / "m")
    start(spark, odd, root)
    before = read_table(spark, odd, "deals").collect()
    shown = Counter()
    pages = defaultdict(Counter)
    for r in deal_candidates(P.history_with_status(read_table(spark, odd, "item_pages"))).collect():
        pages[r.fetched_at, r.item_url][r.item_url, r.deal_ts, r.price] += 1
    for counts in pages.values():
        shown |= counts
    stored = Counter((r.item_url, r.deal_ts, r.price) for r in before)
    want = sorted((*k, n, stored[k]) for k, n in shown.items() if n != stored[k])
    assert sorted(map(tuple, maintenance.reconcile_deals(spark, root).collect())) == want and want
    after = Tables(spark, root).deals.collect()
    assert Counter((r.item_url, r.deal_ts, r.price) for r in after) == Counter({**stored, **shown})
    assert len({r.id for r in after}) == len(after)
    # Of surplus rows the lowest ids stay, unchanged.
    last = max(r.id for r in before)
    kept = {r for r in after if r.id <= last}
    assert kept <= set(before)
    lowest = defaultdict(list)
    for r in sorted(before, key=lambda r: r.id):
        lowest[r.item_url, r.deal_ts, r.price].append(r.id)
    want_ids = {i for k, ids in lowest.items() for i in (ids[:shown[k]] if k in shown else ids)}
    assert {r.id for r in kept} == want_ids
    assert maintenance.reconcile_deals(spark, root).count() == 0


def test_nightly_maintenance_counts_each_task(spark, odd, tmp_path):
    root = str(tmp_path / "m")
    start(spark, odd, root)
    deals = {r.id: r for r in read_table(spark, odd, "deals").collect()}
    repaired = {r.id: r for r in maintenance.D.repair_row_colors(read_table(spark, odd, "deals")).collect()}
    names = {r.url: r.name for r in read_table(spark, odd, "market_items").collect()}
    first = {}
    for i in sorted(deals):
        first.setdefault((deals[i].item_url, deals[i].deal_ts, deals[i].price), i)
    log = maintenance.nightly_maintenance(spark, root).orderBy("position").collect()
    assert [(r.task, r.table_name) for r in log] == maintenance.TASKS
    assert all(r.rows_before == r.rows_after + r.rows_removed for r in log)
    assert log[0].rows_changed == sum(repaired[i].row_color != deals[i].row_color for i in deals)
    assert log[1].rows_removed == len(deals) - len(first)
    assert log[2].rows_changed == sum(deals[i].name != names.get(deals[i].item_url) for i in first.values())
    again = maintenance.nightly_maintenance(spark, root).collect()
    assert sum(r.rows_removed for r in again) == 0
    assert Tables(spark, root).version.read("quarantined_items").count() == log[3].rows_removed > 0


def test_rebuilt_tables_follow_the_pages(spark, odd, tmp_path):
    from lotlens.plans.rebuild import rebuild_market_tables
    root = str(tmp_path / "m")
    start(spark, odd, root)
    got = {r.url: r for r in rebuild_market_tables(spark, root).collect()}
    t = Tables(spark, root)
    deals, names = t.deals.collect(), {}
    for r in P.extract_catalog(t.catalog_pages).orderBy("fetched_at", "page_url", "pos").collect():
        names.setdefault(r.url, r.name)
    assert {u: r.name for u, r in got.items()} == names
    latest = {}
    for r in P.quotes_with_status(t.item_pages).where("status IN ('ok', 'no_history') AND price_ok").collect():
        latest[r.url] = max(latest.get(r.url, (r.fetched_at, r.price)), (r.fetched_at, r.price))
    assert all((r.last_updated, r.min_price) == latest.get(u, (None, None)) for u, r in got.items())
    count = Counter(r.item_url for r in deals)
    assert all(r.n_deals == count[u] for u, r in got.items()) and len({r.id for r in deals}) == len(deals) > 0
    assert all(r.name == names.get(r.item_url) for r in deals)
    assert maintenance.reconcile_deals(spark, root).count() == 0
    assert {r.url for r in rebuild_market_tables(spark, root).collect()} == set(names)
