"""Table maintenance: boundaries and laws (idempotence, no lost rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from lotlens.operators import deals as D
from lotlens.operators import items as I
from lotlens.operators import snapshots as S
from lotlens.plans import maintenance
from lotlens.schemas import DEALS, ITEMS, PRICE_SNAPSHOTS
from lotlens.sources import versions
from lotlens.sources.tables import read_table

T = dt.datetime(2026, 11, 20, 12, 0)


def deal(i, url, ts, price=100.0, qty=1, name=None, color="rgb(1, 1, 1)"):
    return (i, url, ts, qty, price, 1, color, name)


def test_dedup_keeps_lowest_id_and_ignores_quantity(spark):
    df = spark.createDataFrame([deal(3, "a", T, qty=1), deal(7, "a", T, qty=5), deal(8, "a", T, price=101.0),
                                deal(9, "b", T)], DEALS)
    once = D.dedup_deals(df)
    assert sorted(r.id for r in once.collect()) == [3, 8, 9]
    assert sorted(r.id for r in D.dedup_deals(once).collect()) == [3, 8, 9]
    assert D.removed_rows(df, once).first().removed_rows == 1


def test_dedup_on_stored_deals_is_idempotent(spark, odd):
    deals = read_table(spark, odd, "deals")
    once = D.dedup_deals(deals)
    assert once.count() == D.dedup_deals(once).count()
    assert once.count() == deals.select(*D.DEAL_KEY).distinct().count()


def test_marks_by_item_and_global(spark):
    stored = spark.createDataFrame([deal(1, "A", T), deal(2, "B", T - dt.timedelta(hours=2))], DEALS)
    cand = spark.createDataFrame(
        [("B", T, h, T - dt.timedelta(hours=3 - h), 1, 10.0 + h, 1, "c") for h in range(4)],
        "item_url string, fetched_at timestamp_ntz, pos int, deal_ts timestamp_ntz, quantity int, "
        "price double, enchant_level int, row_color string")
    item = D.append_new_deals(stored, cand, "item").collect()
    glob = D.append_new_deals(stored, cand, "global").collect()
    assert sorted(r.deal_ts.hour for r in item) == [10, 11, 12]
    assert [r.deal_ts.hour for r in glob] == [12]
    assert sorted(r.id for r in item) == [3, 4, 5]


def test_append_ids_follow_capture_order(spark):
    stored = spark.createDataFrame([deal(41, "z", T)], DEALS)
    cand = spark.createDataFrame(
        [("b", T, 2, T, 1, 5.0, 1, "c"), ("a", T, 1, T, 1, 5.0, 1, "c"),
         ("a", T - dt.timedelta(days=1), 9, T, 1, 5.0, 1, "c"), ("b", T, 1, T, 1, 5.0, 1, "c")],
        "item_url string, fetched_at timestamp_ntz, pos int, deal_ts timestamp_ntz, quantity int, "
        "price double, enchant_level int, row_color string")
    rows = D.append_deals(stored, cand).orderBy("id").collect()
    assert [r.id for r in rows] == [42, 43, 44, 45]
    assert [r.item_url for r in rows] == ["a", "a", "b", "b"]
    assert all(r.name is None for r in rows)


def test_backfill_names_overwrites_and_nulls_orphans(spark):
    deals = spark.createDataFrame([deal(1, "a", T, name="old"), deal(2, "x", T, name="kept?")], DEALS)
    items = spark.createDataFrame([("a", "New Name ", None, None, None)], ITEMS)
    once = D.backfill_deal_names(deals, items)
    assert {r.id: r.name for r in once.collect()} == {1: "New Name ", 2: None}
    assert {r.id: r.name for r in D.backfill_deal_names(once, items).collect()} == {1: "New Name ", 2: None}


def test_load_catalog_keeps_existing_and_first_listing(spark):
    items = spark.createDataFrame([("u1", "Old", 5.0, 1.0, T)], ITEMS)
    entries = spark.createDataFrame(
        [("p2", T, 1, "u1", "Renamed", "u1"), ("p1", T, 3, "u2", "Second", "u2"),
         ("p1", T, 2, "u2", "First", "u2"), ("p0", T + dt.timedelta(1), 1, "u3", "Third", "u3")],
        "page_url string, fetched_at timestamp_ntz, pos int, item_id string, name string, url string")
    nxt = I.load_catalog(items, entries)
    got = {r.url: (r.name, r.min_price) for r in nxt.collect()}
    assert got == {"u1": ("Old", 5.0), "u2": ("First", None), "u3": ("Third", None)}
    assert I.load_catalog(nxt, entries).count() == 3
    assert I.load_catalog(items, entries.limit(0)).count() == 1


def test_update_quotes_never_inserts(spark):
    items = spark.createDataFrame([("a", "A", 1.0, 2.0, None), ("b", "B", 3.0, None, T)], ITEMS)
    quotes = spark.createDataFrame(
        [("a", T, 10.0), ("a", T + dt.timedelta(hours=1), 11.0), ("zz", T, 99.0)],
        "url string, fetched_at timestamp_ntz, price double")
    as_of = T + dt.timedelta(days=1)
    got = {r.url: (r.min_price, r.liquidity, r.last_updated) for r in I.update_item_quotes(items, quotes, as_of).collect()}
    assert got == {"a": (11.0, 2.0, as_of), "b": (3.0, None, T)}


def test_quarantine_loses_no_row(spark, odd):
    items = read_table(spark, odd, "market_items")
    q, rest = I.quarantine_items(I.mark_unmeasured_items(items))
    assert q.count() + rest.count() == items.count()
    assert q.where("liquidity IS NOT NULL").count() == 0 and rest.where("liquidity IS NULL").count() == 0


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 12, 1)
    snaps = spark.createDataFrame([
        (1, "x", 1.0, as_of - dt.timedelta(days=7)),
        (2, "x", 1.0, as_of - dt.timedelta(days=7, microseconds=1)),
        (3, "x", 1.0, None)], PRICE_SNAPSHOTS)
    assert sorted(r.id for r in S.expire_price_snapshots(snaps, as_of).collect()) == [1, 3]


def test_load_item_links_flags_conflicts(spark):
    links = spark.createDataFrame([("old", "Old", "u/old")], "item_id string, name string, url string")
    entries = spark.createDataFrame(
        [("p", T, 1, "old", "Old", "u/old"), ("p", T, 2, "new", "N", "u/new"), ("p", T, 3, "new", "N", "u/new")],
        "page_url string, fetched_at timestamp_ntz, pos int, item_id string, name string, url string")
    got = {r.pos: r.status for r in I.load_item_links(links, entries).collect()}
    assert got == {1: "conflict", 2: "loaded", 3: "conflict"}


def test_typed_scan_projects_columns(spark, sf001):
    from lotlens.sources.tables import scan_table, table_path
    df = scan_table(spark, table_path(sf001, "deals"), "deals", ["id", "price"])
    assert df.columns == ["id", "price"] and dict(df.dtypes) == {"id": "bigint", "price": "double"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,price:double>" in plan


@pytest.mark.parametrize("job,table", [(maintenance.dedup_deals, "deals"),
                                       (maintenance.expire_price_snapshots, "price_snapshots")])
def test_removed_rows_stand_beside_the_new_state(spark, odd, tmp_path, job, table):
    kept = job(spark, odd, str(tmp_path / "out")).count()
    removed = versions.latest(spark, str(tmp_path / "out")).read("removed_rows").collect()
    assert [r.removed_rows for r in removed] == [read_table(spark, odd, table).count() - kept]
    assert removed[0].removed_rows > 0
