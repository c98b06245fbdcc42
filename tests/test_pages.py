"""Page extraction agrees with a brute-force HTML-parser reading, on the
stored captures and on hand-made pages with odd markup."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotlens.schemas import PAGES
from lotlens.session import apply_job_settings
from lotlens.sources import pages as P
from lotlens.sources.tables import read_table
from tests import html_reference as H

# Made-up pages for the test: the ids and classes of the auction site's markup.
T0 = dt.datetime(2026, 11, 20, 12, 0, 0)
OK_PAGE = """<html><body><div id="modelWaitRequest" style="display: none;">wait</div>
<span id="tempMinPrice">1&nbsp;234,50 ₽</span>
<table><tbody id="contentHistoryLoots">
  <tr><td style="color: rgb(238, 238, 238);">30.01.2024, 23:10:00 <b>x5</b></td><td>6 000 ₽</td></tr>
  <tr><td colspan="2">separator</td></tr>
  <tr><td style="color: rgb(228, 79, 94);">30.01.2024, 18:30:00 +7</td><td>9&nbsp;500,25 ₽</td></tr>
  <tr><td>31.11.2026, 10:00:00</td><td>—</td></tr>
</tbody></table></body></html>"""
THROTTLED_STYLE = OK_PAGE.replace('style="display: none;"', 'style="display: block;"')
THROTTLED_CLASS = OK_PAGE.replace('style="display: none;"', 'class="modal show"')
EMPTY_ASK = OK_PAGE.replace("1&nbsp;234,50 ₽", " &nbsp; ")
NO_HISTORY = OK_PAGE.split("<table>")[0] + "<table><tbody id=\"contentHistoryLoots\"></tbody></table>"
UPPER_ATTRS = OK_PAGE.replace('<span id="tempMinPrice">', '<SPAN ID="tempMinPrice">').replace(
    "₽</span>", "₽</SPAN>", 1)
CATALOG = """<div id="listItems">
<div class="contentItem" onclick="selectItem('ab12')"><img src="x.png"><span class="nameItemText"> Widget &amp; Co </span></div>
<div class="contentItem big" onclick="selectItem('cd34')"><span class="nameItemText">Кварцевый&nbsp;маяк</span></div>
<div class="contentItem"><span class="nameItemText">No id</span></div>
<div class="contentItem" onclick="selectItem('ef56')"><span class="nameItemText">&#1046;&#x416;</span></div>
</div>"""

MADE_UP = [
    ("u/ok", OK_PAGE, T0, "ok"),
    ("u/ok", OK_PAGE, T0, "ok"),  # the same capture stored twice
    ("u/t1", THROTTLED_STYLE, T0, "throttled"),
    ("u/t2", THROTTLED_CLASS, T0, "throttled"),
    ("u/empty", EMPTY_ASK, T0, "no_quote"),
    ("u/nohist", NO_HISTORY, T0, "no_history"),
    ("u/null", None, T0, "no_quote"),
    ("u/upper", UPPER_ATTRS, T0, "ok"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(u, h, t) for u, h, t, _ in MADE_UP]
    return spark.createDataFrame(rows, PAGES)


def test_status_of_made_up_pages(made_up):
    got = {(r.url, r.status) for r in P.classify_pages(made_up).collect()}
    assert got == {(u, s) for u, _, _, s in MADE_UP}


def test_rows_of_made_up_page(made_up):
    rows = P.extract_deal_rows(made_up.where("url = 'u/ok'")).orderBy("pos").collect()
    assert [(r.pos, r.info_text, r.price_text, r.style) for r in rows] == [
        (1, "30.01.2024, 23:10:00 x5", "6 000 ₽", "color: rgb(238, 238, 238);"),
        (2, "30.01.2024, 18:30:00 +7", "9 500,25 ₽", "color: rgb(228, 79, 94);"),
        (3, "31.11.2026, 10:00:00", "—", None),
    ]


def test_quote_of_made_up_page(made_up):
    q = {r.url: (r.ask_text, r.price, r.price_ok) for r in P.extract_quotes(made_up).collect()}
    assert q["u/ok"] == ("1 234,50 ₽", 1234.5, True)
    assert "u/empty" not in q and "u/null" not in q
    assert q["u/upper"][1] == 1234.5


def test_catalog_entries_decode_entities(spark):
    df = spark.createDataFrame([("c/1", CATALOG, T0), ("c/2", None, T0)], PAGES)
    got = [(r.pos, r.item_id, r.name, r.url) for r in P.extract_catalog(df).orderBy("pos").collect()]
    assert got == [
        (1, "ab12", "Widget & Co", "https://auction.example.net/lot/ab12"),
        (2, "cd34", "Кварцевый маяк", "https://auction.example.net/lot/cd34"),
        (4, "ef56", "ЖЖ", "https://auction.example.net/lot/ef56"),
    ]
    assert [(p, i, n) for p, i, n, _ in got] == H.catalog(CATALOG)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_captures_match_html_parser(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = read_table(spark, base, "item_pages")
    raw = {(r.url, r.fetched_at): r.html for r in pages.collect()}
    status = {(r.url, r.fetched_at): r.status for r in P.classify_pages(pages).collect()}
    assert status == {k: H.status(h) for k, h in raw.items()}
    rows = {}
    for r in P.extract_deal_rows(pages).collect():
        rows.setdefault((r.item_url, r.fetched_at), []).append((r.pos, r.info_text, r.price_text, r.style))
    want = {k: [(i + 1, *x) for i, x in enumerate(H.history(H.parse(h)))] for k, h in raw.items() if h}
    assert {k: sorted(v) for k, v in rows.items()} == {k: v for k, v in want.items() if v}
    quotes = {(r.url, r.fetched_at): r.ask_text for r in P.extract_quotes(pages).collect()}
    assert quotes == {k: H.ask_text(h) for k, h in raw.items() if h and H.ask_text(h)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_catalog_matches_html_parser(spark, request, folder):
    pages = read_table(spark, request.getfixturevalue(folder), "catalog_pages")
    got = sorted((r.page_url, r.fetched_at, r.pos, r.item_id, r.name) for r in P.extract_catalog(pages).collect())
    want = sorted((r.url, r.fetched_at, *e) for r in pages.collect() if r.html for e in H.catalog(r.html))
    assert got == want


def test_history_with_status_is_computed_per_page(spark, made_up):
    rows = P.history_with_status(made_up).where(F.col("item_url") == "u/t1").collect()
    assert {r.status for r in rows} == {"throttled"} and len(rows) == 3


# Made-up markup that browsers accept: no end tags or quotes, nesting, comments, sections.
ODD_PAGE = """<!-- <span id="tempMinPrice">999</span> --><![if !IE]><div class=show id=modelWaitRequest>wait</div>
<div id="tempMinPrice"><div>от</div> 120 ₽</div><table><tbody id=contentHistoryLoots>
<tr><td style="color: red">30.01.2024, 23:10:00<td>6 000 ₽ &#9999999;
<tr><td>one cell only
<tr><td>31.01.2024, 23:10:00<td><table><tr><td>7</td></tr></table></table><p>after</p>"""


def test_uneven_markup(spark):
    df = spark.createDataFrame([("u/a", ODD_PAGE, T0), ("u/b", ODD_PAGE.replace("class=show", ""), T0)], PAGES)
    parsed = {r.url: r for r in P.parse_captures(df).collect()}
    assert parsed["u/a"].status == "throttled" and parsed["u/b"].status == "ok"
    assert parsed["u/a"].ask_text == "от 120 ₽"
    assert [(r.info_text, r.price_text, r.style) for r in parsed["u/a"].rows] == [
        ("30.01.2024, 23:10:00", "6 000 ₽ \ufffd", "color: red"), ("31.01.2024, 23:10:00", "7", None)]


def test_status_does_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("u", '<b id="tempMinPrice">5</b>', T0)], PAGES)
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert P.classify_pages(df).first().status == "no_history"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_similar_class_is_no_catalog_item(spark):
    page = '<div class="contentItem-old" onclick="selectItem(\'a\')"></div><div class=contentItem onclick="selectItem(\'b\')">'
    rows = P.extract_catalog(spark.createDataFrame([("c", page, T0)], PAGES)).collect()
    assert [(r.pos, r.item_id) for r in rows] == [(1, "b")]


def test_few_page_records_are_held_at_once(spark):
    class Record(dict):
        held = 0

        def __init__(self):
            Record.held += 1
            super().__init__(held=Record.held)

        def __del__(self):
            Record.held -= 1

    class Reader:
        def __init__(self, page):
            assert len(page) == 300_000

        def record(self):
            return Record()

    pages = spark.createDataFrame([(f"u/{i}", "x" * 300_000, T0) for i in range(30)], PAGES).coalesce(1)
    held = [r.page.held for r in P.read_pages(pages, Reader, "page struct<held: int>").collect()]
    assert len(held) == 30 and max(held) < 10


def test_large_pages_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    apply_job_settings(spark)
    pages = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("html"))
    assert max(r["size"] for r in pages.mapInArrow(sizes, "size bigint").collect()) < 12 << 20
