"""Captured auction pages as tables: catalog entries, asks, history rows, status.

Pages arrive as rendered HTML snapshots (``url, html, fetched_at``). Each page
is parsed once, a few at a time, by a parser that follows the element
structure. The only shuffle drops repeated captures of the same (url,
fetched_at), on the small extracted columns rather than on the HTML itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.batches import with_text_columns
from lotlens.functions.markup import CatalogPage, ItemPage
from lotlens.functions.prices import lenient_price

ITEM_URL_PREFIX = "https://auction.example.net/lot/"

ITEM_PAGE = ("page struct<throttled: boolean, ask_text: string, "
             "rows: array<struct<info_text: string, price_text: string, style: string>>>")
CATALOG_PAGE = "page array<struct<pos: int, item_id: string, name: string>>"


def read_pages(pages: DataFrame, reader: type[ItemPage | CatalogPage], fields: str) -> DataFrame:
    """(url, fetched_at, page): what ``reader`` finds in each page; NULL html is an empty page."""
    def records(htmls):
        return [[reader((html or b"").decode(errors="replace")).record() for html in htmls]]

    return with_text_columns(pages, records, fields, ("html",), keep=("url", "fetched_at"))


def status_of(throttled: Column, ask: Column, n_rows: Column) -> Column:
    """'throttled', 'no_quote', 'no_history' or 'ok': the first that applies."""
    no_quote = ask.isNull() | (ask == "")
    no_history = ~F.coalesce(n_rows > 0, F.lit(False))
    return (F.when(throttled, "throttled").when(no_quote, "no_quote")
            .when(no_history, "no_history").otherwise("ok"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Status of each distinct capture (url, fetched_at)."""
    return parse_captures(pages).select("url", "fetched_at", "status")


def extract_quotes(pages: DataFrame) -> DataFrame:
    """Lowest-ask text of each distinct capture with a non-empty ask, priced leniently."""
    return quotes_from(parse_captures(pages)).drop("status")


def extract_deal_rows(pages: DataFrame) -> DataFrame:
    """History rows of each distinct capture, in page order (pos is 1-based)."""
    return history_from(parse_captures(pages)).drop("status")


def extract_catalog(pages: DataFrame, url_prefix: str = ITEM_URL_PREFIX) -> DataFrame:
    """Catalog entries (page_url, fetched_at, pos, item_id, name, url).

    One row per listed element with a ``selectItem('<id>')`` argument; pos is
    the element's 1-based position on its page.
    """
    entries = read_pages(pages, CatalogPage, CATALOG_PAGE).select(
        F.col("url").alias("page_url"), "fetched_at", F.inline("page"))
    return entries.withColumn("url", F.concat(F.lit(url_prefix), "item_id"))


def parse_captures(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per capture: (url, fetched_at, status, ask_text, rows).

    ``rows`` is the array of history rows (info_text, price_text, style) in
    page order. This is the only pass over the HTML; everything the refresh
    needs (deal rows, asks, status) derives from this much smaller table.
    ``distinct=False`` keeps repeated captures (for streams, where later
    aggregation absorbs repeats and dedup state would grow forever).
    """
    page = read_pages(pages, ItemPage, ITEM_PAGE).select("url", "fetched_at", "page.*")
    parsed = page.select("url", "fetched_at", status_of(
        F.col("throttled"), F.col("ask_text"), F.size("rows")).alias("status"), "ask_text", "rows")
    return parsed.dropDuplicates(["url", "fetched_at"]) if distinct else parsed


def history_from(parsed: DataFrame) -> DataFrame:
    """History rows with their capture's status, from ``parse_captures``."""
    e = parsed.select(F.col("url").alias("item_url"), "fetched_at", "status",
                      F.posexplode("rows").alias("_p", "_row"))
    return e.select("item_url", "fetched_at", "status", (F.col("_p") + 1).cast("int").alias("pos"),
                    "_row.info_text", "_row.price_text", "_row.style")


def quotes_from(parsed: DataFrame) -> DataFrame:
    """Non-empty asks with status and lenient price, from ``parse_captures``."""
    q = parsed.where(F.col("ask_text") != "")
    price, ok = lenient_price(F.col("ask_text"))
    return q.select("url", "fetched_at", "status", "ask_text", price.alias("price"), ok.alias("price_ok"))


def history_with_status(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """History rows (as in ``extract_deal_rows``) carrying their page's status."""
    return history_from(parse_captures(pages, distinct))


def quotes_with_status(pages: DataFrame) -> DataFrame:
    """Asks (as in ``extract_quotes``) carrying their page's status."""
    return quotes_from(parse_captures(pages))
