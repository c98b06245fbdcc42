"""The refresh cycle: bring stale watched items up to date from captured pages,
store their new deals and asks, then report buy signals for all watched items.

One plan handles every watched item at once, reading a table of captured
pages instead of visiting pages item by item.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.timeutil import ts_lit
from lotlens.operators import deals as D
from lotlens.operators import items as I
from lotlens.operators import market as M
from lotlens.sources import pages as P


@dataclass
class RefreshResult:
    new_deals: DataFrame    # rows to append to deals, with ids
    next_items: DataFrame   # next state of the item dimension
    signals: DataFrame      # buy_signals for every watched item
    lines: DataFrame        # report lines for every watched item
    refreshed: DataFrame    # urls of the items that were refreshed


def refresh_cycle(items: DataFrame, deals: DataFrame, pages: DataFrame, watchlist: DataFrame, as_of,
                  minutes: int = M.STALE_MINUTES, p: float = M.DEFAULT_P, factor: float = M.DEFAULT_FACTOR,
                  scope: str = "item", dedup: bool = True,
                  store_new_deals: Callable[[DataFrame], DataFrame] | None = None,
                  store_captures: Callable[[DataFrame], DataFrame] | None = None) -> RefreshResult:
    """One refresh run as of ``as_of``.

    Stale watched items with an 'ok' capture at or before ``as_of`` are
    refreshed; captures that are not ok are skipped, leaving their items
    stale. Candidate deals must parse (no sentinel time, no unparsed price)
    and lie at or after the item's stored mark; with ``dedup`` already stored
    sales and repeats within the batch are dropped. ``store_captures`` and
    ``store_new_deals`` may write the parsed captures and the new deals and
    return them read back, so later steps start from stored rows instead of
    recomputing (and the HTML is parsed once).
    """
    watched = M.select_watchlist(items, watchlist)
    stale = M.select_stale_items(items.join(watched.select("url"), "url", "left_semi"), as_of, minutes)
    captures = pages.where(F.col("fetched_at") <= ts_lit(as_of)) \
        .join(stale.select("url"), "url", "left_semi")
    parsed = P.parse_captures(captures)
    if store_captures is not None:
        parsed = store_captures(parsed)
    history = P.history_from(parsed)
    refreshed = history.where(F.col("status") == "ok").select(F.col("item_url").alias("url")).distinct()
    candidates = D.deal_candidates(history)
    # Marks and repeats of an item depend on its own deals only.
    own_deals = deals.join(refreshed.select(F.col("url").alias("item_url")), "item_url", "left_semi")
    candidates = D.keep_at_or_after_mark(candidates, own_deals if scope == "item" else deals, scope)
    if dedup:
        candidates = D.drop_stored_and_repeated(candidates, own_deals)
    new_deals = D.append_deals(deals, candidates)
    if store_new_deals is not None:
        new_deals = store_new_deals(new_deals)

    quotes = I.usable_quotes(P.quotes_from(parsed)).join(refreshed, "url", "left_semi")
    next_items = I.update_item_quotes(items, quotes, as_of)

    of_watched = deals.join(watched.select(F.col("url").alias("item_url")), "item_url", "left_semi")
    all_deals = of_watched.select(*D.DEAL_COLUMNS).unionByName(new_deals)
    watched_items = next_items.join(watched.select("url"), "url", "left_semi")
    signals = M.buy_signals(watched_items, all_deals, as_of, p, factor)
    return RefreshResult(new_deals, next_items, signals, M.render_report(signals), refreshed)


def refresh_worklist(items: DataFrame, pages: DataFrame, watchlist: DataFrame, as_of,
                     minutes: int = M.STALE_MINUTES) -> DataFrame:
    """Per watched item: is it due, its latest 'ok' capture at or before
    ``as_of``, and whether the refresh will update it (due and captured ok).

    Columns: url, name, last_updated, stale, n_ok_captures, latest_ok_capture,
    will_refresh. Items that are due without an ok capture stay stale.
    """
    watched = items.join(M.select_watchlist(items, watchlist).select("url"), "url", "left_semi")
    stale = M.select_stale_items(watched, as_of, minutes).select("url", F.lit(True).alias("_stale"))
    ok = (P.classify_pages(pages.where(F.col("fetched_at") <= ts_lit(as_of)).join(watched.select("url"),
                                                                                  "url", "left_semi"))
          .where(F.col("status") == "ok")
          .groupBy("url").agg(F.count(F.lit(1)).alias("n_ok_captures"),
                              F.max("fetched_at").alias("latest_ok_capture")))
    j = watched.select("url", "name", "last_updated").join(stale, "url", "left").join(ok, "url", "left")
    is_stale = F.coalesce(F.col("_stale"), F.lit(False))
    n_ok = F.coalesce(F.col("n_ok_captures"), F.lit(0)).cast("long")
    return j.select("url", "name", "last_updated", is_stale.alias("stale"), n_ok.alias("n_ok_captures"),
                    "latest_ok_capture", (is_stale & (n_ok > 0)).alias("will_refresh"))
