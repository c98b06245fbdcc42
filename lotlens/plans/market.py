"""Price-report jobs over the trailing day before ``AS_OF``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import market as M
from lotlens.operators.watch import near_misses
from lotlens.plans.context import AS_OF, Tables
from lotlens.sources.store import TableStore


def _recent(t: Tables) -> DataFrame:
    return M.recent_unit_prices(t.deals, AS_OF)


def buy_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """BUY / WAIT / NO_QUOTE / NO_DATA for every item (p 0.9, factor 0.9)."""
    t = Tables(spark, base_dir)
    return M.buy_signals(t.items, t.deals, AS_OF)


def recent_unit_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recent(Tables(spark, base_dir))


def price_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_percentile(_recent(Tables(spark, base_dir)), 0.9)


def price_percentile_p80(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same percentile at p 0.8 (the level the user notes mention)."""
    return M.price_percentile(_recent(Tables(spark, base_dir)), 0.8)


def deals_near_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _recent(Tables(spark, base_dir))
    return M.deals_near_percentile(r, M.price_percentile(r), M.DEFAULT_TOL)


def typical_lot_size(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _recent(Tables(spark, base_dir))
    return M.typical_lot_size(r, M.price_percentile(r), M.DEFAULT_TOL)


def quantity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.quantity_histogram(_recent(Tables(spark, base_dir)))


def deal_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.deal_time_span(_recent(Tables(spark, base_dir)))


def items_without_recent_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.items_without_recent_deals(t.items, _recent(t))


def attach_item_state(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.attach_item_state(t.deals, t.items)


def watched_signals(t: Tables, as_of=AS_OF) -> DataFrame:
    watched = M.select_watchlist(t.items, t.watchlist)
    items = t.items.join(watched.select("url"), "url", "left_semi")
    return M.buy_signals(items, t.deals, as_of)


def render_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report lines for the watched items, also written as a text file."""
    t = Tables(spark, base_dir)
    store = TableStore.for_job(spark, "render_report")
    stored = store.write_state(M.render_report(watched_signals(t)), "lines")
    store.write_text(stored.orderBy("name", "url").select("line"), "report")
    return stored


def watchlist_near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that the watchlist misses by a small difference in spelling."""
    t = Tables(spark, base_dir)
    return near_misses(t.watchlist, t.items)


def format_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.format_prices(Tables(spark, base_dir).items)


def select_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.select_watchlist(t.items, t.watchlist)


def select_stale_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.select_stale_items(Tables(spark, base_dir).items, AS_OF)


def best_ask_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.best_ask_by_name(t.watchlist, t.items)


def item_deal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    watched = t.items.join(t.watchlist.select("name").distinct(), "name", "left_semi")
    return M.item_deal_history(watched, t.deals)
