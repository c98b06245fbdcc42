"""The price report: trailing-day unit prices, percentile, band, lot size, signal.

For every item the report answers: what did it sell for over the last day
(nearest-rank percentile of unit prices), in what lot size does it sell at
that price, and is the current ask below ``factor`` times that price?
One plan computes it for every item at once, keyed by ``item_url``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.money import format_rub
from lotlens.functions.positions import time_position
from lotlens.functions.ranks import nearest_rank
from lotlens.functions.timeutil import shifted

DEFAULT_P = 0.9
DEFAULT_FACTOR = 0.9
DEFAULT_TOL = 0.01
DEFAULT_HOURS = 24
STALE_MINUTES = 60


def select_watchlist(items: DataFrame, names: DataFrame) -> DataFrame:
    """(url, name) of items whose name equals a watched name exactly (binary)."""
    watched = names.select("name").distinct()
    return items.join(watched, on="name", how="left_semi").select("url", "name")


def select_stale_items(items: DataFrame, as_of, minutes: int = STALE_MINUTES) -> DataFrame:
    """Items never refreshed or refreshed at least ``minutes`` before ``as_of``."""
    cutoff = shifted(as_of, minutes=-minutes)
    return (items.where(F.col("last_updated").isNull() | (F.col("last_updated") <= cutoff))
            .select("url", "name", "last_updated"))


def recent_unit_prices(deals: DataFrame, as_of, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Deals at or after ``as_of - hours`` (no upper bound), lot > 0, with unit price."""
    return (deals.where((F.col("deal_ts") >= shifted(as_of, hours=-hours)) & (F.col("quantity") > 0))
            .select("id", "item_url", "deal_ts", "quantity",
                    F.try_divide(F.col("price"), F.col("quantity").cast("double")).alias("unit_price")))


def price_percentile(recent: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """(item_url, n_deals, percentile_price): exact nearest rank per item."""
    return nearest_rank(recent, ["item_url"], "unit_price", p,
                        out="percentile_price", n_col="n_deals")


def deals_near_percentile(recent: DataFrame, pct: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """Recent deals with |unit_price - percentile_price| < tol (band join on item_url)."""
    return (recent.join(pct.select("item_url", "percentile_price"), on="item_url", how="inner")
            .where(F.abs(F.col("unit_price") - F.col("percentile_price")) < F.lit(tol))
            .select("id", "item_url", "deal_ts", "quantity", "unit_price", "percentile_price"))


def _mode_quantity(rows: DataFrame) -> DataFrame:
    """Per item, the most frequent quantity; ties go to the quantity whose
    first row in (unit_price, id) order comes first."""
    per_q = rows.groupBy("item_url", "quantity").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(F.struct("unit_price", "id")).alias("_first"))
    pick = F.min(F.struct((-F.col("_cnt")).alias("neg"), F.col("_first").alias("first"),
                          F.col("quantity").alias("q")))
    return per_q.groupBy("item_url").agg(pick["q"].alias("typical_quantity"),
                                         F.sum("_cnt").alias("_rows"))


def typical_lot_size(recent: DataFrame, pct: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """(item_url, band_deals, typical_quantity) for items with recent deals.

    The mode is taken over the band deals; an item without any (only possible
    with ``tol`` 0) falls back to the mode over all its recent deals.
    """
    band = _mode_quantity(deals_near_percentile(recent, pct, tol))
    overall = _mode_quantity(recent).select("item_url", F.col("typical_quantity").alias("_all_q"))
    return (pct.select("item_url").join(band, "item_url", "left").join(overall, "item_url", "left")
            .select("item_url", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("band_deals"),
                    F.coalesce(F.col("typical_quantity"), F.col("_all_q")).cast("int")
                    .alias("typical_quantity")))


def quantity_histogram(recent: DataFrame) -> DataFrame:
    return recent.groupBy("item_url", "quantity").agg(F.count(F.lit(1)).alias("n_deals"))


def deal_time_span(recent: DataFrame) -> DataFrame:
    return recent.groupBy("item_url").agg(F.min("deal_ts").alias("first_deal_ts"),
                                          F.max("deal_ts").alias("last_deal_ts"),
                                          F.count(F.lit(1)).alias("n_deals"))


def items_without_recent_deals(items: DataFrame, recent: DataFrame) -> DataFrame:
    traded = recent.select(F.col("item_url").alias("url")).distinct()
    return items.join(traded, on="url", how="left_anti").select("url", "name")


def attach_item_state(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Each deal with its item's ask and refresh time by url; NULL on a miss.

    Items are hashed, so that the deals of a busy item need no sort in one task.
    """
    state = items.select(F.col("url").alias("item_url"), "min_price", "last_updated").hint("shuffle_hash")
    return deals.select("id", "item_url").join(state, on="item_url", how="left") \
        .select("id", "item_url", "min_price", "last_updated")


def buy_signals(items: DataFrame, deals: DataFrame, as_of, p: float = DEFAULT_P,
                factor: float = DEFAULT_FACTOR, tol: float = DEFAULT_TOL,
                hours: int = DEFAULT_HOURS) -> DataFrame:
    """One row per item: n_deals, percentile_price, typical_quantity, buy_below, signal.

    BUY when the ask is strictly below ``factor`` x percentile price, else
    WAIT; NO_DATA without trailing-day deals; NO_QUOTE without an ask.
    """
    recent = recent_unit_prices(deals, as_of, hours)
    pct = price_percentile(recent, p)
    lots = typical_lot_size(recent, pct, tol)
    stats = pct.join(lots, on="item_url", how="left").withColumnRenamed("item_url", "url")
    s = items.select("url", "name", "min_price").join(stats, on="url", how="left")
    buy_below = F.col("percentile_price") * F.lit(factor)
    n = F.coalesce(F.col("n_deals"), F.lit(0)).cast("long")
    signal = (F.when(n == 0, "NO_DATA").when(F.col("min_price").isNull(), "NO_QUOTE")
              .when(F.col("min_price") < buy_below, "BUY").otherwise("WAIT"))
    return s.select("url", "name", "min_price", n.alias("n_deals"), "percentile_price",
                    "typical_quantity", buy_below.alias("buy_below"), signal.alias("signal"))


# Report lines in the site's language. Values: ask, percentile price, lot size,
# name, threshold and advice (offers below the threshold, or wait for the market);
# the other two lines name an item without trailing-day deals or without an ask.
REPORT_LINE = "Аук %s, покупали %s х %s штук. |%s| Покупай ниже %s. %s"
ADVICE_BUY, ADVICE_WAIT = "Есть варианты", "Жди рынка"
NO_DATA_LINE = "Нет данных за последние сутки для %s."
NO_QUOTE_LINE = "Нет текущей цены на аукционе для %s."


def render_report(signals: DataFrame) -> DataFrame:
    """One text line per item in the site's wording: (url, name, signal, line)."""
    advice = F.when(F.col("signal") == "BUY", ADVICE_BUY).otherwise(ADVICE_WAIT)
    priced = F.format_string(REPORT_LINE, format_rub(F.col("min_price")), format_rub(F.col("percentile_price")),
                             F.col("typical_quantity"), F.col("name"), format_rub(F.col("buy_below")), advice)
    line = (F.when(F.col("signal") == "NO_DATA", F.format_string(NO_DATA_LINE, F.col("name")))
            .when(F.col("signal") == "NO_QUOTE", F.format_string(NO_QUOTE_LINE, F.col("name"))).otherwise(priced))
    return signals.select("url", "name", "signal", line.alias("line"))


def format_prices(items: DataFrame) -> DataFrame:
    return (items.where(F.col("min_price").isNotNull())
            .select("url", "min_price", format_rub(F.col("min_price")).alias("min_price_text")))


def item_deal_history(watched: DataFrame, deals: DataFrame) -> DataFrame:
    """Full deal history of watched items, newest first; items without deals once."""
    d = deals.select(F.col("item_url").alias("url"), F.col("id").alias("deal_id"),
                     "deal_ts", "price", "quantity")
    h = watched.select("name", "url").join(d, on="url", how="left")
    return time_position(h, ["url"], "deal_ts", "deal_id", descending=True) \
        .select("name", "url", "deal_id", "deal_ts", "price", "quantity", "position")


def best_ask_by_name(watchlist: DataFrame, items: DataFrame) -> DataFrame:
    """Per watched name: matching urls and the lowest positive ask (ties by url)."""
    names = watchlist.select("name").distinct()
    m = names.join(items.select("name", "url", "min_price"), on="name", how="left")
    usable = F.when(F.col("min_price") > 0, F.struct(F.col("min_price").alias("p"), F.col("url").alias("u")))
    best = F.min(usable)
    return (m.groupBy("name").agg(F.count("url").alias("n_urls"), best.alias("_b"))
            .select("name", "n_urls", F.col("_b.u").alias("best_url"), F.col("_b.p").alias("best_ask")))
