"""Trading analytics over the whole stored deal history.

Valid deals exclude unparsed rows (price or lot not positive) and the two
parse-sentinel times; repeated stored rows count, as they are stored.
Per-item statistics go through partial aggregates, the bucketed exact rank
selection, or windows over pre-aggregated rows (one row per item-day or
item-hour), so a very busy item never sorts all its deals in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.colors import normalized_color
from lotlens.functions.deal_info import BAD_DATE_TS, NO_MATCH_TS
from lotlens.functions.ranks import nearest_rank, rank_at, rank_select
from lotlens.functions.timeutil import hours_between, ts_lit
from lotlens.operators.backtest import prices_around

TREND_ORIGIN = "2026-11-01 00:00:00"


def valid_deals(deals: DataFrame) -> DataFrame:
    """Deals with lot and price above 0 and a real time, plus unit_price."""
    bad_ts = F.col("deal_ts").isin(ts_lit(NO_MATCH_TS), ts_lit(BAD_DATE_TS))
    return (deals.where((F.col("quantity") > 0) & (F.col("price") > 0) & ~bad_ts)
            .withColumn("unit_price", F.col("price") / F.col("quantity").cast("double")))


def _hour(c: str = "deal_ts"):
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def bar_aggregates():
    first = F.min(F.struct("deal_ts", "id", "unit_price"))["unit_price"]
    last = F.max(F.struct("deal_ts", "id", "unit_price"))["unit_price"]
    return [F.count(F.lit(1)).alias("n_deals"), F.sum("quantity").cast("long").alias("units"),
            F.sum("price").alias("turnover"), first.alias("open"), F.max("unit_price").alias("high"),
            F.min("unit_price").alias("low"), last.alias("close")]


BAR_COLUMNS = ["item_url", "hour", "n_deals", "units", "turnover", "vwap", "open", "high", "low", "close"]


def finish_bars(bars: DataFrame) -> DataFrame:
    return bars.withColumn("vwap", F.col("turnover") / F.col("units")).select(*BAR_COLUMNS)


def hourly_price_bars(valid: DataFrame) -> DataFrame:
    """OHLC, volume, turnover and VWAP of unit prices per (item_url, hour)."""
    return finish_bars(valid.withColumn("hour", _hour()).groupBy("item_url", "hour").agg(*bar_aggregates()))


def rolling_percentile(valid: DataFrame, p: float = 0.9, hours: int = 24) -> DataFrame:
    """Per (item_url, hour) with a deal: nearest-rank p over [hour+1h-24h, hour+1h).

    Prices are counted by hour first. Time is cut into spans of ``hours``, so a
    window lies in the span of its last hour and the one before: each count goes
    to two spans, however long the window is, and is ranked there for every hour.
    """
    epoch = ts_lit("1970-01-01 00:00:00")
    hist = (valid.where("item_url IS NOT NULL AND unit_price IS NOT NULL")
            .groupBy("item_url", F.timestamp_diff("HOUR", epoch, _hour()).alias("h"), "unit_price")
            .agg(F.count(F.lit(1)).alias("c")))
    span = F.floor(F.col("h") / hours)
    sold = (hist.select("item_url", F.explode(F.array(span, span + 1)).alias("_span"), F.struct("unit_price", "h", "c").alias("_e"))
            .groupBy("item_url", "_span").agg(F.sort_array(F.collect_list("_e")).alias("_sold")))

    def inside(e, h):
        return (e["h"] > h - hours) & (e["h"] <= h)

    def counted(h):
        return F.struct(h.alias("h"), F.aggregate(
            "_sold", F.lit(0).cast("long"), lambda n, e: F.when(inside(e, h), n + e["c"]).otherwise(n)).alias("n"))

    def ranked(w):
        """The price at which the running count reaches the rank."""
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("price"))
        return F.struct(w["h"].alias("h"), w["n"].alias("n"), F.aggregate("_sold", start, lambda s, e: F.when(
            (s["seen"] < w["rank"]) & inside(e, w["h"]),
            F.struct((s["seen"] + e["c"]).alias("seen"), e["unit_price"].alias("price"))).otherwise(s))["price"].alias("p"))

    traded = F.array_distinct(F.filter(F.col("_sold.h"), lambda h: F.floor(h / hours) == F.col("_span")))
    windows = F.transform(F.transform(traded, counted), lambda w: F.struct(
        w["h"].alias("h"), w["n"].alias("n"), rank_at(w["n"], p).alias("rank")))
    return sold.select("item_url", F.inline(F.transform(windows, ranked))).select(
        "item_url", F.timestamp_add("HOUR", F.col("h"), epoch).alias("hour"), F.col("n").alias("n_deals"), F.col("p").alias("p90"))


def trading_sessions(valid: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of an item's deals with no gap above ``gap_minutes``.

    Sessions are first cut within each (item, hour), then stitched across
    hours on one row per local session.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    per_ts = (valid.groupBy("item_url", "deal_ts").agg(F.count(F.lit(1)).alias("_n"),
                                                        F.sum("quantity").cast("long").alias("_u"))
              .withColumn("_h", _hour()))
    w = Window.partitionBy("item_url", "_h").orderBy("deal_ts")
    prev = F.lag("deal_ts").over(w)
    local = per_ts.withColumn("_new", F.when(prev.isNull() | (F.col("deal_ts") > prev + gap), 1).otherwise(0))
    local = local.withColumn("_lid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("item_url", "_h", "_lid").agg(
        F.min("deal_ts").alias("s"), F.max("deal_ts").alias("e"),
        F.sum("_n").alias("n"), F.sum("_u").alias("u"))
    w2 = Window.partitionBy("item_url").orderBy("s")
    prev_end = F.lag("e").over(w2)
    pieces = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end + gap), 1).otherwise(0))
    pieces = pieces.withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy("item_url", "_gid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"),
        F.sum("n").cast("long").alias("n_deals"), F.sum("u").cast("long").alias("units")
    ).drop("_gid")


def deals_with_prior_ask(valid: DataFrame, asks: DataFrame) -> DataFrame:
    """As-of join: each valid deal with the latest ask of its url at or before it.

    Deals and asks are put in one order per (url, day), where the last ask
    seen is carried forward. What earlier days leave comes from a window over
    one row per (url, day), so rows never multiply.
    """
    a = asks.where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).select(
        F.col("url").alias("item_url"), F.col("fetched_at").alias("deal_ts"),
        F.struct("fetched_at", "price").alias("_ask"))
    d = valid.select("id", "item_url", "deal_ts", "unit_price", F.lit(True).alias("_deal"))
    rows = d.unionByName(a, allowMissingColumns=True).withColumn("_day", F.to_date("deal_ts"))
    # An ask captured at the very time of a deal counts for it: NULL _deal sorts first.
    so_far = (Window.partitionBy("item_url", "_day").orderBy("deal_ts", F.col("_deal").asc_nulls_first(), "_ask")
              .rowsBetween(Window.unboundedPreceding, 0))
    days = a.groupBy("item_url", F.to_date("deal_ts").alias("_day")).agg(F.max("_ask").alias("_ask"))
    days = days.unionByName(d.select("item_url", F.to_date("deal_ts").alias("_day")).distinct(),
                            allowMissingColumns=True).groupBy("item_url", "_day").agg(F.max("_ask").alias("_ask"))
    before = Window.partitionBy("item_url").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("item_url", "_day", F.last("_ask", ignorenulls=True).over(before).alias("_earlier"))
    j = rows.withColumn("_same_day", F.last("_ask", ignorenulls=True).over(so_far)).where("_deal").join(
        days, ["item_url", "_day"], "left").withColumn("_prior", F.coalesce("_same_day", "_earlier"))
    prior = F.col("_prior.price")
    return j.select("id", "item_url", "deal_ts", "unit_price", prior.alias("prior_ask"),
                    F.col("_prior.fetched_at").alias("ask_fetched_at"),
                    F.when(prior != 0, F.col("unit_price") / prior).alias("ask_ratio"))


def signal_history(asks: DataFrame, deals: DataFrame, p: float = 0.9, factor: float = 0.9,
                   hours: int = 24) -> DataFrame:
    """The buy signal as of every captured ask, over its own trailing window.

    Asks meet deals that were counted by hour and price first, see ``prices_around``.
    """
    a = asks.select("url", "fetched_at", F.col("price").alias("ask"))
    sold = deals.where(F.col("quantity") > 0).withColumn("unit_price", F.col("price") / F.col("quantity").cast("double"))
    pct = rank_select(prices_around(a, sold, -hours, 0), ["url", "fetched_at"], "unit_price", lambda n: rank_at(n, p),
                      out="percentile_price", n_col="n_deals", weight="n")
    s = a.join(pct, ["url", "fetched_at"], "left")
    n = F.coalesce(F.col("n_deals"), F.lit(0)).cast("long")
    below = F.col("percentile_price") * F.lit(factor)
    sig = F.when(n == 0, "NO_DATA").when(F.col("ask") < below, "BUY").otherwise("WAIT")
    return s.select("url", "fetched_at", "ask", n.alias("n_deals"), "percentile_price",
                    below.alias("buy_below"), sig.alias("signal"))


def top_traded_items(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k items with most valid deals (ties by url): a partial top-k."""
    per = valid.groupBy("item_url").agg(F.count(F.lit(1)).alias("n_deals"),
                                        F.sum("quantity").cast("long").alias("units"))
    top = per.orderBy(F.col("n_deals").desc(), F.col("item_url").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_deals").desc(), F.col("item_url").asc()))
    return top.select("item_url", "n_deals", "units", rank.cast("int").alias("rank"))


def item_history_stats(valid: DataFrame) -> DataFrame:
    """Per item: n_deals, units, first/last time, last and median unit price."""
    last = F.max(F.struct("deal_ts", "id", "unit_price"))["unit_price"]
    agg = valid.groupBy("item_url").agg(
        F.count(F.lit(1)).alias("n_deals"), F.sum("quantity").cast("long").alias("units"),
        F.min("deal_ts").alias("first_deal_ts"), F.max("deal_ts").alias("last_deal_ts"),
        last.alias("last_unit_price"))
    med = nearest_rank(valid, ["item_url"], "unit_price", 0.5, out="median_unit_price", n_col=None)
    return agg.join(med, "item_url", "left")


def item_market_summary(items: DataFrame, valid: DataFrame) -> DataFrame:
    s = item_history_stats(valid).withColumnRenamed("item_url", "url")
    j = items.select("url", "name", "min_price").join(s, "url", "left")
    return j.select("url", "name", "min_price",
                    F.coalesce(F.col("n_deals"), F.lit(0)).cast("long").alias("n_deals"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
                    "first_deal_ts", "last_deal_ts", "last_unit_price", "median_unit_price",
                    F.try_divide(F.col("min_price"), F.col("median_unit_price")).alias("ask_to_median"))


def same_name_price_spread(items: DataFrame, valid: DataFrame) -> DataFrame:
    med = nearest_rank(valid, ["item_url"], "unit_price", 0.5, out="m", n_col=None) \
        .withColumnRenamed("item_url", "url")
    j = items.select("url", "name").join(med, "url", "left")
    g = j.groupBy("name").agg(F.count(F.lit(1)).alias("n_urls"), F.count("m").alias("n_traded"),
                              F.min("m").alias("low_median"), F.max("m").alias("high_median"))
    return g.where(F.col("n_urls") >= 2).select(
        "name", "n_urls", "n_traded", "low_median", "high_median",
        F.try_divide(F.col("high_median"), F.col("low_median")).alias("spread"))


def _premium(valid: DataFrame, dim: str, base_value, out_ratio: str) -> DataFrame:
    """Median unit price per (item, ``dim``) and its ratio to the item's base level."""
    med = nearest_rank(valid, ["item_url", dim], "unit_price", 0.5, out="median_unit_price", n_col="n_deals")
    base = med.where(F.col(dim) == F.lit(base_value)).select("item_url", F.col("median_unit_price").alias("_base"))
    j = med.join(base, "item_url", "left")
    return j.withColumn(out_ratio, F.try_divide(F.col("median_unit_price"), F.col("_base"))).drop("_base")


def enchant_price_premium(valid: DataFrame) -> DataFrame:
    enchanted = valid.where(F.col("enchant_level") > 1).select("item_url").distinct()
    v = valid.join(enchanted, "item_url", "left_semi")
    return _premium(v, "enchant_level", 1, "premium").select(
        "item_url", "enchant_level", "n_deals", "median_unit_price", "premium")


def with_color_tier(valid: DataFrame, colors: DataFrame) -> DataFrame:
    tiers = colors.select(F.col("rgb").alias("_color"), F.col("sort_order").alias("tier"))
    return valid.withColumn("_color", normalized_color(F.col("row_color"))) \
        .join(tiers, "_color", "left").drop("_color")


def color_price_premium(valid: DataFrame, colors: DataFrame) -> DataFrame:
    v = with_color_tier(valid, colors).withColumn("_t", F.coalesce(F.col("tier"), F.lit(-1)))
    multi = v.groupBy("item_url").agg(F.count_distinct("_t").alias("_k")).where(F.col("_k") >= 2)
    v = v.join(multi.select("item_url"), "item_url", "left_semi")
    med = nearest_rank(v, ["item_url", "_t"], "unit_price", 0.5, out="median_unit_price", n_col="n_deals")
    base = med.where(F.col("_t") == 1).select("item_url", F.col("median_unit_price").alias("_base"))
    return med.join(base, "item_url", "left").select(
        "item_url", F.when(F.col("_t") >= 0, F.col("_t")).cast("int").alias("tier"), "n_deals",
        "median_unit_price", F.try_divide(F.col("median_unit_price"), F.col("_base")).alias("premium"))


def lot_size_discount(valid: DataFrame) -> DataFrame:
    multi = (valid.groupBy("item_url").agg(F.count_distinct("quantity").alias("_k"))
             .where(F.col("_k") >= 2).select("item_url"))
    v = valid.join(multi, "item_url", "left_semi")
    return _premium(v, "quantity", 1, "ratio").select(
        "item_url", "quantity", "n_deals", "median_unit_price", "ratio")


def daily_close(valid: DataFrame) -> DataFrame:
    last = F.max(F.struct("deal_ts", "id", "unit_price"))["unit_price"]
    return valid.withColumn("day", F.to_date("deal_ts")).groupBy("item_url", "day").agg(last.alias("close"))


def price_volatility(valid: DataFrame) -> DataFrame:
    """Sample std-dev of day-to-day log returns of the daily close, per item.

    The lag runs over one row per traded (item, day).
    """
    c = daily_close(valid)
    prev = F.lag("close").over(Window.partitionBy("item_url").orderBy("day"))
    r = c.withColumn("_ret", F.log(F.col("close") / prev))
    return r.groupBy("item_url").agg(
        F.count(F.lit(1)).alias("n_days"), F.count("_ret").alias("n_returns"),
        F.when(F.count("_ret") >= 2, F.stddev_samp("_ret")).alias("volatility"))


def price_trend_slope(valid: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """OLS slope of unit price on fractional days since ``origin``, per item."""
    x = hours_between(ts_lit(origin), F.col("deal_ts")) / 24.0
    v = valid.withColumn("_x", x)
    agg = v.groupBy("item_url").agg(
        F.count(F.lit(1)).alias("n_deals"), F.covar_samp("_x", "unit_price").alias("_cxy"),
        F.var_samp("_x").alias("_vx"), F.avg("unit_price").alias("_my"),
        F.min("_x").alias("_x0"), F.max("_x").alias("_x1"))
    slope = F.when(F.col("_x1") > F.col("_x0"), F.col("_cxy") / F.col("_vx"))
    return agg.select("item_url", "n_deals", slope.alias("slope"),
                      F.try_divide(100 * slope, F.col("_my")).alias("slope_pct"))


def price_outliers(valid: DataFrame, high: float = 5.0, low: float = 0.2) -> DataFrame:
    v = valid.withColumn("_day", F.to_date("deal_ts"))
    med = nearest_rank(v, ["item_url", "_day"], "unit_price", 0.5, out="day_median", n_col=None)
    j = v.join(med, ["item_url", "_day"])
    out = j.where((F.col("unit_price") > high * F.col("day_median")) | (F.col("unit_price") < low * F.col("day_median")))
    return out.select("id", "item_url", "deal_ts", "unit_price", "day_median",
                      (F.col("unit_price") / F.col("day_median")).alias("ratio"))


def daily_turnover_rollup(valid: DataFrame) -> DataFrame:
    """Per (day, item), per day and overall: deals, units, turnover (ROLLUP)."""
    v = valid.withColumn("day", F.to_date("deal_ts"))
    r = v.rollup("day", "item_url").agg(F.count(F.lit(1)).alias("n_deals"),
                                        F.sum("quantity").cast("long").alias("units"),
                                        F.sum("price").alias("turnover"),
                                        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "item_day").when(F.col("_g") == 1, "day").otherwise("total")
    return r.select(level.alias("level"), "day", "item_url", "n_deals", "units", "turnover")


def signal_changes(history: DataFrame) -> DataFrame:
    """Captures at which an item's buy signal differs from its previous capture.

    ``history`` is ``signal_history``; the previous capture is found per url
    (captures per item are few) in fetched_at order.
    """
    w = Window.partitionBy("url").orderBy("fetched_at")
    h = history.withColumn("previous_signal", F.lag("signal").over(w)) \
        .withColumn("previous_fetched_at", F.lag("fetched_at").over(w))
    return h.where(F.col("previous_signal").isNotNull() & (F.col("signal") != F.col("previous_signal"))) \
        .select("url", "fetched_at", "previous_fetched_at", "previous_signal", "signal", "ask", "buy_below")
