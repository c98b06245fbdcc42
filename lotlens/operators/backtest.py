"""Whole-market prices over time, and what the buy rule would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.ranks import nearest_rank, rank_at, rank_select
from lotlens.sources.store import TableStore

ASK = ["url", "fetched_at"]


def market_price_index(valid: DataFrame) -> DataFrame:
    """(day, n_items, mean_change, index_value): a chained daily index of median unit prices.

    Each day is compared with the last day before it that had deals, over the items
    that sold on both, every item counting once. ``valid`` needs unit prices of real
    lots; rows of enchant_level 0 hold none and are left out.
    """
    daily = nearest_rank(valid.where("enchant_level != 0").withColumn("day", F.to_date("deal_ts")),
                         ["item_url", "day"], "unit_price", 0.5, out="day_price", n_col=None)
    daily = TableStore.for_job(valid.sparkSession, "day_prices").write_state(daily, "day_prices")
    # One row a day.
    days = daily.select("day").distinct().withColumn("_before", F.lag("day").over(Window.orderBy("day")))
    earlier = daily.select("item_url", F.col("day").alias("_before"), F.col("day_price").alias("_price"))
    changes = daily.join(days, "day").join(earlier, ["item_url", "_before"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg(F.ln("day_price") - F.ln("_price")).alias("mean_change"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"), "mean_change",
        (100 * F.exp(F.sum(F.coalesce("mean_change", F.lit(0.0))).over(so_far))).alias("index_value"))


def prices_around(asks: DataFrame, deals: DataFrame, start: int, end: int, after_start: bool = False) -> DataFrame:
    """(url, fetched_at, unit_price, n): how often each unit price was paid from
    ``start`` to ``end`` hours around each ask, both ends included (the first one
    not if ``after_start``).

    Deals are counted by hour first. An ask takes whole hours as counted, and looks
    at single deals in the hours at its window's two ends only.
    """
    def at(hours: int):
        return F.col("fetched_at") + F.expr(f"INTERVAL '{hours}' HOUR")

    hour = F.expr("INTERVAL 1 HOUR")
    deals = deals.select(F.col("item_url").alias("url"), "deal_ts", "unit_price",
                         F.date_trunc("hour", "deal_ts").cast("timestamp_ntz").alias("hour"))
    spans = asks.select(*ASK, at(start).alias("lo"), at(end).alias("hi"))
    spans = spans.withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "lo").cast("timestamp_ntz"), F.date_trunc("hour", "hi").cast("timestamp_ntz"), hour)))
    whole = (F.col("hour") > F.col("lo")) & (F.col("hour") + hour <= F.col("hi"))
    counted = deals.groupBy("url", "hour", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    inside = F.col("deal_ts") > F.col("lo") if after_start else F.col("deal_ts") >= F.col("lo")
    ends = spans.where(~whole).join(deals, ["url", "hour"]).where(inside & (F.col("deal_ts") <= F.col("hi")))
    return spans.where(whole).join(counted, ["url", "hour"]).select(*ASK, "unit_price", "n").unionByName(
        ends.select(*ASK, "unit_price", F.lit(1).cast("long").alias("n"))).groupBy(*ASK, "unit_price").agg(
        F.sum("n").alias("n"))


def backtest_buy_rule(asks: DataFrame, deals: DataFrame, valid: DataFrame, percentiles=(80, 90), factor: float = 0.9,
                      hours: int = 24) -> DataFrame:
    """Per percentile and signal: how asks compare with the median price of the day after.

    ``asks`` has url, fetched_at and price. The rule says BUY below ``factor`` times
    the percentile of the day before, else WAIT; asks without deals in that day are
    left out. An ask is judged if it is above 0 and deals follow within a day.
    """
    store = TableStore.for_job(asks.sparkSession, "backtest")
    sold = deals.where("quantity > 0").withColumn("unit_price", F.col("price") / F.col("quantity").cast("double"))
    past = store.write_state(prices_around(asks, sold, -hours, 0), "past")
    future = prices_around(asks, valid, 0, hours, after_start=True)
    later = store.write_state(rank_select(future, ASK, "unit_price", lambda n: rank_at(n, 0.5), out="next_price",
                                          n_col=None, weight="n"), "later")
    parts = None
    for percentile in percentiles:
        level = rank_select(past, ASK, "unit_price", lambda n: F.greatest(F.lit(1), F.ceil(n * percentile / 100)),
                            out="level", n_col=None, weight="n").withColumn("percentile", F.lit(percentile))
        parts = level if parts is None else parts.unionByName(level)
    judged = (F.col("price") > 0) & F.col("next_price").isNotNull()
    return asks.select(*ASK, "price").join(parts, ASK).join(later, ASK, "left").withColumn(
        "signal", F.when(F.col("price") < F.col("level") * factor, "BUY").otherwise("WAIT")).groupBy(
        "percentile", "signal").agg(
        F.count(F.lit(1)).alias("n_asks"), F.count_if(judged).alias("n_judged"),
        F.count_if(judged & (F.col("next_price") > F.col("price"))).alias("n_gain"),
        F.avg(F.when(judged, F.col("next_price") / F.col("price") - 1)).alias("mean_gain"))
