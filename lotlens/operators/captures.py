"""What captured pages tell about an item over time: uncovered periods, and its names and asks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.deal_info import deal_info


def history_gaps(history: DataFrame, deals: DataFrame) -> DataFrame:
    """(url, gap_start, gap_end, n_stored): periods that no capture of an item covers.

    A page lists an item's newest sales only, so an 'ok' capture covers the time from
    the earliest sale on it to its own. Between two captures too far apart, sales
    scrolled off unseen; ``n_stored`` counts the deals stored for such a period.
    """
    rows = history.where("status = 'ok'").select(
        F.col("item_url").alias("url"), "fetched_at", deal_info(F.col("info_text")).alias("i"))
    covers = rows.where("i.parse_status = 'ok'").groupBy("url", "fetched_at").agg(
        F.min("i.deal_ts").alias("since")).where("since <= fetched_at")
    # One row per capture. What earlier ones reach to tells whether a gap lies before this one.
    before = Window.partitionBy("url").orderBy("since", "fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covers.withColumn("gap_start", F.max("fetched_at").over(before)).where("gap_start < since").select(
        "url", "gap_start", F.col("since").alias("gap_end"))
    # A gap meets deals day by day, so a busy item's deals and gaps are not all paired.
    days = gaps.withColumn("day", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))))
    sold = deals.select(F.col("item_url").alias("url"), "deal_ts", F.to_date("deal_ts").alias("day")).groupBy(
        "url", "day", "deal_ts").agg(F.count(F.lit(1)).alias("n"))
    stored = days.join(sold, ["url", "day"]).where("gap_start < deal_ts AND deal_ts < gap_end").groupBy(
        "url", "gap_start").agg(F.sum("n").alias("n_stored"))
    return gaps.join(stored, ["url", "gap_start"], "left").select(
        "url", "gap_start", "gap_end", F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored"))


def item_versions(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """(url, valid_from, valid_to, name, min_price): each name and ask an item has had.

    A row holds from the observation that brought its state to the next change; the
    last one is open. Name or ask is NULL until it was first seen.
    """
    named = entries.groupBy("url", "fetched_at").agg(
        F.max(F.struct("page_url", "pos", "name"))["name"].alias("name"))
    asked = quotes.groupBy("url", "fetched_at").agg(F.max("price").alias("min_price"))
    seen = named.join(asked, ["url", "fetched_at"], "full")
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    state = seen.select("url", "fetched_at", *[F.last(c, ignorenulls=True).over(by_time).alias(c)
                                               for c in ("name", "min_price")])
    now = F.struct("name", "min_price")
    changed = state.withColumn("_before", F.lag(now).over(by_time)).where(~now.eqNullSafe(F.col("_before")))
    return changed.select("url", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"), "name", "min_price")
