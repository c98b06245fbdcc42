"""Liquidity: hours since a deep-enough sale, capped at a day (lower = sells faster)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.ranks import rank_select
from lotlens.functions.timeutil import hours_between, ts_lit

CAP_HOURS = 24.0
HISTORY_DEPTH = 200


def item_liquidity(items: DataFrame, history: DataFrame, parsed_ts: DataFrame, as_of,
                   cap: float = CAP_HOURS) -> DataFrame:
    """From each url's latest 'ok' capture: hours from its last-listed parsed deal
    to ``as_of``, capped at ``cap`` (no lower clamp); ``cap`` without one.

    ``history``: rows with status (``history_with_status``); ``parsed_ts``:
    (item_url, fetched_at, pos, deal_ts) of rows whose date parsed 'ok'.
    """
    latest = (history.where(F.col("status") == "ok").groupBy("item_url")
              .agg(F.max("fetched_at").alias("fetched_at")))
    rows = parsed_ts.join(latest, ["item_url", "fetched_at"], "inner")
    last_row = rows.groupBy("item_url").agg(F.max(F.struct("pos", "deal_ts"))["deal_ts"].alias("_ts"))
    j = items.select("url").join(last_row.withColumnRenamed("item_url", "url"), "url", "left")
    liq = F.least(hours_between(F.col("_ts"), ts_lit(as_of)), F.lit(cap))
    return j.select("url", F.coalesce(liq, F.lit(cap)).alias("liquidity"))


def history_liquidity(items: DataFrame, deals: DataFrame, as_of, depth: int = HISTORY_DEPTH,
                      cap: float = CAP_HOURS) -> DataFrame:
    """Hours from the ``depth``-th most recent stored deal (at or before
    ``as_of``) to ``as_of``, at most ``cap``; ``cap`` with fewer deals."""
    d = deals.where(F.col("deal_ts") <= ts_lit(as_of))
    counts = d.groupBy("item_url").agg(F.count(F.lit(1)).alias("n_deals"))
    # The depth-th newest time is the (n - depth + 1)-th oldest one.
    kth = rank_select(d, ["item_url"], "deal_ts", lambda n: n - depth + 1, out="_ts", n_col=None,
                      bucket=lambda c: F.date_trunc("hour", c), keep=lambda n: n >= depth)
    j = (items.select("url").join(counts.withColumnRenamed("item_url", "url"), "url", "left")
         .join(kth.withColumnRenamed("item_url", "url"), "url", "left"))
    liq = F.least(hours_between(F.col("_ts"), ts_lit(as_of)), F.lit(cap))
    return j.select("url", F.coalesce(F.col("n_deals"), F.lit(0)).cast("long").alias("n_deals"),
                    F.coalesce(liq, F.lit(cap)).alias("liquidity"))
