"""Approximate aggregates for cheap scans of the whole deal history.

All are mergeable sketches computed as partial aggregates on the mappers:
quantile summaries, HyperLogLog++ and Misra-Gries heavy-hitter counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
DISTINCT_RSD = 0.01         # relative standard deviation of HyperLogLog++
HEAVY_SHARE = 0.01          # report items with at least this share of deals
HEAVY_COUNTERS = 1_000      # Misra-Gries counters: undercount at most N / (k + 1)


def approx_price_quantiles(valid: DataFrame) -> DataFrame:
    q = F.percentile_approx("unit_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return valid.groupBy("item_url").agg(F.count(F.lit(1)).alias("n_deals"), q.alias("_q")).select(
        "item_url", "n_deals", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_daily_active_items(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.to_date("deal_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.approx_count_distinct("item_url", DISTINCT_RSD).alias("active_items"))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for key, cnt in pdf["item_url"].value_counts(sort=False).items():
                counters[key] = counters.get(key, 0) + int(cnt)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all; drop non-positive.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        out = pd.DataFrame({"item_url": list(counters) + [None],
                            "cnt": list(counters.values()) + [total]})
        yield out.astype({"cnt": "int64"})
    return summarize


def approx_top_traded_items(valid: DataFrame, share: float = HEAVY_SHARE,
                            counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Items with at least ``share`` of all valid deals, from per-partition
    Misra-Gries summaries merged by a sum.

    Each partition keeps at most ``counters`` counters and undercounts any
    item by at most its rows / (counters + 1); the merged estimate is
    therefore within N / (counters + 1) below the exact count and never
    above it. Items are reported from ``share - 1 / counters`` of N on, so
    every item at ``share`` is kept.
    """
    summaries = valid.select("item_url").mapInPandas(_misra_gries(counters), "item_url string, cnt long")
    merged = summaries.groupBy("item_url").agg(F.sum("cnt").alias("est"))
    total = merged.where(F.col("item_url").isNull()).select(F.col("est").alias("_n"))
    m = merged.where(F.col("item_url").isNotNull()).crossJoin(F.broadcast(total))
    threshold = F.lit(share - 1.0 / counters) * F.col("_n")
    return m.where(F.col("est") >= threshold).select(
        "item_url", F.col("est").cast("long").alias("est_deals"), (F.col("est") / F.col("_n")).alias("share"))
