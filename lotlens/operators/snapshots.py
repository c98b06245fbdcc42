"""Ask snapshots by item name: recording, retention and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.ids import max_id, next_ids
from lotlens.functions.timeutil import shifted, ts_lit

SNAPSHOT_COLUMNS = ["id", "item_name", "price", "ts"]
RETENTION_DAYS = 7


def usable_snapshots(snaps: DataFrame) -> DataFrame:
    return snaps.where(F.col("ts").isNotNull() & (F.col("price") > 0))


def ask_history_daily(snaps: DataFrame) -> DataFrame:
    s = usable_snapshots(snaps).withColumn("day", F.to_date("ts"))
    last = F.max(F.struct("ts", "id", "price"))["price"]
    return s.groupBy("item_name", "day").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.min("price").alias("low_price"),
        F.max("price").alias("high_price"), F.avg("price").alias("avg_price"), last.alias("last_price"))


def ask_drops(snaps: DataFrame, drop: float = 0.1) -> DataFrame:
    """Snapshots whose price fell by at least ``drop`` since the name's previous one.

    The previous snapshot is found within (name, day); the first snapshot of
    a day looks up the last one of the name's previous snapshot day, from a
    window over one row per (name, day).
    """
    s = usable_snapshots(snaps).withColumn("_day", F.to_date("ts"))
    in_day = Window.partitionBy("item_name", "_day").orderBy("ts", "id")
    s = s.withColumn("_prev", F.lag("price").over(in_day))
    days = s.groupBy("item_name", "_day").agg(F.max(F.struct("ts", "id", "price"))["price"].alias("_last"))
    days = days.withColumn("_prev_day_last",
                           F.lag("_last").over(Window.partitionBy("item_name").orderBy("_day")))
    s = s.join(days.select("item_name", "_day", "_prev_day_last"), ["item_name", "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    out = s.withColumn("prev_price", prev).where(
        F.col("prev_price").isNotNull() & (F.col("price") <= F.lit(1 - drop) * F.col("prev_price")))
    return out.select("id", "item_name", "ts", "prev_price", "price",
                      (100 * (1 - F.col("price") / F.col("prev_price"))).alias("drop_pct"))


def append_price_snapshots(snaps: DataFrame, quotes: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """New snapshot rows for parsed asks of known urls, ids after max(snaps.id)."""
    q = quotes.where(F.col("price_ok")).select("url", "fetched_at", "price")
    named = q.join(items.select("url", F.col("name").alias("item_name")), "url", "inner")
    named = named.withColumn("ts", F.coalesce(F.col("fetched_at"), ts_lit(as_of)))
    rows = next_ids(named, ["ts", "url"], max_id(snaps), coarse=F.date_trunc("minute", "ts"))
    return rows.select(*SNAPSHOT_COLUMNS)


def expire_price_snapshots(snaps: DataFrame, as_of, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows kept by retention: NULL time, or at most ``days`` old (inclusive)."""
    return snaps.where(F.col("ts").isNull() | (F.col("ts") >= shifted(as_of, days=-days)))
