"""The items and deals tables made anew from captured pages alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.deal_info import deal_info
from lotlens.functions.prices import lenient_price
from lotlens.operators import deals as D
from lotlens.operators import items as I
from lotlens.operators import reconcile as R
from lotlens.operators.liquidity import item_liquidity
from lotlens.plans.context import AS_OF_PAGES, Tables
from lotlens.schemas import DEALS, ITEMS
from lotlens.sources import pages as P


def _unread_rows(history: DataFrame) -> DataFrame:
    """History rows of 'ok' captures whose date or price could not be read."""
    price_ok = lenient_price(F.col("price_text"))[1]
    return history.where(F.col("status") == "ok").withColumn(
        "parse_status", deal_info(F.col("info_text"))["parse_status"]).where(
        (F.col("parse_status") != "ok") | ~price_ok).drop("status")


def rebuild_market_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild market_items and deals after a lost table or a corrected parser.

    Stored items and deals are not read. Deals are laid out by day and item, so that
    Parquet's statistics let a report on one day or one item skip the rest. Rows that
    could not be read and captures that are not ok are kept as unread_rows and
    failed_captures. Returns the items with their number of deals.
    """
    t = Tables(spark, base_dir)
    version = t.to_update("rebuild_market_tables")
    history = P.history_from(t.captures)
    listed = I.load_catalog(spark.createDataFrame([], ITEMS), t.catalog_entries).select("url", "name")
    quotes = I.usable_quotes(P.quotes_from(t.captures)).groupBy("url").agg(
        F.max(F.struct("fetched_at", "price")).alias("quote"))
    dated = history.select("item_url", "fetched_at", "pos", deal_info(F.col("info_text")).alias("i")).where(
        "i.parse_status = 'ok'").select("item_url", "fetched_at", "pos", "i.deal_ts")
    items = listed.join(quotes, "url", "left").join(item_liquidity(listed, history, dated, AS_OF_PAGES), "url").select(
        "url", "name", F.col("quote.price").alias("min_price"), "liquidity", F.col("quote.fetched_at").alias("last_updated"))
    item_folder = version.write(items, "market_items")
    items = version.rows("market_items", item_folder)

    shown = R.shown_sales(D.deal_candidates(history)).withColumn("stored", F.lit(0))
    shown = version.rows("shown_sales", version.write(shown, "shown_sales"))
    deals = D.backfill_deal_names(R.corrected_deals(spark.createDataFrame([], DEALS), shown), items)
    day = F.to_date("deal_ts")
    deal_folder = version.write(
        deals.repartitionByRange(day, "item_url").sortWithinPartitions(day, "item_url", "deal_ts"), "deals")
    failed = t.captures.where("status != 'ok'").select("url", "fetched_at", "status")
    version.commit(replaced={
        "market_items": item_folder, "deals": deal_folder,
        "unread_rows": version.write(_unread_rows(history), "unread_rows"),
        "failed_captures": version.write(failed, "failed_captures")})
    counts = version.rows("deals", deal_folder).groupBy(F.col("item_url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_deals"))
    return items.join(counts, "url", "left").select(*I.ITEM_COLUMNS, F.coalesce("n_deals", F.lit(0)).cast("long")
                                                    .alias("n_deals"))
