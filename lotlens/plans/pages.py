"""Jobs over captured pages: status, asks, history rows and their parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.deal_info import deal_info
from lotlens.functions.prices import lenient_price
from lotlens.operators import captures as C
from lotlens.operators import deals as D
from lotlens.operators import items as I
from lotlens.operators.liquidity import item_liquidity as liquidity_from_pages
from lotlens.plans.context import AS_OF_PAGES, Tables
from lotlens.sources import pages as P


def classify_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.classify_pages(Tables(spark, base_dir).item_pages)


def extract_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.extract_quotes(Tables(spark, base_dir).item_pages)


def extract_deal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.extract_deal_rows(Tables(spark, base_dir).item_pages)


def extract_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).catalog_entries


def _price_texts(t: Tables) -> DataFrame:
    asks = P.quotes_from(t.captures).select(F.col("ask_text").alias("text"))
    cells = P.history_from(t.captures).select(F.col("price_text").alias("text"))
    return asks.unionByName(cells).where(F.col("text").isNotNull()).distinct()


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.clean_price_texts(_price_texts(Tables(spark, base_dir)))


def clean_prices_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.clean_price_texts_strict(_price_texts(Tables(spark, base_dir)))


def parse_deal_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.parse_deal_info(P.extract_deal_rows(Tables(spark, base_dir).item_pages))


def parse_plain_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.parse_plain_deals(P.extract_deal_rows(Tables(spark, base_dir).item_pages))


def extract_row_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.extract_row_colors(P.extract_deal_rows(Tables(spark, base_dir).item_pages))


def page_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture: history rows, rows that parsed, already stored, and new."""
    t = Tables(spark, base_dir)
    pages = t.captures.select("url", "fetched_at", "status")
    rows = P.history_from(t.captures)
    info = deal_info(F.col("info_text"))
    price, ok = lenient_price(F.col("price_text"))
    r = rows.select(F.col("item_url").alias("url"), "fetched_at", info.alias("_i"), price.alias("price"),
                    ok.alias("_ok"))
    r = r.withColumn("_good", (F.col("_i.parse_status") == "ok") & F.col("_ok"))
    stored = t.deals.select(F.col("item_url").alias("url"), "deal_ts", "price").distinct() \
        .withColumn("_stored", F.lit(True))
    r = r.withColumn("deal_ts", F.col("_i.deal_ts")).join(stored, ["url", "deal_ts", "price"], "left")
    per = r.groupBy("url", "fetched_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_good")).alias("n_ok"),
        F.count_if(F.col("_good") & F.col("_stored").isNotNull()).alias("n_stored"))
    j = pages.join(per, ["url", "fetched_at"], "left")
    z = F.lit(0).cast("long")
    return j.select("url", "fetched_at", "status",
                    F.coalesce("n_rows", z).cast("long").alias("n_rows"),
                    F.coalesce("n_ok", z).cast("long").alias("n_ok"),
                    F.coalesce("n_stored", z).cast("long").alias("n_stored"),
                    (F.coalesce("n_ok", z) - F.coalesce("n_stored", z)).cast("long").alias("n_new"))


def capture_status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    s = P.classify_pages(Tables(spark, base_dir).item_pages) \
        .withColumn("hour", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz"))
    per = s.groupBy("hour", "status").agg(F.count(F.lit(1)).alias("n_pages"))
    tot = s.groupBy("hour").agg(F.count(F.lit(1)).alias("_t"))
    return per.join(tot, "hour").select("hour", "status", "n_pages",
                                        (F.col("n_pages") / F.col("_t")).alias("share"))


def item_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liquidity from each item's latest ok capture; written into the next items state."""
    t = Tables(spark, base_dir)
    hist = P.history_from(t.captures)
    parsed = hist.select("item_url", "fetched_at", "pos", deal_info(F.col("info_text")).alias("_i")) \
        .where(F.col("_i.parse_status") == "ok").select("item_url", "fetched_at", "pos", "_i.deal_ts")
    measured = liquidity_from_pages(t.items, hist, parsed, AS_OF_PAGES)
    next_items = t.items.drop("liquidity").join(measured, "url", "left") \
        .select("url", "name", "min_price", "liquidity", "last_updated")
    version = t.to_update("item_liquidity")
    folder = version.write(next_items, "market_items")
    version.commit(replaced={"market_items": folder})
    return version.rows("market_items", folder).select("url", "liquidity")


def history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods whose sales scrolled off the history page before it was captured again."""
    t = Tables(spark, base_dir)
    return C.history_gaps(P.history_from(t.captures), t.deals)


def item_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name and ask of each item with the time it held; committed as table item_versions."""
    t = Tables(spark, base_dir)
    version = t.to_update("item_versions")
    folder = version.write(C.item_versions(t.catalog_entries, I.usable_quotes(P.quotes_from(t.captures))),
                           "item_versions")
    version.commit(replaced={"item_versions": folder})
    return version.rows("item_versions", folder)
