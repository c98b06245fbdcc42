"""The item dimension: catalog loads, ask updates, staleness and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.timeutil import ts_lit

ITEM_COLUMNS = ["url", "name", "min_price", "liquidity", "last_updated"]
CATALOG_ORDER = ["fetched_at", "page_url", "pos"]


def load_catalog(items: DataFrame, entries: DataFrame) -> DataFrame:
    """Next items: existing rows unchanged, plus one row per unseen url named by
    its first listing in (fetched_at, page_url, pos) order, metrics NULL."""
    first = F.min(F.struct(*CATALOG_ORDER, "name"))["name"]
    new = (entries.join(items.select("url"), on="url", how="left_anti")
           .groupBy("url").agg(first.alias("name")))
    new = new.select("url", "name", F.lit(None).cast("double").alias("min_price"),
                     F.lit(None).cast("double").alias("liquidity"),
                     F.lit(None).cast("timestamp_ntz").alias("last_updated"))
    return items.select(*ITEM_COLUMNS).unionByName(new)


def load_item_links(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Each entry tagged 'loaded' (first listing of an id not yet stored) or 'conflict'."""
    stored = links.select("item_id", F.lit(True).alias("_stored")).distinct()
    first = F.row_number().over(Window.partitionBy("item_id").orderBy(*CATALOG_ORDER))
    e = entries.join(stored, on="item_id", how="left").withColumn("_rn", first)
    status = F.when(F.col("_stored").isNull() & (F.col("_rn") == 1), "loaded").otherwise("conflict")
    return e.select("page_url", "fetched_at", "pos", "item_id", "name", "url", status.alias("status"))


def catalog_changes(items: DataFrame, entries: DataFrame) -> DataFrame:
    """Per url on either side: 'new', 'unlisted', 'renamed' or 'same'."""
    latest = F.max(F.struct(*CATALOG_ORDER, "name"))["name"]
    listed = entries.groupBy("url").agg(latest.alias("listed_name"))
    j = items.select("url", F.col("name").alias("item_name")).join(listed, on="url", how="full")
    change = (F.when(F.col("item_name").isNull(), "new").when(F.col("listed_name").isNull(), "unlisted")
              .when(F.col("item_name") != F.col("listed_name"), "renamed").otherwise("same"))
    return j.select("url", "item_name", "listed_name", change.alias("change"))


def usable_quotes(quotes: DataFrame, statuses=("ok", "no_history")) -> DataFrame:
    """Asks that parsed, from captures whose status allows reading the ask."""
    return quotes.where(F.col("status").isin(*statuses) & F.col("price_ok"))


def update_item_quotes(items: DataFrame, quotes: DataFrame, as_of,
                       liquidity: DataFrame | None = None) -> DataFrame:
    """Next items: matched urls take the ask of their latest quote and
    ``last_updated = as_of``; no item is inserted. With ``liquidity`` (url,
    liquidity), that column is set as well."""
    latest = (quotes.groupBy("url").agg(F.max(F.struct("fetched_at", "price"))["price"].alias("_ask")))
    j = items.join(latest, on="url", how="left")
    hit = F.col("_ask").isNotNull()
    liq = F.col("liquidity")
    if liquidity is not None:
        j = j.join(liquidity.select("url", F.col("liquidity").alias("_liq")), on="url", how="left")
        liq = F.when(F.col("_liq").isNotNull(), F.col("_liq")).otherwise(liq)
    return j.select("url", "name", F.when(hit, F.col("_ask")).otherwise(F.col("min_price")).alias("min_price"),
                    liq.alias("liquidity"),
                    F.when(hit, ts_lit(as_of)).otherwise(F.col("last_updated")).alias("last_updated"))


def mark_unmeasured_items(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_COLUMNS, F.col("liquidity").isNull().alias("unmeasured"))


def quarantine_items(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined_items, remaining items), both with the items schema."""
    return (marked.where(F.col("unmeasured")).select(*ITEM_COLUMNS),
            marked.where(~F.col("unmeasured")).select(*ITEM_COLUMNS))
