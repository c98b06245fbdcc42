"""Declared schemas of the auction tables (no inference on read)."""

from pyspark.sql import types as T

ITEMS = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("min_price", T.DoubleType(), True),
    T.StructField("liquidity", T.DoubleType(), True),
    T.StructField("last_updated", T.TimestampNTZType(), True),
])

DEALS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("item_url", T.StringType(), False),
    T.StructField("deal_ts", T.TimestampNTZType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("price", T.DoubleType(), False),
    T.StructField("enchant_level", T.IntegerType(), False),
    T.StructField("row_color", T.StringType(), False),
    T.StructField("name", T.StringType(), True),
])

PAGES = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("html", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
])

ITEM_LINKS = T.StructType([
    T.StructField("item_id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
])

PRICE_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("item_name", T.StringType(), False),
    T.StructField("price", T.DoubleType(), False),
    T.StructField("ts", T.TimestampNTZType(), True),
])

COLORS = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("rgb", T.StringType(), True),
    T.StructField("sort_order", T.IntegerType(), True),
])

WATCHLIST = T.StructType([T.StructField("name", T.StringType(), False)])

# Table name -> schema, as stored in Parquet under <base>/<name>.parquet.
TABLES = {
    "market_items": ITEMS,
    "deals": DEALS,
    "item_pages": PAGES,
    "catalog_pages": PAGES,
    "item_links": ITEM_LINKS,
    "price_snapshots": PRICE_SNAPSHOTS,
    "colors": COLORS,
    "watchlist": WATCHLIST,
}
