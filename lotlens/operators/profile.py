"""Data-quality profiles and rarity reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.positions import ranged_position
from lotlens.functions.ranks import rank_select, value_bucket


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: n_rows and null_<col> per column (NULL counts on an empty table)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}") for c in cols]
    return df.agg(*aggs)


def color_frequency(deals: DataFrame) -> DataFrame:
    """Count per stored colour value, ranked by count descending then value.

    The ranking window sees one row per distinct colour value.
    """
    c = deals.where(F.col("row_color").isNotNull()).groupBy("row_color").agg(
        F.count(F.lit(1)).alias("n_deals"))
    pos = F.row_number().over(Window.orderBy(F.col("n_deals").desc(), F.col("row_color").asc()))
    return c.select("row_color", "n_deals", pos.cast("long").alias("position"))


def multi_color_items(deals: DataFrame, min_colors: int = 2) -> DataFrame:
    return (deals.groupBy("item_url", "name").agg(F.count_distinct("row_color").alias("color_count"))
            .where(F.col("color_count") >= min_colors))


def enchanted_items(deals: DataFrame) -> DataFrame:
    return (deals.where(F.col("enchant_level") > 1).groupBy("item_url", "name")
            .agg(F.max("enchant_level").alias("max_enchant")))


def rare_items(named_deals: DataFrame) -> DataFrame:
    """MultiColor and HighEnchant rows, ranked by type desc, value desc, name, url."""
    multi = multi_color_items(named_deals).select(
        F.lit("MultiColor").alias("item_type"), "item_url", "name",
        F.col("color_count").cast("long").alias("value"))
    high = enchanted_items(named_deals).select(
        F.lit("HighEnchant").alias("item_type"), "item_url", "name",
        F.col("max_enchant").cast("long").alias("value"))
    u = multi.unionByName(high)
    order = [F.col("item_type").desc(), F.col("value").desc(), F.col("name").asc_nulls_first(),
             F.col("item_url").asc()]
    return ranged_position(u, order).select("item_type", "item_url", "name", "value", "position")


def items_by_liquidity(items: DataFrame) -> DataFrame:
    """All items, slowest seller first (liquidity descending, NULL last, then url)."""
    order = [F.col("liquidity").desc_nulls_last(), F.col("url").asc()]
    return ranged_position(items.select("url", "name", "liquidity"), order)


def upper_median(items: DataFrame, col: str = "min_price") -> DataFrame:
    """Value at 0-based offset floor(n/2) of ``col`` ascending, NULLs counted and first.

    Only values near the middle are put in order. Can be NULL.
    """
    missing = F.lit(float("-inf"))
    rows = items.select(F.lit(0).alias("_k"), F.coalesce(F.col(col), missing).alias("_v"))
    middle = rank_select(rows, ["_k"], "_v", lambda n: F.floor(n / 2) + 1, out="_v", n_col=None,
                         bucket=lambda v: F.when(v == missing, -4_000_000).otherwise(value_bucket(v)))
    one = items.sparkSession.range(1).select(F.lit(0).alias("_k"))
    return one.join(middle, "_k", "left").select(F.nullif(F.col("_v"), missing).alias(f"median_{col}"))


def item_price_summary(items: DataFrame) -> DataFrame:
    agg = items.agg(F.min("liquidity").alias("min_liquidity"), F.max("liquidity").alias("max_liquidity"),
                    F.min("min_price").alias("min_min_price"), F.max("min_price").alias("max_min_price"),
                    F.avg("min_price").alias("avg_min_price"))
    return agg.crossJoin(F.broadcast(upper_median(items)))


def count_at_minimum(items: DataFrame, col: str = "min_price") -> DataFrame:
    """(min_<col>, n_at_min): the smallest non-NULL value and how many rows hold it."""
    per = items.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    m = per.agg(F.min(F.struct(col, "_c")).alias("_m"))
    return m.select(F.col(f"_m.{col}").alias(f"min_{col}"),
                    F.coalesce(F.col("_m._c"), F.lit(0)).cast("long").alias("n_at_min"))
