"""Profiling and rarity jobs over the item dimension and the deals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import deals as D
from lotlens.operators import liquidity as L
from lotlens.operators import profile as R
from lotlens.plans.context import AS_OF, Tables


def items_by_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.items_by_liquidity(Tables(spark, base_dir).items)


def count_at_minimum(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.count_at_minimum(Tables(spark, base_dir).items)


def null_profile_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.null_profile(Tables(spark, base_dir).deals, D.DEAL_COLUMNS)


def null_profile_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.null_profile(Tables(spark, base_dir).items, ["url", "min_price", "name"])


def upper_median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.upper_median(Tables(spark, base_dir).items)


def item_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.item_price_summary(Tables(spark, base_dir).items)


def color_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.color_frequency(Tables(spark, base_dir).deals)


def multi_color_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.multi_color_items(Tables(spark, base_dir).deals)


def enchanted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.enchanted_items(Tables(spark, base_dir).deals)


def rare_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.rare_items(D.backfill_deal_names(t.deals, t.items))


def split_name_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.split_name_items(Tables(spark, base_dir).deals)


def history_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.history_liquidity(t.items, t.deals, AS_OF)
