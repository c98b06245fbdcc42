"""Trading-analytics jobs over the whole stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import backtest as BT
from lotlens.operators import models as ML
from lotlens.operators import sketches as SK
from lotlens.operators import snapshots as S
from lotlens.operators import trading as TR
from lotlens.plans.context import AS_OF, Tables
from lotlens.sources import pages as P
from lotlens.sources.store import TableStore


def _valid(t: Tables) -> DataFrame:
    return TR.valid_deals(t.deals)


def hourly_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.hourly_price_bars(_valid(Tables(spark, base_dir)))


def rolling_24h_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.rolling_percentile(_valid(Tables(spark, base_dir)), 0.9, 24)


def trading_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.trading_sessions(_valid(Tables(spark, base_dir)), 30)


def _stored_asks(spark: SparkSession, asks: DataFrame) -> DataFrame:
    """Asks written once, so that a job that reads them twice parses each page once."""
    return TableStore.for_job(spark, "asks").write_state(asks.select("url", "fetched_at", "price"), "asks")


def deals_with_prior_ask(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    asks = P.extract_quotes(t.item_pages).where("price_ok")
    return TR.deals_with_prior_ask(_valid(t), _stored_asks(spark, asks))


def signal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    asks = P.quotes_with_status(t.item_pages).where("status = 'ok' AND price_ok")
    return TR.signal_history(_stored_asks(spark, asks), t.deals)


def backtest_buy_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the buy rule would have earned at the 80th and at the 90th percentile."""
    t = Tables(spark, base_dir)
    asks = P.quotes_with_status(t.item_pages).where("status = 'ok' AND price_ok")
    return BT.backtest_buy_rule(_stored_asks(spark, asks), t.deals, _valid(t))


def market_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return BT.market_price_index(_valid(Tables(spark, base_dir)))


def top_traded_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.top_traded_items(_valid(Tables(spark, base_dir)), 20)


def item_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return TR.item_market_summary(t.items, _valid(t))


def same_name_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return TR.same_name_price_spread(t.items, _valid(t))


def enchant_price_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.enchant_price_premium(_valid(Tables(spark, base_dir)))


def color_price_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return TR.color_price_premium(_valid(t), t.colors)


def lot_size_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.lot_size_discount(_valid(Tables(spark, base_dir)))


def price_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.price_volatility(_valid(Tables(spark, base_dir)))


def price_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.price_trend_slope(_valid(Tables(spark, base_dir)))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.price_outliers(_valid(Tables(spark, base_dir)))


def daily_turnover_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.daily_turnover_rollup(_valid(Tables(spark, base_dir)))


def ask_history_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.ask_history_daily(Tables(spark, base_dir).price_snapshots)


def ask_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.ask_drops(Tables(spark, base_dir).price_snapshots)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_price_quantiles(_valid(Tables(spark, base_dir)))


def approx_daily_active_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_daily_active_items(_valid(Tables(spark, base_dir)))


def approx_top_traded_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return SK.approx_top_traded_items(_valid(Tables(spark, base_dir)))


def item_price_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ML.item_price_clusters(t.items, _valid(t))


def next_day_price_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ML.next_day_price_forecast(t.items, _valid(t), AS_OF)


def signal_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures where an item's back-tested signal flipped since its previous capture."""
    return TR.signal_changes(signal_history(spark, base_dir))
