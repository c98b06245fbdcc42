"""Stored deals against what captured history pages show.

Captures of an item overlap, so one sale stands on many pages, while two real
sales can share item, second and price. The most rows that any single page shows
of such a sale tell how often it happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.ids import max_id, next_ids
from lotlens.operators.deals import DEAL_COLUMNS, DEAL_KEY

DETAILS = ["quantity", "enchant_level", "row_color"]


def shown_sales(candidates: DataFrame) -> DataFrame:
    """Each (item_url, deal_ts, price) of ``deal_candidates`` with ``shown``, the most
    rows on one page, and ``rows``, that page's details in page order.

    Of several such pages the earliest counts, so the order of captures doesn't matter.
    """
    pages = candidates.groupBy(*DEAL_KEY, "fetched_at").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("pos", *DETAILS))).alias("rows"))
    # The smallest (-n, fetched_at) is the fullest, then the earliest page.
    most = F.min(F.struct((-F.col("n")).alias("less"), "fetched_at", "rows"))
    return pages.groupBy(*DEAL_KEY).agg(most.alias("m")).select(
        *DEAL_KEY, (-F.col("m.less")).cast("long").alias("shown"), F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.rows").alias("rows"))


def miscounted_sales(shown: DataFrame, deals: DataFrame) -> DataFrame:
    """``shown_sales`` that deals holds more or less often, with that number as ``stored``.

    Deals that no page shows give no row.
    """
    stored = deals.groupBy(*DEAL_KEY).agg(F.count(F.lit(1)).alias("stored"))
    return shown.join(stored, DEAL_KEY, "left").withColumn(
        "stored", F.coalesce("stored", F.lit(0)).cast("long")).where("shown != stored")


def corrected_deals(deals: DataFrame, miscounted: DataFrame) -> DataFrame:
    """The next deals: surplus rows go, the lowest ids stay; missing sales get new ids.

    Only deals of miscounted sales are put in order; all others pass through.
    """
    surplus = miscounted.where("stored > shown").select(*DEAL_KEY, "shown")
    joined = deals.join(surplus, DEAL_KEY, "left")
    by_id = Window.partitionBy(*DEAL_KEY).orderBy("id")
    kept = joined.where("shown IS NULL").select(*DEAL_COLUMNS).unionByName(
        joined.where("shown IS NOT NULL").withColumn("_n", F.row_number().over(by_id)).where("_n <= shown")
        .select(*DEAL_COLUMNS))
    missing = miscounted.where("stored < shown").select(
        *DEAL_KEY, "fetched_at", F.explode(F.slice("rows", F.col("stored").cast("int") + 1, F.size("rows"))).alias("r"))
    missing = missing.select(*DEAL_KEY, "fetched_at", "r.*")
    added = next_ids(missing, ["fetched_at", "item_url", "pos"], max_id(deals), F.date_trunc("minute", "fetched_at"))
    return kept.unionByName(added.withColumn("name", F.lit(None).cast("string")).select(*DEAL_COLUMNS))
