"""Building deal rows from captured history and keeping the deals table clean.

Every function returns a table's *next state* (or the rows to append);
writing it is a plain Parquet write of a new folder. Stored rows are never
rewritten to append new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.colors import color_first, color_strip, repair_color
from lotlens.functions.deal_info import BAD_DATE_TS, NO_MATCH_TS, deal_info, is_plain_deal_time, \
    parse_day_first
from lotlens.functions.ids import max_id, next_ids
from lotlens.functions.prices import lenient_price, strict_price
from lotlens.functions.timeutil import ts_lit

DEAL_COLUMNS = ["id", "item_url", "deal_ts", "quantity", "price", "enchant_level", "row_color", "name"]
DEAL_KEY = ["item_url", "deal_ts", "price"]
SENTINEL_TIMES = [NO_MATCH_TS, BAD_DATE_TS]


def parse_deal_info(rows: DataFrame) -> DataFrame:
    """(info_text, deal_ts, quantity, enchant_level, parse_status) per distinct text."""
    texts = rows.select("info_text").where(F.col("info_text").isNotNull()).distinct()
    return texts.select("info_text", deal_info(F.col("info_text")).alias("d")).select("info_text", "d.*")


def clean_price_texts(texts: DataFrame) -> DataFrame:
    price, ok = lenient_price(F.col("text"))
    return texts.select("text", price.alias("price"), ok.alias("price_ok"))


def clean_price_texts_strict(texts: DataFrame) -> DataFrame:
    price, rejected = strict_price(F.col("text"))
    return texts.select("text", price.alias("price"), rejected.alias("rejected"))


def extract_row_colors(rows: DataFrame) -> DataFrame:
    styles = rows.select("style").where(F.col("style").isNotNull()).distinct()
    return styles.select("style", color_strip(F.col("style")).alias("color_strip"),
                         color_first(F.col("style")).alias("color_first"))


def parse_plain_deals(rows: DataFrame) -> DataFrame:
    """Older parser: whole-cell times only, as single-unit grey deals, strict price."""
    price, _ = strict_price(F.col("price_text"))
    return (rows.where(is_plain_deal_time(F.col("info_text")))
            .select("item_url", "fetched_at", "pos",
                    parse_day_first(F.trim(F.col("info_text"))).alias("deal_ts"),
                    F.lit(1).cast("int").alias("quantity"), F.lit(0).cast("int").alias("enchant_level"),
                    F.lit("#EEEEEE").alias("row_color"), price.alias("price")))


def deal_candidates(history: DataFrame) -> DataFrame:
    """Deal rows from history of 'ok' captures whose date and price both parsed.

    Keeps (fetched_at, pos) for ordering; ``name`` stays NULL (backfilled later).
    """
    info = deal_info(F.col("info_text"))
    price, ok = lenient_price(F.col("price_text"))
    d = history.where(F.col("status") == "ok").select(
        "item_url", "fetched_at", "pos", info.alias("_i"), price.alias("price"), ok.alias("_ok"),
        # A cell without a style has no colour; the table holds it as an empty text.
        F.coalesce(color_strip(F.col("style")), F.lit("")).alias("row_color"))
    return (d.where((F.col("_i.parse_status") == "ok") & F.col("_ok"))
            .select("item_url", "fetched_at", "pos", F.col("_i.deal_ts").alias("deal_ts"),
                    F.col("_i.quantity").alias("quantity"), "price",
                    F.col("_i.enchant_level").alias("enchant_level"), "row_color"))


def _with_ids(candidates: DataFrame, deals: DataFrame) -> DataFrame:
    ordered = next_ids(candidates, ["fetched_at", "item_url", "pos"], max_id(deals),
                       coarse=F.date_trunc("minute", "fetched_at"))
    return ordered.select("id", "item_url", "deal_ts", "quantity", "price", "enchant_level",
                          "row_color",
                          F.lit(None).cast("string").alias("name"))


def append_deals(deals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows to append: every candidate, ids continuing from max(deals.id)."""
    return _with_ids(candidates, deals)


def deal_high_water_mark(deals: DataFrame) -> DataFrame:
    """(scope, item_url, mark): latest deal time per item plus one global row."""
    per_item = deals.groupBy("item_url").agg(F.max("deal_ts").alias("mark"))
    overall = per_item.agg(F.max("mark").alias("mark")).where(F.col("mark").isNotNull())
    return (per_item.select(F.lit("item").alias("scope"), "item_url", "mark")
            .unionByName(overall.select(F.lit("global").alias("scope"),
                                        F.lit(None).cast("string").alias("item_url"), "mark")))


def keep_at_or_after_mark(candidates: DataFrame, deals: DataFrame, scope: str = "item") -> DataFrame:
    """Candidates with deal_ts >= the stored mark (equal times kept)."""
    if scope == "item":
        marks = deals.groupBy("item_url").agg(F.max("deal_ts").alias("_mark"))
        c = candidates.join(marks, on="item_url", how="left")
    elif scope == "global":
        mark = deals.agg(F.max("deal_ts").alias("_mark"))
        c = candidates.crossJoin(F.broadcast(mark))
    else:
        raise ValueError(f"scope must be 'item' or 'global', not {scope!r}")
    return c.where(F.col("_mark").isNull() | (F.col("deal_ts") >= F.col("_mark"))).drop("_mark")


def append_new_deals(deals: DataFrame, candidates: DataFrame, scope: str = "item") -> DataFrame:
    return _with_ids(keep_at_or_after_mark(candidates, deals, scope), deals)


def drop_stored_and_repeated(candidates: DataFrame, deals: DataFrame) -> DataFrame:
    """Drop candidates already stored by (item_url, deal_ts, price); among repeats
    keep the first in (fetched_at, item_url, pos) order."""
    fresh = candidates.join(deals.select(*DEAL_KEY), on=DEAL_KEY, how="left_anti")
    first = F.min(F.struct("fetched_at", "item_url", "pos", "quantity", "enchant_level", "row_color"))
    return (fresh.groupBy(*DEAL_KEY).agg(first.alias("_f"))
            .select("item_url", "deal_ts", "price", "_f.fetched_at", "_f.pos", "_f.quantity",
                    "_f.enchant_level", "_f.row_color"))


def backfill_deal_names(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Every deal's name from the item dimension by url; NULL when no item matches.

    Items are hashed, so that the deals of a busy item need no sort in one task.
    """
    names = items.select(F.col("url").alias("item_url"), "name").hint("shuffle_hash")
    return deals.drop("name").join(names, on="item_url", how="left").select(*DEAL_COLUMNS)


def duplicate_deal_groups(deals: DataFrame) -> DataFrame:
    return (deals.groupBy(*DEAL_KEY).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def dedup_deals(deals: DataFrame) -> DataFrame:
    """Keep the lowest-id row per (item_url, deal_ts, price); other columns from it.

    Deals are sorted only after they are dealt out by sale. A grouped min over
    whole rows would first sort all that a task reads, millions of deals at once.
    """
    rest = [F.col(c) for c in DEAL_COLUMNS if c not in DEAL_KEY]
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*DEAL_KEY).orderBy(*rest))
    return deals.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).select(*DEAL_COLUMNS)


def removed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row, removed_rows: how many rows fewer ``after`` has."""
    n = after.agg(F.count(F.lit(1)).alias("_after"))
    return before.agg(F.count(F.lit(1)).alias("_before")).crossJoin(F.broadcast(n)).select(
        (F.col("_before") - F.col("_after")).alias("removed_rows"))


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys of rows on both sides that differ in one of ``columns``; NULL equals NULL."""
    old = before.select(key, F.struct(*columns).alias("_old"))
    return after.select(key, F.struct(*columns).alias("_new")).join(old, key).where(
        ~F.col("_new").eqNullSafe(F.col("_old"))).select(key)


def repair_row_colors(deals: DataFrame) -> DataFrame:
    return deals.withColumn("row_color", repair_color(F.col("row_color")))


def quarantine_flags(deals: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """Every deal with its six validation flags."""
    known = items.select(F.col("url").alias("item_url"), F.lit(True).alias("_known")).distinct().hint("shuffle_hash")
    first_id = F.min("id").over(Window.partitionBy(*DEAL_KEY))
    # Repeats are found first: dealt by item, all deals of a busy one would be sorted in one task.
    d = deals.withColumn("_first", first_id).join(known, on="item_url", how="left")
    sentinels = [ts_lit(t) for t in SENTINEL_TIMES]
    return d.select(
        *DEAL_COLUMNS,
        F.col("deal_ts").isin(*sentinels).alias("sentinel_ts"),
        (F.col("deal_ts") > ts_lit(as_of)).alias("future_ts"),
        (F.col("price") <= 0).alias("bad_price"),
        (F.col("quantity") <= 0).alias("bad_quantity"),
        F.col("_known").isNull().alias("orphan"),
        (F.col("id") > F.col("_first")).alias("repeat"))


FLAG_COLUMNS = ["sentinel_ts", "future_ts", "bad_price", "bad_quantity", "orphan", "repeat"]


def split_flagged(flags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with flags, clean deals) from ``quarantine_flags``."""
    any_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        any_flag = any_flag | F.col(c)
    return flags.where(any_flag), flags.where(~any_flag).select(*DEAL_COLUMNS)


def split_name_items(deals: DataFrame) -> DataFrame:
    """Items whose deals carry two or more name values, NULL counting as one."""
    per = deals.groupBy("item_url", "name").agg(F.count(F.lit(1)).alias("_c"))
    return (per.groupBy("item_url").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("_c"))), F.lit(0)).cast("long")
        .alias("n_null_name"))
        .where(F.col("n_names") >= 2))
