"""The main run: refresh watched items from captures, store, and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.timeutil import ts_lit
from lotlens.operators.market import render_report
from lotlens.operators.refresh import refresh_cycle as run_refresh
from lotlens.operators.refresh import refresh_worklist as worklist
from lotlens.plans.context import AS_OF_PAGES, Tables
from lotlens.sources.versions import Version

# A day of runs, six hours apart.
SCHEDULE = ["2026-12-01 06:00:00", "2026-12-01 12:00:00", "2026-12-01 18:00:00", "2026-12-02 00:00:00"]


def refresh(version: Version, as_of: str, after: str | None = None) -> Version:
    """One refresh as of ``as_of`` from captures fetched after ``after``.

    Commits one version in which the new deals, the next items, the signals of all
    watched items, the report lines and a row of refresh_log appear together.
    """
    pages = version.read("item_pages")
    if after:
        pages = pages.where(F.col("fetched_at") > ts_lit(after))
    written = {}

    def store(df: DataFrame, table: str) -> DataFrame:
        written[table] = version.write(df, table)
        return version.rows(table, written[table])

    r = run_refresh(version.read("market_items"), version.read("deals"), pages, version.read("watchlist"), as_of,
                    store_new_deals=lambda df: store(df, "deals"), store_captures=lambda df: store(df, "captures"))
    store(r.next_items, "market_items")
    signals = store(r.signals.withColumn("as_of", ts_lit(as_of)), "signals")
    store(render_report(signals).orderBy("name", "url"), "report")
    new = version.rows("deals", written["deals"]).agg(F.count(F.lit(1)).alias("n_new_deals"), F.max("id").alias("_new"))
    log = new.crossJoin(F.broadcast(version.read("deals").agg(F.max("id").alias("_old")))).crossJoin(
        F.broadcast(r.refreshed.agg(F.count(F.lit(1)).alias("n_refreshed")))).crossJoin(
        F.broadcast(signals.agg(F.count_if(F.col("signal") == "BUY").alias("n_buy"))))
    store(log.select(ts_lit(as_of).alias("as_of"), "n_refreshed", "n_new_deals",
                     F.greatest("_new", "_old").alias("last_id"), "n_buy"), "refresh_log")
    return version.commit(appended={t: written[t] for t in ("deals", "refresh_log")},
                          replaced={t: written[t] for t in ("market_items", "signals", "report")})


def refresh_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one refresh as of ``AS_OF_PAGES``; returns the appended deals."""
    now = refresh(Tables(spark, base_dir).to_update("refresh_cycle"), AS_OF_PAGES)
    return now.rows("deals", now.folders["deals"][-1])


def scheduled_refreshes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A day of refreshes, each from the tables the last one left; returns their log."""
    version = Tables(spark, base_dir).to_update("scheduled_refreshes")
    n = len(version.folders.get("refresh_log", ()))
    for before, as_of in zip([None, *SCHEDULE], SCHEDULE):
        version = refresh(version, as_of, before)
    return version.rows("refresh_log", *version.folders["refresh_log"][n:])


def refresh_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watched items, whether each is due, and whether a refresh now would update it."""
    t = Tables(spark, base_dir)
    return worklist(t.items, t.item_pages, t.watchlist, AS_OF_PAGES)
