"""Table-maintenance jobs: catalog loads, ask updates, dedup, repair, quarantine,
appends and retention. Each commits the next version of the tables it changes
(see :mod:`lotlens.plans.context`) and returns the rows it produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import deals as D
from lotlens.operators import items as I
from lotlens.operators import reconcile as R
from lotlens.operators import snapshots as S
from lotlens.plans.context import AS_OF, AS_OF_PAGES, Tables
from lotlens.sources import pages as P
from lotlens.sources.store import TableStore
from lotlens.sources.versions import Version


def _replace(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Commit the next state of one table and return it, read back."""
    folder = version.write(rows, table)
    version.commit(replaced={table: folder})
    return version.rows(table, folder)


def _append(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Commit rows added to one table and return them, read back. Stored files stay."""
    folder = version.write(rows, table)
    version.commit(appended={table: folder})
    return version.rows(table, folder)


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _replace(t.to_update("load_catalog"), "market_items", I.load_catalog(t.items, t.catalog_entries))


def load_item_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each catalog entry loaded/conflict; append loaded rows to item_links
    and conflicts to item_link_conflicts."""
    t = Tables(spark, base_dir)
    version = t.to_update("load_item_links")
    tagged = version.rows("tagged_entries", version.write(
        I.load_item_links(t.item_links, t.catalog_entries), "tagged_entries"))
    loaded = tagged.where(F.col("status") == "loaded").select("item_id", "name", "url")
    version.commit(appended={
        "item_links": version.write(loaded, "item_links"),
        "item_link_conflicts": version.write(tagged.where(F.col("status") == "conflict"), "item_link_conflicts")})
    return tagged


def update_item_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    quotes = I.usable_quotes(P.quotes_with_status(t.item_pages))
    return _replace(t.to_update("update_item_quotes"), "market_items",
                    I.update_item_quotes(t.items, quotes, AS_OF_PAGES))


def quarantine_unmeasured(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark items without liquidity and move them to quarantined_items."""
    t = Tables(spark, base_dir)
    version = t.to_update("quarantine_unmeasured")
    marked = version.rows("marked_items", version.write(I.mark_unmeasured_items(t.items), "marked_items"))
    quarantined, remaining = I.quarantine_items(marked)
    version.commit(appended={"quarantined_items": version.write(quarantined, "quarantined_items")},
                   replaced={"market_items": version.write(remaining, "market_items")})
    return marked


def _keep(version: Version, table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Commit what is kept of ``table`` and, as a row of removed_rows, how many rows it lost."""
    folder = version.write(after, table)
    kept = version.rows(table, folder)
    removed = version.write(D.removed_rows(before, kept), "removed_rows")
    version.commit(replaced={table: folder}, appended={"removed_rows": removed})
    return kept


def dedup_deals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove repeated sales from deals, and append the number removed to removed_rows.

    Versions of plain tables start in ``out_dir`` if it is given.
    """
    t = Tables(spark, base_dir)
    return _keep(t.to_update("dedup_deals", out_dir), "deals", t.deals, D.dedup_deals(t.deals))


def duplicate_deal_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.duplicate_deal_groups(Tables(spark, base_dir).deals)


def page_deal_candidates(t: Tables) -> DataFrame:
    """Deal rows of all captures, stored because numbering them reads them twice."""
    return TableStore.for_job(t.spark, "deal_candidates").write_state(
        D.deal_candidates(P.history_with_status(t.item_pages)), "deal_candidates")


def append_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every parsed history row of ok captures to deals."""
    t = Tables(spark, base_dir)
    return _append(t.to_update("append_deals"), "deals", D.append_deals(t.deals, page_deal_candidates(t)))


def append_new_deals(spark: SparkSession, base_dir: str, scope: str = "item") -> DataFrame:
    """Append rows at or after each item's stored mark (scope 'item' or 'global')."""
    t = Tables(spark, base_dir)
    return _append(t.to_update("append_new_deals"), "deals",
                   D.append_new_deals(t.deals, page_deal_candidates(t), scope))


def deal_high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.deal_high_water_mark(Tables(spark, base_dir).deals)


def backfill_deal_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _replace(t.to_update("backfill_deal_names"), "deals", D.backfill_deal_names(t.deals, t.items))


def repair_row_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return _replace(t.to_update("repair_row_colors"), "deals", D.repair_row_colors(t.deals)).select("id", "row_color")


def quarantine_bad_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag invalid deals and move them to quarantined_deals."""
    t = Tables(spark, base_dir)
    version = t.to_update("quarantine_bad_deals")
    flags = version.rows("deal_flags", version.write(D.quarantine_flags(t.deals, t.items, AS_OF), "deal_flags"))
    bad, clean = D.split_flagged(flags)
    folder = version.write(bad, "quarantined_deals")
    version.commit(appended={"quarantined_deals": folder}, replaced={"deals": version.write(clean, "deals")})
    return version.rows("quarantined_deals", folder).select("id", *D.FLAG_COLUMNS)


def catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return I.catalog_changes(t.items, t.catalog_entries)


def append_price_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    quotes = P.quotes_from(t.captures).drop("status")
    return _append(t.to_update("append_price_snapshots"), "price_snapshots",
                   S.append_price_snapshots(t.price_snapshots, quotes, t.items, AS_OF))


def expire_price_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove snapshots past retention, and append the number removed to removed_rows.

    Versions of plain tables start in ``out_dir`` if it is given.
    """
    t = Tables(spark, base_dir)
    return _keep(t.to_update("expire_price_snapshots", out_dir), "price_snapshots", t.price_snapshots,
                 S.expire_price_snapshots(t.price_snapshots, AS_OF))


TASKS = [
    ("repair_row_colors", "deals"),
    ("dedup_deals", "deals"),
    ("backfill_deal_names", "deals"),
    ("quarantine_unmeasured", "market_items"),
    ("expire_price_snapshots", "price_snapshots"),
]


def nightly_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """All maintenance tasks in order, each on what the one before left.

    Commits one version with the next state of deals, market_items and
    price_snapshots, so readers never see half of a night's work. Returns one
    row per task with the rows it changed and removed, which maintenance_log keeps.
    """
    t = Tables(spark, base_dir)
    version = t.to_update("nightly_maintenance")
    state = {"deals": t.deals, "market_items": t.items, "price_snapshots": t.price_snapshots}
    replaced, log = {}, []
    for position, (task, table) in enumerate(TASKS, 1):
        before, changed, moved = state[table], None, None
        if task == "repair_row_colors":
            after, changed = D.repair_row_colors(before), ["row_color"]
        elif task == "dedup_deals":
            after = D.dedup_deals(before)
        elif task == "backfill_deal_names":
            after, changed = D.backfill_deal_names(before, state["market_items"]), ["name"]
        elif task == "quarantine_unmeasured":
            moved, after = I.quarantine_items(I.mark_unmeasured_items(before))
        else:
            after = S.expire_price_snapshots(before, AS_OF)
        replaced[table] = version.write(after, table)
        after = state[table] = version.rows(table, replaced[table])
        n_before, n_after = before.count(), after.count()
        n_changed = D.changed_rows(before, after, "id", changed).count() if changed else 0
        log.append((position, task, table, n_before, n_changed, n_before - n_after, n_after))
        if moved is not None:
            quarantined = version.write(moved, "quarantined_items")
    rows = spark.createDataFrame(log, "position int, task string, table_name string, rows_before bigint, "
                                      "rows_changed bigint, rows_removed bigint, rows_after bigint")
    folder = version.write(rows.coalesce(1), "maintenance_log")
    version.commit(replaced=replaced, appended={"quarantined_items": quarantined, "maintenance_log": folder})
    return version.rows("maintenance_log", folder)


def reconcile_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that captured pages show more or less often than deals holds them; corrects deals."""
    t = Tables(spark, base_dir)
    version = t.to_update("reconcile_deals")
    shown = version.rows("shown_sales", version.write(R.shown_sales(page_deal_candidates(t)), "shown_sales"))
    found = version.write(R.miscounted_sales(shown, t.deals), "miscounted_sales")
    found_rows = version.rows("miscounted_sales", found)
    version.commit(replaced={"deals": version.write(R.corrected_deals(t.deals, found_rows), "deals"),
                             "miscounted_sales": found})
    return found_rows.select(*D.DEAL_KEY, "shown", "stored")
