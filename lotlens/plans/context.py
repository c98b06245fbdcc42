"""Shared parameters and table access for the runnable jobs.

Each job takes ``(spark, base_dir)``. ``base_dir`` either holds the auction
tables as ``<table>.parquet``, or it is a folder of versions
(:mod:`lotlens.sources.versions`), whose latest version a job reads. Jobs that
update tables commit the next version there, so the next job starts from it.
From plain tables they start new versions below the session's shared storage
root (``spark.checkpoint.dir``) and leave the tables as they are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotlens.schemas import TABLES
from lotlens.session import apply_job_settings, run_folder
from lotlens.sources import versions
from lotlens.sources.pages import extract_catalog, parse_captures
from lotlens.sources.store import TableStore
from lotlens.sources.tables import read_table, table_path

# Report time of the stored deals (end of the deal span) and of the page
# captures (the day after), on the site's clock.
AS_OF = "2026-12-01 00:00:00"
AS_OF_PAGES = "2026-12-02 00:00:00"


class Tables:
    """Lazy typed scans of the auction tables under one folder.

    Sets the SQL settings that all jobs rely on for the whole session.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_job_settings(spark)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.base_dir = base_dir
        self.version = versions.latest(spark, base_dir) if versions.has_versions(spark, base_dir) else None

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        name = {"items": "market_items"}.get(table, table)
        return self.version.read(name) if self.version else read_table(self.spark, self.base_dir, name)

    def to_update(self, job: str, root: str | None = None) -> versions.Version:
        """The version that ``job`` updates; plain tables become version 0 of a new
        folder, which is ``root`` if given."""
        return self.version or versions.create(
            self.spark, root or run_folder(self.spark, job), {t: table_path(self.base_dir, t) for t in TABLES})

    @property
    def catalog_entries(self) -> DataFrame:
        return extract_catalog(self.catalog_pages)

    @cached_property
    def captures(self) -> DataFrame:
        """The captured item pages, parsed once and stored for everything that a job derives from them."""
        return TableStore.for_job(self.spark, "captures").write_state(parse_captures(self.item_pages), "captures")
