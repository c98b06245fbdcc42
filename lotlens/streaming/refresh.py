"""The refresh cycle run continuously over captured pages arriving as a stream.

Each micro-batch of captures runs one refresh as of its latest capture
time. State is the two tables: the item dimension (one full state per
batch) and the deals (base table plus one appended folder per batch).
Batch N reads only state written by batches before N and overwrites its own
folders, so a replayed batch after a restart gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotlens.operators.deals import DEAL_COLUMNS
from lotlens.operators.items import ITEM_COLUMNS
from lotlens.operators.refresh import refresh_cycle
from lotlens.sources.tables import file_stream
from lotlens.schemas import DEALS, ITEMS, PAGES
from lotlens.streaming.common import batch_path, is_written, write_batch


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.LongType())])


class RefreshState:
    """Versioned items and appended deals under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, base_items: DataFrame, base_deals: DataFrame):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.base_items = base_items
        self.base_deals = base_deals

    def initialize(self) -> None:
        """Batch -1 holds the starting items and no appended deals; a state that exists stays."""
        if all(is_written(self.spark, batch_path(f"{self.out}/{t}", -1)) for t in ("items", "deals")):
            return
        write_batch(self.base_items.select(*ITEM_COLUMNS), f"{self.out}/items", -1)
        write_batch(self.spark.createDataFrame([], DEALS), f"{self.out}/deals", -1)

    def items_before(self, batch_id: int) -> DataFrame:
        versions = self.spark.read.schema(_with_batch(ITEMS)).parquet(f"{self.out}/items") \
            .where(F.col("batch") < batch_id)
        last = versions.agg(F.max("batch")).first()[0]
        return versions.where(F.col("batch") == last).select(*ITEM_COLUMNS)

    def deals_before(self, batch_id: int) -> DataFrame:
        appended = self.spark.read.schema(_with_batch(DEALS)).parquet(f"{self.out}/deals") \
            .where(F.col("batch") < batch_id).select(*DEAL_COLUMNS)
        return self.base_deals.select(*DEAL_COLUMNS).unionByName(appended)

    def run_batch(self, captures: DataFrame, batch_id: int, watchlist: DataFrame) -> None:
        as_of = captures.agg(F.max("fetched_at")).first()[0]
        if as_of is None:
            return
        deals_root = f"{self.out}/deals"
        r = refresh_cycle(self.items_before(batch_id), self.deals_before(batch_id), captures, watchlist,
                          as_of, store_new_deals=lambda df: self._store(df, deals_root, batch_id))
        write_batch(r.next_items, f"{self.out}/items", batch_id)
        write_batch(r.signals.withColumn("as_of", F.lit(as_of)), f"{self.out}/signals", batch_id)

    def _store(self, df: DataFrame, root: str, batch_id: int) -> DataFrame:
        write_batch(df, root, batch_id)
        return self.spark.read.schema(DEALS).parquet(batch_path(root, batch_id))

    def latest_signals(self) -> DataFrame:
        s = self.spark.read.parquet(f"{self.out}/signals")
        last = s.agg(F.max("batch")).first()[0]
        return s.where(F.col("batch") == last).drop("batch")


def start_refresh_stream(spark: SparkSession, source_dir: str, state: RefreshState, watchlist: DataFrame,
                         checkpoint: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    pages = file_stream(spark, source_dir, PAGES, file_glob, max_files_per_trigger)
    w = (pages.writeStream.foreachBatch(lambda df, batch_id: state.run_batch(df, batch_id, watchlist))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()
