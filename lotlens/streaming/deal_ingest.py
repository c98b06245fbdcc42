"""Incremental deal ingest from captured item pages (Structured Streaming).

Each distinct sale (item_url, deal_ts, price) not already in the stored
deals is kept once, with lot, level and colour from its first occurrence in
(fetched_at, pos) order, so pages arriving out of order or twice give the
same result. Captures that are not 'ok' go to a reject folder, each once; the
stream remembers their urls and times, a small part of all captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlens.operators.deals import DEAL_KEY, deal_candidates
from lotlens.sources.tables import file_stream
from lotlens.schemas import PAGES
from lotlens.sources.pages import history_with_status, parse_captures
from lotlens.streaming.common import latest_per_key, write_batch

SALE_COLUMNS = ["item_url", "deal_ts", "price", "quantity", "enchant_level", "row_color", "first_seen_at"]


def start_deal_ingest(spark: SparkSession, source_dir: str, stored_deals: DataFrame, out_dir: str,
                      checkpoint: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None
                      ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest and the reject streams; returns both queries."""
    out = out_dir.rstrip("/")
    pages = file_stream(spark, source_dir, PAGES, file_glob, max_files_per_trigger)

    rejects = (parse_captures(pages, distinct=False).where("status != 'ok'")
               .select("url", "fetched_at", "status").dropDuplicates(["url", "fetched_at"]))
    q_rej = (rejects.writeStream.format("parquet").option("path", f"{out}/rejects")
             .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())

    cands = deal_candidates(history_with_status(pages, distinct=False))
    stored = stored_deals.select(*DEAL_KEY).distinct().withColumn("_stored", F.lit(True))
    fresh = cands.join(stored, DEAL_KEY, "left").where(F.col("_stored").isNull())
    first = F.min(F.struct("fetched_at", "pos", "quantity", "enchant_level", "row_color"))
    sales = fresh.groupBy(*DEAL_KEY).agg(first.alias("_f")).select(
        *DEAL_KEY, "_f.quantity", "_f.enchant_level", "_f.row_color",
        F.col("_f.fetched_at").alias("first_seen_at"))
    q_sales = (sales.writeStream.outputMode("update")
               .foreachBatch(lambda df, batch_id: write_batch(df, f"{out}/sales", batch_id))
               .option("checkpointLocation", f"{checkpoint}/sales").trigger(availableNow=True).start())
    return q_sales, q_rej


def read_ingested_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, f"{out_dir.rstrip('/')}/sales", DEAL_KEY).select(*SALE_COLUMNS)
