"""Table access, stored intermediates and batch-wise text processing."""

from __future__ import annotations

import gc
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.batches import map_batches, slices, with_text_columns
from lotlens.session import run_folder

# A word is a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Lower-cases A-Z and turns every other ASCII character that is neither a
# letter nor a digit into a space. Bytes of non-ASCII characters stay, so the
# table can be applied to UTF-8 directly.
PLAIN_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Size of the bitmap that :func:`split_by_ids` broadcasts: 8 MB for any number of ids.
ID_BITS = 1 << 26

# Folders that :func:`stored` has made for the innermost :func:`finished`.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read(spark: SparkSession, base_dir: str, table: str, *cols: str) -> DataFrame:
    """The named columns of ``<base_dir>/<table>.parquet``."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")
    return df.select(*cols) if cols else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared storage root and read it back.

    Later steps then read the files instead of computing ``df`` again, also
    after executors were lost.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    # Spark deletes a finished step's shuffle files once the driver collects its
    # garbage, which may come late; several steps' files would fill the disks.
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finished(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, stored; tables that were stored on the way to it are removed."""
    outer = _made.set(made := [])
    try:
        df = make()
    finally:
        _made.reset(outer)
    df, spark = stored(df, name), df.sparkSession
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, made):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return df


def split_by_ids(rows: DataFrame, ids: DataFrame, *, among: bool) -> DataFrame:
    """Split ``rows`` by whether their ``id`` may be in ``ids`` (one column). No shuffle of ``rows``.

    ``among`` gives all rows whose id is in ``ids`` and some others; without it
    come those others that are surely not in it. Hashes of the ids set the bits
    of a bitmap of fixed size, so more ids only let more rows pass. An exact join
    then has to shuffle few rows beside those it needs.
    """
    def cell(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name)), F.lit(ID_BITS)) + 1

    held = ids.toDF("held").filter("held IS NOT NULL").groupBy(F.bitmap_bucket_number(cell("held")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell("held"))).alias("bits"))
    place = F.bitmap_bit_position(cell("id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(1) == 1
    return rows.join(F.broadcast(held), (F.bitmap_bucket_number(cell("id")) == F.col("bucket")) & is_set,
                     "left_semi" if among else "left_anti")


def reused_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, reused): ids under which different texts stand. Stored; empty if ids are unique."""
    prints = docs.select("doc_id", F.xxhash64("text").alias("print")).filter("doc_id IS NOT NULL")
    return stored(prints.groupBy("doc_id").agg(F.min("print").alias("a"), F.max("print").alias("b")).filter(
        "a != b").select("doc_id", F.lit(True).alias("reused")), "reused-ids")


def wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` as one column beside the named ones, so that added names cannot clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row__"), *columns)


def unwrapped(df: DataFrame, docs: DataFrame, text: str | None = None) -> DataFrame:
    """The columns of ``docs`` from rows made by :func:`wrapped`.

    ``text`` names a column that holds a new text; n_chars then follows it.
    """
    new = {"text": F.col(text), "n_chars": F.coalesce(F.length(text).cast("long"), F.col("row__.n_chars"))} \
        if text and "n_chars" in docs.columns else {"text": F.col(text)} if text else {}
    return df.select(*[new.get(c, F.col(f"row__.`{c}`")).alias(c) for c in docs.columns])


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
