"""Ordered positions within large groups without one task per group.

``row_number`` over ``partitionBy(key)`` sorts a whole group in one task. For
time-ordered positions the group is split by hour: rows are numbered within
(key, hour) and each hour is offset by the row count of the hours before it,
a window over one row per (key, hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.sources.store import TableStore


def time_position(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                  descending: bool = True, out: str = "position") -> DataFrame:
    """1-based position of each row within ``keys`` ordered by (ts, tiebreak).

    Descending order puts NULL times last; ascending puts them first.
    """
    keys = list(keys)
    hour = F.coalesce(F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz"),
                      F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    null_rank = F.when(F.col(ts).isNull(), 1 if descending else 0).otherwise(0 if descending else 1)
    d = df.withColumn("_h", hour).withColumn("_nr", null_rank)
    per_hour = d.groupBy(*keys, "_nr", "_h").agg(F.count(F.lit(1)).alias("_hc"))
    horder = [F.col("_nr").asc(), F.col("_h").desc() if descending else F.col("_h").asc()]
    before = Window.partitionBy(*keys).orderBy(*horder).rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.withColumn("_off", F.coalesce(F.sum("_hc").over(before), F.lit(0)))
    d = d.join(per_hour.drop("_hc"), on=keys + ["_nr", "_h"], how="inner")
    inner_order = ([F.col(ts).desc(), F.col(tiebreak).desc()] if descending
                   else [F.col(ts).asc(), F.col(tiebreak).asc()])
    inner = Window.partitionBy(*keys, "_nr", "_h").orderBy(*inner_order)
    return (d.withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("long"))
            .drop("_h", "_nr", "_off"))


def bucketed_position(df: DataFrame, bucket: str, order: Sequence, out: str = "position") -> DataFrame:
    """Global 1-based position in ``order`` without a single-partition window.

    ``bucket`` must be a column whose ascending order agrees with ``order``
    (rows of a lower bucket always come first). Rows are numbered inside
    their bucket; each bucket is offset by the rows of the buckets before it,
    a window over one row per bucket.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0))).drop("_bc")
    d = df.join(counts, on=bucket, how="inner")
    inner = Window.partitionBy(bucket).orderBy(*order)
    return d.withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("long")).drop("_off")


def ranged_position(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Global 1-based position in ``order``, however many rows tie on its first columns.

    Rows are dealt into ranges of the whole order and written, which fixes the
    range of each row; every range is then numbered alone and offset by the
    rows of the ranges before it.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    stored = TableStore.for_job(df.sparkSession, "ranged_position").write_state(ranges, "rows")
    return bucketed_position(stored, "_range", order, out).drop("_range")
