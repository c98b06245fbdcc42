"""Dense, increasing surrogate ids assigned in a declared row order.

``monotonically_increasing_id`` depends on partitioning and has gaps. Here
ids continue from the stored maximum as 1, 2, 3, ... in a total order; the
numbering is split by a coarse key (e.g. the day) so no single task numbers
the whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.positions import bucketed_position


def next_ids(df: DataFrame, order: Sequence[str], start: Column | DataFrame,
             coarse: Column, out: str = "id") -> DataFrame:
    """Assign ``start + 1, start + 2, ...`` in ``order`` (ascending).

    ``start`` is a one-row, one-column DataFrame (e.g. the stored max id), or a
    column already on ``df``. ``coarse`` must be non-decreasing in ``order``.
    """
    d = df.withColumn("_coarse", coarse)
    d = bucketed_position(d, "_coarse", [F.col(c).asc() for c in order], out="_pos")
    if isinstance(start, DataFrame):
        base = start.select(F.coalesce(F.col(start.columns[0]), F.lit(0)).cast("long").alias("_start"))
        # A one-row frame: broadcasting it is bounded by construction.
        d = d.crossJoin(F.broadcast(base))
        start_col = F.col("_start")
    else:
        start_col = start
    return d.withColumn(out, (start_col + F.col("_pos")).cast("long")).drop("_coarse", "_pos", "_start")


def max_id(df: DataFrame, col: str = "id") -> DataFrame:
    """One-row frame holding the largest ``col`` (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("max_id"))
