"""Exact nearest-rank percentiles that stay balanced under key skew.

The nearest-rank percentile of n values at level p is the value at 1-based
rank clamp(ceil(n * p), 1, n) in ascending order; it is always one of the
inputs. A plain window ordered by value puts every row of a key into one
task, and one item can hold a large share of all deals. Instead:

1. count rows per (key, value): a hash aggregate with map-side combine, so a
   hot key is pre-reduced on every mapper;
2. sum those counts per (key, value bucket), where the bucket is a monotone
   function of the value (one eighth of an octave wide): a few hundred rows
   per key at most;
3. a cumulative sum over the buckets of each key finds the bucket holding
   the target rank, and the rank left to skip inside it;
4. only the distinct values of that one bucket are ranked exactly.

Every window therefore sees either the buckets of a key or the distinct
values of one narrow bucket, never the raw rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_at(n: Column, p: float | Decimal) -> Column:
    """1-based nearest rank clamp(ceil(n * p), 1, n), with p as an exact decimal."""
    pd = Decimal(str(p))
    r = F.ceil(n.cast("decimal(20,0)") * F.lit(pd)).cast("long")
    return F.least(F.greatest(r, F.lit(1)), n)


def value_bucket(v: Column) -> Column:
    """Monotone (non-decreasing) long bucket of a double: 8 buckets per octave.

    Zero, negatives and positives occupy disjoint, ordered ranges.
    """
    pos = F.floor(F.log2(v) * 8)
    neg = F.lit(-2_000_000) - F.floor(F.log2(-v) * 8)
    return (F.when(v > 0, pos).when(v == 0, F.lit(-1_000_000))
            .when(v < 0, neg).otherwise(F.lit(-3_000_000))).cast("long")


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, p: float,
                 out: str = "value", n_col: str | None = "n") -> DataFrame:
    """Per group of ``keys``: its row count and its nearest-rank ``p`` value.

    Returns one row per group with at least one non-NULL ``value``.
    """
    return rank_select(df, keys, value, lambda n: rank_at(n, p), out=out, n_col=n_col)


def rank_select(df: DataFrame, keys: Sequence[str], value: str,
                rank_of: Callable[[Column], Column], out: str = "value",
                n_col: str | None = "n", bucket: Callable[[Column], Column] | None = None,
                keep: Callable[[Column], Column] | None = None,
                weight: str | None = None, any_flag: str | None = None) -> DataFrame:
    """Per group: the value at ascending 1-based rank ``rank_of(n)``.

    ``bucket`` maps values to a monotone coarse key (default: ``value_bucket``
    for numbers); ``keep(n)`` may drop groups, e.g. those with too few rows.
    ``weight`` names a column of row multiplicities for pre-aggregated input.
    ``any_flag`` names a boolean column: only groups with at least one true
    row are returned (checked on the bucket table, without a join).
    """
    keys = list(keys)
    bucket = bucket or value_bucket
    counts = [(F.sum(weight) if weight else F.count(F.lit(1))).cast("long").alias("_c")]
    if any_flag:
        counts.append(F.max(F.col(any_flag)).alias("_flag"))
    # Both steps below read these counts. Filters that the join would add to one of
    # them only are stated here, so that Spark computes the counts once.
    present = reduce(and_, [F.col(c).isNotNull() for c in [*keys, value]])
    vc = df.where(present).groupBy(*keys, value).agg(*counts).withColumn("_b", bucket(F.col(value)))
    bc = vc.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), *([F.max("_flag").alias("_flag")] if any_flag else []))
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    bc = (bc.withColumn("_n", F.sum("_bc").over(by_key))
          .withColumn("_cum", F.sum("_bc").over(running))
          .withColumn("_r", rank_of(F.col("_n"))))
    if keep is not None:
        bc = bc.where(keep(F.col("_n")))
    if any_flag:
        bc = bc.withColumn("_any", F.max("_flag").over(by_key)).where("_any").drop("_any")
    target = (bc.where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_bc") < F.col("_r")))
              .select(*keys, "_b", "_n", (F.col("_r") - (F.col("_cum") - F.col("_bc"))).alias("_r2")))
    target = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_tb"), "_n", "_r2")
    same = reduce(and_, [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)])
    cand = vc.join(target, same & F.col("_b").eqNullSafe(F.col("_tb")))
    inner = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_cum2", F.sum("_c").over(inner))
    res = cand.where((F.col("_cum2") >= F.col("_r2")) & (F.col("_cum2") - F.col("_c") < F.col("_r2")))
    cols = [*keys]
    if n_col:
        cols.append(F.col("_n").alias(n_col))
    cols.append(F.col(value).alias(out))
    return res.select(*cols)
