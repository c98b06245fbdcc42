"""Item names that a watchlist misses because they are spelled slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def plain_form(name: Column) -> Column:
    """Lower case, ё as е, and single spaces between words only."""
    spaced = F.regexp_replace(F.replace(F.lower(name), F.lit("ё"), F.lit("е")), r"(?U)\s+", " ")
    return F.trim(spaced)


def _pieces(length: Column, edits: int) -> Column:
    """(part, start, size) of the edits + 1 parts into which a text of some length is cut."""
    parts = edits + 1
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(
        i.alias("part"), F.floor(i * length / parts).cast("int").alias("start"),
        (F.floor((i + 1) * length / parts) - F.floor(i * length / parts)).cast("int").alias("size")))


def near_misses(watchlist: DataFrame, items: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(name, item_name, distance, n_urls): item names at most ``edits`` from a watched one.

    Names are compared in their plain form; those watched exactly are left out.
    If a watched name is cut into one part more than there are edits, one part
    stays whole and moves by at most ``edits`` places. So names meet through
    equal parts, and only those that share one are compared in full.
    """
    watched = watchlist.select("name").distinct().withColumn("plain", plain_form(F.col("name")))
    names = items.groupBy(F.col("name").alias("item_name")).agg(F.count(F.lit(1)).alias("n_urls")).join(
        watched.select(F.col("name").alias("item_name")), "item_name", "left_anti").withColumn(
        "item_plain", plain_form(F.col("item_name")))
    length = F.length("plain")
    index = watched.withColumn("length", length).select("name", "plain", "length", F.inline(_pieces(length, edits)))
    index = index.select("name", "plain", "length", "part", F.substring("plain", F.col("start") + 1, F.col("size"))
                         .alias("piece"))
    near = F.sequence(F.greatest(F.length("item_plain") - edits, F.lit(0)), F.length("item_plain") + edits)
    parts = names.withColumn("length", F.explode(near))
    parts = parts.select("item_name", "n_urls", "item_plain", "length", F.inline(_pieces(F.col("length"), edits)))
    parts = parts.withColumn("at", F.explode(F.sequence(
        F.greatest(F.col("start") - edits, F.lit(0)), F.col("start") + edits)))
    parts = parts.withColumn("piece", F.substring("item_plain", F.col("at") + 1, F.col("size")))
    pairs = parts.join(index, ["length", "part", "piece"]).select(
        "name", "item_name", "plain", "item_plain", "n_urls").distinct()
    return pairs.withColumn("distance", F.levenshtein("plain", "item_plain", edits)).where("distance >= 0").select(
        "name", "item_name", "distance", "n_urls")
