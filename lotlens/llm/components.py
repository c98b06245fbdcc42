"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id in ``links`` (a, b).

    Every round hands each id the smallest label around it and then the label
    of that label, so long chains take a logarithmic number of rounds. Rounds
    are written to shared storage. Labels are pre-aggregated before the
    shuffle, and the joins can be split where one id has very many links.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(
        F.col("b").alias("a"), F.col("a").alias("b"))).filter("a != b").distinct(), "component-links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("component")), "component-labels")
    while True:
        near = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("id")).agg(F.min("component").alias("near"))
        labels2 = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        far = labels.select(F.col("id").alias("to"), F.col("component").alias("far"))
        labels2 = stored(labels2.join(far, "to").select("id", "old", F.least("to", "far").alias("component")),
                         "component-labels")
        if labels2.filter("component != old").isEmpty():
            return labels2.select("id", "component")
        labels = labels2.select("id", "component")
