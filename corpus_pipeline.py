"""Turn a table of raw documents into sharded training data.

The stages run in order. Each gets what the one before kept, as written to
Parquet, and returns documents with the same columns; the last adds their place.
What a stage wrote is removed once the next one is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import decontaminate, language_id, mixing, sharding, similar_documents
from lotlens.llm.common import finished, read, reused_ids, split_by_ids, stored, unwrapped, wrapped

# A document whose likeliest language is less likely than this is no prose.
MIN_LANGUAGE_SCORE = 0.35
# Near copies share at least this percentage of their shingles of so many words.
COPY_WORDS, COPY_PERCENT = 5, 80
# Documents that share their doc_id with another text are named by numbers from here on.
REUSED = 1 << 62


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or without a recognisable language."""
    model = language_id.train(docs)
    found = language_id.identify(wrapped(docs, "text"), model)
    return unwrapped(found.filter((F.col("lang_pred") != language_id.UNKNOWN)
                                  & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Repeated rows of a document are copies too. Different texts under one doc_id
    are documents of their own; of a group, one of these stays only if it holds no
    document with a doc_id to itself. Rows without doc_id stay.
    """
    own_id = F.lit(REUSED) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(REUSED))
    rows, reused = wrapped(docs, "doc_id", "text"), reused_ids(docs)
    if reused.isEmpty():
        rows = rows.withColumnRenamed("doc_id", "id")
    else:
        rows = rows.join(reused, "doc_id", "left").select(
            "row__", F.when(F.col("reused"), own_id).otherwise(F.col("doc_id")).alias("id"), "text")
    groups = finished(lambda: similar_documents.similar_groups(
        rows.select(F.col("id").alias("doc_id"), "text"), size=COPY_WORDS, percent=COPY_PERCENT), "pipeline-groups")
    # Most documents have no copy; their texts need no shuffle.
    copied = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("head")).filter(
        "n > 1 OR head != doc_id").select("doc_id")
    named = rows.filter("id IS NOT NULL")
    heads = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("id"))
    # Of those with copies only heads are shuffled.
    kept = split_by_ids(split_by_ids(named, copied, among=True), heads, among=True).join(
        heads, "id", "left_semi").dropDuplicates(["id"])
    kept = kept.unionByName(split_by_ids(named, copied, among=False)).unionByName(rows.filter("id IS NULL"))
    return unwrapped(kept, docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them."""
    return decontaminate.decontaminate(docs, read(spark, base_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return mixing.mix_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the output shard of each document."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``."""
    def after(stages: list) -> DataFrame:
        if not stages:
            return read(spark, base_dir, "documents")
        *earlier, (_, stage) = stages
        return finished(lambda: stage(spark, after(earlier), base_dir), "corpus-pipeline")

    return after(STAGES)
