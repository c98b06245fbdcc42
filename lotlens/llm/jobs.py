"""Runnable corpus jobs: ``job(spark, base_dir)``.

``base_dir`` holds the tables as ``<table>.parquet``. Every job reads its
whole table and returns one row per document (or page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import (decontaminate, language_id, licenses, mixing, page_archive, personal_data, quality_model,
                         quality_rules, sharding, token_alignment)
from lotlens.llm import repeated_passages as passages
from lotlens.llm import similar_documents as similarity
from lotlens.llm.common import read
from lotlens.session import run_folder


def _in_fold(folds: int, fold: int):
    """Whether a document belongs to one of ``folds`` fixed parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sizes(read(spark, base_dir, "documents", "doc_id", "text", "source"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measurements of each document and the current policy's verdict."""
    return quality_rules.judge(read(spark, base_dir, "documents", "doc_id", "text"))


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records and describe each record as read back."""
    path = run_folder(spark, "page-archive")
    page_archive.write_archive(read(spark, base_dir, "pages", "page_id", "url", "html"), path)
    return page_archive.read_archive(spark, path).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def shard_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The output shard of each document."""
    return sharding.assign_shards(read(spark, base_dir, "documents", "doc_id", "text")).select(
        "doc_id", "slot", "shard")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in each document, exact and with small edits."""
    return licenses.summarize(licenses.find_licenses(read(spark, base_dir, "documents", "doc_id", "text")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of training."""
    docs = read(spark, base_dir, "documents", "doc_id", "text")
    labels = read(spark, base_dir, "labels", "doc_id", "quality").dropDuplicates(["doc_id"])
    model = quality_model.train(docs.join(labels, "doc_id").filter(~_in_fold(5, 0)))
    return quality_model.score(docs, model).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in each document, and how many of its words they hit."""
    found = decontaminate.find_items(read(spark, base_dir, "documents", "doc_id", "text"),
                                     read(spark, base_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", decontaminate.n_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (decontaminate.n_hit() > 0).alias("contaminated"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document; a quarter of the corpus is held out of training."""
    docs = read(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = language_id.train(docs.filter(~_in_fold(4, 2)))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their 4-word shingles."""
    return similarity.similar_groups(read(spark, base_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document when passages that stand earlier are removed."""
    return passages.remove_repeats(read(spark, base_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document, and how usual that is."""
    found = token_alignment.align(read(spark, base_dir, "documents", "doc_id", "text")).drop("text")
    written = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.with_link_counts(found.withColumn("groups", written)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def _of_kind(spans, kind: str):
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans):
    """Spans as kind:start:end, by kind and place."""
    ordered = F.concat(*[F.array_sort(_of_kind(spans, kind)) for kind in personal_data.KINDS])
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers."""
    docs = read(spark, base_dir, "documents", "doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    counts = [F.size(_of_kind("written", kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("written")), 256).alias("base_sha256"),
                        _listed(F.concat("written", "added")).alias("spans"))
