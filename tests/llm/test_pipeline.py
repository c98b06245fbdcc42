"""The document pipeline on a few made-up rows and on the odd tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from lotlens.functions.batches import BATCH_LIMIT
from lotlens.session import storage_root


def test_stages_take_odd_rows(spark, odd):
    prose = "The words of this little text are plain and they differ from the others in number "
    rows = [(1, prose * 9, "en", "a", 7, "x"), (2, prose * 9, "en", "b", 7, None), (3, None, None, None, None, "y"),
            (4, "", "en", "a", 0, ""), (None, "Une phrase avec des mots", "fr", None, 5, "z"), (5, "12 34", "en", "a", 5, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    for frame in (docs, docs.limit(0)):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            got = stage(spark, frame, odd)
            assert got.columns[:6] == docs.columns and (i == 4) == ("shard" in got.columns)
            n = got.count()
            assert n > 0 if frame is docs else n == 0
    ids = {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, odd).collect()}
    assert ids == {1, 3, 4, 5, None}


def test_near_copies_are_told_by_five_words_and_four_fifths(spark):
    # Made-up texts of 50 and 48 words, each with a copy that has one word changed.
    # The copies share 41 of 51 and 39 of 49 shingles of five words.
    texts = []
    for n in (50, 48):
        words = [f"w{n}x{i}" for i in range(n)]
        texts += [" ".join(words), " ".join(words[:20] + ["changed"] + words[21:])]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [1, 3, 4]


def test_different_texts_under_one_id_are_documents_of_their_own(spark):
    # Made-up texts: document 7 has a copy of document 3's text and, twice, another one.
    text, other = (" ".join(f"{k}{i}" for i in range(40)) for k in "ab")
    docs = spark.createDataFrame([(3, text), (7, text), (7, other), (7, other), (9, "alone")], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == [(3, text), (7, other), (9, "alone")]


def test_run(spark, odd):
    folder = Path(storage_root(spark), "lotlens")
    before = {*folder.glob("*/*")}
    got = corpus_pipeline.run(spark, odd)
    # Only the result's own folder is left.
    assert [p.parent.name for p in {*folder.glob("*/*")} - before] == ["corpus-pipeline"]
    assert got.filter("shard IS NULL OR text IS NULL").count() == 0 and 400 < got.select("doc_id").distinct().count() < 960


def test_documents_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset(BATCH_LIMIT)
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text"),
                                           F.lit(None).cast("string").alias("lang"))
    corpus_pipeline.keep_known_languages(spark, docs, "")
    assert max(r["size"] for r in docs.mapInArrow(sizes, "size bigint").collect()) < 12 << 20
