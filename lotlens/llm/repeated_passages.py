"""Find and remove passages that stand earlier in the corpus, to the word.

A passage counts from ``window`` consecutive words on. Comparing all windows
of all documents would shuffle the corpus many times over, so windows are
grouped first: of the short word runs in a window, the one with the smallest
fingerprint is its anchor. Equal windows have equal anchors, and neighbouring
windows mostly share theirs. A stretch of windows with one anchor is a single
row, and a stretch whose anchor stands nowhere else is done.

Of equal stretches all but the first are repeats as a whole. Only where an
anchor has different stretches around it, at the edges of copied passages, are
single windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import slices, stored, with_text_columns, word_count
from lotlens.llm.fingerprints import window_prints, word_prints

WINDOW = 20
ANCHOR = 4


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(at, n, anchor, print): runs of n windows from word ``at`` on with one anchor."""
    whole = window_prints(words, window)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 2 + (words[:0],) * 2
    size = min(ANCHOR, window)
    runs = window_prints(words, size)
    place = np.arange(len(whole)) + np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).argmin(axis=1)
    at = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    n = np.diff(np.append(at, len(whole)))
    # The first and the last window of a stretch hold all its words.
    prints = window_prints(np.stack([whole[at], whole[at + n - 1], n.astype(np.uint64)], axis=1).ravel(), 3)[::3]
    return at, n, runs[place[at]], prints


def _rows(docs: DataFrame, make, fields: str) -> DataFrame:
    """Several rows per document: ``make(*values)`` returns a tuple of equally long arrays."""
    schema = docs.select("doc_id").schema
    for part in fields.split(","):
        schema = schema.add(*part.split())

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, *values = [part.column(i).to_pylist() for i in range(part.num_columns)]
                made = [make(*v) for v in zip(*values)]
                columns = [np.concatenate(c) for c in zip(*made)]
                owner = np.repeat(np.arange(len(ids)), [len(m[0]) for m in made])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), *[pa.array(c.view(np.int64)) for c in columns]],
                    names=schema.names)

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def _later(rows: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key also stands earlier, by (doc_id, at); and all others."""
    first = rows.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"))
    first = stored(first.filter("copies > 1").drop("copies"), "repeats-first")
    marked = rows.join(first, list(key), "left")
    later = F.coalesce(F.struct("doc_id", "at") != F.col("first"), F.lit(False))
    return marked.filter(later).drop("first"), marked.filter(~later).drop("first")


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, sure, single) of documents that may hold repeats.

    ``sure`` has (at, n) of stretches whose windows all stand earlier, and
    ``single`` the starts of other such windows.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    rows = _rows(docs, lambda text: stretches(word_prints(text.split()), window),
                 "at long,n long,anchor long,print long")
    anchors = rows.groupBy("anchor").agg(F.count("*").alias("copies"), F.min("print").alias("a"), F.max("print").alias("b"))
    anchors = stored(anchors.filter("copies > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied")), "repeats-anchors")
    rows = stored(rows.join(anchors, "anchor"), "repeats-stretches")
    later, rest = _later(rows, "anchor", "print")
    marks = later.select("doc_id", "at", "n", F.lit(True).alias("sure")).unionByName(
        rest.filter("varied").select("doc_id", "at", "n", F.lit(False).alias("sure")))
    marks = marks.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "sure")).alias("marks"))
    place = F.transform("marks", lambda m: F.array(m["at"], m["n"]))
    sure = F.transform("marks", lambda m: m["sure"])
    texts = stored(docs.join(marks.select("doc_id", place.alias("place"), sure.alias("sure")), "doc_id"), "repeats-texts")

    def open_windows(text, place, sure):
        prints = window_prints(word_prints(text.split()), window)
        at = np.concatenate([np.arange(a, a + n) for (a, n), s in zip(place, sure) if not s] or [np.zeros(0, np.int64)])
        return at, prints[at]

    single, _ = _later(stored(_rows(texts, open_windows, "at long,print long"), "repeats-windows"), "print")
    single = single.groupBy("doc_id").agg(F.collect_set("at").alias("single"))
    return texts.join(single, "doc_id", "left").select(
        "doc_id", "text", F.transform(F.filter(F.arrays_zip("place", "sure"), lambda m: m["sure"]),
                                      lambda m: m["place"]).alias("sure"),
        F.coalesce("single", F.array().cast("array<bigint>")).alias("single"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``.

    A word goes if any window around it starts earlier too: in a document with
    a smaller doc_id, or further up in the same one. Windows are judged on the
    texts as they came. ``kept`` has the other words, joined by one space; it
    is empty for a NULL text. Rows without doc_id lose nothing and cost others
    nothing; repeated rows of a document do not count as copies of each other.
    """
    def cut(texts, sure, single):
        removed, kept = [], []
        for text, stretch, starts in zip(texts, sure, single):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            for at, n in stretch:
                change[at] += 1
                change[at + n + window - 1] -= 1
            starts = np.array(starts, np.int64)
            change[starts] += 1
            np.subtract.at(change, starts + window, 1)
            stays = np.cumsum(change[:-1]) == 0
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)]).decode())
        return removed, kept

    found = with_text_columns(repeated_words(docs, window), cut, "n_removed bigint, less string",
                              ("text", "sure", "single")).filter("n_removed > 0").select("doc_id", "n_removed", "less")
    found = stored(found.dropDuplicates(["doc_id"]), "repeats-removed")
    text = F.coalesce("text", F.lit(""))
    every = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "text").join(found, "doc_id", "left").select(
        "doc_id", word_count(F.col("text")).alias("n_words"), F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("less", every).alias("kept"))
