"""Page archive, source mixing, quality rules and shard placement on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
from collections import Counter

import pytest

from lotlens.llm import jobs, mixing, page_archive, quality_rules, sharding
from lotlens.llm.permute import permuted

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for these tests.
TEXTS = [None, "", " \n\t ", "one", "a b c a b c a b c", "x y\nx y\n\nx y", "é # ü z   | end",
         "The same words again. " * 30, "WORDS IN CAPITALS!! " * 40, "n" * 5000, "tail\x00 of\x0btext"]


def documents(spark, texts=TEXTS, copies=1):
    rows = [(i + 1000 * k, t, "en", [None, "b", "a", "ä"][i % 4], 7) for k in range(copies)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def rule_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_rule_measurements_equal_brute_force(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        want = rule_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_ablation_counts_what_one_rule_removes(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed int")
    got = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(rows, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (1, 0)}
    assert quality_rules.ablation(rows.limit(0), "base").count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 97])
def test_permutation_is_one_to_one_and_inverts(spark, n):
    from pyspark.sql import functions as F
    there = spark.range(n).select("id", permuted(F.col("id"), F.lit(n), F.lit("k")).alias("p"))
    rows = there.withColumn("back", permuted(F.col("p"), F.lit(n), F.lit("k"), inverse=True)).collect()
    assert sorted(r.p for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)


@pytest.mark.parametrize("block_words,shard_blocks", [(3, 5), (256, 4096)])
def test_mix_meets_every_target(spark, block_words, shard_blocks):
    docs = documents(spark, copies=3)
    rows = mixing.mix_sizes(docs, block_words, shard_blocks).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r.doc_id]
        size[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    # Weights 5, 2, 1, 5 in code point order with NULL last; shares above three times a size go on.
    weights, total, free = dict(zip(["a", "b", "ä", None], (5, 2, 1, 5))), sum(size.values()), set(size)
    want = {}
    while True:
        left = total - sum(want.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        if not over:
            break
        want |= {s: 3 * size[s] for s in over}
        free -= over
    want |= share
    for s in size:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1
    again = {r.doc_id: r.taken for r in mixing.mix_sizes(docs, block_words, shard_blocks).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mix_stays_whole_when_files_are_split_anew(spark, tmp_path):
    path = str(tmp_path / "docs")
    texts = [" ".join(f"d{i}w{k}" for k in range(5 + i)) for i in range(40)]  # made up
    spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(
        8).write.parquet(path)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "8")
        mixed = mixing.mix_documents(spark.read.parquet(path))
        spark.conf.set(setting, "1")  # as if fewer cores were left for the next read
        got = {r.doc_id: r.text for r in mixed.collect()}
    finally:
        spark.conf.unset(setting)
    assert got == dict(enumerate(texts))  # the only source gives each of its words once


def test_mix_of_nothing_is_empty(spark):
    assert mixing.mix_sizes(documents(spark).limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sizes(documents(spark, [None, "", " "])).collect()} == {0}


def test_shards_share_slots_evenly_and_keep_most_when_one_leaves():
    shards = tuple(f"s{i}" for i in range(7))
    table = sharding.lookup_table(shards, 1009)
    n = Counter(table)
    assert len(n) == 7 and max(n.values()) - min(n.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, 1000)


def test_every_document_gets_one_shard(spark):
    docs = documents(spark).withColumnRenamed("lang", "shard")
    rows = sharding.assign_shards(docs.unionByName(docs)).collect()
    assert len(rows) == 2 * len(TEXTS) and all(r.shard.startswith("shard-") for r in rows)
    assert len({(r.doc_id, r.shard) for r in rows}) == len(TEXTS)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_archive_gives_every_page_back(spark, tmp_path):
    big, small = "<p>é</p>" * 200, "<p>small</p>"
    # Made-up pages, one holding text that looks like a record.
    pages = [(1, "http://a/1", big), (2, None, big), (3, "http://a/\r\n3", small), (4, "http://a/4", small),
             (5, "http://a/5", None), (6, "http://a/6", "WARC/1.1\r\n\r\nx"), (7, "http://a/7", big), (7, "http://a/7", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    page_archive.write_archive(df, str(tmp_path / "a"))
    got = page_archive.read_archive(spark, str(tmp_path / "a"))
    rows = got.collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in rows) == sorted((p, h or "") for p, _, h in pages)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(1, 7), (2, 7)}
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4
    for r in rows:
        digest = re.search(r"sha1:(\w+)", bytes(r.header).decode())[1]
        assert digest == hashlib.sha1(r.payload).hexdigest()
    page_archive.export_warc(got.coalesce(1), str(tmp_path / "w"))
    files = [f for f in os.listdir(tmp_path / "w") if f.endswith(".gz")]
    data = b"".join(gzip.open(tmp_path / "w" / f).read() for f in files)
    assert Counter(data) == Counter(b"".join(bytes(r.record) for r in rows))
    at = 0
    for _ in rows:
        head = data.index(b"\r\n\r\n", at) + 4
        at = head + int(re.search(rb"Content-Length: (\d+)", data[at:head])[1]) + 4
    assert at == len(data)


def test_archive_of_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    page_archive.write_archive(df, str(tmp_path / "a"))
    assert page_archive.read_archive(spark, str(tmp_path / "a")).count() == 0


def test_jobs_return_a_row_for_each_document(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    for job in (jobs.source_mix, jobs.quality_verdicts, jobs.shard_placement):
        assert job(spark, odd).count() == n
