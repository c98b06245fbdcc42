"""Token alignment against a byte-by-byte comparison of two tokenizers."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lotlens.llm import token_alignment

# Made-up texts: other scripts, marks that tokenizers use themselves, repeated and missing ones.
TEXTS = ["Hello world, hello tokens.", "Ünïcode  and\n\n  spaces\t", "Привет, мир! 你好 🎉🎉", None, "", " ", "x",
         "<|endoftext|> <s> </s><0x41>", "a ▁ b", "Hello world, hello tokens.", "näive\x00 ​join", "1234567 12 €5",
         "word " * 4000]


def by_bytes(folder, texts):
    """Groups, links and their counts found by looking at every byte."""
    one = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_TOKENIZER))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))
    signs = token_alignment._byte_of_sign()
    out, counts = [], Counter()
    for text in texts:
        sides = []
        if text:
            a = one.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(signs[c] for c in t)) for i, t in zip(a.ids, a.tokens)])
            sides.append([(i, bytes([int(p[3:-1], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
                          for i, p in zip(two.encode(text), two.encode(text, out_type=str))])
        if not text or any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            out.append(None)
            continue
        at = [[k for k, (_, t) in enumerate(s) for _ in t] for s in sides]
        links = [(sides[0][i][0], sides[1][j][0]) for i, j in dict.fromkeys(zip(*at))]
        groups, open_ = [], ([], [])
        for k, (i, j) in enumerate(zip(*at)):
            for side, x in zip((0, 1), (i, j)):
                if k == 0 or at[side][k - 1] != x:
                    open_[side].append(str(sides[side][x][0]))
            if k + 1 == len(at[0]) or (at[0][k + 1] != i and at[1][k + 1] != j):
                groups.append("|".join(",".join(s) for s in open_))
                open_ = ([], [])
        counts.update(set(links))
        out.append((len(sides[0]), len(sides[1]), groups, links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == highest[x[0]] for x in r[3]),
             sum(counts[x] for x in r[3]), ";".join(r[2])) for r in out]


@pytest.mark.parametrize("common", [200_000, 3, 0])
def test_alignment_equals_a_comparison_of_all_bytes(spark, common):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    # A column of the caller's own that has the name of an added one is replaced.
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best string")
    rows = token_alignment.with_link_counts(token_alignment.align(docs, folder), common).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]
    assert got == by_bytes(folder, TEXTS)
    assert token_alignment.with_link_counts(token_alignment.align(docs.limit(0), folder), common).count() == 0


def test_job_returns_the_digest_of_the_groups(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from lotlens.llm import jobs
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    want = [(i, *r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "")
            for i, r in enumerate(by_bytes(folder, TEXTS))]
    assert [tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()] == want
