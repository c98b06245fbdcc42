"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte,
a group ends; inside a group, every token is linked with the tokens of the other
side that share bytes with it. How many documents hold a link tells usual
translations of a token from chance ones.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.common import stored, with_text_columns

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# How byte-level tokenizers cut a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The most frequent links, whose counts every task holds (16 bytes each). Counts
# of all other links come from a join, in which no single link is frequent.
COMMON_LINKS = 200_000

ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links array<bigint>, times array<int>")


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others as signs from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE from the contents of a ``tokenizer.json``; special tokens are plain text."""

    def __init__(self, data: bytes):
        file = json.loads(data)
        special = {t["content"] for t in file["added_tokens"]}
        signs = _byte_of_sign()
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in file["model"]["vocab"].items()
                 if token not in special}
        merged = [ranks[bytes(map(signs.__getitem__, "".join(m) if isinstance(m, list) else m.replace(" ", "")))]
                  for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's merges are not in the order of its ids")
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) if t else [] for t in texts]


class PieceTokenizer:
    """Pieces of a sentencepiece model given as bytes; it puts a space before each text itself."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.tokens = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in (a, b)]
        n = max(map(len, self.sizes))
        self.n_ids = n
        self.written = [str(i) + mark for mark in (",", "|", ";", "") for i in range(n)]

    def _tokens(self, side, texts: list[str], spaced: list[bytes]) -> list[list[int] | None]:
        """Token ids of each text; None where they do not spell it."""
        return [ids if b"".join(map(side.tokens.__getitem__, ids)) == s else None
                for ids, s in zip(side.encode(texts), spaced)]

    def align(self, texts: list[bytes | None]) -> tuple[list, ...]:
        """The columns of ALIGNED for some texts."""
        spaced = [b" " + t if t else b"" for t in texts]
        plain = [t.decode() if t else "" for t in texts]
        both = [(a, b) if a is not None and b is not None else ([], []) for a, b in zip(
            self._tokens(self.a, plain, spaced), self._tokens(self.b, plain, spaced))]
        counts = [np.array([len(pair[side]) for pair in both], np.int64) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(pair[side] for pair in both), np.int64, counts[side].sum())
               for side in (0, 1)]
        # Texts are laid one after the other, so that one sort serves them all.
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        n = len(texts)
        if not len(ids[0]):
            none = np.zeros(n, np.int64)
            return none, none, none, none, [""] * n, [[]] * n, [[]] * n
        start = np.concatenate([e - size[i] for e, size, i in zip(ends, self.sizes, ids)])
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((side, start))
        start, end, side, token = start[order], np.concatenate(ends)[order], side[order], np.concatenate(ids)[order]
        doc = np.repeat(np.tile(np.arange(n), 2), np.concatenate(counts))[order]
        opens = np.ones(len(start), bool)
        opens[1:] = start[1:] >= np.maximum.accumulate(end)[:-1]
        group = np.cumsum(opens)

        # Wherever a token starts, the latest tokens of both sides share bytes.
        last = np.ones(len(start), bool)
        last[:-1] = start[1:] != start[:-1]
        at_b = np.cumsum(side)
        link = (ids[0][(np.arange(len(side)) - at_b)[last]] << 32) | ids[1][at_b[last] - 1]
        by_link = np.lexsort((link, doc[last]))
        link, link_doc = link[by_link], doc[last][by_link]
        first = np.flatnonzero(np.r_[True, (link[1:] != link[:-1]) | (link_doc[1:] != link_doc[:-1])])
        cuts = np.searchsorted(link_doc[first], np.arange(1, n))

        # Written order: group by group, A tokens before B tokens.
        place = group * 2 + side
        order = np.argsort(place, kind="stable")
        place, token, doc = place[order], token[order], doc[order]
        mark = np.full(len(place), 3)
        mark[:-1] = np.where(place[1:] == place[:-1], 0, np.where(place[1:] // 2 == place[:-1] // 2, 1, 2))
        mark[:-1][doc[1:] != doc[:-1]] = 3
        pieces = list(map(self.written.__getitem__, (mark * self.n_ids + token).tolist()))
        bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        return (counts[0], counts[1], np.bincount(doc[np.diff(place // 2, prepend=-1) > 0], minlength=n),
                np.bincount(link_doc, minlength=n), ["".join(pieces[a:b]) for a, b in zip(bounds, bounds[1:])],
                np.split(link[first], cuts), np.split(np.diff(first, append=len(link)), cuts))


@lru_cache(maxsize=2)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(ByteTokenizer(a), PieceTokenizer(b))


def _contents(folder: str | None, file: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def align(docs: DataFrame, folder: str | None = None, a: str = BYTE_TOKENIZER, b: str = PIECE_TOKENIZER) -> DataFrame:
    """``docs`` plus the token groups and links of each text. No shuffle.

    ``a`` names a byte-level BPE and ``b`` a sentencepiece model in ``folder``
    (by default the one that TOKENIZER_DIR names). Only the driver reads them.
    Added are n_a, n_b, n_groups, n_links; groups, written as
    ``a1,a2|b1;a3|b2,b3``; and links, each distinct pair as A's id times 2**32
    plus B's id, with times, how often it occurs. They replace columns of the
    same names. A text that is NULL or empty, or that the tokens of either side
    do not spell, has none. Repeated rows are aligned each for itself.
    """
    files = _contents(folder, a), _contents(folder, b)
    return with_text_columns(docs, lambda texts: _aligner(*files).align(texts), ALIGNED)


def with_link_counts(aligned: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """``aligned`` (from :func:`align`) without links and times, plus n_best and count_sum.

    The count of a link is the number of rows that hold it. count_sum adds the
    counts of a row's links, n_best counts those links whose count is the
    highest of their A token, ties included. All columns given are stored, so
    leave out long ones that are not needed.
    """
    rows = stored(aligned.withColumn("row__", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    # A token of A meets at most the whole vocabulary of B.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("link", 32)))
    links = stored(links.withColumn("best", (F.col("n") == highest).cast("long")), "token-links")
    top = links.orderBy(F.desc("n"), "link").limit(common).toPandas().sort_values("link")
    known = rows.sparkSession.sparkContext.broadcast([top[c].to_numpy(np.int64) for c in ("link", "n", "best")])

    def weigh(batches):
        link, n, best = known.value
        for batch in batches:
            lists = batch.column("links")
            found, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(link, found), max(len(link) - 1, 0))
            hit = link[at] == found if len(link) else np.zeros(len(found), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, weight in zip(sums, (best, n)):
                np.add.at(total, owner[hit], times[hit] * weight[at[hit]])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=batch.num_rows))])
            rest = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v[~hit], t))
                    for v, t in ((found, pa.int64()), (times, pa.int32()))]
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("links", "times")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *rest], names=names)

    kept = [f for f in rows.schema if f.name not in ("links", "times", "n_best", "count_sum")]
    added = T.StructType.fromDDL("n_best bigint, count_sum bigint, links array<bigint>, times array<int>")
    schema = T.StructType(kept + added.fields)
    names = schema.names
    part = stored(rows.select(*[f"`{f.name}`" for f in kept], "links", "times").mapInArrow(weigh, schema),
                  "weighed-links")
    rare = part.select("row__", F.explode(F.arrays_zip("links", "times")).alias("l")).select(
        "row__", "l.times", F.col("l.links").alias("link")).join(links, "link").groupBy("row__").agg(
        F.sum(F.col("times") * F.col("best")).alias("best__"), F.sum(F.col("times") * F.col("n")).alias("n__"))
    return part.join(rare, "row__", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("best__", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("n__", F.lit(0))}).drop("row__", "links", "times", "best__", "n__")
