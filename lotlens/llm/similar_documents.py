"""Documents whose word shingles overlap: an exact Jaccard join.

Two sets of sizes m and n have a Jaccard similarity of at least s only if they
share T = s (m + n) / (1 + s) shingles. Following DivideSkip, each document's
shingles are divided: the long inverted lists (shingles that are frequent in
the corpus, almost T of them) are skipped, and only the short ones are merged.
Whatever can reach T must meet there often enough. The candidates' other shingles are then
looked up by binary search, and pairs that reach T are linked.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.common import LOWER_BYTES, map_batches, slices, split_by_ids, stored, with_text_columns
from lotlens.llm.components import components
from lotlens.llm.fingerprints import window_prints, word_prints

# List lengths are estimated by counting shingles into this many cells, sent in
# blocks. The estimate only orders the shingles; results do not depend on it. With
# fewer cells, phrases that many texts share pass for rare ones in a large corpus.
CELLS, BLOCK_CELLS = 1 << 22, 1 << 16
# One more short list is kept, and must be shared, for so many shingles of a
# document. Long texts share a few shingles by chance.
MEET = 50
# Documents in a list whose pairs are compared one by one.
FEW = 32
# Shingles that one task searches at a time, unless one document has more.
BLOCK_SHINGLES = 2_000_000
# List entries that one task counts at a time, likewise.
BLOCK_ENTRIES = 1_000_000


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of a text; a shorter text is one shingle."""
    words = word_prints((text or b"").translate(LOWER_BYTES).split())
    return np.unique(window_prints(words, min(size, len(words)) or 1))


def least_shared(size: int, percent: int) -> int:
    """Shingles that a set must share with any set similar to it."""
    return -(-size * percent // 100)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted, non-empty sets reach the similarity."""
    x, y = sorted((x, y), key=len)
    if 100 * len(x) < percent * len(y):
        return False
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def least_met(size):
    """Short lists in which similar sets meet; ``size`` is the smaller set's (number or column)."""
    return 1 + (size // MEET if isinstance(size, int) else F.floor(size / MEET))


def list_lengths(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of ``docs`` fall into each cell."""
    def count(batches):
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column(0).to_pylist():
                    np.add.at(total, (shingles(text, size) % np.uint64(CELLS)).astype(np.intp), 1)
        # Each block in the narrowest numbers that hold its counts.
        held = [(i, b.astype(np.min_scalar_type(b.max())).tobytes())
                for i, b in enumerate(total.reshape(-1, BLOCK_CELLS)) if b.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in held], pa.int64()), pa.array(
            [b for _, b in held], pa.binary())], names=["block", "counts"])

    def add(key, rows):
        total = np.zeros(BLOCK_CELLS)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, f"u{len(counts) // BLOCK_CELLS}")
        return pd.DataFrame({"block": [key[0]], "counts": [total.astype(np.float32).tobytes()]})

    rows = map_batches(docs.select(F.col("text").cast("binary").alias("text")), count, "block bigint, counts binary")
    lengths = np.zeros((CELLS // BLOCK_CELLS, BLOCK_CELLS), np.float32)
    for r in rows.groupBy("block").applyInPandas(add, "block bigint, counts binary").collect():
        lengths[r.block] = np.frombuffer(r.counts, np.float32)
    return lengths.ravel()


def short_lists(docs: DataFrame, lengths: np.ndarray, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, short): each set's size, identity and rarest shingles.

    ``short`` leaves out so many shingles that a similar set, which may share all
    of these, must still share :func:`least_met` of the ones that are left.
    """
    lengths = docs.sparkSession.sparkContext.broadcast(lengths)

    def divide(texts):
        sizes, digests, short = [], [], []
        for text in texts:
            s = shingles(text, size)
            n = len(s) - least_shared(len(s), percent) + least_met(len(s)) if len(s) else 0
            order = np.lexsort((s, lengths.value[(s % np.uint64(CELLS)).astype(np.intp)]))
            sizes.append(len(s))
            digests.append(blake2b(s.tobytes(), digest_size=16).digest())
            short.append(s[order[:n]].view(np.int64))
        return sizes, digests, short

    return with_text_columns(docs, divide, "n_shingles bigint, digest binary, short array<bigint>", keep=("doc_id",))


def linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar. ``texts`` has id and text.

    ``pairs`` should be stored, as it is read three times. Where one document is
    in many pairs it should be ``a``, whose text is not shuffled once for each.
    """
    texts = split_by_ids(texts, pairs.select("a").union(pairs.select("b")), among=True)
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b").join(
        texts.select(F.col("id").alias("a"), "text"), "a")

    def probe(left, right):
        return [[similar(shingles(x, size), shingles(y.encode(), size), percent) for x, y in zip(left, right)]]

    return with_text_columns(both, probe, "similar boolean", ("text", "other")).filter("similar").select("a", "b")


def occurrence_search(ids: list[int], sets: list[np.ndarray], component: list[int], query: np.ndarray,
                      held: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links from ``query`` to ``held`` documents (positions) of other components.

    DivideSkip over inverted lists of the given sets. A quarter of the matches
    that any partner must have is left to the query's longest lists. The other
    lists are merged by counting; who has enough of these to reach the
    similarity is then looked up in the long ones. One link to each component
    is enough.
    """
    tokens = np.concatenate([sets[i] for i in held])
    owner = np.repeat(np.arange(len(held)), [len(sets[i]) for i in held])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    sizes = np.array([len(sets[i]) for i in held])
    groups = np.array([component[i] for i in held])
    links = []
    for q in query.tolist():
        s = sets[q]
        first, end = np.searchsorted(tokens, s, "left"), np.searchsorted(tokens, s, "right")
        n_long = least_shared(len(s), percent) // 4
        merged = np.argsort(end - first, kind="stable")[:len(s) - n_long]
        shared = np.bincount(np.concatenate([owner[first[k]:end[k]] for k in merged.tolist()]), minlength=len(held))
        enough = (100 + percent) * (shared + n_long) >= percent * (len(s) + sizes)
        done = {component[q]}
        for i in np.flatnonzero(enough & (groups != component[q])).tolist():
            if component[held[i]] not in done and similar(s, sets[held[i]], percent):
                done.add(component[held[i]])
                links.append((ids[q], ids[held[i]]))
    return links


def zone_blocks(members: DataFrame, size: str, block: int, percent: int) -> DataFrame:
    """``members`` dealt out for a search of each crowd against itself.

    ``members`` has crowd, id, n, component and ``size``. Similar sets differ
    little in size, so a crowd is searched zone by zone: each band of sizes
    against itself and the next one. A zone is cut into blocks of about ``block``
    by ``size``; every two of them, i and j, are a group. In a group, rows that
    ask look for partners in the other ``block``.
    """
    # Bands are slightly wider than the largest ratio of similar sets, which
    # therefore lie in the same band or in adjacent ones, whatever the rounding.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100.1 / percent))
    rows = members.withColumn("band", band).withColumn("zone", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    zones = rows.groupBy("crowd", "zone").agg(
        F.ceil(F.sum(size) / block).alias("blocks"), F.min("band").alias("lowest"),
        F.min("component").alias("least"), F.max("component").alias("most")).filter(
        "lowest = zone AND least != most").select("crowd", "zone", "blocks")
    rows = rows.join(zones, ["crowd", "zone"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "asks": F.col("band") == F.col("zone"), "i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop(
        "band", "blocks", "other")


def block_pairs(i: int, j: int, rows: pd.DataFrame):
    """(positions that ask, positions that are asked) in a group of :func:`zone_blocks`."""
    for x, y in {(i, j), (j, i)}:
        query, held = np.flatnonzero((rows["block"] == x) & rows["asks"]), np.flatnonzero(rows["block"] == y)
        if len(query) and len(held):
            yield query, held


def tie(parent: np.ndarray, found: np.ndarray) -> None:
    """Put the positions ``found`` into one tree of ``parent``."""
    roots = set()
    for r in np.unique(parent[found]).tolist():
        while parent[r] != r:
            r = int(parent[r])
        roots.add(r)
    parent[[*roots]] = parent[found] = min(roots)


def crowds(lists: DataFrame, percent: int) -> DataFrame:
    """(crowd, id, n, component): documents in long lists, with those they may be similar to.

    ``lists`` has shingle, id, n, after, length and component. Two documents of
    different components are in one crowd if they meet in enough lists to be
    similar, or if others tie them. A frequent phrase alone ties nobody, so
    crowds do not grow together in a large corpus. Only the entries of lists
    are dealt out to find this, no texts.
    """
    entries = F.collect_list(F.struct("shingle", F.coalesce("after", F.lit(-1)).alias("after")))
    sets = stored(lists.join(lists.filter(F.col("length") > FEW).select("id").distinct(), "id").groupBy(
        "id", "n", "component").agg(entries.alias("entries")).select(
        F.lit(0).alias("crowd"), "id", "n", "component", F.size("entries").alias("size"),
        F.col("entries.shingle").alias("shingles"), F.col("entries.after").alias("after")), "similar-entries")

    def search(key, rows):
        n, component = rows["n"].to_numpy(), rows["component"].to_numpy()
        shingles, after = rows["shingles"].tolist(), rows["after"].tolist()
        placed = np.array([a[0] >= 0 for a in after])
        parent = np.arange(len(rows))
        for query, held in block_pairs(*key[2:], rows):
            tokens = np.concatenate([shingles[i] for i in held])
            order = np.argsort(tokens, kind="stable")
            tokens, rest = tokens[order], np.concatenate([after[i] for i in held])[order]
            owner = np.repeat(held, [len(shingles[i]) for i in held])[order]
            for q in query.tolist():
                first = np.searchsorted(tokens, shingles[q], "left")
                count = np.searchsorted(tokens, shingles[q], "right") - first
                at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                who, where, met = np.unique(owner[at], return_inverse=True, return_counts=True)
                last = n[who]
                np.minimum.at(last, where, np.minimum(rest[at], np.repeat(after[q], count)))
                smaller, both = np.minimum(n[who], n[q]), n[who] + n[q]
                likely = (component[who] != component[q]) & (100 * smaller >= percent * (both - smaller))
                # As for pairs: what comes after the last meeting bounds what two sets share.
                likely &= (met > smaller // MEET) & (
                    ((100 + percent) * (met + last) >= percent * both) | ~(placed[who] & placed[q]))
                if likely.any():
                    tie(parent, np.append(who[likely], q))
        ids, tied = rows["id"].to_numpy(), np.flatnonzero(parent != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[parent[tied]], "b": ids[tied]})

    ties = zone_blocks(sets, "size", BLOCK_ENTRIES, percent).groupBy("crowd", "zone", "i", "j").applyInPandas(
        search, "a bigint, b bigint")
    return components(ties).withColumnRenamed("component", "crowd").join(sets.select("id", "n", "component"), "id")


def crowd_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components among the documents of each crowd.

    ``members`` has crowd, id, n and component. Every two blocks of about
    BLOCK_SHINGLES are searched in a task of their own, so no task holds more.
    """
    rows = zone_blocks(members, "n", BLOCK_SHINGLES, percent).drop("n")

    def search(key, rows):
        ids, component = rows["id"].tolist(), rows["component"].tolist()
        sets = [shingles(t.encode(), size) for t in rows["text"]]
        found = []
        for query, held in block_pairs(*key[2:], rows):
            found += occurrence_search(ids, sets, component, query, held, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    texts = split_by_ids(texts, members.select("id"), among=True)
    return rows.join(texts, "id").groupBy("crowd", "zone", "i", "j").applyInPandas(search, "a bigint, b bigint")


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents joined by similarity.

    Words are compared in lower case (A-Z). Two documents are linked if their
    sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or
    more; a component has the smallest doc_id that links lead to. Documents
    without words stand alone; so do rows without doc_id, whose component is
    NULL. Repeated rows of a document count once for links and are all returned.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(short_lists(docs, list_lengths(docs, size), size, percent), "similar-sets")
    known = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, which its smallest document stands for.
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("id")), "similar-classes")
    members = known.select("doc_id", "digest").join(classes, "digest")
    # Places in the order of list lengths have a meaning only where an id has one set.
    single = classes.groupBy(F.col("id").alias("doc_id")).agg((F.count("*") == 1).alias("single"))
    # Most documents have one set and stand for it themselves; their shingles need no shuffle to tell.
    unsure = stored(members.filter("id != doc_id").select("doc_id").union(
        single.filter("NOT single").select("doc_id")).distinct(), "similar-unsure")
    sets_by_id = known.withColumnRenamed("doc_id", "id")
    chosen = classes.join(single.withColumnRenamed("doc_id", "id"), "id")
    short = split_by_ids(sets_by_id, unsure, among=False).withColumn("single", F.lit(True)).unionByName(
        split_by_ids(split_by_ids(sets_by_id, unsure, among=True), classes.select("id"), among=True).join(
            chosen, ["id", "digest"])).select(
        "id", F.col("n_shingles").alias("n"), "single", F.posexplode("short").alias("place", "shingle")).select(
        "id", "n", "shingle", F.when(F.col("single"), F.col("n") - 1 - F.col("place")).alias("after"))
    # Length and head are found where a list is gathered, so the lists are shuffled only once.
    held = Window.partitionBy("shingle")
    lists = stored(short.withColumn("length", F.count("*").over(held)).withColumn(
        "head", F.min(F.struct("id", "n")).over(held)).filter("length > 1").select(
        "shingle", "id", "n", "after", "length", F.col("head.id").alias("head"), F.col("head.n").alias("head_n")).distinct(), "similar-lists")
    del short  # else its shuffle files stay
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    # First each document against the head of its lists, which joins most of a
    # large group at once. Further pairs matter only between components.
    def meeting(rows: DataFrame) -> DataFrame:
        smaller, larger = F.least("na", "nb"), F.greatest("na", "nb")
        met = rows.filter(100 * smaller >= percent * larger).groupBy("a", "b", "na", "nb").agg(
            F.count("*").alias("met"), F.min("after").alias("after"))
        # All sets are in one order, so beyond the last shingle in which two of
        # them meet they share at most what the shorter rest holds.
        reach = (100 + percent) * (F.col("met") + F.col("after")) >= percent * (F.col("na") + F.col("nb"))
        return met.filter((F.col("met") >= least_met(smaller)) & F.coalesce(reach, F.lit(True))).select("a", "b")

    pairs = stored(meeting(lists.filter("id != head").select(
        F.col("head").alias("a"), F.col("id").alias("b"), F.col("head_n").alias("na"), F.col("n").alias("nb"),
        F.lit(None).cast("long").alias("after"))), "similar-pairs")  # a head does not show all meetings
    links = stored(linked(pairs, texts, size, percent), "similar-links")
    named = lists.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_lists = named.groupBy("shingle").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    named = stored(named.join(open_lists.select("shingle"), "shingle"), "similar-open")

    # Lists of a few documents give their pairs; longer ones, whose pairs would
    # be too many, have their documents searched in crowds.
    few = named.filter(F.col("length") <= FEW)
    x, y = (few.select("shingle", F.col("id").alias(k), F.col("n").alias("n" + k), F.col("component").alias("c" + k),
                        F.col("after").alias("after" + k)) for k in "ab")
    after = F.when(F.col("aftera").isNotNull() & F.col("afterb").isNotNull(), F.least("aftera", "afterb"))
    rest = stored(meeting(x.join(y, "shingle").filter("a < b AND ca != cb").withColumn("after", after)).join(
        pairs, ["a", "b"], "left_anti"), "similar-rest")
    members_of_crowds = stored(crowds(named, percent), "similar-crowds")
    # One after the other, as both shuffle texts.
    links = links.unionByName(stored(linked(rest, texts, size, percent), "similar-few-links"))
    found = components(links.unionByName(stored(crowd_links(members_of_crowds, texts, size, percent), "similar-crowd-links")))
    found = members.join(found, "id", "left").select(
        "doc_id", F.coalesce("component", "id").alias("component_id")).distinct()
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_links(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(a, b), a < b: all pairs of documents that :func:`similar_groups` counts as linked.

    Documents with equal shingle sets are one, named by the smallest doc_id.
    Rows without words or without doc_id have no links. A doc_id with several
    texts has the links of each. A group of near copies has up to as many links
    as pairs; for the groups alone, :func:`similar_groups` is cheaper.
    """
    def digests(texts):
        return [[blake2b(shingles(t, size).tobytes(), digest_size=16).digest() for t in texts]]

    known = with_text_columns(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"), digests, "digest binary")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    docs = stored(known.join(first, ["digest", "doc_id"], "left_semi").select("doc_id", "text"), "links-documents")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    short = stored(short_lists(docs, list_lengths(docs, size), size, percent).filter("n_shingles > 0").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("short").alias("shingle")).distinct(), "links-short")
    lengths = short.groupBy("shingle").agg(F.count("*").alias("length")).filter("length > 1")
    lists = stored(short.join(lengths, "shingle"), "links-lists")

    # Two documents that share a long list and meet often enough are in one crowd;
    # all others meet in lists of a few documents only, whose pairs are counted.
    few = lists.filter(F.col("length") <= FEW)
    x, y = (few.select("shingle", F.col("id").alias(k), F.col("n").alias("n" + k)) for k in "ab")
    smaller, larger = F.least("na", "nb"), F.greatest("na", "nb")
    pairs = x.join(y, "shingle").filter("a < b").filter(100 * smaller >= percent * larger).groupBy(
        "a", "b", "na", "nb").count().filter(F.col("count") >= least_met(smaller)).select("a", "b").distinct()
    links = stored(linked(stored(pairs, "links-pairs"), texts, size, percent), "links-few")
    # Each document is a component of its own, so no link is left out.
    members = stored(crowds(lists.withColumns({"component": F.col("id"), "after": F.lit(None).cast("long")}), percent), "links-crowds")
    return links.unionByName(crowd_links(members, texts, size, percent)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
