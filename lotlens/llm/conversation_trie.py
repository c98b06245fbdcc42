"""Shared beginnings of conversations, as a trie of their turns.

Conversations that begin with the same turns share the nodes of a trie, and a
model that keeps what it computed for a beginning reads it once for all of them.

Distinct conversations are put in the order of their turns' digests and cut into
ranges of bounded size. Each range becomes a ternary search tree. Only the
beginnings of the conversations at the cuts lie in more than one range; what the
ranges know of these adds up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.llm.common import stored, word_count

# Turns of distinct conversations in one tree.
TREE_TURNS = 200_000
# Conversations are drawn for each tree to choose the cuts from.
DRAWN = 20
# Equal conversations whose ids are written together.
ID_RUN = 1024
# Cuts with at most this many turns in all are few enough to broadcast what lies on them.
SMALL_CUTS = 100_000

TURN = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("words", T.LongType())])
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns as (digest, words) in order.

    A turn without number comes first; equal numbers go by digest, so repeated
    rows are turns of their own. A NULL role or text is empty. Rows without
    conv_id are left out. A conversation takes about 30 bytes a turn in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps ("ab", "c") apart from ("a", "bc").
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    rows = conversations.filter("conv_id IS NOT NULL").select("conv_id", F.struct(
        "turn", digest.alias("digest"), word_count(text).alias("words")).alias("turn"))
    # Structs are put in order field by field, NULL first.
    return rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(
        t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _digest_of_ids(batches):
    """Sums up rows of equal conversations, which arrive one after the other."""
    turns, first, n, ids = None, 0, 0, None

    def row():
        return {"turns": turns, "first": first, "n": n, "ends_sha256": ids.hexdigest()}

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if ids is None or r["turns"] != turns:
                if ids is not None:
                    done.append(row())
                turns, first, n, ids = r["turns"], r["first"], 0, hashlib.sha256()
            elif n:
                ids.update(b",")
            n += r["n"]
            ids.update(r["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, _ARROW_DISTINCT)
    if ids is not None:
        yield pa.RecordBatch.from_pylist([row()], _ARROW_DISTINCT)


_ARROW_TURNS = pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.int64())]))
_ARROW_DISTINCT = pa.schema([("turns", _ARROW_TURNS), ("first", pa.int64()), ("n", pa.int64()),
                             ("ends_sha256", pa.string())])
DISTINCT = T.StructType([T.StructField("turns", T.ArrayType(TURN)), T.StructField("first", T.LongType()),
                         T.StructField("n", T.LongType()), T.StructField("ends_sha256", T.StringType())])


def distinct_conversations(lists: DataFrame) -> DataFrame:
    """(turns, first, n, ends_sha256): each distinct list, its smallest conv_id,
    how many conversations have it, and the SHA-256 of their ids.

    Ids are gathered in short runs first, so a list that many conversations
    share reaches its task as a few rows, which are read one after the other.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    runs = lists.groupBy("turns", F.floor(F.col("conv_id") / ID_RUN).alias("run")).agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids"))
    return runs.repartition("turns").sortWithinPartitions("turns", "run").select(
        "turns", "first", "n", "ids").mapInArrow(_digest_of_ids, DISTINCT)


class TernaryTree:
    """Turn lists as a trie whose siblings form binary search trees.

    Node 0 is the root of the trie. ``up`` names a node's parent in the trie,
    ``low`` and ``high`` its neighbours among its siblings, ``down`` its first child.
    """

    def __init__(self):
        self.code, self.low, self.high, self.down, self.up, self.depth = ([-1], [0], [0], [0], [0], [0])

    def _add(self, code: int, up: int) -> int:
        for column, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.down, 0), (self.up, up),
                              (self.depth, self.depth[up] + 1)):
            column.append(value)
        return len(self.code) - 1

    def child(self, node: int, code: int, add: bool = False) -> int:
        """The child of ``node`` for a turn; 0 if there is none and ``add`` is not set."""
        at, link, owner = self.down[node], self.down, node
        while at:
            here = self.code[at]
            if here == code:
                return at
            link, owner = (self.low, at) if code < here else (self.high, at)
            at = link[owner]
        if add:
            link[owner] = at = self._add(code, node)
        return at

    def insert(self, codes: list[int]) -> int:
        node = 0
        for code in codes:
            node = self.child(node, code, add=True)
        return node


def medians_first(n: int) -> list[int]:
    """0 to n - 1, every range's middle before its halves, so that search trees stay balanced."""
    order, ranges = [], [(0, n)]
    for a, b in ranges:
        if a < b:
            middle = (a + b) // 2
            order.append(middle)
            ranges += [(a, middle), (middle + 1, b)]
    return order


def _mark(tree: TernaryTree, path: list[int | None], *marks: list[bool]) -> None:
    """Set the marks of all nodes on a path, as far as the tree has it."""
    node = 0
    for code in [*path, None]:
        for mark in marks:
            mark[node] = True
        node = tree.child(node, code) if code is not None else 0
        if not node:
            return


def range_nodes(rows: list[tuple], cut: list[bytes] | None, after: list[bytes] | None) -> list[tuple]:
    """The nodes of one range of distinct conversations.

    ``rows`` are (digests, words, first, n, ends_sha256) in the order of digests,
    ``cut`` is the first list of this range and ``after`` that of the next (None
    at the ends). A beginning that the next range continues is counted as a node
    there. So members, children, leaves and savings add up over the ranges.
    """
    rank = {d: i for i, d in enumerate(sorted({d for r in rows for d in r[0]}))}
    digests = sorted(rank)
    words_of = {rank[d]: w for r in rows for d, w in zip(r[0], r[1])}
    tree = TernaryTree()
    ends: dict[int, tuple] = {}
    for i in medians_first(len(rows)):
        ends[tree.insert([rank[d] for d in rows[i][0]])] = rows[i][2:]
    size = len(tree.code)
    shared = [False] * size
    goes_on = [False] * size
    if cut is not None:
        _mark(tree, [rank.get(d) for d in cut], shared)
    if after is not None:
        _mark(tree, [rank.get(d) for d in after], shared, goes_on)

    n, first, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    # Parents come before their children, so the reverse order is bottom-up.
    for node in range(size - 1, -1, -1):
        if node in ends:
            own, members, _ = ends[node]
            n[node] += members
            first[node] = own if first[node] is None else min(own, first[node])
        if not goes_on[node] and not tree.down[node]:
            leaves[node] = 1
        if node:
            saved[node] += (n[node] - (not goes_on[node])) * words_of[tree.code[node]]
            up = tree.up[node]
            n[up] += n[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += not goes_on[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    keys: dict[int, bytes] = {0: b""}
    out = []
    for node in range(size):
        up = tree.up[node]
        if shared[node] and node:
            keys[node] = hashlib.md5(keys[up] + digests[tree.code[node]]).digest()
        out.append((keys.get(node), keys[up] if node and shared[up] else None,
                    first[node], tree.depth[node], first[up] if node else None, n[node], children[node],
                    leaves[node], saved[node], ends[node][2] if node in ends else None))
    return out


NODE = ("key binary, up binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def _cuts(distinct: DataFrame, tree_turns: int) -> list[list[bytes]]:
    """First lists of all ranges but the first; a few for each range are drawn to choose from."""
    n, turns = distinct.agg(F.count(F.lit(1)), F.sum(F.size("turns"))).first()
    ranges = -(-(turns or 0) // tree_turns)
    if ranges < 2:
        return []
    share = min(1.0, DRAWN * ranges / n)
    drawn = distinct.filter(F.pmod(F.xxhash64("turns"), F.lit(1_000_000)) < share * 1_000_000).select(
        F.col("turns.digest").alias("d")).collect()
    drawn = sorted([bytes(d) for d in r.d] for r in drawn)
    return [drawn[i] for i in sorted({len(drawn) * k // ranges for k in range(1, ranges)})] if drawn else []


def trie_nodes(lists: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the lists from :func:`turn_lists`.

    conv_id is the smallest member, parent_conv_id that of the beginning one turn
    shorter (NULL at the root). n_convs, n_children and n_leaves count members,
    longer beginnings by one turn, and lists that nothing continues. saved_tokens
    adds up, over a node and all below it, the words of its last turn for every
    member but one. ends_sha256 digests the ids of the members that end there.
    Without conversations there is no node.
    """
    distinct = stored(distinct_conversations(lists), "distinct-conversations")
    cuts = _cuts(distinct, tree_turns)
    context = lists.sparkSession.sparkContext
    known = context.broadcast(cuts)

    def place(batches):
        for batch in batches:
            digests = batch.column("turns").to_pylist()
            at = [bisect_right(known.value, [t["digest"] for t in turns]) for turns in digests]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())],
                                             names=[*batch.schema.names, "range"])

    def grow(table):
        at = table.column("range")[0].as_py()
        rows = sorted(([t["digest"] for t in r["turns"]], [t["words"] for t in r["turns"]],
                       r["first"], r["n"], r["ends_sha256"]) for r in table.drop(["range"]).to_pylist())
        found = range_nodes(rows, known.value[at - 1] if at else None,
                            known.value[at] if at < len(known.value) else None)
        columns = zip(*found)
        return pa.table({f.name: pa.array(c, t) for f, t, c in zip(node_type, arrow_types, columns)})

    node_type = T.StructType.fromDDL(NODE)
    arrow_types = [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()]
                   for f in node_type]
    placed = distinct.mapInArrow(place, T.StructType(DISTINCT.fields + [T.StructField("range", T.IntegerType())])) \
        if cuts else distinct.withColumn("range", F.lit(0))
    nodes = placed.groupBy("range").applyInArrow(grow, node_type)
    if cuts:
        nodes = stored(nodes, "trie-nodes")
        on_cuts = nodes.filter("key IS NOT NULL").groupBy("key").agg(
            F.max("up").alias("up"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in (
                "n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
        on_cuts = stored(on_cuts, "trie-cuts")
        parents = on_cuts.select(F.col("key").alias("up"), F.col("conv_id").alias("up_conv_id"))
        if sum(map(len, cuts)) <= SMALL_CUTS:
            parents = F.broadcast(parents)
        nodes = nodes.filter("key IS NULL").unionByName(on_cuts).join(parents, "up", "left").withColumn(
            "parent_conv_id", F.coalesce("up_conv_id", "parent_conv_id"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
