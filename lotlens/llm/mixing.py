"""Mix sources to target weights.

The words of every source are packed, document after document, into blocks of
a fixed length. Every output shard draws how many of its slots each source
fills (a multinomial draw by target). The k-th slot of a source takes the
block that a pseudorandom permutation of the source's blocks puts at k; a
source that must repeat starts a new permutation on each pass. Blocks are then
joined by index to the pieces of documents that they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.common import WORD, stored, unwrapped, word_count, wrapped
from lotlens.llm.permute import permuted

BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3

# Documents of a source are numbered within this many parts, so that no task
# has to order a whole source.
PARTS = 1024


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, source, key, size, start): each row's place in its source's words.

    ``key`` stands for the source in joins and is never NULL. ``start`` counts
    the words of the source before this row, so (key, start) names a row that
    has words.
    """
    rows = docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(PARTS)).cast("int").alias("part"))
    rows = stored(rows, "mixing-sizes")
    parts = rows.groupBy("key", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("part")) - F.col("words")
    parts = parts.select("key", "part", before.alias("base"))
    inside = F.sum("size").over(
        Window.partitionBy("key", "part").orderBy("doc_id", "size").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return rows.withColumn("inside", inside).join(parts, ["key", "part"]).select(
        "doc_id", "source", "key", "size", (F.col("base") + F.col("inside")).alias("start"))


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """(key, source_size, target): the words each source gives to the mix.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    as many words as the corpus has. A target stops at ``max_passes`` times its
    source's size; what is above goes to the others by weight. One row per
    source, so ordering them in one task is small.
    """
    sources = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), rank % len(weights)))
    limit = max_passes * F.col("source_size")
    full = limit / F.col("weight")
    # Sources reach their limit in the order of limit / weight. ``level`` is the
    # share of one unit of weight if all sources before this one are at theirs.
    ordered = Window.orderBy(full, "key")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    open_level = F.max(F.when(F.col("level") <= full, F.col("level"))).over(Window.partitionBy())
    return sources.select("key", "source_size", F.when(F.col("level") > full, limit).otherwise(
        open_level * F.col("weight")).cast("double").alias("target"))


def slot_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source with a target: its blocks, whole passes, rest and slots.

    The last pass ends in the middle of a block, so a source gives exactly its
    target. ``tail_at`` is where that pass puts the source's short last block.
    """
    size, b = F.col("source_size"), F.lit(block_words)
    q = targets.withColumn("want", F.round("target").cast("long")).filter((size > 0) & (F.col("want") > 0))
    q = q.select("key", "source_size", F.ceil(size / b).alias("blocks"),
                 F.floor(F.col("want") / size).alias("passes"), (F.col("want") % size).alias("rest"))
    q = q.withColumn("tail", size - (F.col("blocks") - 1) * b)
    q = q.withColumn("tail_at", permuted(F.col("blocks") - 1, F.col("blocks"), F.col("key"),
                                         F.col("passes"), inverse=True))
    rest = F.when(F.col("rest") <= F.col("tail_at") * b, F.ceil(F.col("rest") / b)).otherwise(
        F.ceil((F.col("rest") + b - F.col("tail")) / b))
    return q.withColumn("slots", F.col("passes") * F.col("blocks") + rest)


def draw_counts(quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(shard, key, first, n): the slots that each output shard draws from a source.

    Every slot draws a source with the chance of its quota, which makes the
    counts of a shard multinomial. Draws beyond a source's quota pass, in
    order, to the sources that are still short, so all quotas are met exactly.
    """
    spark = quotas.sparkSession
    ends = F.sum("slots").over(Window.orderBy("key"))
    cdf = quotas.select("key", "slots", (ends - F.col("slots")).alias("lo"), ends.alias("hi"),
                        F.sum("slots").over(Window.partitionBy()).alias("total"))
    total = cdf.agg(F.max("total")).first()[0] or 0
    n_sources = quotas.count()
    # The draw finds its source through cells of equal width.
    width = max(1, -(-total // max(1, 8 * n_sources)))
    cells = cdf.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))))
    drawn = spark.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(max(total, 1))).alias("u"))
    drawn = drawn.withColumn("cell", F.floor(F.col("u") / width)).join(cells, "cell").filter(
        (F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
    counts = stored(drawn.groupBy("shard", "key").agg(
        F.count("*").alias("n"), F.first("slots").alias("slots")), "mixing-draws")
    up_to = F.sum("n").over(Window.partitionBy("key").orderBy("shard"))
    room = F.greatest(F.col("slots") - (up_to - F.col("n")), F.lit(0))
    counts = counts.select("shard", "key", "n", F.least("n", room).alias("kept"))
    # Surplus draws and missing slots are equally many; match them by number.
    surplus = counts.filter("n > kept").groupBy("shard").agg(F.sum(F.col("n") - F.col("kept")).alias("n"))
    short = quotas.select("key", "slots").join(
        counts.groupBy("key").agg(F.sum("kept").alias("kept")), "key", "left").select(
        "key", (F.col("slots") - F.coalesce("kept", F.lit(0))).alias("n")).filter("n > 0")

    def numbered(df: DataFrame, by: str) -> DataFrame:
        ends = df.select(by, "n", F.sum("n").over(Window.orderBy(by)).alias("end"))
        return ends.select(by, F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("number"))

    moved = numbered(surplus, "shard").join(numbered(short, "key"), "number").groupBy("shard", "key").agg(
        F.count("*").alias("n"))
    final = counts.select("shard", "key", F.col("kept").alias("n")).unionByName(moved).groupBy(
        "shard", "key").agg(F.sum("n").alias("n")).filter("n > 0")
    first = F.sum("n").over(Window.partitionBy("key").orderBy("shard")) - F.col("n")
    return final.select("shard", "key", first.alias("first"), "n")


def mixed_pieces(rows: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                 shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(shard, key, start, pass, lo, hi): the words of documents in the mix.

    A piece is the words lo..hi-1 of the document that starts at ``start`` in
    its source. ``rows`` come from :func:`packed`.
    """
    quotas = stored(slot_quotas(targets, block_words), "mixing-quotas")
    b = F.lit(block_words)
    k = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("k")
    slots = draw_counts(quotas, shard_blocks).select("shard", "key", k).join(quotas, "key")
    slots = slots.withColumn("pass", F.floor(F.col("k") / F.col("blocks"))).withColumn(
        "j", F.col("k") % F.col("blocks"))
    # Words of a pass before its j-th slot; the short block may lie among them.
    before = F.col("j") * b - F.when(F.col("j") > F.col("tail_at"), b - F.col("tail")).otherwise(0)
    take = F.when(F.col("pass") < F.col("passes"), b).otherwise(F.least(b, F.col("rest") - before))
    slots = slots.select("shard", "key", "pass", take.alias("take"), permuted(
        F.col("j"), F.col("blocks"), F.col("key"), F.col("pass")).alias("block"))
    last = F.col("start") + F.col("size") - 1
    held = rows.filter("size > 0").select("key", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / b), F.floor(last / b))).alias("block"))
    lo = F.greatest(F.col("block") * b - F.col("start"), F.lit(0))
    hi = F.least(F.col("block") * b + F.col("take") - F.col("start"), F.col("size"))
    return slots.join(held, ["key", "block"]).select(
        "shard", "key", "start", "size", "pass", lo.alias("lo"), hi.alias("hi")).filter("hi > lo")


def mix_sizes(docs: DataFrame, block_words: int = BLOCK_WORDS,
              shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """Per row of ``docs``: how many of its words the mix takes.

    Returns doc_id, size, source_size, target (of its source) and taken. A
    document without words has taken 0. Repeated rows count as documents of
    their own. The draw depends on the data alone, so runs agree.
    """
    rows = stored(packed(docs), "mixing-rows")
    targets = stored(source_targets(rows), "mixing-targets")
    taken = mixed_pieces(rows, targets, block_words, shard_blocks).groupBy("key", "start").agg(
        F.sum(F.col("hi") - F.col("lo")).alias("taken"))
    found = rows.join(taken, ["key", "start"], "left").join(targets, "key")
    got = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return found.select("doc_id", "size", "source_size", "target", got.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix as rows of ``docs``: one row for each pass that takes words of a document.

    A pass over the whole document keeps its text. A part of it becomes the
    words taken, joined by one space. Documents without words are not in the
    mix. Columns are those of ``docs``; n_chars follows the text.
    """
    # Row numbers tell repeated rows apart. They depend on how the input is split,
    # which may change between two reads, so they are written with the rows.
    kept = stored(wrapped(docs).withColumn("row_id", F.monotonically_increasing_id()), "mixing-documents")
    rows = stored(packed(kept.select(F.col("row_id").alias("doc_id"), "row__.text", "row__.source")), "mixing-rows")
    pieces = mixed_pieces(rows, stored(source_targets(rows), "mixing-targets"), block_words, shard_blocks)
    taken = pieces.groupBy("key", "start", "size", "pass").agg(
        F.sum(F.col("hi") - F.col("lo")).alias("taken"), F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("parts"))
    taken = taken.join(rows.filter("size > 0").select("key", "start", F.col("doc_id").alias("row_id")), ["key", "start"])
    text = F.col("row__.text")  # taken out after the join, which shuffles it once
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    some = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        words, (p["lo"] + 1).cast("int"), (p["hi"] - p["lo"]).cast("int")))), " ")
    mixed = kept.join(taken, "row_id").withColumn("mixed", F.when(F.col("taken") == F.col("size"), text).otherwise(some))
    return unwrapped(mixed, docs, "mixed")
