"""Shard placement through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table by a permutation of its
own. Shards take turns, each claiming its best slot that is still free, until
the table is full. A document hashes to a slot and goes to the slot's owner.
Slots are shared out evenly, and when a shard joins or leaves, few documents
move besides its own.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for each slot.

    ``slots`` must be prime, so that every step length visits all slots. The
    work is bounded by the table's fixed size, whatever the data.
    """
    if not _is_prime(slots):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, and no more than there are slots")
    seeds = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "big") for s in shards]
    position = [s % slots for s in seeds]
    step = [(s >> 64) % (slots - 1) + 1 for s in seeds]
    owner, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while owner[position[i]] >= 0:
                position[i] = (position[i] + step[i]) % slots
            owner[position[i]] = i
            free -= 1
            if not free:
                break
    return owner


def table_frame(spark: SparkSession, shards: tuple[str, ...], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard); its size is ``slots`` rows."""
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))]
    return spark.createDataFrame(rows, "slot int, shard string")


def assign_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard`` (columns of these names are replaced).

    The slot depends on doc_id alone, so repeated rows of a document stay
    together; rows without doc_id spread by their text, and a row with neither
    has the fixed slot of an empty text. An empty table stays empty. The join
    broadcasts ``slots`` rows and moves no document.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(
        F.xxhash64(F.coalesce("text", F.lit(""))))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    table = F.broadcast(table_frame(docs.sparkSession, shards, slots))
    return placed.join(table, "slot", "left").select(
        *[F.col(f"`{c}`") for c in placed.columns], "shard")
