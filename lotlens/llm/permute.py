"""Pseudorandom permutations of 0..n-1 as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 24


def permuted(x: Column, n: Column, *key: Column, inverse: bool = False) -> Column:
    """Where a keyed permutation of 0..n-1 puts ``x`` (or what it puts there).

    Swap-or-not shuffle: each round pairs x with (k - x) mod n and swaps the
    pair if a hash bit of its larger member says so. Every round is its own
    inverse, so any n works without tables or retries, and running the rounds
    backwards inverts the permutation.
    """
    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1)) if inverse \
        else F.sequence(F.lit(0), F.lit(ROUNDS - 1))

    def swap(at: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), n) - at, n)
        bit = F.xxhash64(F.greatest(at, other), r, F.lit("swap"), *key).bitwiseAND(F.lit(1))
        return F.when(bit == 1, other).otherwise(at)

    return F.aggregate(rounds, x.cast("long"), swap)
