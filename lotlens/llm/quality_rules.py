"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy (a named set of rules) is a bit mask:
applying another policy, or asking what one rule alone removes, reads the
ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import WORD

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# A rule's condition for failing, over the measurements below. Its place in
# this list is its bit, so new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("capitals", "10 * n_capital_words > 5 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 5 * n_lines"),
    ("long_words", "word_chars > 25 * n_words"),
]

# Policies by version: the rules whose failure removes a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "capitals", "repeated_lines", "long_words"),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(r) for r in set(rules))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside any 3-word window that the text holds at least twice."""
    def places(s: Column) -> Column:
        # Equal windows are neighbours after the sort.
        twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (
            (k > 0) & (x["h"] == F.get(s, k - 1)["h"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        # A window adds three words, or as many as lie before the next one.
        added = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.when(F.size(w) > 3, _with(_with(F.sort_array(windows), places), covered)).otherwise(0)

    return _with(words, count)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` plus the measurements that the rules read.

    Words are white-space separated; lengths are in code points. A line counts
    as repeated if it has a word and equals an earlier line. NULL and empty
    texts measure 0 everywhere. One pass over the text, without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    counts = {
        "n_words": F.regexp_count(text, F.lit(WORD)),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capital_words": F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0Da-z]*[A-Z]{2}[^\x20\x09-\x0Da-z]*+(?![^\x20\x09-\x0D])")),
        "n_lines": F.size(lines),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))),
    }
    return docs.withColumns({name: value.cast("long") for name, value in counts.items()})


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` plus measurements and ``failed``, a bit for each failed rule."""
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    return measure(docs).withColumn("failed", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only it removes.

    Ledger rows are counted by bit pattern first, so at most 2^rules rows are
    shuffled. An empty ledger gives no rows.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, (name, _) in enumerate(RULES) if mask >> i & 1]))
    return patterns.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"))


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The verdict of a policy for each document, with the base measurements."""
    return ledger(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"),
        "failed", "n_lines", "n_capital_words")
