"""Find and remove benchmark items in training documents.

The normalised words of all items form one generalised suffix automaton. Each
document is streamed through it; where the longest match reaches the window
length, the words of the window are hit. Items shorter than a window must
match as a whole. Texts are compared without case, punctuation and spacing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import PLAIN_BYTES, stored, unwrapped, with_text_columns, wrapped
from lotlens.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
# Words in one automaton. Each is broadcast and takes about 1 KB a word, so
# larger benchmarks are handled in several passes.
BLOCK_WORDS = 60_000
PART_WORDS = 1_000
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class ItemIndex:
    """Automaton of items' words, with the items that have each window."""

    def __init__(self, parts: list[tuple[str | None, list[str]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        tokens = [[self.ids.setdefault(w.encode(), len(self.ids)) for w in words] for _, words in parts]
        self.automaton = auto = SuffixAutomaton(tokens)
        self.items: dict[int, set[str]] = {}
        short: dict[int, set[tuple[int, str]]] = {}
        for (item, _), t in zip(parts, tokens):
            for _, state, n in auto.matches(t, window):
                if n == window:
                    self.items.setdefault(state, set()).add(item)
            if 0 < len(t) < window:
                short.setdefault(state, set()).add((len(t), item))
        # A short item also ends where any longer match ends with it.
        self.short: dict[int, set[tuple[int, str]]] = {}
        if short:
            for state in sorted(range(1, len(auto.link)), key=auto.length.__getitem__):
                found = short.get(state, set()) | self.short.get(auto.link[state], set())
                if found:
                    self.short[state] = found

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit word ranges [start, end) in order, and the items found."""
        spans: list[list[int]] = []
        found: set[str] = set()
        items, short, window = self.items, self.short, self.window
        for i, state, n in self.automaton.matches(list(map(self.ids.get, words)), window):
            size = 0
            if n == window:
                size = window
                found |= items[state]
            if state in short:
                for m, item in short[state]:
                    if m <= n:
                        size = max(size, m)
                        found.add(item)
            if size:
                start = i + 1 - size
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, found


def _merge(a: list, b: list) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted([*map(tuple, a), *map(tuple, b)]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` plus n_words, hits (array of word ranges [start, end)) and items.

    ``items`` has item_id and text. NULL texts have no words; an item without
    words matches nothing; a repeated item counts once. Items without an id
    are hit like others but not listed.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(PLAIN_WORD), F.lit(0))
    parts = items.select(F.col("item_id").cast("string").alias("item"), words.alias("w")).filter(F.size("w") > 0)
    # Parts of a long item overlap, so that none of its windows is lost.
    parts = parts.select("item", "w", F.explode(F.sequence(
        F.lit(0), F.greatest(F.size("w") - window, F.lit(0)), F.lit(PART_WORDS))).alias("at")).select(
        "item", "at", F.slice("w", F.col("at") + 1, PART_WORDS + window - 1).alias("words"))
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    block = F.pmod(F.xxhash64("item", "at"), F.lit(blocks))
    context = docs.sparkSession.sparkContext
    found = docs
    for b in range(blocks):
        rows = parts.filter(block == b).select("item", "words").collect()
        index = context.broadcast(ItemIndex([(r.item, r.words) for r in rows], window))

        def scan(texts, hits=None, items=None, index=index):
            counts, spans, names = [], [], []
            for i, text in enumerate(texts):
                w = (text or b"").translate(PLAIN_BYTES).split()
                s, n = index.value.scan(w)
                n.discard(None)
                if hits is not None:
                    s, n = _merge(s, hits[i]), n | set(items[i])
                counts.append(len(w))
                spans.append(s)
                names.append(sorted(n))
            return counts, spans, names

        found = with_text_columns(
            stored(found, "benchmark-hits") if b else found, scan,
            "n_words bigint, hits array<array<int>>, items array<string>",
            ("text", "hits", "items") if b else ("text",))
    return found


def n_hit():
    """Number of hit words of a row from :func:`find_items`."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def _cut(texts, hits):
    out = []
    for text, spans in zip(texts, hits):
        if spans:
            words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(PLAIN_BYTES))]
            kept, at = [], 0
            for start, end in spans:
                kept.append(text[at:words[start][0]])
                at = words[end - 1][1]
            text = b"".join([*kept, text[at:]])
        out.append(None if text is None else text.decode())
    return [out]


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    A document loses the words that are hit, with what stands between them;
    one with more than ``max_share`` of its words hit is removed. Others stay
    as they are. Columns are those of ``docs``; n_chars follows the text.
    """
    found = find_items(wrapped(docs, "text"), items, window)
    kept = found.filter(n_hit() <= max_share * F.col("n_words"))
    return unwrapped(with_text_columns(kept, _cut, "clean string", ("text", "hits")), docs, "clean")
