"""Search documents for licence notices, allowing for small edits.

A notice may match with up to k character edits. Cut into k + 1 pieces, at
least one piece must then stand in the text unchanged. One pass finds all
pieces; around each, a bounded-error regular expression decides and gives the
edits and the span.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import PLAIN_BYTES, with_text_columns


@dataclass(frozen=True)
class Notice:
    """``text`` in lower-case words; ``edits`` is the most that may differ."""

    label: str
    text: str
    edits: int = 0


# Names of licences; they must stand word for word.
BASE = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Sentences that licences ask to be put into files.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("apache", "you may not use this file except in compliance with the license", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 6),
    Notice("cc", "licensed under a creative commons attribution", 4),
    Notice("cc", "licensed under cc by", 1),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu", 5),
    Notice("gpl", "licensed under the gnu general public license version", 4),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("mit", "released under the mit license", 3),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("proprietary", "all rights reserved", 1),
)


@cache
def _compiled(notices: tuple[Notice, ...]):
    """An automaton over all pieces, and each notice's pattern."""
    import ahocorasick
    import regex

    seeds: dict[str, list[tuple[int, int]]] = {}
    patterns = []
    for k, notice in enumerate(notices):
        text = f" {notice.text} "
        cuts = [len(text) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            seeds.setdefault(text[a:b], []).append((k, a))
        patterns.append((len(text), regex.compile(
            f"(?b)(?:{regex.escape(text)}){{e<={notice.edits}}}")))
    pieces = ahocorasick.Automaton()
    for seed, places in seeds.items():
        pieces.add_word(seed, (len(seed), places))
    pieces.make_automaton()
    return pieces, patterns


def scan(words: list[bytes], notices: tuple[Notice, ...]) -> list[tuple[int, int, int, int]]:
    """(notice, edits, first word, end word) of all matches in a text's words."""
    text = f" {b' '.join(words).decode()} "
    pieces, patterns = _compiled(notices)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    last_end: dict[int, int] = {}
    for end, (size, places) in pieces.iter(text):
        for k, offset in places:
            length, pattern = patterns[k]
            edits = notices[k].edits
            start = end + 1 - size - offset
            m = pattern.search(text, max(0, start - edits), start + length + edits)
            # The pieces of one inexact match all lead to it; keep it once.
            if m and (edits == 0 or m.start() >= last_end.get(k, 0) - 1):
                found[k, m.start()] = m.end(), sum(m.fuzzy_counts)
                last_end[k] = m.end()
    # A match starts at the space before its first word, or inside that word if edited.
    spaces = [i for i, c in enumerate(text) if c == " "] if found else []
    return [(k, edits, bisect_right(spaces, a) - 1, bisect_left(spaces, b - 1))
            for (k, a), (b, edits) in sorted(found.items())]


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` plus n_words and the licence matches of each text.

    ``matches`` holds label, base (a licence name, word for word), edits,
    first_word and end_word of each match; ``score`` is 1 less the share of
    edited characters in the best one, or 0. NULL texts have no words.
    """
    every = BASE + notices

    def run(texts):
        counts, matches, scores = [], [], []
        for text in texts:
            words = (text or b"").translate(PLAIN_BYTES).split()
            found = scan(words, every)
            counts.append(len(words))
            matches.append([{"label": every[k].label, "base": k < len(BASE), "edits": edits,
                             "first_word": a, "end_word": b} for k, edits, a, b in found])
            scores.append(max((1 - edits / len(every[k].text) for k, edits, _, _ in found), default=0.0))
        return counts, matches, scores

    return with_text_columns(docs, run, "n_words bigint, matches array<struct<label string, base boolean, "
                             "edits int, first_word bigint, end_word bigint>>, score double")


def summarize(found: DataFrame) -> DataFrame:
    """One row per document: how often and where licence names stand, and all labels."""
    base = F.filter("matches", lambda m: m["base"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.transform(base, lambda m: m["first_word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score")
