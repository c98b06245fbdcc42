"""Rarity colour values taken from a history row's inline style."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def color_strip(style: Column) -> Column:
    """Current mode: delete every 'color: ' and ';', then trim spaces."""
    return F.trim(F.replace(F.replace(style, F.lit("color: "), F.lit("")), F.lit(";"), F.lit("")))


def color_first(style: Column) -> Column:
    """Older mode: value of the first CSS declaration; NULL without ':'."""
    after = F.substring_index(style.substr(F.instr(style, ":") + 1, F.length(style)), ";", 1)
    return F.when(F.instr(style, ":") > 0, F.trim(after))


def repair_color(row_color: Column) -> Column:
    """Maintenance repair: values starting with 'color:' (ASCII case-insensitive,
    untrimmed) are trimmed and stripped of 'color: ' and ';' case-sensitively."""
    fixed = F.replace(F.replace(F.trim(row_color), F.lit("color: "), F.lit("")), F.lit(";"), F.lit(""))
    return F.when(row_color.rlike(r"^(?i)color:"), fixed).otherwise(row_color)


def normalized_color(row_color: Column) -> Column:
    """Colour value for tier lookup: trimmed, CSS wrapper removed if present."""
    t = F.trim(row_color)
    inner = F.trim(F.substring_index(t.substr(F.instr(t, ":") + 1, F.length(t)), ";", 1))
    return F.when(t.rlike(r"^(?i)color:"), inner).otherwise(t)
