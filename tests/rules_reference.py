"""Plain-Python statements of the parsing rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import re

# How a deal's time looks, with a 9 for any digit.
SHAPE = "99.99.9999, 99:99:99"
DIGITS = "0123456789"


def _shape(text):
    return "".join("9" if c in DIGITS else c for c in text)


def deal_info(text):
    """Find the time, read its numbers, then look for a lot size or a level behind it."""
    text = text or ""
    at = _shape(text).find(SHAPE)
    if at < 0:
        return dt.datetime(2025, 1, 1), 1, 1, "no_match"
    day, month, year, hour, minute, second = (int(text[at + a:at + b]) for a, b in (
        (0, 2), (3, 5), (6, 10), (12, 14), (15, 17), (18, 20)))
    try:
        ts = dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return dt.datetime(1970, 1, 1), 1, 1, "bad_date"
    rest = text[at + len(SHAPE):].lstrip()
    number = ""
    for c in rest[1:]:
        if c not in DIGITS:
            break
        number += c
    if rest[:1] not in ("x", "+") or not number:
        return ts, 1, 1, "ok"
    if int(number) >= 2**31:
        return ts, 1, 1, "bad_suffix"
    return (ts, int(number), 1, "ok") if rest[0] == "x" else (ts, 1, int(number), "ok")


def lenient_price(text):
    rest = re.sub(r"[^0-9.]", "", (text or "").replace(",", "."))
    if rest.count(".") > 1:
        return 0.0, False
    try:
        return float(rest), True
    except ValueError:
        return 0.0, False
