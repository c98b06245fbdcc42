"""Edge cases of the column parsers and formatters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotlens.functions.colors import color_first, color_strip, normalized_color, repair_color
from lotlens.functions.deal_info import deal_info, is_plain_deal_time
from lotlens.functions.money import format_rub
from lotlens.functions.prices import lenient_price, strict_price
from lotlens.functions.markup import ItemPage


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


LENIENT = [("1 234,50 ₽", 1234.5, True), ("12 000 ₽", 12000.0, True), ("-5", 5.0, True),
           ("12 руб.", 12.0, True), ("12,5 руб.", 0.0, False), ("1,234.50", 0.0, False),
           ("₽", 0.0, False), ("12.", 12.0, True), ("—", 0.0, False), ("3 587,72 ₽", 3587.72, True)]


def test_lenient_price(spark):
    texts = [t for t, _, _ in LENIENT]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    price, ok = lenient_price(F.col("x"))
    got = [(r.p, r.o) for r in df.select(price.alias("p"), ok.alias("o")).collect()]
    assert got == [(p, o) for _, p, o in LENIENT]


STRICT = [("1 234,50 ₽", Decimal("1234.50"), False), ("-5", Decimal("-5.00"), False),
          ("12 руб.", None, True), ("1,234.50", None, True), ("1&nbsp;000,005 ₽", Decimal("1000.01"), False),
          ("", None, True), ("+7,5", Decimal("7.50"), False)]


def test_strict_price(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in STRICT], "x string")
    price, rejected = strict_price(F.col("x"))
    got = [(r.p, r.r) for r in df.select(price.alias("p"), rejected.alias("r")).collect()]
    assert got == [(p, r) for _, p, r in STRICT]


TS = dt.datetime(2025, 3, 15, 10, 20, 30)
DEAL_INFO = [
    ("15.03.2025, 10:20:30", TS, 1, 1, "ok"),
    ("15.03.2025, 10:20:30 x25", TS, 25, 1, "ok"),
    ("15.03.2025, 10:20:30+7", TS, 1, 7, "ok"),
    ("15.03.2025, 10:20:30 x5 +7", TS, 5, 1, "ok"),
    ("15.03.2025, 10:20:30 X5", TS, 1, 1, "ok"),
    ("15.03.2025, 10:20:30 x0", TS, 0, 1, "ok"),
    ("31.02.2025, 10:20:30 x5", dt.datetime(1970, 1, 1), 1, 1, "bad_date"),
    ("15.03.2025 10:20:30", dt.datetime(2025, 1, 1), 1, 1, "no_match"),
    ("15.03.2025, 10:20:30 x99999999999", TS, 1, 1, "bad_suffix"),
]


def test_deal_info(spark):
    got = [tuple(r[0]) for r in spark.createDataFrame([(t,) for t, *_ in DEAL_INFO], "x string")
           .select(deal_info(F.col("x"))).collect()]
    assert got == [tuple(x[1:]) for x in DEAL_INFO]


def test_plain_deal_time(spark):
    got = one_col(spark, ["15.03.2025, 10:20:30", " 15.03.2025, 10:20:30 ", "15.03.2025, 10:20:30 x5",
                          "31.11.2026, 10:00:00"], is_plain_deal_time)
    assert got == [True, True, False, False]


def test_colors(spark):
    styles = ["color: red; width: 1px;", "color: rgb(1, 2, 3);", "width: 1px", "nothing"]
    assert one_col(spark, styles, color_strip) == ["red width: 1px", "rgb(1, 2, 3)", "width: 1px", "nothing"]
    assert one_col(spark, styles, color_first) == ["red", "rgb(1, 2, 3)", "1px", None]


def test_repair_color(spark):
    vals = ["color: red;", "COLOR: red;", " color: red;", "#EEEEEE", "rgb(1, 2, 3)"]
    assert one_col(spark, vals, repair_color) == ["red", "COLOR: red", " color: red;", "#EEEEEE", "rgb(1, 2, 3)"]
    again = one_col(spark, one_col(spark, vals, repair_color), repair_color)
    assert again == one_col(spark, vals, repair_color)


def test_normalized_color(spark):
    vals = [" color: rgb(1, 2, 3); ", "COLOR: rgb(1, 2, 3);", "rgb(1, 2, 3)"]
    assert one_col(spark, vals, normalized_color) == ["rgb(1, 2, 3)"] * 3


@pytest.mark.parametrize("x,text", [(0.0, "0.00 ₽"), (999.999, "1 000.00 ₽"), (1234567.5, "1 234 567.50 ₽"),
                                    (-1234.5, "-1 234.50 ₽"), (0.125, "0.13 ₽"), (12.0, "12.00 ₽")])
def test_format_rub(spark, x, text):
    assert one_col(spark, [x], format_rub, "double") == [text]


def test_entities():
    vals = {"a&amp;b": "a&b", "&lt;x&gt;": "<x>", "&#1046;&#x416;": "ЖЖ", "1&nbsp;2": "1\u00a02", "no entity": "no entity",
            "&bogus; & x": "&bogus; & x", " <b>x5</b> ": "x5", "&frac12;": "½", "&#9999999;": "\ufffd",
            "&#0000000000052;": "4"}
    for text, want in vals.items():
        assert ItemPage(f"<i id=tempMinPrice>{text}</i>").record()["ask_text"] == want


def test_suffix_after_any_space_and_of_any_length(spark):
    time = "30.01.2024, 23:10:00"
    rows = spark.createDataFrame([(f"{time}\u00a0x5",), (f"{time}x{'0' * 64}5",), (f"a {time} +7",)], "x string")
    got = [(r[0].quantity, r[0].enchant_level, r[0].parse_status) for r in rows.select(deal_info(F.col("x"))).collect()]
    assert got == [(5, 1, "ok"), (5, 1, "ok"), (1, 7, "ok")]


def test_strict_price_rejects_a_final_newline(spark):
    price, rejected = strict_price(F.col("x"))
    assert spark.createDataFrame([("12\n₽",)], "x string").select(price, rejected).first()[1]
