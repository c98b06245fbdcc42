"""Site-style rouble formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUBLE_SUFFIX = " ₽"


def round_half_up_2(x: Column) -> Column:
    """Round to two decimals half up, in double arithmetic."""
    return F.floor(x * 100 + 0.5) / 100


def format_rub(x: Column) -> Column:
    """'1 234 567.50 ₽': two decimals, space-grouped thousands, rouble sign."""
    text = F.translate(F.format_number(round_half_up_2(x), 2), ",", " ")
    return F.concat(text, F.lit(ROUBLE_SUFFIX))
