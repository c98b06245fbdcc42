"""Price-text parsers for the site's rouble amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_price(text: Column) -> tuple[Column, Column]:
    """Current parser: (price, price_ok).

    Commas become dots, everything but ASCII digits and dots is deleted, the
    rest parsed as a number. The sign is lost. Failure gives the stored
    price 0 and sets ``price_ok`` false so callers can reject the row.
    """
    rest = F.regexp_replace(F.translate(text, ",", "."), r"[^0-9.]", "")
    dots = F.length(rest) - F.length(F.replace(rest, F.lit("."), F.lit("")))
    parsed = F.when((rest != "") & (dots <= 1), rest.try_cast("double"))
    ok = F.coalesce(parsed.isNotNull(), F.lit(False))
    return F.when(ok, parsed).otherwise(F.lit(0.0)), ok


# Strict form: an optional sign, digits, at most one decimal point.
_STRICT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strict_price(text: Column) -> tuple[Column, Column]:
    """Older strict parser: (price decimal(18,2), rejected).

    No-break spaces (raw or as ``&nbsp;``), the rouble sign and ASCII spaces
    are removed and a comma becomes the decimal point; anything else left
    over rejects the text. Keeps the sign; rounds half away from zero.
    """
    rest = F.replace(text, F.lit("&nbsp;"), F.lit(""))
    rest = F.translate(rest, "\u00a0\u20bd ", "")
    rest = F.translate(rest, ",", ".")
    price = F.when(rest.rlike(_STRICT), rest.try_cast("decimal(18,2)"))
    return price, price.isNull()
