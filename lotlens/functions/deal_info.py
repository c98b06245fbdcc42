"""Parser for a history row's date cell: deal time, lot size, enchant level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A deal's time as the site writes it: day first, one comma, one space.
DEAL_TIME = r"[0-9]{2}[.][0-9]{2}[.][0-9]{4}, [0-9]{2}:[0-9]{2}:[0-9]{2}"
DEAL_TS_FORMAT = "dd.MM.yyyy, HH:mm:ss"
# Times stored for rows that could not be read: no date found, and impossible date.
NO_MATCH_TS = "2025-01-01 00:00:00"
BAD_DATE_TS = "1970-01-01 00:00:00"

# White space before a suffix, no-break and other Unicode spaces included.
_LEADING_SPACE = r"^[\s\x85\p{Z}]+"


def parse_day_first(text: Column) -> Column:
    """Day-first 'dd.MM.yyyy, HH:mm:ss' as timestamp_ntz, NULL if impossible."""
    return F.try_to_timestamp(text, F.lit(DEAL_TS_FORMAT)).cast("timestamp_ntz")


def deal_info(info_text: Column) -> Column:
    """Struct(deal_ts, quantity, enchant_level, parse_status) for a date cell.

    Sentinels mark rows that were not read ('no_match' and 'bad_date'); a
    suffix too large for an int gives 'bad_suffix' and keeps the time.
    """
    date_text = F.regexp_substr(info_text, F.lit(DEAL_TIME))
    matched = date_text.isNotNull()
    ts = parse_day_first(date_text)
    after = info_text.substr(F.instr(info_text, date_text) + F.length(date_text), F.length(info_text))
    suffix = F.regexp_extract(F.regexp_replace(after, _LEADING_SPACE, ""), "^[x+][0-9]+", 0)
    number = suffix.substr(F.lit(2), F.length(suffix)).try_cast("int")
    is_qty = suffix.startswith("x")
    is_lvl = suffix.startswith("+")
    bad_suffix = (suffix != "") & number.isNull()
    status = (F.when(~matched, "no_match").when(ts.isNull(), "bad_date")
              .when(bad_suffix, "bad_suffix").otherwise("ok"))
    good = status == "ok"
    deal_ts = (F.when(~matched, F.lit(NO_MATCH_TS).cast("timestamp_ntz"))
               .when(ts.isNull(), F.lit(BAD_DATE_TS).cast("timestamp_ntz"))
               .otherwise(ts))
    quantity = F.when(good & is_qty, number).otherwise(F.lit(1))
    level = F.when(good & is_lvl, number).otherwise(F.lit(1))
    return F.struct(deal_ts.alias("deal_ts"), quantity.cast("int").alias("quantity"),
                    level.cast("int").alias("enchant_level"), status.alias("parse_status"))


def is_plain_deal_time(info_text: Column) -> Column:
    """True when the trimmed cell is exactly one valid day-first time."""
    t = F.trim(info_text)
    return t.rlike(rf"\A{DEAL_TIME}\z") & \
        parse_day_first(t).isNotNull()
