"""Timestamp literals on the data's own clock (timestamp_ntz)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(ts: str | dt.datetime) -> dt.datetime:
    return ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(str(ts))


def ts_lit(ts: str | dt.datetime) -> Column:
    """A timestamp_ntz literal (folded to a constant, so filters push down)."""
    return F.lit(as_datetime(ts).isoformat(sep=" ")).cast("timestamp_ntz")


def shifted(ts: str | dt.datetime, **delta) -> Column:
    """``ts`` shifted by a timedelta, as a literal."""
    return ts_lit(as_datetime(ts) + dt.timedelta(**delta))


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional hours, microsecond exact."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
