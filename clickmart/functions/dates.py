"""Date helpers for the ``yyyyMMdd`` texts of the export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_FORMAT = "yyyyMMdd"
# The shop reports in a fixed UTC-05:00 zone without daylight saving.
SHOP_ZONE = "-05:00"


def parse_date(text: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; malformed text raises under ANSI mode."""
    col = F.col(text) if isinstance(text, str) else text
    return F.to_date(col, DATE_TEXT_FORMAT)


def as_date(value: str | dt.date) -> dt.date:
    """Accept a ``date``, ``yyyy-MM-dd`` or ``yyyyMMdd`` and return a date."""
    if isinstance(value, dt.date):
        return value
    text = value.replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def date_text(value: str | dt.date) -> str:
    """The ``yyyyMMdd`` text of a date, which sorts like the date itself."""
    return as_date(value).strftime("%Y%m%d")


def month_start(date_col: str | Column) -> Column:
    """First day of the month of a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "month")


def shop_hour(ts: str | Column) -> Column:
    """Hour of day (0..23) of an instant in the shop's zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(F.from_utc_timestamp(col, SHOP_ZONE))
