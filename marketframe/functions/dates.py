"""Dates as delivered in price files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADE_DATE_FORMAT = "yyyy-MM-dd"


def strip_blank(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_trade_date(text: Column) -> Column:
    """``yyyy-MM-dd`` after trimming, or NULL unless it is a real calendar date.

    The parser is strict: month 13, 2023-02-29, one-digit months, other field
    orders and words such as ``null`` all give NULL rather than an error.
    """
    return F.try_to_date(strip_blank(text), TRADE_DATE_FORMAT)


def parse_run_time(text: Column) -> Column:
    """The time of a ``yyyyMMdd_HH:mm`` text; NULL when unreadable."""
    return F.try_to_timestamp(text, F.lit("yyyyMMdd_HH:mm"))
