"""Processed daily bars and summaries over them.

Processed bars hold one row per (symbol, trade_date) from each symbol's
latest delivered file, named from the directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.bar_lines import bars_of_files, latest_file_lines
from marketframe.operators.directory import add_security_name
from marketframe.schemas import PROCESSED_COLUMNS


def processed_bars(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Raw lines to typed, deduplicated bars with security names.

    Only each symbol's latest file counts; ``directory`` is one row per
    symbol (normalized or as written, see ``clean_directory``).
    """
    bars = bars_of_files(latest_file_lines(lines)).drop("file_path")
    return add_security_name(bars, directory).select(PROCESSED_COLUMNS)


def trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays with no bar strictly inside each symbol's history.

    Computed from counts, without generating calendars: weekdays in the span
    minus weekday bars in the span.  ``dayofweek`` is 1 for Sunday and 7 for
    Saturday.
    """
    dow = F.dayofweek("trade_date")
    weekend = dow.isin(1, 7)
    per_symbol = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(~weekend).alias("weekday_bars"),
        F.count_if(weekend).alias("n_weekend_bars"))
    return per_symbol.select(
        "symbol", "first_date", "last_date",
        (_weekdays_between(F.col("first_date"), F.col("last_date"))
         - _weekday_count(F.col("first_date"), F.col("last_date"),
                          F.col("weekday_bars"))).cast("bigint").alias("missing_weekdays"),
        F.col("n_weekend_bars").cast("bigint"))


def _weekdays_through(d: F.Column) -> F.Column:
    """Number of Monday-to-Friday dates from a fixed Monday up to ``d`` inclusive."""
    days = F.datediff(d, F.lit("1900-01-01").cast("date"))  # 1900-01-01 was a Monday
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    return weeks * 5 + F.least(rest + 1, F.lit(5))


def _weekdays_between(first: F.Column, last: F.Column) -> F.Column:
    """Weekdays strictly between ``first`` and ``last``."""
    inner = _weekdays_through(F.date_sub(last, 1)) - _weekdays_through(first)
    return F.greatest(inner, F.lit(0))


def _weekday_count(first: F.Column, last: F.Column, weekday_bars: F.Column) -> F.Column:
    """Weekday bars strictly inside the span: all weekday bars minus the endpoints."""
    def is_weekday(d):
        return F.when(~F.dayofweek(d).isin(1, 7), 1).otherwise(0)
    ends = is_weekday(first) + F.when(last != first, is_weekday(last)).otherwise(0)
    return weekday_bars - ends
