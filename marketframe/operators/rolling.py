"""Trailing row windows per series.

Frames count rows, not calendar days: the frame of a row is that row and the
``n - 1`` rows before it in ``order`` within ``keys``.  Every window here
shares one partitioning and ordering, so Spark computes them all in a single
exchange, sort and window node.

A series is one row per (symbol, trade_date) after ingest, so a window
partition is bounded by the number of trading days in the history, however
large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def series_window(keys: str | Sequence[str] = "symbol",
                  order: str | Sequence[str] = "trade_date") -> WindowSpec:
    return Window.partitionBy(*_as_list(keys)).orderBy(*_as_list(order))


def trailing_frame(n: int, keys: str | Sequence[str] = "symbol",
                   order: str | Sequence[str] = "trade_date") -> WindowSpec:
    if n < 1:
        raise ValueError("window size must be at least 1")
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def _guarded(value: Column, column: str, frame: WindowSpec,
             min_periods: int) -> Column:
    """``value`` where the frame holds at least ``min_periods`` non-NULL values."""
    return F.when(F.count(F.col(column)).over(frame) >= min_periods, value)


def moving_average(column: str, n: int = 30, min_periods: int | None = None,
                   keys: str | Sequence[str] = "symbol",
                   order: str | Sequence[str] = "trade_date") -> Column:
    """Trailing mean of ``column``.

    With ``min_periods = n`` (the default) the mean is NULL unless the frame
    has ``n`` rows and all ``n`` values are present.  With ``min_periods = 1``
    short leading frames are accepted and NULLs are skipped.
    """
    frame = trailing_frame(n, keys, order)
    need = n if min_periods is None else min_periods
    return _guarded(F.avg(F.col(column)).over(frame), column, frame, need)


def rolling_median(column: str, n: int = 30, min_periods: int | None = None,
                   keys: str | Sequence[str] = "symbol",
                   order: str | Sequence[str] = "trade_date") -> Column:
    """Exact trailing median; an even count averages the two middle values.

    Same missing-value rule as :func:`moving_average`.
    """
    frame = trailing_frame(n, keys, order)
    need = n if min_periods is None else min_periods
    return _guarded(F.percentile(F.col(column), F.lit(0.5)).over(frame),
                    column, frame, need)


def recent_values(column: str, n: int = 30, keys: str | Sequence[str] = "symbol",
                  order: str | Sequence[str] = "trade_date") -> Column:
    """The frame's values as an array in ``order``, NULLs skipped.

    Several statistics of one frame cost less from a column of these than from a window each:
    see :func:`mean_value` and :func:`median_value`.
    """
    return F.collect_list(F.col(column)).over(trailing_frame(n, keys, order))


def mean_value(values: Column, min_periods: int) -> Column:
    """The mean of :func:`recent_values`; NULL below ``min_periods`` values."""
    total = F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value.cast("double"))
    return F.when(F.size(values) >= max(min_periods, 1), total / F.size(values))


def median_value(values: Column, min_periods: int) -> Column:
    """The exact median of :func:`recent_values`; NULL below ``min_periods`` values."""
    def middle(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        low, high = F.floor(last / 2).cast("int"), F.ceil(last / 2).cast("int")
        return F.get(ordered, low) * 0.5 + F.get(ordered, high) * 0.5

    # The lambda's argument is sorted once, however often it is used.
    found = F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))
    return F.when(F.size(values) >= max(min_periods, 1), found)


def rolling_median_approx(column: str, n: int = 30,
                          keys: str | Sequence[str] = "symbol",
                          order: str | Sequence[str] = "trade_date") -> Column:
    """Approximate trailing median over partial frames, NULLs skipped.

    Returns one of the frame's values (the lower middle on even counts); NULL
    when the frame has no value.
    """
    frame = trailing_frame(n, keys, order)
    return F.percentile_approx(F.col(column), F.lit(0.5)).over(frame).cast("double")


def row_index(keys: str | Sequence[str] = "symbol",
              order: str | Sequence[str] = "trade_date") -> Column:
    """1 for the first row of each series in ``order``, rising by 1."""
    return F.row_number().over(series_window(keys, order)).cast("bigint")


def multi_window_features(df: DataFrame, column: str = "volume",
                          sizes: Sequence[int] = (5, 10, 30),
                          keys: str | Sequence[str] = "symbol",
                          order: str | Sequence[str] = "trade_date") -> DataFrame:
    """Add ``vol_avg_n`` and ``vol_med_n`` for each size, all in one pass."""
    cols = []
    for n in sizes:
        cols.append(moving_average(column, n, keys=keys, order=order).alias(f"vol_avg_{n}"))
        cols.append(rolling_median(column, n, keys=keys, order=order).alias(f"vol_med_{n}"))
    return df.select("*", *cols)


def slice_rows(df: DataFrame, first: int, last: int,
               keys: str | Sequence[str] = "symbol",
               order: str | Sequence[str] = "trade_date",
               position: str = "position") -> DataFrame:
    """Rows at positions ``first`` to ``last`` (inclusive, from 1) of each series."""
    numbered = df.withColumn(position, row_index(keys, order))
    return numbered.filter(F.col(position).between(first, last))
