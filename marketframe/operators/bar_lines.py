"""Raw price lines of delivered per-symbol files.

A delivered file ``landing/YYYYMMDD/<SYMBOL>.csv`` arrives as numbered lines.
The same file may be loaded twice (identical lines), a symbol may be
re-delivered later with its whole history, and lines may carry bad dates,
missing or negative volumes and inverted high/low.

Everything here keys on the file (or the file and line), never on the symbol
alone, so a symbol with many deliveries does not pile its raw lines into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_trade_date
from marketframe.functions.numbers import nan_to_null, round_half_away
from marketframe.functions.symbols import symbol_from_path
from marketframe.operators.joins import lookup_join
from marketframe.session import cut_lineage

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file_path, line_no) once; repeated loads of a line are copies."""
    return lines.dropDuplicates(["file_path", "line_no"])


def with_symbol_and_date(lines: DataFrame) -> DataFrame:
    """Add ``symbol`` from the file path and ``trade_date`` (NULL if invalid)."""
    return lines.select(
        "*",
        symbol_from_path(F.col("file_path")).alias("symbol"),
        parse_trade_date(F.col("date_text")).alias("trade_date"),
    )


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: symbol, delivery time, and newest-first rank.

    ``delivery_rank`` is 1 for a symbol's latest file by (delivered_at,
    file_path).  The input shrinks to one row per file before the per-symbol
    window, so the window never sees raw lines.
    """
    files = (lines.groupBy("file_path")
             .agg(F.max("delivered_at").alias("delivered_at"))
             .withColumn("symbol", symbol_from_path(F.col("file_path"))))
    newest_first = Window.partitionBy("symbol").orderBy(
        F.col("delivered_at").desc(), F.col("file_path").desc())
    return files.withColumn("delivery_rank", F.row_number().over(newest_first))


def bars_of_files(lines: DataFrame) -> DataFrame:
    """Typed daily bars of each file: one row per (file_path, trade_date).

    Lines with an invalid date are left out; when a date repeats within a file
    the largest line_no wins, which also collapses repeated loads.  Prices
    keep their values with NaN as NULL; volume is rounded half away from zero.

    A grouped ``max_by`` does the choice, so copies and repeated dates are
    combined map-side before the shuffle: even a group of copies holding a
    large share of all lines reaches the reducer as one row per map task.
    """
    dated = with_symbol_and_date(lines).filter(F.col("trade_date").isNotNull())
    values = {**{c: nan_to_null(F.col(c)) for c in PRICE_COLUMNS},
              "volume": round_half_away(F.col("volume"))}
    # One max_by for each column: a struct would need a sort-based aggregate.
    return (dated.groupBy("file_path", "symbol", "trade_date")
            .agg(*[F.max_by(v, "line_no").alias(c) for c, v in values.items()]))


def latest_file_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of each symbol's latest delivered file.

    The list of latest files has one row per symbol; it is broadcast when its
    size is checked to be small, and shuffled otherwise.
    """
    latest = cut_lineage(delivered_files(lines)
                         .filter(F.col("delivery_rank") == 1)
                         .select("file_path"))
    return lookup_join(lines, latest, "file_path", "left_semi")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that break a validity rule, with the first failing reason.

    Reasons, in order: ``bad_date``, ``missing_volume``, ``negative_volume``,
    ``high_below_low``.  One row per (file_path, line_no).
    """
    checked = with_symbol_and_date(lines)
    volume = nan_to_null(F.col("volume"))
    high, low = nan_to_null(F.col("high")), nan_to_null(F.col("low"))
    reason = (F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
              .when(volume.isNull(), F.lit("missing_volume"))
              .when(volume < 0, F.lit("negative_volume"))
              .when(high.isNotNull() & low.isNotNull() & (high < low),
                    F.lit("high_below_low")))
    return (checked.select("file_path", "line_no", "date_text", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())  # few lines, so copies are removed last
            .dropDuplicates(["file_path", "line_no"]))


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered file with line counts, date range and supersession."""
    per_line = (with_symbol_and_date(lines)
                .groupBy("file_path", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max("trade_date").alias("trade_date"),
                     F.max("delivered_at").alias("delivered_at")))
    per_file = (per_line.groupBy("file_path")
                .agg(F.max("delivered_at").alias("delivered_at"),
                     F.count(F.lit(1)).alias("n_lines"),
                     F.sum(F.col("copies") - 1).alias("n_repeated"),
                     F.count_if(F.col("trade_date").isNull()).alias("n_bad_date"),
                     F.min("trade_date").alias("first_date"),
                     F.max("trade_date").alias("last_date")))
    newest_first = Window.partitionBy("symbol").orderBy(
        F.col("delivered_at").desc(), F.col("file_path").desc())
    return (per_file.withColumn("symbol", symbol_from_path(F.col("file_path")))
            .withColumn("superseded", F.row_number().over(newest_first) > 1)
            .select("file_path", "symbol", "delivered_at",
                    F.col("n_lines").cast("bigint"), F.col("n_repeated").cast("bigint"),
                    F.col("n_bad_date").cast("bigint"), "first_date", "last_date",
                    "superseded"))


def out_of_order_lines(lines: DataFrame) -> DataFrame:
    """Lines placed after a line with a strictly later date in the same file.

    The running maximum over earlier lines is a window per file; a file is
    one symbol's history, bounded by the calendar.
    """
    dated = (with_symbol_and_date(distinct_lines(lines))
             .filter(F.col("trade_date").isNotNull()))
    earlier = (Window.partitionBy("file_path").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (dated.select("file_path", "line_no", "trade_date",
                         F.max("trade_date").over(earlier).alias("max_earlier_date"))
            .filter(F.col("max_earlier_date") > F.col("trade_date")))


def restatements(lines: DataFrame) -> DataFrame:
    """Adjusted closes that a symbol's latest file changed against the previous one.

    The bars of both files are built once and meet in one group per symbol and date.
    """
    files = cut_lineage(delivered_files(lines).filter(F.col("delivery_rank") <= 2)
                        .select("file_path", "delivery_rank"))
    bars = bars_of_files(lookup_join(lines, files.select("file_path"), "file_path", "left_semi"))

    def close_of(rank: int) -> Column:
        return F.max(F.when(F.col("delivery_rank") == rank, F.col("adj_close")))

    return (lookup_join(bars, files, "file_path", "inner").groupBy("symbol", "trade_date")
            .agg(close_of(2).alias("old_adj_close"), close_of(1).alias("new_adj_close"),
                 F.count(F.lit(1)).alias("n_files"))
            .filter((F.col("n_files") == 2)
                    & ~F.col("old_adj_close").eqNullSafe(F.col("new_adj_close")))
            .select("symbol", "trade_date", "old_adj_close", "new_adj_close"))
