"""Ingest jobs and reports over raw bar lines and processed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.symbols import symbol_from_path
from marketframe.operators import bar_lines as lines_ops
from marketframe.operators import unusual_days
from marketframe.operators.bars import processed_bars, trading_day_gaps
from marketframe.operators.directory import (
    UnknownSymbolsError, clean_directory, listed_without_bars, name_changes, require_known_symbols,
    unmatched_symbols)
from marketframe.operators.rolling import row_index, slice_rows
from marketframe.schemas import PROCESSED_BARS, PROCESSED_COLUMNS
from marketframe.session import cut_lineage, new_work_dir
from marketframe.sources.landed_csv import read_landed_csv
from marketframe.sources.stages import read_stage, write_stage, write_table
from marketframe.sources.tables import read_table


def load_processed_bars(spark: SparkSession, base_dir: str,
                        normalize_directory: bool = True) -> DataFrame:
    """The processed-bars plan over the whole dataset, not yet written."""
    lines = read_table(spark, base_dir, "bar_lines")
    directory = clean_directory(read_table(spark, base_dir, "symbol_meta"),
                                normalize=normalize_directory)
    return processed_bars(lines, directory)


def ingest_to_stage(spark: SparkSession, base_dir: str, stage_dir: str,
                    normalize_directory: bool = True) -> DataFrame:
    """Write processed bars to ``stage_dir`` (partitioned by symbol) and read them back."""
    write_stage(load_processed_bars(spark, base_dir, normalize_directory), stage_dir)
    return read_stage(spark, stage_dir, PROCESSED_BARS)


def ingest_to_table(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write processed bars to the new folder ``path`` as a plain table and read them back.

    For jobs that read all bars and never replace single symbols: a folder for each symbol takes
    longer to write and to list than its bars take to compute.
    """
    write_table(load_processed_bars(spark, base_dir), path)
    return spark.read.schema(PROCESSED_BARS).parquet(path)


def ingest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered file to typed, deduplicated daily bars named from the directory.

    Per symbol only its latest file counts; a repeated date within the file
    keeps its last line; directory symbols are normalized to the file form.
    The result is committed as a stage partitioned by symbol.
    """
    return ingest_to_stage(spark, base_dir, new_work_dir(spark, "processed_bars"))


def ingest_landing_folder(spark: SparkSession, base_dir: str, landing_dir: str,
                          stage_dir: str) -> DataFrame:
    """Processed bars from a folder of raw CSV files alone, written to ``stage_dir``.

    Names come from the directory in ``base_dir``.  The files are read once.
    """
    lines = cut_lineage(read_landed_csv(spark, landing_dir))
    write_stage(processed_bars(lines, clean_directory(read_table(spark, base_dir, "symbol_meta"))),
                stage_dir)
    return read_stage(spark, stage_dir, PROCESSED_BARS)


def ingest_strict(lines: DataFrame, directory: DataFrame, stage_dir: str) -> DataFrame:
    """Write processed bars to ``stage_dir``, or fail before that if a symbol is not listed."""
    bars = cut_lineage(processed_bars(lines, directory))
    require_known_symbols(bars, directory)
    write_stage(bars, stage_dir)
    return read_stage(lines.sparkSession, stage_dir, PROCESSED_BARS)


def ingest_bars_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of listed symbols only.

    If the strict ingest of all files fails, the files of unlisted symbols are held back until the
    directory has them, and the rest is ingested strictly.
    """
    lines = read_table(spark, base_dir, "bar_lines")
    directory = clean_directory(read_table(spark, base_dir, "symbol_meta"))
    stage_dir = new_work_dir(spark, "strict_bars")
    try:
        return ingest_strict(lines, directory, stage_dir)
    except UnknownSymbolsError:
        unknown = unmatched_bar_symbols(spark, base_dir).select("symbol")
        listed = (lines.withColumn("symbol", symbol_from_path(F.col("file_path")))
                  .join(unknown, "symbol", "left_anti").drop("symbol"))
        return ingest_strict(listed, directory, stage_dir)


def ingest_bars_raw_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest that looks names up with the directory symbols exactly as written."""
    return ingest_to_stage(spark, base_dir, new_work_dir(spark, "processed_bars_raw"),
                           normalize_directory=False)


def clean_symbol_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One normalized directory row per symbol, with its listing count."""
    return clean_directory(read_table(spark, base_dir, "symbol_meta"))


def directory_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols listed more than once, each listing and which one is in force."""
    return name_changes(read_table(spark, base_dir, "symbol_meta"))


def unmatched_bar_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols with bars but no directory entry; empty means a strict ingest passes."""
    lines = read_table(spark, base_dir, "bar_lines")
    directory = clean_directory(read_table(spark, base_dir, "symbol_meta"))
    bars = lines_ops.bars_of_files(lines_ops.latest_file_lines(lines))
    return unmatched_symbols(bars, directory)


def directory_symbols_without_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized directory symbols that no delivered file carries."""
    lines = read_table(spark, base_dir, "bar_lines")
    directory = clean_directory(read_table(spark, base_dir, "symbol_meta"))
    bars = lines_ops.bars_of_files(lines_ops.latest_file_lines(lines))
    return listed_without_bars(directory, bars)


def validate_bar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine lines that break a validity rule, written to a quarantine table."""
    path = new_work_dir(spark, "quarantined_bar_lines")
    write_table(lines_ops.invalid_lines(read_table(spark, base_dir, "bar_lines")), path)
    return spark.read.parquet(path)


def delivery_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered file with line counts, date range and whether it is superseded."""
    return lines_ops.delivery_manifest(read_table(spark, base_dir, "bar_lines"))


def out_of_order_bar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that follow a line with a later date in the same file."""
    return lines_ops.out_of_order_lines(read_table(spark, base_dir, "bar_lines"))


def bar_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted closes a symbol's latest delivery changed against the previous one."""
    return lines_ops.restatements(read_table(spark, base_dir, "bar_lines"))


def unusual_volume_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a symbol traded far more than in the year before."""
    return unusual_days.unusual_volume_days(load_processed_bars(spark, base_dir))


def bar_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's bars numbered from 1 in date order."""
    bars = load_processed_bars(spark, base_dir)
    return bars.select("symbol", "trade_date", row_index().alias("row_index"))


def slice_bars(spark: SparkSession, base_dir: str, first: int = 30,
               last: int = 40) -> DataFrame:
    """Bars at positions ``first`` to ``last`` of each symbol's history."""
    bars = load_processed_bars(spark, base_dir)
    rest = [c for c in PROCESSED_COLUMNS if c not in ("symbol", "trade_date")]
    return slice_rows(bars, first, last).select(
        "symbol", "trade_date", "position", *rest)


def bar_trading_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays missing inside each symbol's history, and weekend bars."""
    lines = read_table(spark, base_dir, "bar_lines")
    bars = lines_ops.bars_of_files(lines_ops.latest_file_lines(lines))
    return trading_day_gaps(bars)


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the jobs above return.  Tests compare the jobs with it.
# NaN is recognised by its text form, which covers every NaN bit pattern.

def _is_nan(c: str) -> str:
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END"


_LINES_SQL = r"""
lines AS (
    SELECT *,
           regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS symbol,
           CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'),
                                       '%Y-%m-%d') AS DATE) END AS trade_date
    FROM (SELECT DISTINCT * FROM bar_lines)
)"""

_FILES_SQL = r"""
files AS (
    SELECT file_path, symbol, delivered_at,
           row_number() OVER (PARTITION BY symbol
                              ORDER BY delivered_at DESC, file_path DESC) AS delivery_rank
    FROM (SELECT file_path, any_value(symbol) AS symbol, max(delivered_at) AS delivered_at
          FROM lines GROUP BY file_path)
)"""

_FILE_BARS_SQL = rf"""
file_bars AS (
    SELECT file_path, symbol, trade_date,
           {_nan_null('open')} AS open,
           {_nan_null('high')} AS high,
           {_nan_null('low')} AS low,
           {_nan_null('close')} AS close,
           {_nan_null('adj_close')} AS adj_close,
           CAST(round({_nan_null('volume')}) AS BIGINT) AS volume
    FROM (SELECT *, row_number() OVER (PARTITION BY file_path, trade_date
                                       ORDER BY line_no DESC) AS rn
          FROM lines WHERE trade_date IS NOT NULL)
    WHERE rn = 1
)"""

_DIRECTORY_SQL = r"""
directory AS (
    SELECT symbol, security_name, row_no, is_etf, n_listings
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_no DESC) AS rn,
                 count(*) OVER (PARTITION BY symbol) AS n_listings
          FROM (SELECT replace(replace(symbol, '$', '-'), '.V', '') AS symbol,
                       security_name, row_no, is_etf FROM symbol_meta))
    WHERE rn = 1
)"""

_RAW_DIRECTORY_SQL = _DIRECTORY_SQL.replace(
    "replace(replace(symbol, '$', '-'), '.V', '') AS symbol", "symbol")

_PROCESSED_SQL = r"""
processed AS (
    SELECT b.symbol, d.security_name, b.trade_date, b.open, b.high, b.low, b.close,
           b.adj_close, b.volume
    FROM file_bars b
    JOIN files f ON f.file_path = b.file_path AND f.delivery_rank = 1
    LEFT JOIN directory d ON d.symbol = b.symbol
)"""

PROCESSED_BARS_CTES = "WITH " + ",".join(
    [_LINES_SQL, _FILES_SQL, _FILE_BARS_SQL, _DIRECTORY_SQL, _PROCESSED_SQL])

PROCESSED_BARS_SQL = PROCESSED_BARS_CTES + "\nSELECT * FROM processed"

PROCESSED_BARS_RAW_DIRECTORY_SQL = ("WITH " + ",".join(
    [_LINES_SQL, _FILES_SQL, _FILE_BARS_SQL, _RAW_DIRECTORY_SQL, _PROCESSED_SQL])
    + "\nSELECT * FROM processed")

CLEAN_DIRECTORY_SQL = "WITH " + _DIRECTORY_SQL + "\nSELECT * FROM directory"

NAME_CHANGES_SQL = r"""
SELECT symbol, row_no, security_name, row_no = max(row_no) OVER (PARTITION BY symbol) AS current
FROM (SELECT replace(replace(symbol, '$', '-'), '.V', '') AS symbol, row_no, security_name,
             count(*) OVER (PARTITION BY replace(replace(symbol, '$', '-'), '.V', '')) AS n
      FROM symbol_meta)
WHERE n >= 2
"""

UNMATCHED_SYMBOLS_SQL = PROCESSED_BARS_CTES + r"""
SELECT symbol, count(*) AS n_bars FROM processed
WHERE symbol NOT IN (SELECT symbol FROM directory)
GROUP BY symbol
"""

LISTED_BARS_SQL = PROCESSED_BARS_CTES + r"""
SELECT * FROM processed WHERE symbol IN (SELECT symbol FROM directory)
"""

LISTED_WITHOUT_BARS_SQL = PROCESSED_BARS_CTES + r"""
SELECT symbol, security_name, is_etf, n_listings FROM directory
WHERE symbol NOT IN (SELECT symbol FROM processed)
"""

INVALID_LINES_SQL = "WITH " + _LINES_SQL + rf"""
SELECT file_path, line_no, date_text,
       CASE WHEN trade_date IS NULL THEN 'bad_date'
            WHEN volume IS NULL OR {_is_nan('volume')} THEN 'missing_volume'
            WHEN volume < 0 THEN 'negative_volume'
            ELSE 'high_below_low' END AS reason
FROM lines
WHERE trade_date IS NULL OR volume IS NULL OR {_is_nan('volume')} OR volume < 0
   OR (high IS NOT NULL AND low IS NOT NULL AND NOT {_is_nan('high')}
       AND NOT {_is_nan('low')} AND high < low)
"""

DELIVERY_MANIFEST_SQL = "WITH " + _LINES_SQL + "," + _FILES_SQL + r"""
SELECT f.file_path, f.symbol, f.delivered_at,
       count(DISTINCT r.line_no) AS n_lines,
       count(*) - count(DISTINCT r.line_no) AS n_repeated,
       (SELECT count(*) FROM lines l WHERE l.file_path = f.file_path
                                       AND l.trade_date IS NULL) AS n_bad_date,
       min(r.trade_date) AS first_date, max(r.trade_date) AS last_date,
       f.delivery_rank > 1 AS superseded
FROM files f
JOIN (SELECT file_path, line_no,
             regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.csv$', '') AS symbol,
             CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'),
                                         '%Y-%m-%d') AS DATE) END AS trade_date
      FROM bar_lines) r ON r.file_path = f.file_path
GROUP BY f.file_path, f.symbol, f.delivered_at, f.delivery_rank
"""

OUT_OF_ORDER_SQL = "WITH " + _LINES_SQL + r"""
SELECT file_path, line_no, trade_date, max_earlier_date
FROM (SELECT file_path, line_no, trade_date,
             max(trade_date) OVER (PARTITION BY file_path ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS max_earlier_date
      FROM lines WHERE trade_date IS NOT NULL)
WHERE max_earlier_date > trade_date
"""

RESTATEMENTS_SQL = "WITH " + ",".join([_LINES_SQL, _FILES_SQL, _FILE_BARS_SQL]) + r"""
SELECT o.symbol, o.trade_date, o.adj_close AS old_adj_close, n.adj_close AS new_adj_close
FROM file_bars o
JOIN files fo ON fo.file_path = o.file_path AND fo.delivery_rank = 2
JOIN files fn ON fn.symbol = fo.symbol AND fn.delivery_rank = 1
JOIN file_bars n ON n.file_path = fn.file_path AND n.trade_date = o.trade_date
WHERE o.adj_close IS DISTINCT FROM n.adj_close
"""

ROW_INDEX_SQL = PROCESSED_BARS_CTES + r"""
SELECT symbol, trade_date,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS row_index
FROM processed
"""

SLICE_BARS_SQL = PROCESSED_BARS_CTES + r"""
SELECT symbol, trade_date, position, security_name, open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS position
      FROM processed)
WHERE position BETWEEN 30 AND 40
"""

TRADING_DAY_GAPS_SQL = PROCESSED_BARS_CTES + r"""
, spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*) FILTER (WHERE dayofweek(trade_date) IN (0, 6)) AS n_weekend_bars
    FROM processed GROUP BY symbol
)
SELECT s.symbol, s.first_date, s.last_date,
       (SELECT count(*) FROM generate_series(s.first_date + 1, s.last_date - 1,
                                             INTERVAL 1 DAY) g(d)
        WHERE dayofweek(d) NOT IN (0, 6)
          AND NOT EXISTS (SELECT 1 FROM processed p
                          WHERE p.symbol = s.symbol AND p.trade_date = CAST(d AS DATE)))
           AS missing_weekdays,
       s.n_weekend_bars
FROM spans s
"""

UNUSUAL_DAYS_SQL = PROCESSED_BARS_CTES + """
, pasts AS (
    SELECT symbol, trade_date, volume, list(volume) OVER (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS past
    FROM processed WHERE volume IS NOT NULL
), medians AS (
    SELECT *, list_aggregate(past, 'quantile_cont', 0.5) AS median_volume
    FROM pasts WHERE len(past) >= 30
), measured AS (
    SELECT *, list_aggregate(list_transform(past, lambda v: abs(v - median_volume)),
                             'quantile_cont', 0.5) AS mad_volume
    FROM medians
)
SELECT symbol, trade_date, volume, len(past) AS n_history, median_volume, mad_volume
FROM measured WHERE volume > median_volume + 10 * mad_volume"""
