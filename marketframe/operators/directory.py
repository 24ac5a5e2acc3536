"""The symbol directory: normalizing symbols and picking one name per symbol.

The directory writes some symbols differently from the price files: ``$``
where files have ``-`` and a ``.V`` suffix that files lack.  Later rows
(larger ``row_no``) are newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.symbols import normalize_directory_symbol
from marketframe.operators.joins import lookup_join


def clean_directory(meta: DataFrame, normalize: bool = True) -> DataFrame:
    """One row per symbol: the newest row's name, row_no and is_etf.

    With ``normalize`` the symbols are rewritten to the file form first, and
    rows that become equal count as one symbol.  ``n_listings`` counts the
    directory rows behind each symbol.
    """
    sym = normalize_directory_symbol(F.col("symbol")) if normalize else F.col("symbol")
    newest = F.max_by(F.struct("security_name", "row_no", "is_etf"), F.col("row_no"))
    return (meta.select(sym.alias("symbol"), "security_name", "row_no", "is_etf")
            .groupBy("symbol")
            .agg(newest.alias("w"), F.count(F.lit(1)).alias("n_listings"))
            .select("symbol", "w.security_name", "w.row_no", "w.is_etf",
                    F.col("n_listings").cast("bigint")))


def name_changes(meta: DataFrame) -> DataFrame:
    """Every directory row of a symbol listed more than once, marking the current one."""
    by_symbol = Window.partitionBy("symbol")
    rows = meta.select(normalize_directory_symbol(F.col("symbol")).alias("symbol"),
                       "row_no", "security_name")
    return (rows.withColumn("n", F.count(F.lit(1)).over(by_symbol))
            .withColumn("newest", F.max("row_no").over(by_symbol))
            .filter(F.col("n") >= 2)
            .select("symbol", "row_no", "security_name",
                    (F.col("row_no") == F.col("newest")).alias("current")))


def add_security_name(bars: DataFrame, directory: DataFrame) -> DataFrame:
    """Many-to-one, case-sensitive name lookup; a miss gives a NULL name.

    ``directory`` holds one row per symbol (see :func:`clean_directory`), so
    the row count of ``bars`` never changes.
    """
    names = directory.select("symbol", "security_name")
    return lookup_join(bars, names, "symbol", "left")


def unmatched_symbols(bars: DataFrame, directory: DataFrame) -> DataFrame:
    """Symbols of ``bars`` with no directory entry, with their bar counts.

    Bars are counted per symbol before the anti join, so the join sees one row
    per symbol.  Empty output means a strict lookup passes.
    """
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n_bars"))
    return lookup_join(counts, directory.select("symbol"), "symbol", "left_anti")


def listed_without_bars(directory: DataFrame, bars: DataFrame) -> DataFrame:
    """Directory symbols with no bars: listings no delivery has ever matched.

    The bars are reduced to their distinct symbols (combined map-side)
    before the anti join.
    """
    symbols = bars.select("symbol").distinct()
    return directory.join(symbols, "symbol", "left_anti").select(
        "symbol", "security_name", "is_etf", "n_listings")


class UnknownSymbolsError(ValueError):
    """Raised by a strict ingest when bars carry symbols the directory lacks."""


def require_known_symbols(bars: DataFrame, directory: DataFrame, sample: int = 20) -> None:
    """Fail when any symbol of ``bars`` is missing from ``directory``."""
    missing = unmatched_symbols(bars, directory).limit(sample).collect()
    if missing:
        shown = ", ".join(r["symbol"] for r in missing)
        raise UnknownSymbolsError(f"symbols missing from the directory: {shown}")
