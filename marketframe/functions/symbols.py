"""Symbols: from delivered file names and from the symbol directory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symbol_from_path(path: Column) -> Column:
    """The file name after the last '/', minus one trailing '.csv'; case kept.

    ``landing/20260701/AB.C.csv`` gives ``AB.C``; ``X.csv.csv`` gives ``X.csv``.
    """
    name = F.substring_index(path, "/", -1)
    return F.regexp_replace(name, r"\.csv$", "")


def normalize_directory_symbol(symbol: Column) -> Column:
    """Directory form to file form: every '$' becomes '-', then every '.V' goes.

    Literal replacements, no trimming or case change: ``A.VB.V`` gives ``AB``.
    """
    dashed = F.replace(symbol, F.lit("$"), F.lit("-"))
    return F.replace(dashed, F.lit(".V"), F.lit(""))
