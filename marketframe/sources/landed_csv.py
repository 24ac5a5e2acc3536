"""Landed price files: a folder of per-symbol CSV files in the bar-lines shape.

Each file is ``.../YYYYMMDD/<SYMBOL>.csv`` with one header line and the fields date, open, high, low,
close, adjusted close and volume, by position.  A file is delivered on the date in its folder's name,
whatever its time stamp says, so a copy that is restored later stays old.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.schemas import BAR_LINES

NUMBERS = ["open", "high", "low", "close", "adj_close", "volume"]


def decoded_path(path: Column) -> Column:
    """A file path as Spark reports it, with percent-encoding undone ('+' kept)."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def path_below(path: Column, folder: str) -> Column:
    """``path`` without the absolute ``folder`` that it lies in."""
    root = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return path.substr(F.instr(path, root) + F.lit(len(root)), F.length(path))


def _number(text: Column) -> Column:
    """The text's value, NULL if it is no number; words such as NaN are none."""
    return F.when(~text.rlike("[a-df-zA-DF-Z]"), text.try_cast("double"))


def read_landed_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of the CSV files below the absolute ``folder``, but headers and empty lines.

    ``file_path`` is relative to ``folder``, ``line_no`` counts from 1 in each file.  Empty, absent
    and non-numeric fields are NULL; dates stay as written.  Lines are numbered by a window per file,
    over their order in the file's splits.
    """
    path = F.col("_metadata.file_path")
    lines = (spark.read.option("lineSep", "\n")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True)
             .text(folder)
             .select(F.rtrim("value", F.lit("\r")).alias("line"),
                     path_below(decoded_path(path), folder).alias("file_path"),
                     F.try_to_timestamp(F.regexp_extract(path, r"/(\d{8})/[^/]*$", 1),
                                        F.lit("yyyyMMdd")).alias("delivered_at"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place")))
    in_file = Window.partitionBy("file_path").orderBy("block", "place")
    fields = F.split("line", ",", -1)
    return (lines.withColumn("n", F.row_number().over(in_file))
            .where("n > 1 AND line != ''")
            .select("file_path", F.row_number().over(in_file).cast("bigint").alias("line_no"),
                    F.nullif(F.get(fields, 0), F.lit("")).alias("date_text"),
                    *[_number(F.get(fields, i)).alias(c) for i, c in enumerate(NUMBERS, 1)],
                    "delivered_at")
            .select(BAR_LINES.fieldNames()))
