"""Processed and featured bars published together, so that readers never see two states at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.symbols import symbol_from_path
from marketframe.operators.bars import processed_bars
from marketframe.operators.features import featured_bars
from marketframe.plans.incremental import CUTOFF, split_deliveries
from marketframe.schemas import FEATURED_BARS, PROCESSED_BARS
from marketframe.session import cut_lineage
from marketframe.sources import versions
from marketframe.sources.landed_csv import read_landed_csv


def publish_bars(root: str, lines: DataFrame, directory: DataFrame,
                 replaced: DataFrame | None = None) -> int:
    """Publish the bars of ``lines`` and their features as the next version of the dataset.

    ``replaced`` lists the symbols to replace, all by default.  Returns the version's number.
    """
    bars = cut_lineage(processed_bars(lines, directory))
    return versions.publish(root, {"processed_bars": bars, "featured_bars": featured_bars(bars)},
                            replaced)


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per version and symbol: bars, last day, featured rows, sum of adjusted closes, if current."""
    lists, current = versions.versions(spark, root)
    found = None
    for version in sorted(lists):
        bars = versions.read_version(spark, root, "processed_bars", PROCESSED_BARS, version)
        featured = versions.read_version(spark, root, "featured_bars", FEATURED_BARS, version)
        rows = bars.groupBy("symbol").agg(
            F.count("*").alias("n_bars"), F.max("trade_date").alias("last_date"),
            F.sum("adj_close").alias("adj_close_sum")).join(
            featured.groupBy("symbol").agg(F.count("*").alias("n_featured")), "symbol", "left")
        rows = rows.select(
            F.lit(version).cast("long").alias("version"), "symbol", "n_bars", "last_date",
            F.coalesce("n_featured", F.lit(0)).cast("long").alias("n_featured"), "adj_close_sum",
            F.lit(version == current).alias("current"))
        found = rows if found is None else found.unionByName(rows)
    return found


def publish_history(spark: SparkSession, base_dir: str, landing_dir: str, root: str,
                    cutoff: str = CUTOFF) -> DataFrame:
    """Three versions of the bars, of which the last is undone, and what each one holds.

    The first has the deliveries up to ``cutoff``, the second all of them, the third also the files
    in ``landing_dir``.  Later versions write only the symbols that they replace.
    """
    first, second, directory = split_deliveries(spark, base_dir, cutoff)
    publish_bars(root, first, directory)
    publish_bars(root, second, directory, second.select(
        symbol_from_path(F.col("file_path")).alias("symbol")).distinct())
    landed = cut_lineage(read_landed_csv(spark, landing_dir))
    publish_bars(root, landed, directory,
                 processed_bars(landed, directory).select("symbol").distinct())
    versions.set_back(spark, root, 2)
    return version_summary(spark, root)
