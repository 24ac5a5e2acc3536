"""Daily update of the stored bars: landed days are merged in, and features go on from the change.

A landed file replaces or adds the days it holds and leaves all others, so a short file costs no
history.  Features are computed again only from a symbol's first changed day on, with the rows that
its frames reach back to; earlier feature rows are kept.

What has changed is noted before the bars are rewritten and crossed off after the features are.  A
run that was stopped in between is made good by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.bar_lines import bars_of_files
from marketframe.operators.directory import add_security_name
from marketframe.operators.features import WINDOW, featured_bars
from marketframe.schemas import FEATURED_BARS, PROCESSED_BARS, PROCESSED_COLUMNS
from marketframe.session import cut_lineage
from marketframe.sources.commits import commit, read_commits
from marketframe.sources.stages import clear_emptied, pruning, read_stage, write_stage

CHANGES = "symbol string, since date"


def landed_days(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Processed bars of every day that any file holds, each from the latest file that holds it."""
    values = [c for c in PROCESSED_COLUMNS if c not in ("symbol", "security_name", "trade_date")]
    delivery = F.struct(F.regexp_extract("file_path", r"(\d{8})/[^/]*$", 1), "file_path")
    latest = bars_of_files(lines).groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct(*values), delivery).alias("bar")).select("symbol", "trade_date", "bar.*")
    return add_security_name(latest, directory).select(PROCESSED_COLUMNS)


def first_changes(bars: DataFrame, days: DataFrame) -> DataFrame:
    """``symbol, since``: the first day on which ``days`` holds another bar than ``bars``, if any."""
    same = days.join(bars.select(PROCESSED_COLUMNS).alias("old"), [
        days[c].eqNullSafe(F.col(f"old.{c}")) for c in PROCESSED_COLUMNS], "left_anti")
    return same.groupBy("symbol").agg(F.min("trade_date").alias("since"))


def continued_features(bars: DataFrame, featured: DataFrame, changes: DataFrame) -> DataFrame:
    """All feature rows of the changed symbols, computed anew from their first change on.

    Of the bars before it only those count that the first frames reach back to.
    """
    since = pruning(changes)
    marked = bars.join(since, "symbol")
    back = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    before = (marked.where("trade_date < since").withColumn("n", F.row_number().over(back))
              .where(F.col("n") < WINDOW).drop("n"))
    needed = before.unionByName(marked.where("trade_date >= since"))
    new = featured_bars(needed.select(PROCESSED_COLUMNS)).join(since, "symbol")
    return (featured.join(since, "symbol").where("trade_date < since")
            .unionByName(new.where("trade_date >= since")).select(FEATURED_BARS.fieldNames()))


def refresh_from_changes(spark: SparkSession, root: str) -> None:
    """Bring the featured stage up to all changes that are noted and not yet crossed off."""
    log = read_commits(spark, f"{root}/changes/log")
    done = {c["done"] for c in log if "done" in c}
    for name in [c["noted"] for c in log if c.get("noted") not in (None, *done)]:
        changes = spark.read.schema(CHANGES).parquet(f"{root}/changes/{name}")
        features = cut_lineage(continued_features(
            read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS),
            read_stage(spark, f"{root}/featured_bars", FEATURED_BARS), changes))
        write_stage(features, f"{root}/featured_bars")
        clear_emptied(f"{root}/featured_bars", FEATURED_BARS, changes.select("symbol"), features)
        _note(spark, root, {"done": name})


def _note(spark: SparkSession, root: str, content: dict) -> None:
    log = f"{root}/changes/log"
    while not commit(spark, log, len(read_commits(spark, log)) + 1, content):
        pass


def merge_landed_days(lines: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Merge landed lines into the stages ``processed_bars`` and ``featured_bars`` below ``root``.

    Returns the featured stage.  Symbols without a changed day are left as written.  One job at a
    time may update a ``root``.
    """
    spark = lines.sparkSession
    refresh_from_changes(spark, root)  # what a stopped run has left
    stored = read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS)
    days = cut_lineage(landed_days(lines, directory))
    landed = pruning(days.select("symbol").distinct())
    changes = cut_lineage(first_changes(stored.join(landed, "symbol", "left_semi"), days))
    if not changes.isEmpty():
        name = uuid.uuid4().hex
        changes.write.parquet(f"{root}/changes/{name}")
        changed = days.join(changes, "symbol", "left_semi")
        merged = cut_lineage(
            stored.join(pruning(changes), "symbol", "left_semi")
            .join(changed, ["symbol", "trade_date"], "left_anti").unionByName(changed))
        _note(spark, root, {"noted": name})
        write_stage(merged, f"{root}/processed_bars")
        refresh_from_changes(spark, root)
    return read_stage(spark, f"{root}/featured_bars", FEATURED_BARS)
