"""The tuning log, tuning grids and the experiment tracking selection.

The log is append-only; ``run_seq`` is its line order.  A symbol's first run
is often written twice in a row, which :func:`load_log` removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import parse_run_time
from marketframe.functions.numbers import nan_to_null
from marketframe.session import cut_lineage

LOG_VALUE_COLUMNS = ["symbol", "grid_id", "experiment_datetime", "cv_folds", "batch_size",
                     "dropout", "epochs", "learning_rate", "num_units", "mean_test_score",
                     "std_test_score"]

TRACKING_COLUMNS = ["experiment_id", "experiment_datetime", "cv_folds", "batch_size",
                    "dropout", "epochs", "learning_rate", "num_units", "mean_test_score",
                    "std_test_score", "symbol", "run_seq"]

LOADED_COLUMNS = ["run_seq", "symbol", "grid_id", "run_at", "cv_folds", "batch_size",
                  "dropout", "epochs", "learning_rate", "num_units", "mean_test_score",
                  "std_test_score"]


def drop_repeated_writes(log: DataFrame) -> DataFrame:
    """Drop a line equal to its symbol's previous line in all but ``run_seq``.

    NULL equals NULL and NaN equals NaN here.
    """
    prev = Window.partitionBy("symbol").orderBy("run_seq")
    same = F.lit(True)
    for c in LOG_VALUE_COLUMNS:
        if c == "symbol":
            continue
        same = same & F.col(c).eqNullSafe(F.lag(c).over(prev))
    first = F.lag("run_seq").over(prev).isNull()
    return log.withColumn("_keep", first | ~same).filter("_keep").drop("_keep")


def load_log(log: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed log without repeated writes; NaN scores become NULL."""
    loaded = drop_repeated_writes(log).select(
        "run_seq", "symbol", "grid_id",
        parse_run_time(F.col("experiment_datetime")).alias("run_at"),
        "cv_folds", "batch_size", "dropout", "epochs", "learning_rate", "num_units",
        nan_to_null(F.col("mean_test_score")).alias("mean_test_score"),
        nan_to_null(F.col("std_test_score")).alias("std_test_score"),
        "experiment_datetime")
    return loaded if keep_text else loaded.select(LOADED_COLUMNS)


def best_runs(loaded: DataFrame) -> DataFrame:
    """Per symbol the run with the highest score; ties go to the lowest run_seq.

    A grouped ``max_by`` combines partially before the shuffle.  Runs without
    a score never win; a symbol with no scored run gives no row.
    """
    cols = ["run_seq", "run_at", "num_units", "dropout", "batch_size", "epochs",
            "learning_rate", "mean_test_score", "std_test_score"]
    scored = loaded.filter(F.col("mean_test_score").isNotNull())
    best = F.max_by(F.struct(*cols), F.struct(F.col("mean_test_score"), -F.col("run_seq")))
    return scored.groupBy("symbol").agg(best.alias("b")).select("symbol", "b.*")


def score_trend(loaded: DataFrame) -> DataFrame:
    """Per run, the symbol's best score so far and whether this run improved it."""
    order = Window.partitionBy("symbol").orderBy("run_seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    score = F.col("mean_test_score")
    earlier_best = F.max(score).over(before)
    improved = score.isNotNull() & (earlier_best.isNull() | (score > earlier_best))
    return loaded.select("run_seq", "symbol", "mean_test_score",
                         F.max(score).over(so_far).alias("best_so_far"),
                         improved.alias("improved"))


def run_to_publish(loaded: DataFrame, back: int = 0) -> DataFrame:
    """Per symbol the run ``back`` positions from its end (0 = latest)."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("run_seq").desc())
    return (loaded.withColumn("_pos", F.row_number().over(newest_first))
            .filter(F.col("_pos") == back + 1).drop("_pos"))


def split_complete(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every listed column present, and the refused rest."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    return rows.filter(complete), rows.filter(~complete)


def with_serial_ids(df: DataFrame, order_col: str, start: int, id_col: str) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_col`` order without one task.

    The input is checkpointed (the range partitioner samples it), the rows
    are range-partitioned and sorted, the sorted partitions are checkpointed
    so both passes see the same rows, per-partition counts (one
    small row per partition) give each partition its offset, and a window
    within each partition numbers its rows.
    """
    rows = cut_lineage(df)  # the range sort samples its input; compute the input once
    sorted_rows = cut_lineage(rows.sort(order_col).withColumn("_part", F.spark_partition_id()))
    counts = sorted(sorted_rows.groupBy("_part").count().collect())
    offsets, running = {}, start
    for part, n in counts:
        offsets[part] = running
        running += n
    if not offsets:
        return sorted_rows.drop("_part").withColumn(id_col, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    return (sorted_rows
            .withColumn(id_col, (offset_map[F.col("_part")] + local - 1).cast("bigint"))
            .drop("_part"))


def expand_grid(grids: DataFrame) -> DataFrame:
    """Every candidate of each grid, numbered from 0.

    Order: batch_size slowest, then dropout, epochs, learning_rate, num_units
    fastest, each list in stored order.  Each list is exploded with its
    position; an empty list gives the grid no candidates.
    """
    lists = ["batch_size", "dropout", "epochs", "learning_rate", "num_units"]
    df = grids.select("grid_id", "cv_folds", *lists)
    for c in lists:
        df = df.select("*", F.posexplode(c).alias(f"_{c}_pos", f"_{c}_val"))
    cid = F.lit(0).cast("bigint")
    for c in lists:
        cid = cid * F.size(c) + F.col(f"_{c}_pos")
    return df.select(
        "grid_id", cid.alias("candidate_id"),
        F.col("_batch_size_val").alias("batch_size"), F.col("_dropout_val").alias("dropout"),
        F.col("_epochs_val").alias("epochs"),
        F.col("_learning_rate_val").alias("learning_rate"),
        F.col("_num_units_val").alias("num_units"), "cv_folds")


def union_logs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stack two logs by column name, keeping duplicates; missing columns are NULL."""
    return old.unionByName(new, allowMissingColumns=True)
