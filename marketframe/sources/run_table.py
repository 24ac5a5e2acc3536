"""An experiment tracking table that several jobs publish runs into at the same time.

Each publication stores its runs as numbered rows and then claims the next commit, which gives them
their ids.  A job that loses the race checks what the winner added and claims the commit after it.

    data/batch=<id>/   runs with their ``place`` in the publication, from 0
    log/               commits: the batch, its first id and its size
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.experiments import with_serial_ids
from marketframe.sources.commits import commit, read_commits


def create_run_table(spark: SparkSession, root: str, columns: T.StructType) -> bool:
    """Create the table, every column required; False if it exists, which leaves it as it is."""
    return not read_commits(spark, f"{root}/log") and commit(
        spark, f"{root}/log", 1, {"columns": columns.json(), "batch": None, "first": 1, "n": 0})


def read_run_table(spark: SparkSession, root: str, commits: list[dict] | None = None) -> DataFrame:
    """``experiment_id`` and the columns of all runs published (or in the given commits)."""
    commits = commits or read_commits(spark, f"{root}/log")
    columns = T.StructType.fromJson(json.loads(commits[0]["columns"]))
    batches = [(c["batch"], c["first"]) for c in commits if c["n"]]
    if not batches:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("experiment_id", T.LongType()), *columns]))
    stored = T.StructType([*columns, T.StructField("place", T.LongType()),
                           T.StructField("batch", T.StringType())])
    firsts = spark.createDataFrame(batches, "batch string, first long")
    return (spark.read.schema(stored).parquet(f"{root}/data").join(F.broadcast(firsts), "batch")
            .select((F.col("first") + F.col("place")).alias("experiment_id"), *columns.fieldNames()))


def publish_runs(root: str, runs: DataFrame, key: str = "run_seq") -> tuple[int, DataFrame]:
    """Add the runs whose ``key`` the table lacks, in its order; returns their number.

    Ids go on from the table's last one without gaps.  A run with a NULL in any column is refused:
    the second result holds such runs.
    """
    spark, rows, n = runs.sparkSession, None, 0
    complete = F.forall(F.array(*(F.col(c).isNotNull() for c in runs.columns)), lambda x: x)
    while True:
        commits = read_commits(spark, f"{root}/log")
        held = read_run_table(spark, root, commits).select(key)
        if rows is None or not rows.join(held, key, "left_semi").isEmpty():
            batch = uuid.uuid4().hex
            fresh = runs.where(complete).join(held, key, "left_anti").select(runs.columns)
            rows = with_serial_ids(fresh, key, 0, "place")
            rows.write.parquet(f"{root}/data/batch={batch}")
            n = rows.count()
        last = commits[-1]
        if not n or commit(spark, f"{root}/log", len(commits) + 1,
                           {"batch": batch, "first": last["first"] + last["n"], "n": n}):
            return n, runs.where(~complete)
