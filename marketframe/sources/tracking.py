"""The experiment tracking table: published runs with a serial id.

A catalog table over Parquet at a given location whose columns are declared
NOT NULL.  Appends check every column inside the write job and fail it on a
NULL, so nothing is committed.  Ids continue from the current maximum, and a
run already present (same run_seq) is never inserted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.experiments import TRACKING_COLUMNS, with_serial_ids

TRACKING_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
    experiment_id BIGINT NOT NULL,
    experiment_datetime STRING NOT NULL,
    cv_folds BIGINT NOT NULL,
    batch_size BIGINT NOT NULL,
    dropout DOUBLE NOT NULL,
    epochs BIGINT NOT NULL,
    learning_rate DOUBLE NOT NULL,
    num_units BIGINT NOT NULL,
    mean_test_score DOUBLE NOT NULL,
    std_test_score DOUBLE NOT NULL,
    symbol STRING NOT NULL,
    run_seq BIGINT NOT NULL
) USING parquet LOCATION '{location}'
"""


def create_tracking_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the table if absent; an existing table and its rows are kept."""
    spark.sql(TRACKING_DDL.format(name=name, location=location))


def scan_tracking_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(TRACKING_COLUMNS)


def append_runs(spark: SparkSession, name: str, runs: DataFrame) -> int:
    """Insert runs not yet tracked, numbering them after the current maximum id.

    A NULL in any tracked column fails the job before anything is written.
    Returns the number of runs inserted.
    """
    existing = spark.table(name)
    required = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"tracked column {c} is NULL")))
                .otherwise(F.col(c)).alias(c)
                for c in TRACKING_COLUMNS if c != "experiment_id"]
    fresh = runs.select(required).join(existing.select("run_seq"), "run_seq", "left_anti")
    top = existing.agg(F.max("experiment_id")).first()[0] or 0
    numbered = with_serial_ids(fresh, "run_seq", top + 1, "experiment_id")
    inserted = numbered.count()
    if inserted:
        numbered.select(TRACKING_COLUMNS).write.insertInto(name)
    return inserted
