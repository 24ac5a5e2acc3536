"""The whole chain: landed bar lines to the published experiment tracking table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.features import featured_bars
from marketframe.plans.bars import ingest_to_table
from marketframe.plans.experiments import publish_runs
from marketframe.plans.features import features_to_table
from marketframe.plans.training import SHIPPED_GRID, grid_candidates, next_ids, train_and_record
from marketframe.schemas import EXPERIMENT_LOG
from marketframe.session import new_work_dir
from marketframe.sources.tables import read_table


def ml_end_to_end(spark: SparkSession, base_dir: str, grid_id: int = SHIPPED_GRID) -> DataFrame:
    """Ingest, build features, train and save models, log the runs, publish them.

    Each stage is committed before the next reads it.  The tuning log starts
    as a copy of the dataset's log, the new runs are appended to it, and each
    symbol's latest run is published into a new tracking table, which is
    returned.
    """
    root = new_work_dir(spark, "ml_end_to_end")
    processed = ingest_to_table(spark, base_dir, f"{root}/processed_bars")
    featured = features_to_table(featured_bars(processed), f"{root}/featured_bars")
    log_path = f"{root}/experiment_log"
    read_table(spark, base_dir, "experiment_log").write.mode("errorifexists").parquet(log_path)
    candidates, folds = grid_candidates(spark, base_dir, grid_id)
    first_model, first_run = next_ids(spark, base_dir)
    train_and_record(featured, candidates, grid_id, folds, f"{root}/training", log_path,
                     first_model, first_run)
    log = spark.read.schema(EXPERIMENT_LOG).parquet(log_path)
    table = f"experiment_tracking_{uuid.uuid4().hex[:8]}"
    published, _ = publish_runs(spark, log, table, f"{root}/tracking")
    return published
