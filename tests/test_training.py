"""LSTM kernel and per-symbol training on small series built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketframe.operators.samples import dated_samples, one_step_samples, samples_around
from marketframe.plans.features import load_featured_bars
from marketframe.plans.samples import samples_to_stage
from marketframe.schemas import FEATURED_BARS
from marketframe.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for, scale_dir

CANDIDATE = {"candidate_id": 0, "num_units": 4, "dropout": 0.2, "batch_size": 16,
             "epochs": 5, "learning_rate": 0.01}


def _featured(spark, lengths):
    rows = []
    rng = np.random.default_rng(3)
    for symbol, n in lengths.items():
        day = dt.date(2020, 1, 1)
        for i in range(n):
            vol = int(1000 + 500 * np.sin(i / 5) + rng.integers(0, 100))
            rows.append((symbol, "Name", day + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0,
                         vol, float(vol + 10), float(vol - 10)))
    return spark.createDataFrame(rows, FEATURED_BARS)


@pytest.fixture(scope="module")
def small_samples(spark):
    # Two learnable series, one too short to train (made up for the test).
    featured = _featured(spark, {"AAA": 60, "B.B": 45, "SHORT": 3})
    return one_step_samples(featured).cache()


def test_samples_are_stored_without_a_folder_for_each_symbol(spark, tmp_path):
    stored = samples_to_stage(_featured(spark, {f"S{k}": 5 for k in range(40)}), str(tmp_path / "s"))
    assert stored.select("symbol").distinct().count() == 40
    assert len(stored.inputFiles()) < 40


def test_dated_training_does_not_see_later_volumes(spark):
    featured = load_featured_bars(spark, scale_dir("sf0.001"))
    samples = dated_samples(featured)
    ends = samples.where("split = 'train'").groupBy("symbol").agg(F.max("trade_date").alias("end"))
    later = F.col("trade_date") > F.col("end")
    changed = featured.join(ends, "symbol").withColumn(
        "volume", F.when(later, F.col("volume") * 50).otherwise(F.col("volume"))).drop("end")
    train = samples.where("split = 'train'")
    assert train.count() > 0
    assert train.exceptAll(dated_samples(changed).where("split = 'train'")).isEmpty()
    assert samples.join(ends, "symbol").where(later & (F.col("split") == "train")).isEmpty()


def test_a_month_changes_nothing_that_its_models_are_trained_on(spark):
    featured = _featured(spark, {"A": 90, "B": 20})
    start, end = dt.date(2020, 3, 1), dt.date(2020, 4, 1)
    samples = samples_around(featured, 3, start, end)
    changed = featured.withColumn("volume", F.when(F.col("trade_date") >= F.lit(start), 7)
                                  .otherwise(F.col("volume")).cast("bigint"))
    train = samples.where("split = 'train'")
    again = samples_around(changed, 3, start, end).where("split = 'train'")
    assert train.exceptAll(again).isEmpty()
    assert {r["symbol"] for r in samples.select("symbol").distinct().collect()} == {"A"}
    folds = train.groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [20, 20, 19]
