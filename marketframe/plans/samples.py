"""Jobs that turn featured bars into scaled, split training samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import samples as sample_ops
from marketframe.operators.samples import one_step_samples
from marketframe.plans.features import load_featured_bars
from marketframe.session import new_work_dir
from marketframe.schemas import TRAINING_SAMPLES
from marketframe.sources.stages import write_table

SCALER_COLUMNS = ["symbol", "column_name", "data_min", "data_max"]
SAMPLE_COLUMNS = ["symbol", "trade_date", "x", "y", "split", "fold"]


def samples_to_stage(featured: DataFrame, stage_dir: str, folds: int = 3,
                     make_samples: Callable[[DataFrame, int], DataFrame] = one_step_samples
                     ) -> DataFrame:
    """Write samples to the new folder ``stage_dir``, with their scaler ranges beside them.

    Returns the stored samples, scaler range columns included.

    ``stage_dir/samples`` holds the samples and ``stage_dir/scalers`` one row
    per (symbol, column) with the range the samples were scaled with.
    ``make_samples`` decides how rows are split and scaled.  Both are plain tables: they are
    written once and read whole, and a folder for each symbol would cost more than its few rows.
    """
    spark = featured.sparkSession
    write_table(make_samples(featured, folds).select(TRAINING_SAMPLES.fieldNames()),
                f"{stage_dir}/samples")
    stored = spark.read.schema(TRAINING_SAMPLES).parquet(f"{stage_dir}/samples")
    ranges = stored.groupBy("symbol").agg(
        *[F.first(f"{c}_{b}").alias(f"{c}_{b}")
          for c in sample_ops.SCALED_COLUMNS for b in ("min", "max")])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_min").alias("data_min"),
                 F.col(f"{c}_max").alias("data_max")) for c in sample_ops.SCALED_COLUMNS]))
    write_table(ranges.select("symbol", stacked.alias("r")).select("symbol", "r.*"),
                f"{stage_dir}/scalers")
    return stored


def prepare_training_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled one-step samples per symbol with split and fold, saved with their scalers."""
    featured = load_featured_bars(spark, base_dir)
    stored = samples_to_stage(featured, new_work_dir(spark, "training_samples"))
    return stored.select(SAMPLE_COLUMNS)


def training_set_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: featured rows, samples, split sizes and fold sizes."""
    return sample_ops.sample_sizes(load_featured_bars(spark, base_dir))


def minmax_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and column, the range each model is scaled with."""
    return sample_ops.fit_ranges(load_featured_bars(spark, base_dir))


def minmax_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each featured bar's two features and volume scaled into the symbol's range."""
    scaled = sample_ops.scaled_columns(load_featured_bars(spark, base_dir))
    return scaled.select("symbol", "trade_date", "vol_moving_avg_scaled",
                         "adj_close_rolling_med_scaled", "volume_scaled")


def lagged_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each featured bar's volume with the three previous bars' features."""
    return sample_ops.lagged_sequences(load_featured_bars(spark, base_dir), n_steps=3)


def train_val_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample's split, repeatable from the seed."""
    samples = sample_ops.one_step_samples(load_featured_bars(spark, base_dir))
    return samples.select("symbol", "trade_date", "split")


def kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every train sample's cross-validation fold."""
    samples = sample_ops.one_step_samples(load_featured_bars(spark, base_dir))
    return samples.filter(F.col("split") == "train").select("symbol", "trade_date", "fold")


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the jobs above return.  Tests compare the jobs with it.

def _featured_ctes() -> str:
    from marketframe.plans.features import FEATURED_BARS_CTES
    return FEATURED_BARS_CTES


MINMAX_FIT_SQL = _featured_ctes() + """
SELECT symbol, column_name, data_min, data_max FROM (
    SELECT symbol, 'vol_moving_avg' AS column_name, min(vol_moving_avg) AS data_min,
           max(vol_moving_avg) AS data_max FROM featured GROUP BY symbol
    UNION ALL
    SELECT symbol, 'adj_close_rolling_med', min(adj_close_rolling_med),
           max(adj_close_rolling_med) FROM featured GROUP BY symbol
    UNION ALL
    SELECT symbol, 'volume', min(volume), max(volume) FROM featured GROUP BY symbol)"""


def _scaled(c: str) -> str:
    lo = f"min({c}) OVER (PARTITION BY symbol)"
    hi = f"max({c}) OVER (PARTITION BY symbol)"
    return f"(({c} - {lo}) / CASE WHEN {hi} - {lo} = 0 THEN 1.0 ELSE {hi} - {lo} END)"


MINMAX_TRANSFORM_SQL = _featured_ctes() + f"""
SELECT symbol, trade_date, {_scaled('vol_moving_avg')} AS vol_moving_avg_scaled,
       {_scaled('adj_close_rolling_med')} AS adj_close_rolling_med_scaled,
       {_scaled('CAST(volume AS DOUBLE)')} AS volume_scaled
FROM featured"""

LAGGED_SEQUENCES_SQL = _featured_ctes() + """
SELECT symbol, trade_date, x, y FROM (
    SELECT symbol, trade_date,
           [[lag(vol_moving_avg, 3) OVER w, lag(adj_close_rolling_med, 3) OVER w],
            [lag(vol_moving_avg, 2) OVER w, lag(adj_close_rolling_med, 2) OVER w],
            [lag(vol_moving_avg, 1) OVER w, lag(adj_close_rolling_med, 1) OVER w]] AS x,
           CAST(volume AS DOUBLE) AS y,
           row_number() OVER w AS pos
    FROM featured WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE pos > 3"""

TRAINING_SET_SIZES_SQL = _featured_ctes() + """
SELECT symbol, n_featured, n_samples, n_samples - n_test - n_val AS n_train, n_val, n_test,
       CAST(floor((n_samples - n_test - n_val) / 3) AS BIGINT)
           + CASE WHEN (n_samples - n_test - n_val) % 3 > 0 THEN 1 ELSE 0 END AS fold_0,
       CAST(floor((n_samples - n_test - n_val) / 3) AS BIGINT)
           + CASE WHEN (n_samples - n_test - n_val) % 3 > 1 THEN 1 ELSE 0 END AS fold_1,
       CAST(floor((n_samples - n_test - n_val) / 3) AS BIGINT) AS fold_2
FROM (SELECT symbol, n_featured, n_samples, n_test,
             CAST(ceil((n_samples - n_test) * 0.25) AS BIGINT) AS n_val
      FROM (SELECT symbol, count(*) AS n_featured, count(*) - 1 AS n_samples,
                   CAST(ceil((count(*) - 1) * 0.2) AS BIGINT) AS n_test
            FROM featured GROUP BY symbol))"""
