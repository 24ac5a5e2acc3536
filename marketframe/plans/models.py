"""Jobs over saved volume models: validity, serving choice, scoring and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import models as model_ops
from marketframe.operators.features import add_features
from marketframe.operators.sequence_models import predict_sequences, recent_days
from marketframe.plans.bars import load_processed_bars
from marketframe.plans.features import load_featured_bars
from marketframe.schemas import FEATURED_COLUMNS
from marketframe.sources.tables import read_table


def _models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "volume_models")


def validate_model_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved model with whether it can be served, and why not."""
    return model_ops.with_validity(_models(spark, base_dir)).select(
        "model_id", "symbol", "valid", "reason")


def latest_model_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model each symbol is served with: its newest valid artifact."""
    return model_ops.served_models(_models(spark, base_dir)).select(
        "symbol", "model_id", "trained_at", "num_units")


def lstm_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served model applied to every featured bar of its symbol."""
    featured = load_featured_bars(spark, base_dir)
    return model_ops.predict_featured(featured, model_ops.served_models(_models(spark, base_dir)))


def predict_from_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served model applied to the last three featured days instead of one."""
    models = _models(spark, base_dir)
    served = model_ops.served_models(models).select("model_id")
    return predict_sequences(recent_days(load_featured_bars(spark, base_dir)),
                             models.join(served, "model_id", "left_semi"))


def forecast_next_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's volume on its next five trading days, each forecast feeding the next one."""
    return model_ops.forecast_ahead(load_processed_bars(spark, base_dir),
                                    model_ops.served_models(_models(spark, base_dir)))


def backtest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each featured bar's prediction against the next featured day's volume."""
    featured = load_featured_bars(spark, base_dir)
    return model_ops.backtest(featured, model_ops.served_models(_models(spark, base_dir)))


def prediction_error_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, how far its served model's predictions fall from next-day volume."""
    return model_ops.backtest_errors(backtest_predictions(spark, base_dir))


def compare_with_naive_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, whether its served model beats two forecasts that need no model."""
    featured = load_featured_bars(spark, base_dir)
    return model_ops.naive_comparison(
        featured, model_ops.served_models(_models(spark, base_dir)))


def score_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid model's negative MSE on its symbol's one-step samples."""
    featured = load_featured_bars(spark, base_dir)
    return model_ops.score_all_models(featured, _models(spark, base_dir))


def cv_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served model per symbol scored on three date-ordered folds."""
    featured = load_featured_bars(spark, base_dir)
    return model_ops.cv_scores(featured, model_ops.served_models(_models(spark, base_dir)))


def stale_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols whose bars are newer than their served model, or that have none."""
    return model_ops.stale_symbols(load_processed_bars(spark, base_dir), _models(spark, base_dir))


def symbol_coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: bars, date range, featured rows, name and model presence.

    Featured rows are counted in the same window pass that computes the
    features, instead of building the featured stage separately.
    """
    windowed = add_features(load_processed_bars(spark, base_dir))
    complete = F.lit(True)
    for c in FEATURED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    per_symbol = windowed.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(complete).cast("bigint").alias("n_featured"),
        F.max(F.col("security_name").isNotNull()).alias("has_name"))
    with_model = (model_ops.valid_models(_models(spark, base_dir))
                  .select("symbol").distinct().withColumn("has_model", F.lit(True)))
    return (model_ops.join_models(per_symbol, with_model, "left")
            .select("symbol", "n_bars", "first_date", "last_date", "n_featured", "has_name",
                    F.coalesce(F.col("has_model"), F.lit(False)).alias("has_model")))


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the jobs above return.  Tests compare the jobs with it.

def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}) AND lower(CAST({x} AS VARCHAR)) NOT LIKE '%nan%')"


def _all_finite(arr: str) -> str:
    return f"(len(list_filter({arr}, lambda x: NOT {_finite("x")})) = 0)"


MODEL_CHECK_CTES = f"""
checked AS (
    SELECT *,
           coalesce(num_units > 0 AND len(kernel) = 8 * num_units
                    AND len(recurrent_kernel) = 4 * num_units * num_units
                    AND len(bias) = 4 * num_units AND len(dense_kernel) = num_units
                    AND len(x_min) = 2 AND len(x_max) = 2, false) AS shape_ok,
           coalesce({_all_finite('kernel')} AND {_all_finite('recurrent_kernel')}
                    AND {_all_finite('bias')} AND {_all_finite('dense_kernel')}
                    AND {_finite('dense_bias')} AND {_all_finite('x_min')}
                    AND {_all_finite('x_max')} AND {_finite('y_min')}
                    AND {_finite('y_max')}, false) AS values_ok
    FROM volume_models
), valid AS (
    SELECT * FROM checked WHERE shape_ok AND values_ok
), served AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol
                                     ORDER BY trained_at DESC, model_id DESC) AS rn
        FROM valid) WHERE rn = 1
)"""

VALIDATE_MODELS_SQL = "WITH " + MODEL_CHECK_CTES + """
SELECT model_id, symbol, shape_ok AND values_ok AS valid,
       CASE WHEN NOT shape_ok THEN 'bad_shape' WHEN NOT values_ok THEN 'non_finite' END AS reason
FROM checked"""

LATEST_MODEL_SQL = "WITH " + MODEL_CHECK_CTES + """
SELECT symbol, model_id, trained_at, num_units FROM served"""


def one_step_sql(v0: str, v1: str, m: str = "m") -> str:
    """Scaled output of model alias ``m`` for raw inputs ``v0``, ``v1`` (DuckDB)."""
    def rng(lo, hi):
        return f"(CASE WHEN {hi} - {lo} = 0 THEN 1.0 ELSE {hi} - {lo} END)"
    a0 = f"(({v0} - {m}.x_min[1]) / {rng(f'{m}.x_min[1]', f'{m}.x_max[1]')})"
    a1 = f"(({v1} - {m}.x_min[2]) / {rng(f'{m}.x_min[2]', f'{m}.x_max[2]')})"
    u = f"{m}.num_units"

    def z(j):
        return f"({a0} * {m}.kernel[{j} + 1] + {a1} * {m}.kernel[4 * {u} + {j} + 1] + {m}.bias[{j} + 1])"

    def sig(x):
        return f"(1.0 / (1.0 + exp(-{x})))"
    h = f"{sig(z(f'3 * {u} + k'))} * tanh({sig(z('k'))} * tanh({z(f'2 * {u} + k')}))"
    return (f"(coalesce(list_sum(list_transform(range({u}), lambda k: {h} * {m}.dense_kernel[k + 1])), 0)"
            f" + {m}.dense_bias)")


def unscale_sql(v: str, m: str = "m") -> str:
    return (f"({v} * (CASE WHEN {m}.y_max - {m}.y_min = 0 THEN 1.0 ELSE {m}.y_max - {m}.y_min END)"
            f" + {m}.y_min)")


def _scale_target_sql(v: str, m: str = "m") -> str:
    return (f"(({v} - {m}.y_min) / (CASE WHEN {m}.y_max - {m}.y_min = 0 THEN 1.0"
            f" ELSE {m}.y_max - {m}.y_min END))")


def _featured_with_models() -> str:
    from marketframe.plans.features import FEATURED_BARS_CTES
    return FEATURED_BARS_CTES + "," + MODEL_CHECK_CTES


LSTM_PREDICT_SQL = _featured_with_models() + f"""
SELECT f.symbol, f.trade_date, m.model_id,
       {one_step_sql('f.vol_moving_avg', 'f.adj_close_rolling_med')} AS predicted_scaled,
       {unscale_sql(one_step_sql('f.vol_moving_avg', 'f.adj_close_rolling_med'))}
           AS predicted_volume
FROM featured f JOIN served m ON m.symbol = f.symbol"""

BACKTEST_CTES = _featured_with_models() + f"""
, paired AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS target_date,
              lead(volume) OVER (PARTITION BY symbol ORDER BY trade_date) AS actual_volume
    FROM featured
), backtest AS (
    SELECT p.symbol, p.trade_date, p.target_date, m.model_id,
           CAST(round({unscale_sql(one_step_sql('p.vol_moving_avg', 'p.adj_close_rolling_med'))})
                AS BIGINT) AS predicted_volume,
           p.actual_volume
    FROM paired p JOIN served m ON m.symbol = p.symbol
    WHERE p.target_date IS NOT NULL
)"""

BACKTEST_SQL = BACKTEST_CTES + """
SELECT *, abs(predicted_volume - actual_volume) AS abs_error FROM backtest"""

PREDICTION_ERROR_SQL = BACKTEST_CTES + """
SELECT symbol, max(model_id) AS model_id, count(*) AS n_rows,
       avg(abs(predicted_volume - actual_volume)) AS mae,
       sqrt(avg(power(CAST(predicted_volume - actual_volume AS DOUBLE), 2))) AS rmse,
       avg(actual_volume) AS mean_actual
FROM backtest GROUP BY symbol"""

NAIVE_COMPARISON_SQL = BACKTEST_CTES + """
SELECT *, CASE WHEN moving_avg_rmse <= last_day_rmse AND moving_avg_rmse <= model_rmse
               THEN 'moving_avg'
               WHEN last_day_rmse <= model_rmse THEN 'last_day' ELSE 'model' END AS best_forecast
FROM (SELECT b.symbol, max(b.model_id) AS model_id, count(*) AS n_rows,
             sqrt(avg(power(CAST(predicted_volume - actual_volume AS DOUBLE), 2))) AS model_rmse,
             sqrt(avg(power(CAST(f.volume - actual_volume AS DOUBLE), 2))) AS last_day_rmse,
             sqrt(avg(power(f.vol_moving_avg - actual_volume, 2))) AS moving_avg_rmse
      FROM backtest b JOIN featured f ON f.symbol = b.symbol AND f.trade_date = b.trade_date
      GROUP BY b.symbol)"""

SAMPLES_CTE = """
, samples AS (
    SELECT * FROM (
        SELECT symbol, trade_date, volume,
               lag(vol_moving_avg) OVER (PARTITION BY symbol ORDER BY trade_date) AS x0,
               lag(adj_close_rolling_med) OVER (PARTITION BY symbol ORDER BY trade_date) AS x1,
               row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
               count(*) OVER (PARTITION BY symbol) - 1 AS n_samples
        FROM featured) WHERE pos > 1
)"""

SCORE_MODELS_SQL = _featured_with_models() + SAMPLES_CTE + f"""
SELECT m.model_id, m.symbol, count(s.trade_date) AS n_samples,
       -avg(power({one_step_sql('s.x0', 's.x1')} - {_scale_target_sql('s.volume')}, 2)) AS neg_mse
FROM valid m LEFT JOIN samples s ON s.symbol = m.symbol
GROUP BY m.model_id, m.symbol"""

CV_SCORE_SQL = _featured_with_models() + SAMPLES_CTE + f"""
, folds AS (
    SELECT m.symbol, m.model_id, s.n_samples,
           ntile(3) OVER (PARTITION BY s.symbol ORDER BY s.trade_date) AS fold,
           power({one_step_sql('s.x0', 's.x1')} - {_scale_target_sql('s.volume')}, 2) AS sq
    FROM samples s JOIN served m ON m.symbol = s.symbol
    WHERE s.n_samples >= 3
), fold_scores AS (
    SELECT symbol, model_id, n_samples, fold, -avg(sq) AS score
    FROM folds GROUP BY symbol, model_id, n_samples, fold
)
SELECT symbol, model_id, n_samples, avg(score) AS mean_test_score,
       stddev_pop(score) AS std_test_score
FROM fold_scores GROUP BY symbol, model_id, n_samples"""

def _stale_sql() -> str:
    from marketframe.plans.bars import PROCESSED_BARS_CTES
    return PROCESSED_BARS_CTES + "," + MODEL_CHECK_CTES + """
SELECT symbol, last_trade_date, model_trained_at, status FROM (
    SELECT p.symbol, max(p.trade_date) AS last_trade_date,
           any_value(m.trained_at) AS model_trained_at,
           CASE WHEN any_value(m.model_id) IS NULL THEN 'no_model'
                WHEN max(p.trade_date) > CAST(any_value(m.trained_at) AS DATE) THEN 'stale'
           END AS status
    FROM processed p LEFT JOIN served m ON m.symbol = p.symbol
    GROUP BY p.symbol)
WHERE status IS NOT NULL"""


def _coverage_sql() -> str:
    return _featured_with_models() + """
SELECT p.symbol, count(*) AS n_bars, min(p.trade_date) AS first_date,
       max(p.trade_date) AS last_date,
       (SELECT count(*) FROM featured f WHERE f.symbol = p.symbol) AS n_featured,
       bool_or(p.security_name IS NOT NULL) AS has_name,
       p.symbol IN (SELECT symbol FROM valid) AS has_model
FROM processed p GROUP BY p.symbol"""


STALE_MODELS_SQL = _stale_sql()
COVERAGE_SQL = _coverage_sql()

_HISTORY_INPUTS = "(SELECT *, list_avg(h) AS v0, list_median(h) AS v1 FROM steps)"

NEXT_DAYS_SQL = _featured_with_models().replace("WITH", "WITH RECURSIVE", 1) + f"""
, latest AS (
    SELECT symbol, max(trade_date) AS feature_date FROM featured GROUP BY symbol
), steps AS (
    SELECT symbol, feature_date, 1 AS step,
           list(CAST(volume AS DOUBLE) ORDER BY trade_date)[-30:] AS h
    FROM latest JOIN processed USING (symbol) WHERE trade_date <= feature_date
    GROUP BY symbol, feature_date
    UNION ALL
    SELECT s.symbol, feature_date, step + 1,
           list_append(h[2:], {unscale_sql(one_step_sql('s.v0', 's.v1'))})
    FROM {_HISTORY_INPUTS} s JOIN served m ON m.symbol = s.symbol WHERE step < 5
)
SELECT s.symbol, step, feature_date, m.model_id, v0 AS vol_moving_avg,
       v1 AS adj_close_rolling_med,
       {unscale_sql(one_step_sql('s.v0', 's.v1'))} AS predicted_volume
FROM {_HISTORY_INPUTS} s JOIN served m ON m.symbol = s.symbol"""
