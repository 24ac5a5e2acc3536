"""Jobs that score prediction requests in bulk and report on the outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import requests as request_ops
from marketframe.operators.models import served_models, valid_models
from marketframe.plans.models import MODEL_CHECK_CTES, one_step_sql, unscale_sql
from marketframe.sources.tables import read_table


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "predict_requests")
    served = served_models(read_table(spark, base_dir, "volume_models"))
    return request_ops.score_requests(requests, served)


def predict_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct request scored with its symbol's served model, or an error."""
    return _scored(spark, base_dir).select(request_ops.RESULT_COLUMNS)


def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "predict_requests")
    valid = valid_models(read_table(spark, base_dir, "volume_models"))
    return request_ops.predict_volume_asof(requests, valid)


def predict_volume_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct request scored with the model in force when it was sent."""
    return _answers(spark, base_dir).select(request_ops.RESULT_COLUMNS)


def served_forecast_accuracy(spark: SparkSession, base_dir: str, bars: DataFrame) -> DataFrame:
    """What the service answered against the volumes in ``bars``, which were traded afterwards.

    Shows per symbol and day which live models have gone bad.
    """
    return request_ops.served_accuracy(_answers(spark, base_dir), bars)


def request_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request counts per symbol text and outcome."""
    return request_ops.error_summary(predict_volume(spark, base_dir))


def prediction_summary_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: served predictions and their mean, smallest and largest volume."""
    return request_ops.prediction_summary(predict_volume(spark, base_dir))


def model_input_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served predictions whose inputs fall outside the model's scaling range."""
    return request_ops.input_range_flags(_scored(spark, base_dir))


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the jobs above return.  Tests compare the jobs with it.



def _parse_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
            f" AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


PARSED_REQUESTS_CTES = "WITH " + MODEL_CHECK_CTES + f"""
, parsed AS (
    SELECT request_id, sent_at, symbol,
           {_parse_sql('vol_moving_avg')} AS v0, {_parse_sql('adj_close_rolling_med')} AS v1
    FROM (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY request_id) AS rn
              FROM predict_requests) WHERE rn = 1)
)"""

_RESULT = f"""
SELECT request_id, symbol,
       CASE WHEN err IS NULL THEN model_id END AS model_id,
       CASE WHEN err IS NULL THEN CAST(round({unscale_sql(one_step_sql('v0', 'v1', 'j'), 'j')})
                                     AS BIGINT) END AS predicted_volume,
       err AS error
FROM (SELECT j.*, CASE WHEN v0 IS NULL OR v1 IS NULL THEN 'bad_input'
                       WHEN model_id IS NULL THEN 'no_model' END AS err
      FROM joined j) j"""

SCORED_CTES = PARSED_REQUESTS_CTES + """
, joined AS (
    SELECT r.*, m.* EXCLUDE (symbol, trained_at) FROM parsed r
    LEFT JOIN served m ON m.symbol = r.symbol
), results AS (""" + _RESULT + ")"

PREDICT_VOLUME_SQL = SCORED_CTES + "\nSELECT * FROM results"

PREDICT_VOLUME_ASOF_SQL = PARSED_REQUESTS_CTES + """
, joined AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, m.* EXCLUDE (symbol),
               row_number() OVER (PARTITION BY r.request_id
                                  ORDER BY m.trained_at DESC NULLS LAST,
                                           m.model_id DESC NULLS LAST) AS rn
        FROM parsed r LEFT JOIN valid m ON m.symbol = r.symbol AND m.trained_at <= r.sent_at)
    WHERE rn = 1
)""" + _RESULT

REQUEST_ERROR_SUMMARY_SQL = SCORED_CTES + """
SELECT symbol, error, count(*) AS n_requests FROM results GROUP BY symbol, error"""

PREDICTION_SUMMARY_SQL = SCORED_CTES + """
SELECT symbol, count(*) AS n_predictions, avg(predicted_volume) AS mean_predicted,
       min(predicted_volume) AS min_predicted, max(predicted_volume) AS max_predicted
FROM results WHERE error IS NULL GROUP BY symbol"""

INPUT_RANGE_SQL = SCORED_CTES + """
SELECT * FROM (
    SELECT r.request_id, r.symbol, r.model_id,
           p.v0 < m.x_min[1] OR p.v0 > m.x_max[1] AS vol_out,
           p.v1 < m.x_min[2] OR p.v1 > m.x_max[2] AS med_out
    FROM results r JOIN parsed p USING (request_id) JOIN served m ON m.model_id = r.model_id
    WHERE r.error IS NULL)
WHERE vol_out OR med_out"""
