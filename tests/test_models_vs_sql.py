"""Model and request jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from marketframe.plans import models, requests
from tests.conftest import assert_same_rows, duck_for, scale_dir

CASES = [
    ("validate", models.validate_model_artifacts, models.VALIDATE_MODELS_SQL, ["model_id"]),
    ("latest", models.latest_model_per_symbol, models.LATEST_MODEL_SQL, ["symbol"]),
    ("lstm_predict", models.lstm_predict, models.LSTM_PREDICT_SQL, ["symbol", "trade_date"]),
    ("next_days", models.forecast_next_days, models.NEXT_DAYS_SQL, ["symbol", "step"]),
    ("backtest", models.backtest_predictions, models.BACKTEST_SQL, ["symbol", "trade_date"]),
    ("prediction_error", models.prediction_error_by_symbol, models.PREDICTION_ERROR_SQL,
     ["symbol"]),
    ("naive_comparison", models.compare_with_naive_forecasts, models.NAIVE_COMPARISON_SQL,
     ["symbol"]),
    ("score_models", models.score_models, models.SCORE_MODELS_SQL, ["model_id"]),
    ("cv_score", models.cv_score_summary, models.CV_SCORE_SQL, ["symbol"]),
    ("stale", models.stale_models, models.STALE_MODELS_SQL, ["symbol"]),
    ("coverage", models.symbol_coverage_summary, models.COVERAGE_SQL, ["symbol"]),
    ("predict_volume", requests.predict_volume, requests.PREDICT_VOLUME_SQL, ["request_id"]),
    ("predict_asof", requests.predict_volume_asof, requests.PREDICT_VOLUME_ASOF_SQL,
     ["request_id"]),
    ("error_summary", requests.request_error_summary, requests.REQUEST_ERROR_SUMMARY_SQL,
     ["symbol", "error"]),
    ("prediction_summary", requests.prediction_summary_by_symbol,
     requests.PREDICTION_SUMMARY_SQL, ["symbol"]),
    ("input_range", requests.model_input_range_check, requests.INPUT_RANGE_SQL, ["request_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql, keys):
    base = scale_dir(scale)
    expected = duck_for(base).execute(sql).fetchdf()
    assert_same_rows(job(spark, base), expected, keys, rel=1e-7, abs_tol=1e-9)
