"""Explicit schemas for the input tables and the stages this library writes.

Stages are always read back with these schemas: partition discovery would
otherwise turn a symbol such as ``007`` into the number 7.
"""

from pyspark.sql import types as T

BAR_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("delivered_at", T.TimestampType()),
])

SYMBOL_META = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("listing_exchange", T.StringType()),
    T.StructField("is_etf", T.StringType()),
    T.StructField("round_lot_size", T.LongType()),
    T.StructField("test_issue", T.StringType()),
    T.StructField("financial_status", T.StringType()),
])

PARAM_GRIDS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("grid_name", T.StringType()),
    T.StructField("cv_folds", T.LongType()),
    T.StructField("num_units", T.ArrayType(T.LongType())),
    T.StructField("dropout", T.ArrayType(T.DoubleType())),
    T.StructField("batch_size", T.ArrayType(T.LongType())),
    T.StructField("epochs", T.ArrayType(T.LongType())),
    T.StructField("learning_rate", T.ArrayType(T.DoubleType())),
])

EXPERIMENT_LOG = T.StructType([
    T.StructField("run_seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("grid_id", T.LongType()),
    T.StructField("experiment_datetime", T.StringType()),
    T.StructField("cv_folds", T.LongType()),
    T.StructField("batch_size", T.LongType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("epochs", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("num_units", T.LongType()),
    T.StructField("mean_test_score", T.DoubleType()),
    T.StructField("std_test_score", T.DoubleType()),
])

_DOUBLES = T.ArrayType(T.DoubleType())

VOLUME_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("num_units", T.LongType()),
    T.StructField("dropout", T.DoubleType()),
    T.StructField("kernel", _DOUBLES),
    T.StructField("recurrent_kernel", _DOUBLES),
    T.StructField("bias", _DOUBLES),
    T.StructField("dense_kernel", _DOUBLES),
    T.StructField("dense_bias", T.DoubleType()),
    T.StructField("x_min", _DOUBLES),
    T.StructField("x_max", _DOUBLES),
    T.StructField("y_min", T.DoubleType()),
    T.StructField("y_max", T.DoubleType()),
])

PREDICT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("vol_moving_avg", T.StringType()),
    T.StructField("adj_close_rolling_med", T.StringType()),
])

TABLES = {
    "bar_lines": BAR_LINES,
    "symbol_meta": SYMBOL_META,
    "param_grids": PARAM_GRIDS,
    "experiment_log": EXPERIMENT_LOG,
    "volume_models": VOLUME_MODELS,
    "predict_requests": PREDICT_REQUESTS,
}

# Processed bars: the nine columns of the ingest stage, in stage order.
PROCESSED_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
PROCESSED_COLUMNS = [f.name for f in PROCESSED_BARS.fields]

# Featured bars: processed bars plus the two rolling features.
FEATURED_BARS = T.StructType(PROCESSED_BARS.fields + [
    T.StructField("vol_moving_avg", T.DoubleType()),
    T.StructField("adj_close_rolling_med", T.DoubleType()),
])
FEATURED_COLUMNS = [f.name for f in FEATURED_BARS.fields]

# The experiment log row as the tuning job writes it.
EXPERIMENT_ROW_COLUMNS = [f.name for f in EXPERIMENT_LOG.fields]

# Training samples stage: one-step inputs, scaled target, split, fold and the
# scaler ranges each symbol was scaled with.
TRAINING_SAMPLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("x", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("y", T.DoubleType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.LongType()),
] + [T.StructField(f"{c}_{b}", T.DoubleType())
     for c in ("vol_moving_avg", "adj_close_rolling_med", "volume") for b in ("min", "max")])
