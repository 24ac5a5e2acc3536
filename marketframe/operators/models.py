"""Saved single-step volume models: validity, serving choice and scoring.

A model row carries its weights as arrays (Keras layout, gate blocks i, f, c,
o) and the min-max ranges its inputs and target were scaled with.  Scoring is
a Spark expression (see ``marketframe.functions.lstm``), so it runs inside the
JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.lstm import (
    one_step_from_units, scale, unit_coefficients, unscale)
from marketframe.functions.numbers import is_finite, round_half_away
from marketframe.operators.features import WINDOW, add_features
from marketframe.operators.joins import lookup_join
from marketframe.operators.rolling import trailing_frame
from marketframe.schemas import FEATURED_COLUMNS

# A served model is about 13u doubles (u = units) once the recurrent weights,
# which one step never uses, are dropped: 3.3 KB at 32 units.  Up to this many
# served models are broadcast; more are shuffled.
MODEL_BROADCAST_ROWS = 20_000

SERVING_COLUMNS = ["model_id", "symbol", "trained_at", "num_units", "units", "dense_bias",
                   "x_min", "x_max", "y_min", "y_max"]


def _all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda x: is_finite(x))


def with_validity(models: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` ('bad_shape', 'non_finite' or NULL)."""
    u = F.col("num_units")
    ud = u.cast("double")  # sizes compared in double, so no unit count can overflow

    def has(arr: str, n: Column) -> Column:
        return F.size(arr).cast("double") == n

    shape_ok = (u.isNotNull() & (u > 0)
                & has("kernel", ud * 8) & has("recurrent_kernel", ud * ud * 4)
                & has("bias", ud * 4) & has("dense_kernel", ud)
                & (F.size("x_min") == 2) & (F.size("x_max") == 2))
    values_ok = (_all_finite(F.col("kernel")) & _all_finite(F.col("recurrent_kernel"))
                 & _all_finite(F.col("bias")) & _all_finite(F.col("dense_kernel"))
                 & is_finite(F.col("dense_bias"))
                 & _all_finite(F.col("x_min")) & _all_finite(F.col("x_max"))
                 & is_finite(F.col("y_min")) & is_finite(F.col("y_max")))
    shape_ok = F.coalesce(shape_ok, F.lit(False))
    values_ok = F.coalesce(values_ok, F.lit(False))
    reason = (F.when(~shape_ok, F.lit("bad_shape"))
              .when(~values_ok, F.lit("non_finite")))
    return models.select("*", (shape_ok & values_ok).alias("valid"), reason.alias("reason"))


def valid_models(models: DataFrame) -> DataFrame:
    """Only valid models, in serving columns.

    The weights are regrouped per hidden unit (``units``) once per model, and
    the recurrent weights, which one step never uses, are dropped.
    """
    units = unit_coefficients(F.col("kernel"), F.col("bias"), F.col("dense_kernel"),
                              F.col("num_units"))
    return (with_validity(models).filter("valid")
            .withColumn("units", units).select(SERVING_COLUMNS))


def served_models(models: DataFrame) -> DataFrame:
    """Per exact symbol, the valid model with the largest trained_at, then model_id.

    A grouped ``max_by`` combines partially before the shuffle, so a symbol
    with many saved models still sends one row per map task.
    """
    valid = valid_models(models)
    newest = F.max_by(F.struct(*SERVING_COLUMNS), F.struct("trained_at", "model_id"))
    return valid.groupBy("symbol").agg(newest.alias("m")).select("m.*")


def with_scaled_output(df: DataFrame, v0: Column, v1: Column, out: str,
                       when: Column | None = None) -> DataFrame:
    """Add ``out``: the joined model's scaled output for raw feature values.

    The two scaled inputs are materialized as columns first, so the per-unit
    loop reads them instead of recomputing the scaling for every unit.
    ``when`` limits the work to rows that need a prediction.
    """
    a0 = scale(v0, F.get(F.col("x_min"), 0), F.get(F.col("x_max"), 0))
    a1 = scale(v1, F.get(F.col("x_min"), 1), F.get(F.col("x_max"), 1))
    scaled = df.withColumn("_a0", a0).withColumn("_a1", a1)
    value = one_step_from_units(F.col("_a0"), F.col("_a1"), F.col("units"), F.col("dense_bias"))
    if when is not None:
        value = F.when(when, value)
    return scaled.withColumn(out, value).drop("_a0", "_a1")


def predicted_volume(scaled: Column) -> Column:
    return unscale(scaled, F.col("y_min"), F.col("y_max"))


def join_models(df: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Attach one model per symbol; broadcast only a checked number of models."""
    return lookup_join(df, models, "symbol", how, max_broadcast_rows=MODEL_BROADCAST_ROWS)


def attach_predictions(df: DataFrame, served: DataFrame, how: str = "inner") -> DataFrame:
    """Keep ``df``'s columns and add its symbol's model_id and predictions.

    ``df`` carries ``vol_moving_avg`` and ``adj_close_rolling_med``.
    """
    joined = join_models(df, served.select(SERVING_COLUMNS), how)
    with_scaled = with_scaled_output(joined, F.col("vol_moving_avg"),
                                     F.col("adj_close_rolling_med"), "predicted_scaled")
    return with_scaled.select(*[F.col(c) for c in df.columns if c != "symbol"], "symbol",
                              "model_id", "predicted_scaled",
                              predicted_volume(F.col("predicted_scaled")).alias("predicted_volume"))


def predict_featured(featured: DataFrame, served: DataFrame) -> DataFrame:
    """Scaled and unscaled volume predictions for featured bars with a served model."""
    features = featured.select("symbol", "trade_date", "vol_moving_avg",
                               "adj_close_rolling_med")
    return attach_predictions(features, served).select(
        "symbol", "trade_date", "model_id", "predicted_scaled", "predicted_volume")


def stale_symbols(bars: DataFrame, models: DataFrame) -> DataFrame:
    """Symbols whose bars are newer than their served model, or that have none."""
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_trade_date"))
    served = served_models(models).select("symbol", F.col("trained_at").alias("model_trained_at"))
    status = (F.when(F.col("model_trained_at").isNull(), F.lit("no_model"))
              .when(F.col("last_trade_date") > F.to_date("model_trained_at"), F.lit("stale")))
    return (join_models(last, served, "left")
            .select("symbol", "last_trade_date", "model_trained_at", status.alias("status"))
            .filter(F.col("status").isNotNull()))


def next_day_forecasts(featured: DataFrame, served: DataFrame) -> DataFrame:
    """Per symbol with a served model, the volume expected after its latest featured bar."""
    latest = featured.groupBy("symbol").agg(
        F.max("trade_date").alias("feature_date"),
        *[F.max_by(c, "trade_date").alias(c) for c in ("vol_moving_avg", "adj_close_rolling_med")])
    return attach_predictions(latest, served).select(
        "symbol", "feature_date", "model_id",
        round_half_away(F.col("predicted_volume")).alias("predicted_volume"))


def forecast_ahead(bars: DataFrame, served: DataFrame, steps: int = 5,
                   n: int = WINDOW) -> DataFrame:
    """Per symbol with a served model, the volumes of the next ``steps`` trading days.

    The first forecast follows the latest bar with complete features.  Each one then counts as
    traded, so the next day's mean and median are taken over it and the ``n - 1`` volumes before.
    """
    latest = (add_features(bars, n)
              .withColumn("history", F.collect_list("volume").over(trailing_frame(n)))
              .na.drop("any", subset=FEATURED_COLUMNS)
              .groupBy("symbol").agg(F.max("trade_date").alias("feature_date"),
                                     F.max_by("history", "trade_date").alias("history")))
    df = join_models(latest, served.select(SERVING_COLUMNS)).withColumn(
        "history", F.col("history").cast("array<double>"))
    for step in range(1, steps + 1):
        frame = F.slice("history", step, n)
        ordered = F.array_sort(frame)
        df = df.withColumns({
            "average": F.aggregate(frame, F.lit(0.0), lambda total, v: total + v) / n,
            "median": (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2})
        df = with_scaled_output(df, F.col("average"), F.col("median"), "scaled")
        df = df.withColumn("volume", predicted_volume(F.col("scaled"))).withColumns({
            "history": F.concat("history", F.array("volume")),
            f"day_{step}": F.struct(F.lit(step).cast("bigint").alias("step"),
                                    F.col("average").alias("vol_moving_avg"),
                                    F.col("median").alias("adj_close_rolling_med"),
                                    F.col("volume").alias("predicted_volume"))})
    days = F.explode(F.array(*[f"day_{step}" for step in range(1, steps + 1)]))
    return df.select("symbol", "feature_date", "model_id", days.alias("d")).select(
        "symbol", "d.step", "feature_date", "model_id", "d.vol_moving_avg",
        "d.adj_close_rolling_med", "d.predicted_volume")


def with_next_day(featured: DataFrame) -> DataFrame:
    """Featured bars with the date and volume of their symbol's next one; the last has none."""
    nxt = Window.partitionBy("symbol").orderBy("trade_date")
    return (featured.select(
        "symbol", "trade_date", "volume", "vol_moving_avg", "adj_close_rolling_med",
        F.lead("trade_date").over(nxt).alias("target_date"),
        F.lead("volume").over(nxt).alias("actual_volume"))
        .filter(F.col("target_date").isNotNull()))


def naive_comparison(featured: DataFrame, served: DataFrame) -> DataFrame:
    """Per symbol, next-day errors of its served model and of two forecasts without a model.

    ``last_day`` repeats the day's volume, ``moving_avg`` its trailing mean.  On a tie the plainer
    forecast is named best, so a model must be better to win.
    """
    forecasts = {"model": round_half_away(F.col("predicted_volume")),
                 "last_day": F.col("volume"), "moving_avg": F.col("vol_moving_avg")}

    def rmse(forecast: Column) -> Column:
        error = (forecast - F.col("actual_volume")).cast("double")
        return F.sqrt(F.avg(error * error))

    model, last_day, average = (F.col(f"{name}_rmse") for name in forecasts)
    best = (F.when((average <= last_day) & (average <= model), "moving_avg")
            .when(last_day <= model, "last_day").otherwise("model"))
    return (attach_predictions(with_next_day(featured), served).groupBy("symbol")
            .agg(F.max("model_id").alias("model_id"), F.count(F.lit(1)).alias("n_rows"),
                 *[rmse(f).alias(f"{name}_rmse") for name, f in forecasts.items()])
            .withColumn("best_forecast", best))


def backtest(featured: DataFrame, served: DataFrame) -> DataFrame:
    """Each featured bar's prediction against the next featured bar's volume."""
    return (attach_predictions(with_next_day(featured), served)
            .select("symbol", "trade_date", "target_date", "model_id",
                    round_half_away(F.col("predicted_volume")).alias("predicted_volume"),
                    F.col("actual_volume").cast("bigint"))
            .withColumn("abs_error", F.abs(F.col("predicted_volume") - F.col("actual_volume"))))


def backtest_errors(backtested: DataFrame) -> DataFrame:
    """Per symbol: rows, mean absolute error, root mean squared error, mean volume."""
    err = (F.col("predicted_volume") - F.col("actual_volume")).cast("double")
    return backtested.groupBy("symbol").agg(
        F.max("model_id").alias("model_id"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(F.col("abs_error").cast("double")).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.col("actual_volume").cast("double")).alias("mean_actual"))


def model_samples(featured: DataFrame) -> DataFrame:
    """Featured rows but a symbol's first, with the previous row's features as input."""
    prev = Window.partitionBy("symbol").orderBy("trade_date")
    return (featured.select(
        "symbol", "trade_date", "volume",
        F.lag("vol_moving_avg").over(prev).alias("x0"),
        F.lag("adj_close_rolling_med").over(prev).alias("x1"),
        F.row_number().over(prev).alias("pos"))
        .filter(F.col("pos") > 1))


def squared_errors(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Per (sample, model of its symbol): squared error of the scaled prediction.

    The sample's own columns are kept.
    """
    joined = join_models(samples, models.select(SERVING_COLUMNS))
    target = scale(F.col("volume").cast("double"), F.col("y_min"), F.col("y_max"))
    with_err = (with_scaled_output(joined, F.col("x0"), F.col("x1"), "_pred")
                .withColumn("_err", F.col("_pred") - target))
    return with_err.select(*[F.col(c) for c in samples.columns if c != "symbol"], "symbol",
                           "model_id", (F.col("_err") * F.col("_err")).alias("sq_err"))


def score_all_models(featured: DataFrame, models: DataFrame) -> DataFrame:
    """Every valid model's negative MSE on its symbol's samples (NULL with none).

    Each sample meets each valid model of its symbol: that is the work asked
    for, and a symbol holds few models.  Squared errors are reduced right
    after the join.
    """
    valid = valid_models(models)
    errors = (squared_errors(model_samples(featured), valid)
              .groupBy("model_id")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("sq_err").alias("mse")))
    return (valid.select("model_id", "symbol")
            .join(errors, "model_id", "left")
            .select("model_id", "symbol",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_samples"),
                    (-F.col("mse")).alias("neg_mse")))


def cv_scores(featured: DataFrame, served: DataFrame, folds: int = 3) -> DataFrame:
    """Served model per symbol scored on ``folds`` contiguous date-ordered folds."""
    samples = model_samples(featured)
    order = Window.partitionBy("symbol").orderBy("trade_date")
    per_symbol = Window.partitionBy("symbol")
    foldered = (samples
                .withColumn("fold", F.ntile(folds).over(order))
                .withColumn("n_samples", F.count(F.lit(1)).over(per_symbol))
                .filter(F.col("n_samples") >= folds))
    errors = squared_errors(foldered, served)
    fold_scores = (errors.groupBy("symbol", "model_id", "fold")
                   .agg(F.max("n_samples").alias("n_samples"),
                        (-F.avg("sq_err")).alias("score")))
    return fold_scores.groupBy("symbol").agg(
        F.max("model_id").alias("model_id"),
        F.max("n_samples").cast("bigint").alias("n_samples"),
        F.avg("score").alias("mean_test_score"),
        F.stddev_pop("score").alias("std_test_score"))
