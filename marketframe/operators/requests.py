"""Prediction requests: two raw feature texts and a symbol in, a volume out.

Requests are scored in bulk with the saved models.  A bad request never fails
the job: it gets an ``error`` value ('bad_input' or 'no_model') instead.
Retries are identical rows and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numbers import parse_plain_decimal, round_half_away
from marketframe.operators.joins import (
    DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup_join)
from marketframe.operators.models import (
    MODEL_BROADCAST_ROWS, SERVING_COLUMNS, join_models, predicted_volume, with_scaled_output)

RESULT_COLUMNS = ["request_id", "symbol", "model_id", "predicted_volume", "error"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each request_id once; retries are copies of the same row.

    Copies are equal in every column, so a distinct over the columns scoring
    uses is a hash aggregate keyed by the whole row, combined map-side.
    """
    return requests.select("request_id", "sent_at", "symbol", "vol_moving_avg",
                           "adj_close_rolling_med").distinct()


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed values ``v0``, ``v1`` and ``bad_input``."""
    v0 = parse_plain_decimal(F.col("vol_moving_avg"))
    v1 = parse_plain_decimal(F.col("adj_close_rolling_med"))
    return (requests.select("*", v0.alias("v0"), v1.alias("v1"))
            .withColumn("bad_input", F.col("v0").isNull() | F.col("v1").isNull()))


def _finish(joined: DataFrame) -> DataFrame:
    """Error codes and predictions once a model (or none) is attached."""
    error = (F.when(F.col("bad_input"), F.lit("bad_input"))
             .when(F.col("model_id").isNull(), F.lit("no_model")))
    scored = with_scaled_output(joined.withColumn("error", error), F.col("v0"), F.col("v1"),
                                "_scaled", when=F.col("error").isNull())
    ok = F.col("error").isNull()
    volume = round_half_away(predicted_volume(F.col("_scaled")))
    return scored.select(
        "*",
        F.when(ok, F.col("model_id")).alias("served_model_id"),
        F.when(ok, volume).alias("predicted"))


def score_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Score distinct requests with each symbol's served model.

    Returns the result columns plus the parsed inputs and the model's scaler
    ranges, for reports that look inside a prediction.  The symbol is matched
    exactly, with case and spaces; a NULL symbol matches nothing.
    """
    return score_parsed(parse_requests(distinct_requests(requests)), served)


def score_parsed(parsed: DataFrame, served: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score already parsed, distinct requests (batch or streaming); ``keep`` names more columns."""
    joined = join_models(parsed, served.select(SERVING_COLUMNS), "left")
    return (_finish(joined)
            .select("request_id", "symbol", F.col("served_model_id").alias("model_id"),
                    F.col("predicted").alias("predicted_volume"), "error",
                    "v0", "v1", "x_min", "x_max", "sent_at", *keep))


def predict_volume(requests: DataFrame, served: DataFrame) -> DataFrame:
    return score_requests(requests, served).select(RESULT_COLUMNS)


def model_timelines(valid: DataFrame) -> DataFrame:
    """Per symbol its models by the time they were saved, as arrays to search in.

    ``saved`` lists ``trained_at, model_id`` in order; ``strides`` are the powers of two below its
    size, largest first.
    """
    saved = F.array_sort(F.collect_list(F.struct("trained_at", "model_id")))
    highest = F.floor(F.log2(F.size("saved"))).cast("int")
    return valid.groupBy("symbol").agg(saved.alias("saved")).withColumn(
        "strides", F.transform(F.sequence(highest, F.lit(0), F.lit(-1)),
                               lambda k: F.pow(F.lit(2), k).cast("int")))


def model_in_force(at: F.Column) -> F.Column:
    """``model_id`` of the last model in ``saved`` that was saved by ``at``; NULL if none was.

    A binary search: each stride is taken if the model it leads to was saved by then.
    """
    n_before = F.aggregate("strides", F.lit(0), lambda n, stride: F.when(
        F.get("saved", n + stride - 1)["trained_at"] <= at, n + stride).otherwise(n))
    return F.get("saved", n_before - 1)["model_id"]


def predict_volume_asof(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Score each request with the model in force when it was sent.

    Requests meet the saving times of their symbol's models, not the models, so any time costs a
    short search.  The weights are attached once the model is known.
    """
    few_models = fits_broadcast(valid.select("symbol"))
    timed = lookup_join(parse_requests(distinct_requests(requests)), model_timelines(valid),
                        "symbol", max_broadcast_rows=DEFAULT_BROADCAST_ROWS if few_models else 0)
    timed = timed.withColumn("model_id", model_in_force(F.col("sent_at")))
    joined = lookup_join(timed.drop("saved", "strides"),
                         valid.select(SERVING_COLUMNS).drop("symbol", "trained_at"), "model_id",
                         max_broadcast_rows=MODEL_BROADCAST_ROWS)
    return (_finish(joined)
            .select("request_id", "symbol", F.col("served_model_id").alias("model_id"),
                    F.col("predicted").alias("predicted_volume"), "error", "sent_at"))


def served_accuracy(answers: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol and day, how far the served volumes were from the one traded.

    An answer forecasts the first bar after the day it was asked for.  Answers are reduced to their
    number, mean and variance per day before they meet the bars, so a busy symbol costs the later
    steps no more than its days.  Answers without a later bar, or whose bar has no volume, are left
    out.
    """
    predicted = F.col("predicted_volume").cast("double")
    asked = answers.where("error IS NULL").groupBy(
        "symbol", F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("n_answers"), F.count(predicted).alias("n"),
        F.avg(predicted).alias("mean"), F.var_pop(predicted).alias("variance"))
    traded = bars.select("symbol", F.col("trade_date").alias("day"),
                         F.struct("trade_date", "volume").alias("bar"))
    # From the latest day back, the last bar seen is the next one; a day's own bar comes after it.
    backwards = (Window.partitionBy("symbol").orderBy(F.desc("day"), F.col("bar").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (asked.unionByName(traded, allowMissingColumns=True)
               .withColumn("bar", F.last("bar", ignorenulls=True).over(backwards))
               .where("n_answers IS NOT NULL AND bar.volume IS NOT NULL"))
    error = F.col("mean") - F.col("bar.volume")
    return matched.groupBy("symbol", F.col("bar.trade_date").alias("target_date")).agg(
        F.sum("n_answers").alias("n_requests"), F.first("bar.volume").alias("actual_volume"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean_predicted"),
        F.sqrt(F.sum(F.col("n") * (F.col("variance") + error * error)) / F.sum("n")).alias("rmse"))


def error_summary(results: DataFrame) -> DataFrame:
    """Requests per (symbol text as received, error); NULLs form their own groups."""
    return (results.groupBy("symbol", "error")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_requests")))


def prediction_summary(results: DataFrame) -> DataFrame:
    """Per symbol: served predictions and their mean, smallest and largest volume."""
    ok = results.filter(F.col("error").isNull())
    return ok.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_predictions"),
        F.avg(F.col("predicted_volume").cast("double")).alias("mean_predicted"),
        F.min("predicted_volume").alias("min_predicted"),
        F.max("predicted_volume").alias("max_predicted"))


def input_range_flags(scored: DataFrame) -> DataFrame:
    """Served predictions whose inputs lie outside the model's scaling range."""
    ok = scored.filter(F.col("error").isNull())
    vol_out = (F.col("v0") < F.get("x_min", 0)) | (F.col("v0") > F.get("x_max", 0))
    med_out = (F.col("v1") < F.get("x_min", 1)) | (F.col("v1") > F.get("x_max", 1))
    return (ok.select("request_id", "symbol", "model_id", vol_out.alias("vol_out"),
                      med_out.alias("med_out"))
            .filter(F.col("vol_out") | F.col("med_out")))
