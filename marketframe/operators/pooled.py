"""One volume model for all symbols, which needs only the two feature values of a request."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.models import model_samples
from marketframe.operators.samples import shuffle_key, split_of


def pooled_samples(featured: DataFrame) -> DataFrame:
    """``symbol, x0, x1, volume, split``: the previous bar's features and the volume, unscaled."""
    shuffled = Window.partitionBy("symbol").orderBy(shuffle_key())
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    split = split_of(F.row_number().over(shuffled), n)
    return model_samples(featured).select(
        "symbol", "x0", "x1", F.col("volume").cast("double").alias("volume"), split.alias("split"))


def fit_pooled(train: DataFrame) -> PipelineModel:
    """Scaling and linear regression fitted on all rows of ``train``, which must hold some."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=["x0", "x1"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LinearRegression(labelCol="volume", predictionCol="predicted_volume", solver="normal"),
    ]).fit(train)


def pooled_errors(test: DataFrame, model: PipelineModel, baseline: float) -> DataFrame:
    """Per symbol, errors in shares of the model and of always predicting ``baseline``.

    Rounded to a thousandth of a share, since the order in which Spark adds rows may vary.
    """
    def rmse(forecast: Column) -> Column:
        error = forecast - F.col("volume")
        return F.round(F.sqrt(F.avg(error * error)), 3)

    return model.transform(test).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"), rmse(F.col("predicted_volume")).alias("rmse"),
        rmse(F.lit(baseline)).alias("baseline_rmse"))
