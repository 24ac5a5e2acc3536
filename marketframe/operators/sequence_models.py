"""Volume models that read several days in a row, one per symbol or one for all symbols.

A model is a row in the layout of the saved volume models.  Scoring runs the recurrent kernel over
whole sequences in NumPy.  The shared model is trained by all executors together: in each epoch every
task sums the gradient over its own samples, and the driver, which only sees these sums, takes a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import lstm_net
from marketframe.operators.samples import lagged_sequences, shuffle_key, split_of
from marketframe.session import cut_lineage

UNITS = 16
EPOCHS = 60
LEARNING_RATE = 0.03
DECAY = (0.9, 0.999)
BLOCK = 512  # samples whose gradient is taken at once, so that its arrays stay in cache
PREDICTIONS = "symbol string, trade_date date, model_id long, predicted_scaled double, " \
              "predicted_volume double"


def recent_days(featured: DataFrame, n_steps: int = 3) -> DataFrame:
    """``symbol, trade_date, x``: each row's features after those of the rows before, oldest first.

    The first ``n_steps - 1`` rows of a symbol have too few before them and are left out.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    features = F.array("vol_moving_avg", "adj_close_rolling_med")
    steps = [F.lag(features, k).over(days) for k in range(n_steps - 1, 0, -1)]
    return (featured.select("symbol", "trade_date", F.array(*steps, features).alias("x"),
                            F.row_number().over(days).alias("place"))
            .where(F.col("place") >= n_steps).drop("place"))


def span(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Width of a scaling range; a zero range counts as 1."""
    return np.where(high == low, 1.0, high - low)


def run_model(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled and unscaled volumes for sequences of shape (rows, steps, 2) by one saved model."""
    units = int(model["num_units"])
    params = lstm_net.LSTMParams(np.reshape(model["kernel"], (2, 4 * units)),
                                 np.reshape(model["recurrent_kernel"], (units, 4 * units)),
                                 np.asarray(model["bias"]), np.asarray(model["dense_kernel"]),
                                 model["dense_bias"])
    low, high = np.asarray(model["x_min"]), np.asarray(model["x_max"])
    scaled = lstm_net.predict(params, (x - low) / span(low, high))
    return scaled, scaled * float(span(model["y_min"], model["y_max"])) + model["y_min"]


def sequences_of(rows: pd.DataFrame) -> np.ndarray:
    """Column ``x``, flattened by Spark, as an array of shape (rows, steps, 2)."""
    return np.stack(rows["x"].to_numpy()).reshape(len(rows), -1, 2)


def predict_sequences(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Each sequence (``symbol, trade_date, x``) scored with its symbol's model.

    ``models`` holds at most one row per symbol.  A symbol's sequences, at most one a day, meet its
    model in one task; symbols without a model give nothing.
    """
    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or model.empty:
            return pd.DataFrame()
        scaled, volume = run_model(model.iloc[0].to_dict(), sequences_of(rows))
        return rows[["symbol", "trade_date"]].assign(
            model_id=model["model_id"].iloc[0], predicted_scaled=scaled, predicted_volume=volume)

    flat = sequences.select("symbol", "trade_date", F.flatten("x").alias("x"))
    return flat.groupBy("symbol").cogroup(models.groupBy("symbol")).applyInPandas(score, PREDICTIONS)


def split_sequences(featured: DataFrame, n_steps: int = 3) -> DataFrame:
    """``symbol, x`` (flat), ``y`` and ``split`` of every sequence, chosen as single-day samples are."""
    shuffled = Window.partitionBy("symbol").orderBy(shuffle_key())
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return lagged_sequences(featured, n_steps).select(
        "symbol", F.flatten("x").alias("x"), "y",
        split_of(F.row_number().over(shuffled), n).alias("split"))


def _scaling(train: DataFrame) -> dict:
    """Ranges of one standard deviation from the mean, over the days and targets of train samples."""
    def ends(name: str, value: F.Column) -> list[F.Column]:
        return [F.avg(value).alias(name), F.stddev_pop(value).alias(f"{name}_sd")]

    row = train.select("y", F.get("x", F.size("x") - 2).alias("a"),
                       F.get("x", F.size("x") - 1).alias("b")).agg(
        *ends("y", F.col("y")), *ends("a", F.col("a")), *ends("b", F.col("b"))).first()
    return {"x_min": [row["a"], row["b"]], "x_max": [row["a"] + row["a_sd"], row["b"] + row["b_sd"]],
            "y_min": row["y"], "y_max": row["y"] + row["y_sd"]}


def _packed(samples: DataFrame, scaling: dict) -> DataFrame:
    """Scaled samples in blocks of up to ``BLOCK``: ``split``, the steps' ``x`` and ``y`` as bytes.

    Made once and read in every epoch, which then has no rows to convert.
    """
    low, high = np.array(scaling["x_min"]), np.array(scaling["x_max"])
    y_low, y_span = scaling["y_min"], float(span(scaling["y_min"], scaling["y_max"]))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split, rows in batch.groupby("split"):
                x = (sequences_of(rows) - low) / span(low, high)
                y = (rows["y"].to_numpy() - y_low) / y_span
                cuts = range(0, len(y), BLOCK)
                yield pd.DataFrame({"split": split, "x": [x[k:k + BLOCK].tobytes() for k in cuts],
                                    "y": [y[k:k + BLOCK].tobytes() for k in cuts]})

    return cut_lineage(samples.select("split", "x", "y")
                       .mapInPandas(pack, "split string, x binary, y binary"))


def _epoch(blocks: DataFrame, params: lstm_net.LSTMParams) -> dict[str, tuple]:
    """Per split the number of samples, their squared error, and for train rows the gradient."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for split, x, y in zip(batch["split"], batch["x"], batch["y"], strict=True):
                y = np.frombuffer(y)
                x = np.frombuffer(x).reshape(len(y), -1, 2)
                if split == "train":
                    loss, grads = lstm_net.gradients(params, x, y)
                else:
                    loss, grads = float(np.mean((lstm_net.predict(params, x) - y) ** 2)), []
                part = len(y) * np.concatenate([[1.0, loss], *(g.ravel() for g in grads)])
                total[split] = total.get(split, 0.0) + part
        if total:
            yield pd.DataFrame({"split": list(total), "sums": [s.tolist() for s in total.values()]})

    parts = blocks.mapInPandas(run, "split string, sums array<double>").collect()
    return {split: np.sum(sorted(p["sums"] for p in parts if p["split"] == split), axis=0)
            for split in {p["split"] for p in parts}}


def fit_shared(samples: DataFrame, units: int = UNITS, epochs: int = EPOCHS,
               rate: float = LEARNING_RATE, seed: int = 42) -> tuple[dict, list[tuple]]:
    """Fit one LSTM on all train rows of ``samples``; returns the model and its losses by epoch.

    ``samples`` is a stored table as :func:`split_sequences` makes it, with a train row at least.
    Every epoch is one pass over it and one step of Adam; validation rows are only scored.
    """
    samples = samples.where("split != 'test'")
    scaling = _scaling(samples.where("split = 'train'"))
    blocks = _packed(samples, scaling)
    params = lstm_net.init_params(2, units, np.random.default_rng(seed))
    weights = np.concatenate([a.ravel() for a in params.arrays()])
    cuts = np.cumsum([a.size for a in params.arrays()])[:-1]
    shapes = [a.shape for a in params.arrays()]
    mean, square, losses = np.zeros_like(weights), np.zeros_like(weights), []
    for epoch in range(1, epochs + 1):
        sums = _epoch(blocks, params)
        n, loss, *gradient = sums["train"]
        val = sums.get("val")
        losses.append((epoch, loss / n, None if val is None else float(val[1] / val[0])))
        gradient = np.array(gradient) / n
        mean = DECAY[0] * mean + (1 - DECAY[0]) * gradient
        square = DECAY[1] * square + (1 - DECAY[1]) * gradient ** 2
        step = mean / (1 - DECAY[0] ** epoch) / (np.sqrt(square / (1 - DECAY[1] ** epoch)) + 1e-7)
        weights = weights - rate * step
        params = lstm_net.LSTMParams.from_arrays(
            [w.reshape(s) for w, s in zip(np.split(weights, cuts), shapes, strict=True)])
    model = {"num_units": units, "dropout": 0.0, "kernel": params.kernel.ravel().tolist(),
             "recurrent_kernel": params.recurrent.ravel().tolist(), "bias": params.bias.tolist(),
             "dense_kernel": params.dense.tolist(), "dense_bias": params.dense_bias, **scaling}
    return model, [(e, float(t), v) for e, t, v in losses]


def shared_errors(test: DataFrame, model: dict, baseline: float) -> DataFrame:
    """Per symbol, errors in shares of the shared model and of always predicting ``baseline``.

    Rounded to a thousandth of a share, since the order in which Spark adds rows may vary.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows[["symbol", "y"]].assign(predicted=run_model(model, sequences_of(rows))[1])

    def rmse(forecast: F.Column) -> F.Column:
        return F.round(F.sqrt(F.avg((forecast - F.col("y")) ** 2)), 3)

    return (test.select("symbol", "x", "y")
            .mapInPandas(score, "symbol string, y double, predicted double").groupBy("symbol")
            .agg(F.count("*").alias("n_test"), rmse(F.col("predicted")).alias("rmse"),
                 rmse(F.lit(baseline)).alias("baseline_rmse")))
