"""Scoring and training on several days in a row, and the sorted history behind unusual days."""

import datetime as dt
import math
import random
from statistics import median

import numpy as np

from marketframe.operators import sequence_models
from marketframe.operators.unusual_days import SortedHistory
from marketframe.schemas import FEATURED_BARS, VOLUME_MODELS

DAY = dt.date(2026, 1, 5)


def plain_output(model, steps):
    """One sequence through the recurrent cell, written out unit by unit."""
    u = model["num_units"]
    h, c = [0.0] * u, [0.0] * u

    def s(x):
        return 1 / (1 + math.exp(-x))
    for step in steps:
        a = [(v - lo) / ((hi - lo) or 1) for v, lo, hi in zip(
            step, model["x_min"], model["x_max"], strict=True)]
        z = [a[0] * model["kernel"][j] + a[1] * model["kernel"][4 * u + j] + model["bias"][j]
             + sum(h[k] * model["recurrent_kernel"][4 * u * k + j] for k in range(u))
             for j in range(4 * u)]
        c = [s(z[u + m]) * c[m] + s(z[m]) * math.tanh(z[2 * u + m]) for m in range(u)]
        h = [s(z[3 * u + m]) * math.tanh(c[m]) for m in range(u)]
    return sum(x * y for x, y in zip(h, model["dense_kernel"], strict=True)) + model["dense_bias"]


def made_up_model(symbol, rng):
    u = 3
    values = {"model_id": 7, "symbol": symbol, "trained_at": dt.datetime(2026, 1, 1), "num_units": u,
              "dropout": 0.1, "dense_bias": 0.2, "x_min": [0.0, 5.0], "x_max": [9.0, 5.0],
              "y_min": 10.0, "y_max": 30.0}
    sizes = {"kernel": 8 * u, "recurrent_kernel": 4 * u * u, "bias": 4 * u, "dense_kernel": u}
    return values | {c: rng.normal(size=n).tolist() for c, n in sizes.items()}


def made_up_bars(spark, days):
    return spark.createDataFrame(
        [(s, "n", DAY + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0, 40 * i % 170 + 20,
          float(i * i % 11), float(i * 7 % 5)) for s, n in days.items() for i in range(n)],
        FEATURED_BARS)


def test_three_day_predictions(spark):
    featured = made_up_bars(spark, {"A": 9, "B": 2, "C": 5}).cache()
    model = made_up_model("A", np.random.default_rng(3))
    models = spark.createDataFrame([tuple(model[c] for c in VOLUME_MODELS.fieldNames())],
                                   VOLUME_MODELS)
    found = sequence_models.predict_sequences(sequence_models.recent_days(featured), models)
    rows = sorted(found.collect())
    assert [r["trade_date"] for r in rows] == [DAY + dt.timedelta(days=i) for i in range(2, 9)]
    for i, row in enumerate(rows):
        steps = [(float(k * k % 11), float(k * 7 % 5)) for k in range(i, i + 3)]
        want = plain_output(model, steps)
        assert abs(row["predicted_scaled"] - want) < 1e-9
        assert abs(row["predicted_volume"] - (want * 20 + 10)) < 1e-9
        assert (row["symbol"], row["model_id"]) == ("A", 7)


def test_shared_model_learns_from_all_tasks(spark):
    featured = made_up_bars(spark, {s: 60 for s in "ABCDE"})
    samples = sequence_models.split_sequences(featured).repartition(4, "symbol").cache()
    model, losses = sequence_models.fit_shared(samples, units=8, epochs=40)
    again, _ = sequence_models.fit_shared(samples.repartition(1), units=8, epochs=40)
    assert losses[-1][1] < 0.7 * losses[0][1] and losses[-1][2] < losses[0][2]
    assert np.allclose(model["kernel"], again["kernel"], atol=1e-6)  # as if one task held all rows
    errors = sequence_models.shared_errors(samples.where("split = 'test'"), model, 100.0).collect()
    assert {(r["symbol"], r["n_test"]) for r in errors} == {(s, 12) for s in "ABCDE"}
    assert sum(r["rmse"] ** 2 for r in errors) < sum(r["baseline_rmse"] ** 2 for r in errors)


def test_sorted_history_keeps_medians():
    rng = random.Random(4)
    past, values = SortedHistory(20), []
    for _ in range(400):
        values.append(rng.choice([rng.randint(-5, 5), rng.randint(0, 10**6)]))
        past.add(values[-1])
        held = values[-20:]
        assert past.median() == median(held)
        assert past.deviation() == median(abs(v - median(held)) for v in held)


def test_sequences_are_packed_once_for_all_epochs(spark):
    rows = [("train" if k % 3 else "val", [float(k + j) for j in range(6)], float(k))
            for k in range(1600)]
    samples = spark.createDataFrame(rows, "split string, x array<double>, y double")
    scaling = {"x_min": [0.0, 0.0], "x_max": [2.0, 2.0], "y_min": 0.0, "y_max": 4.0}
    blocks = sequence_models._packed(samples, scaling).collect()
    assert all(0 < len(b["y"]) <= 8 * sequence_models.BLOCK for b in blocks)
    found = sorted((b["split"], y * 4, *(x * 2)) for b in blocks for y, x in zip(
        np.frombuffer(b["y"]), np.frombuffer(b["x"]).reshape(-1, 6), strict=True))
    assert found == sorted((split, y, *x) for split, x, y in rows)
