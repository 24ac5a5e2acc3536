"""Operator rules on small rows built here, including odd rows."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.numbers import parse_plain_decimal, round_half_away
from marketframe.functions.symbols import normalize_directory_symbol, symbol_from_path
from marketframe.operators.bars import processed_bars
from marketframe.operators.directory import (
    UnknownSymbolsError, clean_directory, require_known_symbols, unmatched_symbols)
from marketframe.operators.experiments import best_runs, run_to_publish
from marketframe.operators.features import featured_bars, featured_bars_partial, variant_diff
from marketframe.operators.models import served_models
from marketframe.operators.requests import predict_volume, served_accuracy
from marketframe.operators.rolling import (
    mean_value, median_value, moving_average, recent_values, rolling_median, rolling_median_approx)
from marketframe.operators.samples import scaled_columns
from marketframe.schemas import (
    BAR_LINES, FEATURED_BARS, PREDICT_REQUESTS, PROCESSED_BARS, SYMBOL_META, VOLUME_MODELS)
from marketframe.sources.landed_csv import read_landed_csv
from marketframe.sources.stages import read_stage, write_stage

DAY = dt.date(2021, 1, 1)


def _series(spark, values, symbol="S"):
    rows = [(symbol, DAY + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, volume bigint")


def _column(df, expr):
    return [r["v"] for r in df.withColumn("v", expr).orderBy("symbol", "trade_date").collect()]


@pytest.mark.parametrize("n,means", [(2, [None, 15, 25, 35, 45]), (3, [None, None, 20, 30, 40])])
def test_linear_series_mean_and_median(spark, n, means):
    df = _series(spark, [10, 20, 30, 40, 50])
    assert _column(df, moving_average("volume", n)) == means
    assert _column(df, rolling_median("volume", n)) == means


def test_frames_of_three_over_an_uneven_series(spark):
    df = _series(spark, [3, 99, 6, 9, 30])
    assert _column(df, moving_average("volume", 3)) == [None, None, 36, 38, 15]
    assert _column(df, moving_average("volume", 3, min_periods=1)) == [3, 51, 36, 38, 15]
    assert _column(df, rolling_median("volume", 3)) == [None, None, 6, 9, 9]
    assert _column(df, rolling_median("volume", 3, min_periods=1)) == [3, 51, 6, 9, 9]
    assert _column(df, rolling_median_approx("volume", 3)) == [3, 3, 6, 9, 9]


def test_missing_volume_blanks_complete_frames_and_is_skipped_by_partial(spark):
    df = _series(spark, [10, None, 30, 40, 50])
    assert _column(df, moving_average("volume", 3)) == [None, None, None, None, 40]
    assert _column(df, moving_average("volume", 3, min_periods=1)) == [10, 10, 20, 35, 40]
    assert _column(df, rolling_median("volume", 3)) == [None, None, None, None, 40]


def test_interleaved_and_shuffled_symbols_give_the_same_values(spark):
    a = _series(spark, [3, 99, 6, 9, 30], "A")
    b = _series(spark, [10, 20, 30, 40, 50], "B")
    mixed = a.union(b).orderBy(F.rand(1)).repartition(3)
    got = {(r["symbol"], r["v"]) for r in mixed.withColumn(
        "v", rolling_median("volume", 3)).collect() if r["v"] is not None}
    assert got == {("A", 6.0), ("A", 9.0), ("B", 20.0), ("B", 30.0), ("B", 40.0)}


def test_approximate_median_stays_within_one_rank(spark):
    values = [5, 1, 9, 3, 7, 2, 8, 6, 4, 10, 15, 11]
    df = _series(spark, values)
    got = _column(df, rolling_median_approx("volume", 4))
    for i, g in enumerate(got):
        frame = sorted(values[max(0, i - 3):i + 1])
        mid = (len(frame) + 1) / 2
        ranks = [k + 1 for k, v in enumerate(frame) if v == g]
        assert any(abs(k - mid) <= 1 for k in ranks)


@pytest.mark.parametrize("min_periods", [1, 3, 4])
def test_statistics_of_recent_values_equal_their_windows(spark, min_periods):
    df = _series(spark, [None, 7, 3, None, None, None, None, 8, 8, 1, -5, 2**40 + 1, 6, 0])
    recent = df.withColumn("recent", recent_values("volume", 4))
    for value, window in ((mean_value, moving_average), (median_value, rolling_median)):
        assert (_column(recent, value(F.col("recent"), min_periods))
                == _column(df, window("volume", 4, min_periods)))


def _bars(spark, lengths, name="Name"):
    rows = []
    for symbol, n in lengths.items():
        for i in range(n):
            rows.append((symbol, name, DAY + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.5, 1.5,
                         100 + i))
    return spark.createDataFrame(rows, PROCESSED_BARS)


def test_clean_series_of_29_30_31_rows_keep_0_1_2(spark):
    featured = featured_bars(_bars(spark, {"A": 29, "B": 30, "C": 31}))
    counts = {r["symbol"]: r["count"] for r in featured.groupBy("symbol").count().collect()}
    assert counts == {"B": 1, "C": 2}
    partial = featured_bars_partial(_bars(spark, {"A": 29, "B": 30, "C": 31}))
    counts = {r["symbol"]: r["count"] for r in partial.groupBy("symbol").count().collect()}
    assert counts == {"B": 1, "C": 2}


def test_variant_diff_reports_missing_and_different_rows(spark):
    bars = _bars(spark, {"A": 31})
    diff = variant_diff(featured_bars(bars), featured_bars_partial(bars)).collect()
    assert diff == [] or all(r["in_a"] and r["in_b"] for r in diff)
    shifted = featured_bars(bars).withColumn("vol_moving_avg", F.col("vol_moving_avg") + 1)
    assert variant_diff(featured_bars(bars), shifted).count() == 2


def test_symbols_from_file_paths(spark):
    df = spark.createDataFrame([("landing/20260101/AB.C.csv",), ("landing/20260101/X#.csv",),
                                ("landing/20260101/A+.csv",), ("007.csv",),
                                ("d/X.csv.csv",)], "p string")
    got = [r[0] for r in df.select(symbol_from_path(F.col("p"))).collect()]
    assert got == ["AB.C", "X#", "A+", "007", "X.csv"]


def test_directory_symbols_are_normalized(spark):
    df = spark.createDataFrame([("AB$C",), ("AB.V",), ("A.VB.V",), ("ABV",)], "s string")
    got = [r[0] for r in df.select(normalize_directory_symbol(F.col("s"))).collect()]
    assert got == ["AB-C", "AB", "AB", "ABV"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, BAR_LINES)


def test_ingest_names_dedupes_and_keeps_latest_file(spark):
    t1, t2 = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 3)
    # Lines made up for the test: a copy, a padded date, a repeated date, month 13.
    rows = [
        ("landing/20260701/AB-P.csv", 1, "2026-06-01", 1.0, 1.0, 1.0, 1.0, 1.0, 100.0, t1),
        ("landing/20260701/AB-P.csv", 1, "2026-06-01", 1.0, 1.0, 1.0, 1.0, 1.0, 100.0, t1),
        ("landing/20260701/AB-P.csv", 2, " 2026-06-02 ", 1.0, 1.0, 1.0, 1.0, float("nan"),
         2.5, t1),
        ("landing/20260701/AB-P.csv", 3, "2026-06-02", 1.0, 1.0, 1.0, 1.0, 2.0, -2.5, t1),
        ("landing/20260701/AB-P.csv", 4, "2026-13-01", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, t1),
        ("landing/20260701/007.csv", 1, "2026-06-01", 1.0, 1.0, 1.0, 1.0, 1.0, float("nan"), t1),
        ("landing/20260703/007.csv", 1, "2026-06-05", 1.0, 1.0, 1.0, 1.0, 1.0, 7.0, t2),
    ]
    meta = spark.createDataFrame([
        (1, "AB$P", "Old name", "N", "N", 100, "N", None),
        (2, "AB$P", "New name", "N", "N", 100, "N", None),
    ], SYMBOL_META)
    bars = processed_bars(_lines(spark, rows), clean_directory(meta))
    got = {(r["symbol"], str(r["trade_date"])): r for r in bars.collect()}
    assert set(got) == {("AB-P", "2026-06-01"), ("AB-P", "2026-06-02"), ("007", "2026-06-05")}
    assert got[("AB-P", "2026-06-01")]["security_name"] == "New name"
    assert got[("AB-P", "2026-06-02")]["volume"] == -3 and got[("AB-P", "2026-06-02")]["adj_close"] == 2.0
    assert got[("007", "2026-06-05")]["security_name"] is None
    assert [r["symbol"] for r in unmatched_symbols(bars, clean_directory(meta)).collect()] == ["007"]
    with pytest.raises(UnknownSymbolsError):
        require_known_symbols(bars, clean_directory(meta))


def test_rounding_and_parsing(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in df.select(round_half_away(F.col("v"))).collect()] == [3, -3, None, None]
    texts = ["12", " 7.5 ", "-5", "1e6", "12,500", "0x1F", "abc", "", "NaN", "inf", None,
             "1" + "0" * 400, "1.", ".5"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_plain_decimal(F.col("t"))).collect()]
    assert got == [12.0, 7.5, -5.0, 1e6, None, None, None, None, None, None, None, None,
                   None, None]


def test_constant_column_scales_to_zero(spark):
    df = _bars(spark, {"A": 3}).withColumn("vol_moving_avg", F.lit(5.0)).withColumn(
        "adj_close_rolling_med", F.lit(1.0))
    got = [r["vol_moving_avg_scaled"] for r in scaled_columns(df).collect()]
    assert got == [0.0, 0.0, 0.0]


def _log(spark, rows):
    schema = ("run_seq bigint, symbol string, grid_id bigint, run_at timestamp, cv_folds bigint,"
              " batch_size bigint, dropout double, epochs bigint, learning_rate double,"
              " num_units bigint, mean_test_score double, std_test_score double")
    return spark.createDataFrame(rows, schema)


def test_publish_previous_run_of_a_one_run_symbol_gives_nothing(spark):
    log = _log(spark, [(1, "A", 1, None, 3, 128, 0.4, 50, 1e-4, 32, -0.1, 0.01)])
    assert run_to_publish(log, back=1).count() == 0
    assert run_to_publish(log, back=0).count() == 1


def test_best_run_ties_and_missing_scores(spark):
    log = _log(spark, [(1, "A", 1, None, 3, 1, 0.1, 1, 0.1, 1, -0.5, 0.0),
                       (2, "A", 1, None, 3, 1, 0.1, 1, 0.1, 1, -0.2, 0.0),
                       (3, "A", 1, None, 3, 1, 0.1, 1, 0.1, 1, -0.2, 0.0),
                       (4, "A", 1, None, 3, 1, 0.1, 1, 0.1, 1, None, 0.0),
                       (5, "B", 1, None, 3, 1, 0.1, 1, 0.1, 1, None, None)])
    got = {r["symbol"]: r["run_seq"] for r in best_runs(log).collect()}
    assert got == {"A": 2}


def _model(model_id, symbol, trained_at, u=1, kernel=None):
    kernel = kernel if kernel is not None else [0.1] * (8 * u)
    return (model_id, symbol, trained_at, u, 0.0, kernel, [0.0] * (4 * u * u), [0.0] * (4 * u),
            [1.0] * u, 0.5, [0.0, 0.0], [1.0, 1.0], 0.0, 1000.0)


def test_bad_requests_get_an_error_not_a_failure(spark):
    t = dt.datetime(2026, 1, 1)
    models = spark.createDataFrame([
        _model(1, "AAA", t), _model(2, "AAA", t),
        _model(3, "BBB", t, kernel=[float("nan")] * 8),
    ], VOLUME_MODELS)
    # Requests made up for the test, with malformed parameters.
    reqs = spark.createDataFrame([
        (1, t, t, "AAA", "abc", "1"), (2, t, t, "AAA", "", "1"), (3, t, t, "AAA", "NaN", "1"),
        (4, t, t, "AAA", "inf", "1"), (5, t, t, "ZZZ", "1", "1"), (6, t, t, "AAA", "0.5", "0.5"),
        (6, t, t, "AAA", "0.5", "0.5"), (7, t, t, "BBB", "1", "1"), (8, t, t, None, "1", "1"),
        (9, t, t, "aaa", "1", "1"),
    ], PREDICT_REQUESTS)
    served = served_models(models)
    assert [r["model_id"] for r in served.collect()] == [2]
    got = {r["request_id"]: r for r in predict_volume(reqs, served).collect()}
    assert len(got) == 9
    for rid in (1, 2, 3, 4):
        assert got[rid]["error"] == "bad_input" and got[rid]["predicted_volume"] is None
    for rid in (5, 7, 8, 9):
        assert got[rid]["error"] == "no_model" and got[rid]["model_id"] is None
    ok = got[6]
    z = 0.1 * 0.5 + 0.1 * 0.5
    s = 1 / (1 + math.exp(-z))
    expected = (s * math.tanh(s * math.tanh(z)) + 0.5) * 1000.0
    assert ok["error"] is None and ok["model_id"] == 2
    assert ok["predicted_volume"] == math.floor(expected + 0.5)


def test_stage_round_trip_keeps_symbols_as_text(spark):
    bars = _bars(spark, {"007": 2, "A.B": 1})
    path = tempfile.mkdtemp(prefix="stage-")
    write_stage(bars, path)
    back = read_stage(spark, path, PROCESSED_BARS)
    assert sorted({r["symbol"] for r in back.collect()}) == ["007", "A.B"]
    assert back.schema["symbol"].dataType == T.StringType()
    write_stage(_bars(spark, {"007": 1}), path)
    counts = {r["symbol"]: r["count"] for r in read_stage(spark, path, PROCESSED_BARS)
              .groupBy("symbol").count().collect()}
    assert counts == {"007": 1, "A.B": 1}


def test_landed_csv_files_read_as_bar_lines(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    files = {"20260701/X#.csv": header + "2026-06-01,1,2,0.5,1.5,1.5,100.0\n"
                                         "2026-06-02,1,2,0.5,1.5,1.5,200\n",
             "20260701/A+.csv": header + "2026-06-01,1,2,0.5,1.5,1.5,7\n",
             "20260701/007.csv": header}
    for name, text in files.items():
        os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    lines = read_landed_csv(spark, folder)
    bars = processed_bars(lines, spark.createDataFrame([], "symbol string, security_name string"))
    got = sorted((r["symbol"], str(r["trade_date"]), r["volume"]) for r in bars.collect())
    assert got == [("A+", "2026-06-01", 7), ("X#", "2026-06-01", 100), ("X#", "2026-06-02", 200)]
    numbers = sorted((r["line_no"], r["date_text"]) for r in lines.filter(
        F.col("file_path").endswith("X#.csv")).collect())
    assert numbers == [(1, "2026-06-01"), (2, "2026-06-02")]


def _land(files):
    """A landing folder with the given files; later ones get later time stamps."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, text in files:
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_landed_lines_keep_odd_fields_and_skip_other_files(spark):
    # Files made up for the test: CRLF, an empty line, missing values, a line cut off, an upload.
    folder = _land([
        ("landing/20260701/A+.csv", "h\r\n 2026-06-01,1,null,,NaN,1.5,100.0\r\n\r\nnull,2\r\n,3."),
        ("landing/20260702/B.csv.part", "h\n2026-06-01,1,1,1,1,1,1\n"),
        ("landing/20260702/C.csv", "h\n")])
    got = [tuple(r) for r in read_landed_csv(spark, folder).orderBy("line_no").collect()]
    path, day, none = "landing/20260701/A+.csv", dt.datetime(2026, 7, 1), None
    assert got == [(path, 1, " 2026-06-01", 1.0, none, none, none, 1.5, 100.0, day),
                   (path, 2, "null", 2.0, none, none, none, none, none, day),
                   (path, 3, none, 3.0, none, none, none, none, none, day)]


def test_an_older_delivery_copied_back_later_stays_old(spark):
    line = "h\n2026-06-01,1,1,1,1,{},1\n"
    folder = _land([("20260705/A.csv", line.format(5)), ("20260701/A.csv", line.format(1)),
                    ("20260709/A.csv", "h\n")])
    names = spark.createDataFrame([], "symbol string, security_name string")
    bars = processed_bars(read_landed_csv(spark, folder), names).collect()
    assert [r["adj_close"] for r in bars] == [5.0]


def test_pooled_model_learns_a_plain_rule_from_train_rows(spark):
    from marketframe.operators.pooled import fit_pooled, pooled_errors, pooled_samples
    rows = [(s, "n", DAY + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0, 3 * i + 3, float(i),
             float(i * i % 7)) for s in ("A", "B") for i in range(41)]
    samples = pooled_samples(spark.createDataFrame(rows, FEATURED_BARS))
    sizes = {(r["symbol"], r["split"]): r["count"]
             for r in samples.groupBy("symbol", "split").count().collect()}
    assert sizes == {(s, k): n for s in "AB" for k, n in [("train", 24), ("val", 8), ("test", 8)]}
    # Volume is three times the previous day's average plus 6.
    model = fit_pooled(samples.where("split = 'train'"))
    for r in pooled_errors(samples.where("split = 'test'"), model, 60.0).collect():
        assert r["n_test"] == 8 and r["rmse"] < 0.01 < r["baseline_rmse"]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_the_plain_join(spark, how):
    from marketframe.operators.joins import lookup_join
    # One symbol holds most rows (made up for the test), another has no match.
    fact = spark.createDataFrame(
        [("HOT", i) for i in range(3000)] + [("A", i) for i in range(20)]
        + [("NONE", i) for i in range(5)] + [(None, 1)], "symbol string, i int")
    dim = spark.createDataFrame([("HOT", 1.5), ("A", 2.5), ("B", 3.5)], "symbol string, w double")
    salted = lookup_join(fact, dim, "symbol", how, max_broadcast_rows=0)
    plain = fact.join(dim, "symbol", how)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_requests_score_the_same_without_broadcast(spark):
    from marketframe.operators import models as model_ops
    from marketframe.operators import requests as request_ops
    from marketframe.sources.tables import read_table
    from tests.conftest import scale_dir
    base = scale_dir("sf0.01")
    reqs = read_table(spark, base, "predict_requests")
    served = model_ops.served_models(read_table(spark, base, "volume_models"))
    normal = request_ops.predict_volume(reqs, served)
    limit = model_ops.MODEL_BROADCAST_ROWS
    model_ops.MODEL_BROADCAST_ROWS = 0
    try:
        salted = request_ops.predict_volume(reqs, served)
        assert salted.exceptAll(normal).count() == 0 and normal.exceptAll(salted).count() == 0
    finally:
        model_ops.MODEL_BROADCAST_ROWS = limit


def test_absurd_unit_counts_are_bad_shape_not_errors(spark):
    from marketframe.operators.models import with_validity
    t = dt.datetime(2026, 1, 1)
    # Artifacts made up for the test: unit counts that no saved weights can match.
    rows = [_model(1, "A", t), _model(2, "B", t), _model(3, "C", t)]
    df = spark.createDataFrame(rows, VOLUME_MODELS)
    df = df.withColumn("num_units", F.when(F.col("model_id") == 2, F.lit(2 ** 62))
                       .when(F.col("model_id") == 3, F.lit(-4)).otherwise(F.col("num_units")))
    got = {r["model_id"]: r["reason"] for r in with_validity(df).collect()}
    assert got == {1: None, 2: "bad_shape", 3: "bad_shape"}


def test_line_numbers_follow_the_file_when_it_spans_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="landing-split-")
    os.makedirs(os.path.join(folder, "20260701"))
    start = dt.date(2000, 1, 3)
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range(3000)]
    with open(os.path.join(folder, "20260701", "LONG.csv"), "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume\n")
        for i, day in enumerate(days):
            f.write(f"{day},1,2,0.5,1.5,1.5,{i}\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        scan = spark.read.option("header", True).option("recursiveFileLookup", True).csv(folder)
        assert scan.rdd.getNumPartitions() > 1
        lines = read_landed_csv(spark, folder)
        got = sorted((r["line_no"], r["date_text"], r["volume"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, day, float(i)) for i, day in enumerate(days)]


def test_tracking_table_refuses_a_null_column(spark):
    from marketframe.sources import tracking
    name = "tracking_not_null_check"
    tracking.create_tracking_table(spark, name, tempfile.mkdtemp(prefix="tracking-"))
    # A run made up for the test, with its score missing.
    run = spark.createDataFrame(
        [("20260101_10:00", 3, 128, 0.4, 50, 1e-4, 32, None, 0.1, "A", 1)],
        "experiment_datetime string, cv_folds bigint, batch_size bigint, dropout double,"
        " epochs bigint, learning_rate double, num_units bigint, mean_test_score double,"
        " std_test_score double, symbol string, run_seq bigint")
    with pytest.raises(Exception):
        tracking.append_runs(spark, name, run)
    assert tracking.scan_tracking_table(spark, name).count() == 0


def test_asof_scoring_uses_the_model_in_force_at_send_time(spark):
    from marketframe.operators.models import valid_models
    from marketframe.operators.requests import predict_volume_asof
    t0, t1 = dt.datetime(2026, 7, 1, 12), dt.datetime(2026, 7, 3, 9)
    models = spark.createDataFrame([_model(5, "AAA", t0), _model(9, "AAA", t0),
                                    _model(7, "AAA", t1)], VOLUME_MODELS)
    at = [dt.datetime(2026, 7, 1, 11), t0, dt.datetime(2026, 7, 2, 23), t1,
          dt.datetime(2026, 7, 20), dt.datetime(1970, 1, 1), dt.datetime(9999, 12, 31)]
    # Requests made up for the test, sent around two model saves and by wrong clocks.
    reqs = spark.createDataFrame([(i, ts, ts, "AAA", "0.5", "0.5") for i, ts in enumerate(at)],
                                 PREDICT_REQUESTS)
    got = {r["request_id"]: (r["model_id"], r["error"])
           for r in predict_volume_asof(reqs, valid_models(models)).collect()}
    assert got == {0: (None, "no_model"), 1: (9, None), 2: (9, None), 3: (7, None),
                   4: (7, None), 5: (None, "no_model"), 6: (7, None)}


def test_served_volumes_meet_the_next_traded_one(spark):
    day, at = dt.date, dt.datetime
    bars = spark.createDataFrame(
        [("A", day(2026, 1, 2), 100), ("A", day(2026, 1, 5), 200), ("A", day(2026, 1, 6), None),
         ("A", day(2026, 1, 7), 50), ("B", day(2026, 1, 2), 7)],
        "symbol string, trade_date date, volume long")
    asked = [("A", at(1970, 1, 1), 90, None), ("A", at(2026, 1, 2, 23), 210, None),
             ("A", at(2026, 1, 4), 170, None), ("A", at(2026, 1, 3), None, "bad_input"),
             ("A", at(2026, 1, 5), 1, None),  # the next bar has no volume
             ("A", at(9999, 12, 30), 1, None), ("B", at(2026, 1, 2), 1, None),
             ("b", at(2026, 1, 1), 1, None), (None, at(2026, 1, 1), None, "no_model")]
    answers = spark.createDataFrame(
        asked, "symbol string, sent_at timestamp, predicted_volume long, error string")
    found = {(r["symbol"], r["target_date"]): r for r in served_accuracy(answers, bars).collect()}
    assert set(found) == {("A", day(2026, 1, 2)), ("A", day(2026, 1, 5))}
    both = found["A", day(2026, 1, 5)]
    assert (both["n_requests"], both["actual_volume"], both["mean_predicted"]) == (2, 200, 190)
    assert both["rmse"] == pytest.approx(((10**2 + 30**2) / 2) ** 0.5)
    assert found["A", day(2026, 1, 2)]["rmse"] == 10
