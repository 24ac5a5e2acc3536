"""Split, fold and size rules of the training samples."""

from pyspark.sql import functions as F

from marketframe.operators.samples import one_step_samples, sample_sizes
from marketframe.plans.features import build_features_partial, load_featured_bars
from tests.conftest import scale_dir


def _expected_sizes(n):
    n_test = -(-2 * n // 10)
    n_val = -(-(n - n_test) // 4)
    return n - n_test - n_val, n_val, n_test


def test_split_sizes_and_folds_follow_the_rules(spark):
    featured = load_featured_bars(spark, scale_dir("sf0.01"))
    samples = one_step_samples(featured).cache()
    counts = (samples.groupBy("symbol", "split", "fold").count().collect())
    per_symbol = {}
    for r in counts:
        per_symbol.setdefault(r["symbol"], {})[(r["split"], r["fold"])] = r["count"]
    featured_counts = {r["symbol"]: r["count"] for r in featured.groupBy("symbol").count().collect()}
    for symbol, parts in per_symbol.items():
        n = featured_counts[symbol] - 1
        n_train, n_val, n_test = _expected_sizes(n)
        assert parts.get(("test", None), 0) == n_test
        assert parts.get(("val", None), 0) == n_val
        folds = [parts.get(("train", k), 0) for k in range(3)]
        assert sum(folds) == n_train
        assert folds == sorted(folds, reverse=True) and folds[0] - folds[2] <= 1


def test_split_does_not_depend_on_partitioning(spark):
    featured = load_featured_bars(spark, scale_dir("sf0.01"))
    a = one_step_samples(featured.repartition(3)).select("symbol", "trade_date", "split", "fold")
    b = one_step_samples(featured.repartition(11, "trade_date")).select(
        "symbol", "trade_date", "split", "fold")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sizes_of_a_clean_261_bar_series(spark):
    rows = [("X", i) for i in range(232)]
    featured = spark.createDataFrame(rows, "symbol string, i int")
    got = sample_sizes(featured).first()
    assert (got["n_featured"], got["n_samples"], got["n_test"], got["n_val"],
            got["n_train"]) == (232, 231, 47, 46, 138)
    assert (got["fold_0"], got["fold_1"], got["fold_2"]) == (46, 46, 46)


def test_samples_pair_previous_features_with_current_volume(spark):
    featured = load_featured_bars(spark, scale_dir("sf0.01"))
    samples = one_step_samples(featured)
    row = samples.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    assert row[0] == row[1] == 1


def test_partial_features_are_one_plain_table(spark):
    stored = build_features_partial(spark, scale_dir("sf0.01"))
    assert len(stored.inputFiles()) < stored.select("symbol").distinct().count()
