"""Training samples from featured bars: scaling, sequences, splits and folds.

Everything is a window over one symbol's featured rows, all sharing the same
partitioning, so a single exchange feeds the scalers, the lags and the
split order.  A symbol's featured rows are bounded by its trading days.

The split is repeatable: rows are ordered by an MD5 digest of the seed, the
symbol and the date, which does not depend on partitioning, task order or
retries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.lstm import scale

SCALED_COLUMNS = ["vol_moving_avg", "adj_close_rolling_med", "volume"]
SEED = 42


def fit_ranges(featured: DataFrame) -> DataFrame:
    """Per symbol and column, the minimum and maximum over its featured rows."""
    aggs = []
    for c in SCALED_COLUMNS:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}_max")]
    wide = featured.groupBy("symbol").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_min").alias("data_min"),
                 F.col(f"{c}_max").alias("data_max")) for c in SCALED_COLUMNS]))
    return wide.select("symbol", stacked.alias("r")).select("symbol", "r.*")


def _whole_series() -> Window:
    return Window.partitionBy("symbol")


def scaled_columns(df: DataFrame) -> DataFrame:
    """Add ``<c>_scaled`` for the two features and volume, per symbol's range.

    The ranges are window aggregates over the whole series, so no join back
    is needed; a zero range counts as 1 and nothing is clipped.
    """
    series = _whole_series()
    cols = []
    for c in SCALED_COLUMNS:
        v = F.col(c).cast("double")
        cols.append(scale(v, F.min(v).over(series), F.max(v).over(series)).alias(f"{c}_scaled"))
    return df.select("*", *cols)


def split_sizes(n: Column) -> tuple[Column, Column, Column]:
    """(n_train, n_val, n_test) for ``n`` samples: test ceil(n/5), val ceil(rest/4)."""
    n_test = F.floor((n * 2 + 9) / 10)
    n_val = F.floor((n - n_test + 3) / 4)
    return n - n_test - n_val, n_val, n_test


def split_of(rank: Column, n: Column) -> Column:
    """The split of the sample at ``rank`` (from 1) of ``n`` in shuffled order."""
    _, n_val, n_test = split_sizes(n)
    return (F.when(rank <= n_test, F.lit("test"))
            .when(rank <= n_test + n_val, F.lit("val"))
            .otherwise(F.lit("train")))


def shuffle_key(seed: int = SEED) -> Column:
    """Pseudo-random but fixed order of a symbol's rows."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("symbol"),
                             F.col("trade_date").cast("string")))


def one_step_samples(featured: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Scaled one-step samples with their split and fold.

    Every featured row but a symbol's first is a sample: ``x`` is the previous
    row's two scaled features, ``y`` the row's scaled volume.  In the seeded
    order, the first ``n_test`` samples are 'test', the next ``n_val`` 'val'
    and the rest 'train'; train rows are cut into ``folds`` contiguous folds,
    larger folds first.  Scaler ranges are returned alongside as columns.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    values = {c: F.col(c).cast("double") for c in SCALED_COLUMNS}
    samples = featured.select(
        "symbol", "trade_date", values["volume"].alias("volume"),
        F.lag(values["vol_moving_avg"]).over(by_date).alias("v0"),
        F.lag(values["adj_close_rolling_med"]).over(by_date).alias("v1"),
        F.row_number().over(by_date).alias("pos"),
        (F.count(F.lit(1)).over(_whole_series()) - 1).alias("n"),
        *[bound(values[c]).over(_whole_series()).alias(f"{c}_{b}")
          for c in SCALED_COLUMNS for b, bound in (("min", F.min), ("max", F.max))]
    ).filter(F.col("pos") > 1)
    shuffled = Window.partitionBy("symbol").orderBy(shuffle_key(seed))
    ranked = samples.withColumn("rank", F.row_number().over(shuffled))
    n_train, n_val, n_test = split_sizes(F.col("n"))
    split = split_of(F.col("rank"), F.col("n"))
    train_pos = F.col("rank") - n_test - n_val - 1
    return _scaled_samples(
        ranked, split, F.when(split == "train", _fold_of(train_pos, n_train, folds)))


def dated_samples(featured: DataFrame, folds: int = 3) -> DataFrame:
    """As :func:`one_step_samples`, but nothing about train rows depends on later ones.

    The earliest samples are 'train', the next 'val' and the latest 'test'.  Scaler ranges span the
    featured rows up to the last train date, and later values may lie outside them.
    """
    n_train, n_val, _ = split_sizes(F.col("n"))
    seen = F.col("rank") <= n_train
    split = (F.when(seen, "train").when(F.col("rank") <= n_train + n_val, "val")
             .otherwise("test"))
    return _samples_in_order(featured, seen, split, folds)


def samples_around(featured: DataFrame, folds: int, start: dt.date, end: dt.date) -> DataFrame:
    """As :func:`dated_samples`, but split at a date.

    Samples before ``start`` are 'train', those from then until before ``end`` 'test'.  Symbols
    without a test sample are left out.
    """
    seen = F.col("trade_date") < F.lit(start)
    split = F.when(seen, "train").otherwise("test")
    known = featured.where(F.col("trade_date") < F.lit(end))
    samples = _samples_in_order(known, seen, split, folds)
    return (samples.withColumn("n_test", F.count_if(F.col("split") == "test").over(_whole_series()))
            .where("n_test > 0").drop("n_test"))


def _samples_in_order(featured: DataFrame, seen: Column, split: Column, folds: int) -> DataFrame:
    """Samples scaled by the featured rows that are ``seen``, which are a symbol's earliest.

    ``seen`` and ``split`` may use ``trade_date``, the sample's ``rank`` by date (from 1; 0 is the
    first featured row, which is no sample) and the number ``n`` of samples.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    values = {c: F.col(c).cast("double") for c in SCALED_COLUMNS}
    rows = featured.select(
        "symbol", "trade_date", *[v.alias(c) for c, v in values.items()],
        F.lag(values["vol_moving_avg"]).over(by_date).alias("v0"),
        F.lag(values["adj_close_rolling_med"]).over(by_date).alias("v1"),
        (F.row_number().over(by_date) - 1).alias("rank"),
        (F.count(F.lit(1)).over(_whole_series()) - 1).alias("n"))
    rows = rows.select("*", *[
        bound(F.when(seen, F.col(c))).over(_whole_series()).alias(f"{c}_{b}")
        for c in SCALED_COLUMNS for b, bound in (("min", F.min), ("max", F.max))])

    n_train = F.count_if(seen).over(_whole_series())
    return _scaled_samples(rows.filter("rank > 0"), split,
                           F.when(seen, _fold_of(F.col("rank") - 1, n_train, folds)))


def _scaled_samples(rows: DataFrame, split: Column, fold: Column) -> DataFrame:
    """Samples from rows with volume, the previous row's features ``v0`` and ``v1``, and ranges."""
    def scaled(value: str, column: str) -> Column:
        return scale(F.col(value), F.col(f"{column}_min"), F.col(f"{column}_max"))

    return rows.select(
        "symbol", "trade_date",
        F.array(F.array(scaled("v0", "vol_moving_avg"),
                        scaled("v1", "adj_close_rolling_med"))).alias("x"),
        scaled("volume", "volume").alias("y"), split.alias("split"),
        fold.cast("bigint").alias("fold"),
        *[f"{c}_{b}" for c in SCALED_COLUMNS for b in ("min", "max")])


def _fold_of(pos: Column, t: Column, k: int) -> Column:
    """Fold of the 0-based position ``pos`` among ``t`` rows cut into ``k`` folds.

    The first ``t mod k`` folds hold one extra row.
    """
    small = F.floor(t / k)
    extra = t - small * k
    big_rows = extra * (small + 1)
    return F.when(pos < big_rows, F.floor(pos / (small + 1))).otherwise(
        extra + F.floor((pos - big_rows) / F.greatest(small, F.lit(1))))


def lagged_sequences(featured: DataFrame, n_steps: int = 3) -> DataFrame:
    """``x`` = the ``n_steps`` previous rows' features, oldest first; ``y`` = volume."""
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    steps = [F.array(F.lag("vol_moving_avg", k).over(by_date),
                     F.lag("adj_close_rolling_med", k).over(by_date))
             for k in range(n_steps, 0, -1)]
    return (featured.select("symbol", "trade_date", F.array(*steps).alias("x"),
                            F.col("volume").cast("double").alias("y"),
                            F.row_number().over(by_date).alias("pos"))
            .filter(F.col("pos") > n_steps).drop("pos"))


def sample_sizes(featured: DataFrame, folds: int = 3) -> DataFrame:
    """Per symbol: featured rows, samples, split sizes and the fold sizes."""
    counts = featured.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n_featured"))
    n = F.col("n_featured") - 1
    n_train, n_val, n_test = split_sizes(n)
    sized = counts.select("symbol", "n_featured", n.alias("n_samples"),
                          n_train.cast("bigint").alias("n_train"),
                          n_val.cast("bigint").alias("n_val"),
                          n_test.cast("bigint").alias("n_test"))
    t = F.col("n_train")
    fold_cols = [(F.floor(t / folds) + F.when(t % folds > k, 1).otherwise(0))
                 .cast("bigint").alias(f"fold_{k}") for k in range(folds)]
    return sized.select("*", *fold_cols)
