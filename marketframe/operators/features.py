"""The feature stage: rolling volume features on processed bars.

Two variants exist and do not compute the same values:

* complete frames (default): 30-row mean and exact median of volume, NULL
  unless all 30 volumes are present; then every row with any NULL is dropped,
  which also drops all rows of symbols without a security name.
* partial frames: short leading frames accepted, NULLs skipped, both features
  rounded half away from zero, and the first 29 rows of each series dropped by
  position whatever they hold.

The median column keeps its historical name ``adj_close_rolling_med`` but is
computed over volume by default, as the stage has always done;
``median_of='adj_close'`` gives the median its name promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.rolling import mean_value, median_value, recent_values, row_index
from marketframe.schemas import FEATURED_COLUMNS

WINDOW = 30


def add_features(bars: DataFrame, n: int = WINDOW, min_periods: int | None = None,
                 median_of: str = "volume", round_to: int | None = None) -> DataFrame:
    """Add ``vol_moving_avg`` and ``adj_close_rolling_med`` to every bar."""
    need = n if min_periods is None else min_periods
    recent = {c: f"_recent_{c}" for c in ("volume", median_of)}
    framed = bars.select("*", *[recent_values(c, n).alias(name) for c, name in recent.items()])
    avg = mean_value(F.col(recent["volume"]), need)
    med = median_value(F.col(recent[median_of]), need)
    if round_to is not None:
        avg, med = F.round(avg, round_to), F.round(med, round_to)
    return framed.select(*bars.columns, avg.alias("vol_moving_avg"),
                         med.alias("adj_close_rolling_med"))


def featured_bars(bars: DataFrame, n: int = WINDOW, median_of: str = "volume") -> DataFrame:
    """Complete-frame features, keeping only rows without any NULL.

    Dropped rows still serve as members of their neighbours' frames, because
    the filter runs after the windows.  A clean series of ``k`` rows keeps
    ``k - n + 1`` rows.
    """
    return (add_features(bars, n, median_of=median_of)
            .na.drop("any", subset=FEATURED_COLUMNS)
            .select(FEATURED_COLUMNS))


def featured_bars_partial(bars: DataFrame, n: int = WINDOW) -> DataFrame:
    """Partial-frame, rounded features; drops the first ``n - 1`` rows by position."""
    return (add_features(bars, n, min_periods=1, round_to=0)
            .withColumn("_row", row_index())
            .filter(F.col("_row") >= n)
            .select(FEATURED_COLUMNS))


def variant_diff(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Rows where two feature variants disagree, matched on (symbol, trade_date).

    A row differs when one side lacks it or a feature differs: NULL equals
    NULL, and numbers differ when ``|a - b| > rel_tol * max(1, |a|)``.
    """
    left = a.select("symbol", "trade_date", F.lit(True).alias("in_a"),
                    F.col("vol_moving_avg").alias("avg_a"),
                    F.col("adj_close_rolling_med").alias("med_a"))
    right = b.select("symbol", "trade_date", F.lit(True).alias("in_b"),
                     F.col("vol_moving_avg").alias("avg_b"),
                     F.col("adj_close_rolling_med").alias("med_b"))
    return _differing(left.join(right, ["symbol", "trade_date"], "full_outer"), rel_tol)


def own_variants_diff(bars: DataFrame, n: int = WINDOW, rel_tol: float = 1e-9) -> DataFrame:
    """:func:`variant_diff` of the complete-frame and the partial-frame features of ``bars``.

    Both variants come from the same rows, so one pass of windows gives them without a join.
    """
    whole = add_features(bars, n).withColumnsRenamed(
        {"vol_moving_avg": "avg_a", "adj_close_rolling_med": "med_a"})
    both = add_features(whole, n, min_periods=1, round_to=0).withColumn("_row", row_index())
    needed = [c for c in FEATURED_COLUMNS if c in bars.columns] + ["avg_a", "med_a"]
    in_a = F.forall(F.array(*[F.col(c).isNotNull() for c in needed]), lambda present: present)
    in_b = F.col("_row") >= n
    values = {"avg_a": (in_a, "avg_a"), "med_a": (in_a, "med_a"),
              "avg_b": (in_b, "vol_moving_avg"), "med_b": (in_b, "adj_close_rolling_med")}
    return _differing(both.filter(in_a | in_b).select(
        "symbol", "trade_date", in_a.alias("in_a"), in_b.alias("in_b"),
        *[F.when(there, F.col(c)).alias(name) for name, (there, c) in values.items()]), rel_tol)


def _differing(joined: DataFrame, rel_tol: float) -> DataFrame:
    def differs(x, y):
        both = x.isNotNull() & y.isNotNull()
        gap = F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(x))
        return F.when(both, gap).otherwise(x.isNull() != y.isNull())

    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    keep = (~in_a | ~in_b | differs(F.col("avg_a"), F.col("avg_b"))
            | differs(F.col("med_a"), F.col("med_b")))
    return joined.filter(keep).select("symbol", "trade_date", in_a.alias("in_a"),
                                      in_b.alias("in_b"), "avg_a", "avg_b",
                                      "med_a", "med_b")
