"""Feature-stage jobs and reports over rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.features import (
    featured_bars, featured_bars_partial, own_variants_diff)
from marketframe.operators.rolling import (
    moving_average, multi_window_features, rolling_median, rolling_median_approx)
from marketframe.plans.bars import (
    PROCESSED_BARS_CTES, ingest_to_stage, ingest_to_table, load_processed_bars)
from marketframe.schemas import FEATURED_BARS
from marketframe.session import new_work_dir
from marketframe.sources.stages import read_stage, write_stage, write_table


def features_to_table(featured: DataFrame, path: str) -> DataFrame:
    """Write featured bars to the new folder ``path`` as a plain table and read them back."""
    write_table(featured, path)
    return featured.sparkSession.read.schema(FEATURED_BARS).parquet(path)


def features_to_stage(processed: DataFrame, stage_dir: str) -> DataFrame:
    """Write the featured stage from processed bars and read it back."""
    write_stage(featured_bars(processed), stage_dir, clustered=True)
    return read_stage(processed.sparkSession, stage_dir, FEATURED_BARS)


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-row volume mean and median on every processed bar, complete rows only.

    Ingest commits the processed-bars stage first; the features are computed
    from that stage and written to their own stage, partitioned by symbol.
    """
    processed = ingest_to_stage(spark, base_dir, new_work_dir(spark, "processed_bars"))
    return features_to_stage(processed, new_work_dir(spark, "featured_bars"))


def build_features_partial(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partial-frame variant: rounded features, first 29 rows of a series dropped."""
    processed = ingest_to_table(spark, base_dir, new_work_dir(spark, "processed_bars"))
    return features_to_table(featured_bars_partial(processed),
                             new_work_dir(spark, "featured_bars_partial"))


def load_featured_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The featured-bars plan over the whole dataset, not yet written."""
    return featured_bars(load_processed_bars(spark, base_dir))


def rolling_median_approx_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 30-row median of volume over partial frames, every bar kept."""
    bars = load_processed_bars(spark, base_dir)
    return bars.select("symbol", "trade_date", "volume",
                       rolling_median_approx("volume").alias("vol_rolling_median"))


def adj_close_rolling_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-row exact median of adjusted close, every bar kept."""
    bars = load_processed_bars(spark, base_dir)
    return bars.select("symbol", "trade_date", "adj_close",
                       rolling_median("adj_close").alias("adj_close_rolling_med"))


def adj_close_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-row trailing mean of adjusted close, every bar kept."""
    bars = load_processed_bars(spark, base_dir)
    return bars.select("symbol", "trade_date",
                       moving_average("adj_close").alias("adj_close_moving_avg"))


def multi_window_volume_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume mean and median over 5, 10 and 30 rows, in one window pass."""
    bars = load_processed_bars(spark, base_dir).select("symbol", "trade_date", "volume")
    return multi_window_features(bars).drop("volume")


def features_variant_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the complete-frame and partial-frame features disagree."""
    return own_variants_diff(load_processed_bars(spark, base_dir))


def features_for_period(spark: SparkSession, base_dir: str,
                        start: str = "2020-01-01", end: str = "2020-12-31") -> DataFrame:
    """Featured rows dated in [start, end], with frames reaching before the range.

    Frames only look back: bars after the range are left out before the windows, those before it
    after them, so the first rows of the range see their full history.
    """
    bars = load_processed_bars(spark, base_dir).filter(
        F.col("trade_date") <= F.lit(end).cast("date"))
    return (featured_bars(bars)
            .filter(F.col("trade_date") >= F.lit(start).cast("date"))
            .select("symbol", "trade_date", "volume", "vol_moving_avg",
                    "adj_close_rolling_med"))


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the jobs above return.  Tests compare the jobs with it.


_FRAME = "OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {} PRECEDING AND CURRENT ROW)"
_F30 = _FRAME.format(29)

FEATURED_BARS_CTES = PROCESSED_BARS_CTES + f"""
, windowed AS (
    SELECT *,
           CASE WHEN count(volume) {_F30} = 30 THEN avg(volume) {_F30} END AS vol_moving_avg,
           CASE WHEN count(volume) {_F30} = 30
                THEN quantile_cont(volume, 0.5) {_F30} END AS adj_close_rolling_med
    FROM processed
), featured AS (
    SELECT * FROM windowed
    WHERE security_name IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
      AND volume IS NOT NULL AND vol_moving_avg IS NOT NULL
      AND adj_close_rolling_med IS NOT NULL
)"""

FEATURED_BARS_SQL = FEATURED_BARS_CTES + "\nSELECT * FROM featured"

PARTIAL_FEATURES_SQL = PROCESSED_BARS_CTES + f"""
, partial AS (
    SELECT symbol, security_name, trade_date, open, high, low, close, adj_close, volume,
           round(avg(volume) {_F30}) AS vol_moving_avg,
           round(quantile_cont(volume, 0.5) {_F30}) AS adj_close_rolling_med,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos
    FROM processed
)
SELECT * EXCLUDE (pos) FROM partial WHERE pos >= 30"""

ADJ_CLOSE_MEDIAN_SQL = PROCESSED_BARS_CTES + f"""
SELECT symbol, trade_date, adj_close,
       CASE WHEN count(adj_close) {_F30} = 30
            THEN quantile_cont(adj_close, 0.5) {_F30} END AS adj_close_rolling_med
FROM processed"""

ADJ_CLOSE_AVERAGE_SQL = PROCESSED_BARS_CTES + f"""
SELECT symbol, trade_date,
       CASE WHEN count(adj_close) {_F30} = 30
            THEN avg(adj_close) {_F30} END AS adj_close_moving_avg
FROM processed"""


def _multi_window_sql() -> str:
    cols = []
    for n in (5, 10, 30):
        frame = _FRAME.format(n - 1)
        cols.append(f"CASE WHEN count(volume) {frame} = {n} THEN avg(volume) {frame} END"
                    f" AS vol_avg_{n}")
        cols.append(f"CASE WHEN count(volume) {frame} = {n}"
                    f" THEN quantile_cont(volume, 0.5) {frame} END AS vol_med_{n}")
    return (PROCESSED_BARS_CTES + "\nSELECT symbol, trade_date, " + ", ".join(cols)
            + " FROM processed")


MULTI_WINDOW_SQL = _multi_window_sql()

FEATURES_FOR_PERIOD_SQL = FEATURED_BARS_CTES + """
SELECT symbol, trade_date, volume, vol_moving_avg, adj_close_rolling_med FROM featured
WHERE trade_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"""

VARIANT_DIFF_SQL = PROCESSED_BARS_CTES + f"""
, windowed AS (
    SELECT *,
           CASE WHEN count(volume) {_F30} = 30 THEN avg(volume) {_F30} END AS vol_moving_avg,
           CASE WHEN count(volume) {_F30} = 30
                THEN quantile_cont(volume, 0.5) {_F30} END AS adj_close_rolling_med,
           round(avg(volume) {_F30}) AS p_avg,
           round(quantile_cont(volume, 0.5) {_F30}) AS p_med,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos
    FROM processed
), a AS (
    SELECT symbol, trade_date, vol_moving_avg AS avg_a, adj_close_rolling_med AS med_a
    FROM windowed
    WHERE security_name IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
      AND volume IS NOT NULL AND vol_moving_avg IS NOT NULL
      AND adj_close_rolling_med IS NOT NULL
), b AS (
    SELECT symbol, trade_date, p_avg AS avg_b, p_med AS med_b FROM windowed WHERE pos >= 30
)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.trade_date, b.trade_date) AS trade_date,
       a.symbol IS NOT NULL AS in_a, b.symbol IS NOT NULL AS in_b,
       avg_a, avg_b, med_a, med_b
FROM a FULL OUTER JOIN b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
WHERE a.symbol IS NULL OR b.symbol IS NULL
   OR (CASE WHEN avg_a IS NOT NULL AND avg_b IS NOT NULL
            THEN abs(avg_a - avg_b) > 1e-9 * greatest(1.0, abs(avg_a))
            ELSE (avg_a IS NULL) <> (avg_b IS NULL) END)
   OR (CASE WHEN med_a IS NOT NULL AND med_b IS NOT NULL
            THEN abs(med_a - med_b) > 1e-9 * greatest(1.0, abs(med_a))
            ELSE (med_a IS NULL) <> (med_b IS NULL) END)"""
