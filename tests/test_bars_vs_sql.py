"""Bar and feature jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from marketframe.plans import bars, features
from tests.conftest import assert_same_rows, duck_for, scale_dir

CASES = [
    ("ingest_bars", bars.ingest_bars, bars.PROCESSED_BARS_SQL, ["symbol", "trade_date"]),
    ("ingest_raw", bars.ingest_bars_raw_directory, bars.PROCESSED_BARS_RAW_DIRECTORY_SQL,
     ["symbol", "trade_date"]),
    ("listed_only", bars.ingest_bars_strict, bars.LISTED_BARS_SQL, ["symbol", "trade_date"]),
    ("directory", bars.clean_symbol_directory, bars.CLEAN_DIRECTORY_SQL, ["symbol"]),
    ("name_changes", bars.directory_name_changes, bars.NAME_CHANGES_SQL, ["row_no"]),
    ("unmatched", bars.unmatched_bar_symbols, bars.UNMATCHED_SYMBOLS_SQL, ["symbol"]),
    ("listed_without_bars", bars.directory_symbols_without_bars, bars.LISTED_WITHOUT_BARS_SQL,
     ["symbol"]),
    ("invalid_lines", bars.validate_bar_lines, bars.INVALID_LINES_SQL, ["file_path", "line_no"]),
    ("manifest", bars.delivery_manifest, bars.DELIVERY_MANIFEST_SQL, ["file_path"]),
    ("out_of_order", bars.out_of_order_bar_lines, bars.OUT_OF_ORDER_SQL, ["file_path", "line_no"]),
    ("restatements", bars.bar_restatements, bars.RESTATEMENTS_SQL, ["symbol", "trade_date"]),
    ("row_index", bars.bar_row_index, bars.ROW_INDEX_SQL, ["symbol", "trade_date"]),
    ("slice", bars.slice_bars, bars.SLICE_BARS_SQL, ["symbol", "trade_date"]),
    ("unusual_days", bars.unusual_volume_days, bars.UNUSUAL_DAYS_SQL, ["symbol", "trade_date"]),
    ("gaps", bars.bar_trading_day_gaps, bars.TRADING_DAY_GAPS_SQL, ["symbol"]),
    ("features", features.build_features, features.FEATURED_BARS_SQL, ["symbol", "trade_date"]),
    ("features_partial", features.build_features_partial, features.PARTIAL_FEATURES_SQL,
     ["symbol", "trade_date"]),
    ("adj_median", features.adj_close_rolling_median, features.ADJ_CLOSE_MEDIAN_SQL,
     ["symbol", "trade_date"]),
    ("adj_average", features.adj_close_moving_average, features.ADJ_CLOSE_AVERAGE_SQL,
     ["symbol", "trade_date"]),
    ("multi_window", features.multi_window_volume_features, features.MULTI_WINDOW_SQL,
     ["symbol", "trade_date"]),
    ("variant_diff", features.features_variant_diff, features.VARIANT_DIFF_SQL,
     ["symbol", "trade_date"]),
    ("period", features.features_for_period, features.FEATURES_FOR_PERIOD_SQL,
     ["symbol", "trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql, keys):
    base = scale_dir(scale)
    expected = duck_for(base).execute(sql).fetchdf()
    assert_same_rows(job(spark, base), expected, keys)
