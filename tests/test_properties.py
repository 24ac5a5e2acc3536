"""Property tests: rolling statistics against pandas on random series."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketframe.operators.rolling import moving_average, rolling_median

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=values, n=st.integers(min_value=1, max_value=8), partial=st.booleans())
def test_rolling_mean_and_median_match_pandas(spark, series, n, partial):
    start = dt.date(2020, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), v) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, volume bigint")
    need = 1 if partial else n
    got = (df.select("trade_date",
                     moving_average("volume", n, min_periods=need).alias("avg"),
                     rolling_median("volume", n, min_periods=need).alias("med"))
           .orderBy("trade_date").toPandas())
    s = pd.Series([float("nan") if v is None else float(v) for v in series])
    want_avg = s.rolling(n, min_periods=need).mean()
    want_med = s.rolling(n, min_periods=need).median()
    for g, w in zip(got["avg"], want_avg):
        assert (pd.isna(g) and pd.isna(w)) or abs(g - w) <= 1e-9 * max(1.0, abs(w))
    for g, w in zip(got["med"], want_med):
        assert (pd.isna(g) and pd.isna(w)) or abs(g - w) <= 1e-9 * max(1.0, abs(w))
