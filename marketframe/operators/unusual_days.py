"""Days on which a symbol traded far more than in the year before."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame

HISTORY = 250
MIN_HISTORY = 30
TIMES = 10


class SortedHistory:
    """The last values of a series, kept in order, so medians need no sort."""

    def __init__(self, size: int) -> None:
        self.size, self.values, self.sorted = size, deque(), []

    def add(self, value: int) -> None:
        """Add a value; the oldest one leaves a full history."""
        if len(self.values) == self.size:
            del self.sorted[bisect_left(self.sorted, self.values.popleft())]
        self.values.append(value)
        insort(self.sorted, value)

    def median(self) -> float:
        n = len(self.sorted)
        return (self.sorted[(n - 1) // 2] + self.sorted[n // 2]) / 2

    def distance(self, centre: float, rank: int) -> float:
        """The ``rank``-th smallest (from 0) distance of a value from ``centre``.

        The nearest ``rank + 1`` values are neighbours in order, so a binary search for the first of
        them is enough.
        """
        low, high = 0, len(self.sorted) - rank - 1
        while low < high:
            middle = (low + high) // 2
            if centre - self.sorted[middle] > self.sorted[middle + rank + 1] - centre:
                low = middle + 1
            else:
                high = middle
        return max(centre - self.sorted[low], self.sorted[low + rank] - centre)

    def deviation(self) -> float:
        """The median distance of the values from their median."""
        n, centre = len(self.sorted), self.median()
        return (self.distance(centre, (n - 1) // 2) + self.distance(centre, n // 2)) / 2


def unusual_volume_days(bars: DataFrame, history: int = HISTORY, least: int = MIN_HISTORY,
                        times: float = TIMES) -> DataFrame:
    """Bars whose volume is over the median of the bars before by ``times`` their median deviation.

    ``history`` bars before count, or all if there are fewer; with under ``least`` nothing is
    reported.  Bars without a volume are left out first.  One task holds one symbol's days.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        past, found = SortedHistory(history), []
        for day, volume in rows.sort_values("trade_date")[["trade_date", "volume"]].itertuples(
                index=False, name=None):
            n = len(past.values)
            if n >= least and volume > past.median():
                median, deviation = past.median(), past.deviation()
                if volume > median + times * deviation:
                    found.append((rows["symbol"].iloc[0], day, volume, n, median, deviation))
            past.add(volume)
        return pd.DataFrame(found, columns=["symbol", "trade_date", "volume", "n_history",
                                            "median_volume", "mad_volume"])

    return (bars.where("volume IS NOT NULL").select("symbol", "trade_date", "volume")
            .groupBy("symbol").applyInPandas(find, "symbol string, trade_date date, volume long, "
                                                   "n_history long, median_volume double, "
                                                   "mad_volume double"))
