"""Days on which a series changes its level lastingly, by dynamic programming over all splits."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors import nothing of this library: the search is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_DAYS = 7


def cheapest_split(y: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the runs of the cheapest split of a series begin.

    A split costs the squared distances of all values from their run's mean,
    and for each run after the first ``2 v ln n``, where the noise v is half
    the mean squared change from one value to the next. Runs have ``least``
    values or more. Of equally cheap splits the one with fewest runs wins,
    then the one whose first differing run begins earliest. From the last
    value back, the cheapest split of each remainder is found from those of
    the shorter ones.
    """
    n = len(y)
    if n < 2 * least:
        return [0]
    y = y - y.mean()
    sums, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    price = np.mean(np.diff(y) ** 2) * np.log(n)
    # Costs closer than this are equal but for rounding.
    close = 1e-9 * max(1.0, squares[-1])
    cost, runs, after = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[n] = -price
    for t in range(n - least, -1, -1):
        ends = np.arange(t + least, n + 1)
        total = squares[ends] - squares[t] - (sums[ends] - sums[t]) ** 2 / (ends - t) + price + cost[ends]
        equal = np.flatnonzero(total <= total.min() + close)
        best = equal[runs[ends[equal]].argmin()]
        cost[t], runs[t], after[t] = total[best], runs[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def series_breaks(series: DataFrame, key: str = "route", date: str = "service_date", value: str = "passengers", least: int = LEAST_DAYS) -> DataFrame:
    """One row per run of steady level: the key, ``start_date``, ``end_date``, ``days`` and ``mean_passengers``.

    Days missing between a series' first and last count as 0. A group holds
    the days of one series.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        day = days["_day"].to_numpy()
        y = np.zeros(int(day.max() - day.min()) + 1)
        y[day - day.min()] = days["_value"]
        starts = np.array(cheapest_split(y, least))
        ends = np.append(starts[1:], len(y))
        means = [y[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({key: days[key].iloc[0], "_from": starts + day.min(), "_to": ends - 1 + day.min(), "mean_passengers": means})

    observed = series.filter(F.col(date).isNotNull()).select(
        key, F.unix_date(date).alias("_day"), F.coalesce(value, F.lit(0)).cast("double").alias("_value")
    )
    found = observed.groupBy(key).applyInPandas(split, f"{key} string, _from int, _to int, mean_passengers double")
    return found.select(
        key,
        F.date_from_unix_date("_from").alias("start_date"),
        F.date_from_unix_date("_to").alias("end_date"),
        (F.col("_to") - F.col("_from") + 1).cast("int").alias("days"),
        "mean_passengers",
    )
