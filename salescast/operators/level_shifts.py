"""Lasting shifts of a series' level, told apart from single odd months.

A series is cut into segments so that the distances of its values to their
segment's median, plus a penalty for every cut, are smallest in total.  All
cuts are found exactly by dynamic programming over the ends of segments, for
many series at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.sources.shipping import ship_by_value

#: Months of a segment at least.
MIN_LENGTH = 6
#: The penalty of a cut in mean differences between neighbouring values.
PENALTY = 4.0
#: Totals equal to so many decimals tie.
DECIMALS = 9
#: Series that are cut together.
BATCH = 500

ship_by_value(sys.modules[__name__])


def segment_costs(values: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost and median of every segment ``[start, end)`` of each series (rows of ``values``)."""
    series, n = values.shape
    cost, median = np.full((2, series, n + 1, n + 1), np.inf)
    for start in range(n):
        for end in range(start + min_length, n + 1):
            part = values[:, start:end]
            median[:, start, end] = np.median(part, axis=1)
            cost[:, start, end] = np.abs(part - median[:, start, end, None]).sum(axis=1)
    return cost, median


def cut_points(cost: np.ndarray, penalty: float, min_length: int) -> list[int]:
    """Starts of the segments of one series with the smallest total.

    Among equal totals the fewest segments win, then the earliest last segment,
    then the earliest before it.
    """
    n = len(cost) - 1
    best = [np.where(np.arange(n + 1) > 0, cost[0], np.inf)]  # by number of segments: the least cost up to each end
    while (len(best) + 1) * min_length <= n:
        best.append((best[-1][:, None] + cost).min(axis=0))
    totals = np.round([row[n] + penalty * k for k, row in enumerate(best)], DECIMALS)
    segments = int(np.argmin(totals))
    starts, end, rest = [], n, 0.0
    for k in range(segments, 0, -1):
        start = int(np.flatnonzero(np.round(best[k - 1] + cost[:, end] + rest, DECIMALS) <= np.round(best[segments][n], DECIMALS))[0])
        rest, end = rest + cost[start, end], start
        starts.append(start)
    return [0, *reversed(starts)]


def _shifts(values: np.ndarray, min_length: int, penalty: float) -> list[list[tuple[int, float, float]]]:
    """Place of each cut, and the medians before and after it, for each row of ``values``."""
    found = []
    for at in range(0, len(values), BATCH):
        some = values[at:at + BATCH]
        cost, median = segment_costs(some, min_length)
        steps = np.abs(np.diff(some, axis=1)).mean(axis=1) if some.shape[1] > 1 else np.zeros(len(some))
        for i, step in enumerate(steps):
            starts = cut_points(cost[i], penalty * step, min_length) if some.shape[1] >= 2 * min_length else [0]
            levels = [median[i, a, b] for a, b in zip(starts, [*starts[1:], some.shape[1]], strict=True)]
            found.append([(start, before, after) for start, before, after in zip(starts[1:], levels[:-1], levels[1:], strict=True)])
    return found


def level_shifts(series: DataFrame, keys: list[str], value: str = "sales", min_length: int = MIN_LENGTH,
                 penalty: float = PENALTY) -> DataFrame:
    """``(*keys, t, level_before, level_after)``: one row per lasting shift.

    ``t`` is the first month of the new level; levels are medians.  Rows without a
    value are left out.  Series shorter than two segments have no shifts.
    """
    kind = "array<struct<place:int,level_before:double,level_after:double>>"

    @F.pandas_udf(kind)
    def shifts(values: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(values), index=values.index, dtype=object)
        for length, some in values.groupby(values.map(len)):  # series of one length are cut together
            found = _shifts(np.stack(some.to_list()).astype(float), min_length, penalty) if length else [[]] * len(some)
            for row, cuts in zip(some.index, found, strict=True):
                out[row] = [{"place": place, "level_before": before, "level_after": after} for place, before, after in cuts]
        return out

    point = F.struct("t", F.col(value).cast("double").alias("value"))
    whole = series.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("_points"))
    return (whole.select(*keys, "_points", F.explode(shifts(F.col("_points.value"))).alias("_cut"))
            .select(*keys, F.get("_points", F.col("_cut.place"))["t"].alias("t"), "_cut.level_before", "_cut.level_after"))
