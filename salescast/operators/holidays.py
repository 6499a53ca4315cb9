"""Seasonal indices with a holiday that moves through the calendar.

A fixed month has its own level; a holiday month in the lunar calendar falls
earlier every year and shifts sales between months.  The ratio of sales to trend
is split into the level of the calendar month and an effect of the part of the
month that lies in the holiday.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series, by_series_month

#: First days of Ramadan in Morocco, by announcement.
RAMADAN_STARTS = ("2021-04-14", "2022-04-03", "2023-03-23", "2024-03-12", "2025-03-02", "2026-02-19")
RAMADAN_DAYS = 30
#: Shares that differ by less are equal.
LEAST_SPREAD = 1e-9


def month_shares(starts: tuple[str, ...] = RAMADAN_STARTS, days: int = RAMADAN_DAYS) -> dict[tuple[int, int], float]:
    """Part of each (year, month) that lies in the holiday; months without it are absent."""
    shares: dict[tuple[int, int], float] = {}
    for start in starts:
        for day in (dt.date.fromisoformat(start) + dt.timedelta(n) for n in range(days)):
            month = (day.year, day.month)
            shares[month] = shares.get(month, 0.0) + 1
    return {month: n / calendar.monthrange(*month)[1] for month, n in shares.items()}


def holiday_share(year: str, month: str, shares: dict[tuple[int, int], float]) -> Column:
    """The share of the row's month, 0 where ``shares`` has none."""
    known = F.create_map(*[F.lit(x) for (y, m), share in shares.items() for x in (y * 100 + m, share)])
    return F.coalesce(F.try_element_at(known, F.col(year) * 100 + F.col(month)), F.lit(0.0))


def with_holiday_effect(df: DataFrame, keys: list[str], ratio: str = "ratio", share: str = "share") -> DataFrame:
    """Every row with its series' ``effect`` and the ``level`` of its calendar month.

    Least squares over the rows with a ratio.  The levels of months take up the
    means, so the effect is the slope of what is left of ratio and share within
    months; it is 0 when the share varies within no month.  ``level`` is null for
    months without ratios.
    """
    month, whole = by_series_month(keys), by_series(keys)
    scored = F.when(F.col(ratio).isNotNull(), F.col(share))
    centred = df.select("*", F.avg(ratio).over(month).alias("_ratio"), F.avg(scored).over(month).alias("_share"),
                        (F.max(scored).over(month) - F.min(scored).over(month)).alias("_spread"))
    # months whose share never changes tell nothing
    x = F.when(F.col(ratio).isNotNull() & (F.col("_spread") > LEAST_SPREAD), F.col(share) - F.col("_share"))
    slope = F.try_divide(F.sum(x * (F.col(ratio) - F.col("_ratio"))).over(whole), F.sum(x * x).over(whole))
    return (centred.withColumn("effect", F.coalesce(slope, F.lit(0.0)))
            .withColumn("level", F.col("_ratio") - F.col("effect") * F.col("_share")).drop("_ratio", "_share", "_spread"))
