"""Multiplicative seasonal indices from ratios to the least-squares trend.

The ratio of a month is repaired sales over the least-squares trend (null
where the trend is null or zero).  The mean ratio of each calendar month is
scaled so that a series' indices sum to twelve.  A calendar month absent
from the history has no index; the others still sum to twelve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series, by_series_month


def with_seasonal_ratio(df: DataFrame, value: str = "sales", trend: str = "trend_ols") -> DataFrame:
    tr = F.col(trend)
    return df.withColumn("ratio", F.when(tr.isNotNull() & (tr != 0), F.col(value) / tr))


def mean_seasonal_ratio(ratios: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of the non-null ratios per series and calendar month."""
    return (ratios.groupBy(*keys, "month")
            .agg(F.avg("ratio").alias("mean_ratio"), F.count("ratio").alias("n")))


def seasonal_indices(means: DataFrame, keys: list[str]) -> DataFrame:
    """Scale mean ratios to sum to 12 per series (null when the sum is 0 or null)."""
    total = F.sum("mean_ratio").over(by_series(keys))
    return means.withColumn("seasonal_index", _scaled(F.col("mean_ratio"), total))


def with_seasonal_indices(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row-level form: attach ``mean_ratio``, ``ratio_n``, ``seasonal_index``
    and ``month_row`` (1 on the first row of each calendar month) to every row."""
    wm = by_series_month(keys)
    first_of_month = F.row_number().over(wm.orderBy("t")) == 1
    out = (df.withColumn("mean_ratio", F.avg("ratio").over(wm))
           .withColumn("ratio_n", F.count("ratio").over(wm))
           .withColumn("month_row", F.when(first_of_month, F.lit(1)).otherwise(F.lit(0))))
    total = F.sum(F.when(F.col("month_row") == 1, F.col("mean_ratio"))).over(by_series(keys))
    return out.withColumn("seasonal_index", _scaled(F.col("mean_ratio"), total))


def _scaled(mean_ratio, total):
    return F.when(total.isNotNull() & (total != 0) & mean_ratio.isNotNull(),
                  mean_ratio * F.lit(12.0) / total)
