"""Outlier detection and repair.

The rule: within each series, the ``k`` rows that lie furthest from the mean
of their calendar month (over all years) are outliers, whatever their size,
and are replaced by that month mean.  The mean includes the outlier itself
and is computed once from the raw values.  Deviations are ranked after
rounding to 6 decimals, so that mathematically equal deviations (a month
seen twice) tie and the earlier period wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series, by_series_month

RANK_DECIMALS = 6


def month_stats(series: DataFrame, keys: list[str], value: str = "sales") -> DataFrame:
    """Mean and sample standard deviation per series and calendar month."""
    return (series.groupBy(*keys, "month")
            .agg(F.avg(value).alias("month_mean"),
                 F.stddev_samp(value).alias("month_std"),
                 F.count(F.lit(1)).alias("n")))


def with_month_stats(series: DataFrame, keys: list[str], value: str = "sales") -> DataFrame:
    """Attach ``month_mean``, ``month_std`` and ``abs_deviation`` to every row."""
    w = by_series_month(keys)
    return (series
            .withColumn("month_mean", F.avg(value).over(w))
            .withColumn("month_std", F.stddev_samp(value).over(w))
            .withColumn("abs_deviation", F.abs(F.col(value) - F.col("month_mean"))))


def with_outlier_rank(df: DataFrame, keys: list[str]) -> DataFrame:
    """``outlier_rank``: 1 for the largest deviation of each series."""
    w = by_series(keys).orderBy(F.desc(F.round("abs_deviation", RANK_DECIMALS)), F.asc("t"))
    return df.withColumn("outlier_rank", F.row_number().over(w))


def flag_outliers(df: DataFrame, keys: list[str], k: int = 2) -> DataFrame:
    """``is_outlier`` is true on the ``k`` best-ranked rows of each series."""
    if k < 0:
        raise ValueError("k must be at least 0")
    ranked = df if "outlier_rank" in df.columns else with_outlier_rank(df, keys)
    return ranked.withColumn("is_outlier", F.col("outlier_rank") <= F.lit(k))


def top_deviations(df: DataFrame, keys: list[str], k: int = 2) -> DataFrame:
    """The ``k`` rows of each series that deviate most from their month mean."""
    ranked = df if "outlier_rank" in df.columns else with_outlier_rank(df, keys)
    return ranked.filter(F.col("outlier_rank") <= F.lit(k))


def repair_outliers(df: DataFrame, value: str = "sales") -> DataFrame:
    """Keep the raw value as ``sales_raw`` and replace flagged values by the
    month mean in one pass."""
    out = df if "sales_raw" in df.columns else df.withColumn("sales_raw", F.col(value))
    return out.withColumn(value, F.when(F.col("is_outlier"), F.col("month_mean"))
                          .otherwise(F.col("sales_raw")))
