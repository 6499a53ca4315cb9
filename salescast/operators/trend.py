"""Trend models: least-squares line and centred moving average."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series


def linear_fit(series: DataFrame, keys: list[str], value: str = "sales") -> DataFrame:
    """Least-squares line ``value = slope * t + intercept`` per series.

    ``regr_slope``/``regr_intercept`` aggregate partially before the shuffle;
    both are null when a series has fewer than two distinct periods.
    """
    return (series.groupBy(*keys)
            .agg(F.regr_slope(value, "t").alias("slope"),
                 F.regr_intercept(value, "t").alias("intercept"),
                 F.count(F.lit(1)).alias("n")))


def with_linear_trend(df: DataFrame, keys: list[str], value: str = "sales") -> DataFrame:
    """Attach the series' ``slope``, ``intercept`` and ``trend_ols`` to each row."""
    w = by_series(keys)
    fitted = df.select("*", F.regr_slope(value, "t").over(w).alias("slope"),
                       F.regr_intercept(value, "t").over(w).alias("intercept"))
    return fitted.withColumn("trend_ols", F.col("slope") * F.col("t") + F.col("intercept"))


def with_moving_average(df: DataFrame, keys: list[str], window: int = 12,
                        value: str = "sales") -> DataFrame:
    """Centred moving average over row positions ordered by ``t``.

    The frame runs from ``window // 2`` rows before to ``(window - 1) // 2``
    rows after the current one (six before and five after for 12), and the
    average is null unless the whole frame exists.  Gaps are not filled.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = by_series(keys).orderBy("t").rowsBetween(-(window // 2), (window - 1) // 2)
    full = F.count(F.lit(1)).over(w) == F.lit(window)
    return df.withColumn("trend_ma", F.when(full, F.avg(value).over(w)))


__all__ = ["linear_fit", "with_linear_trend", "with_moving_average"]
