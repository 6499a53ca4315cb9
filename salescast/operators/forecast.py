"""Future periods, trend extrapolation, seasonal forecast and scenarios.

Future periods continue from each series' own last row: ``t = T + h`` for
``h = 1..horizon``, with the calendar month counted on from that row's year
and month.  The seasonal forecast is the least-squares trend at ``t`` times
the index of the period's calendar month; it is generated from the
seasonality rows themselves (each calendar month with an index yields the
horizon steps that fall in it), so no join with a calendar is needed and a
month without an index simply yields no forecast.  Rows whose month is no
calendar month (1 to 12) yield none either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.calendar import shift_month

SERIES_END = ("last_t", "last_year", "last_month")
#: Most steps that one row holds while they are spread over rows.
BLOCK_STEPS = 10_000


def _horizon(horizon) -> Column:
    if isinstance(horizon, int):
        if horizon < 1:
            raise ValueError("horizon must be at least 1")
        return F.lit(horizon)
    return F.col(horizon) if isinstance(horizon, str) else horizon


def spread_steps(df: DataFrame, name: str, first: Column, last: Column, stride: int = 1) -> DataFrame:
    """Each row once for every step ``first, first + stride, ...`` up to ``last``, as ``name``.

    Rows are spread over blocks of steps first, so no row holds them all, however
    far ``last`` is.  A row whose ``last`` is null or before ``first`` is left out.
    """
    start, end = first.cast("long"), last.cast("long")
    width = BLOCK_STEPS * stride
    blocks = df.filter(start <= end).withColumn("_from", F.explode(F.sequence(start, end, F.lit(width).cast("long"))))
    upto = F.least(end, F.col("_from") + width - 1)
    return blocks.withColumn(name, F.explode(F.sequence("_from", upto, F.lit(stride).cast("long")))).drop("_from")


def series_end(series: DataFrame, keys: list[str]) -> DataFrame:
    """Last period of each series with its calendar year and month."""
    return (series.groupBy(*keys)
            .agg(F.max("t").alias("last_t"),
                 F.max_by("year", "t").alias("last_year"),
                 F.max_by("month", "t").alias("last_month")))


def future_periods(ends: DataFrame, keys: list[str], horizon=12,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``t = last_t + 1 .. last_t + horizon`` with calendar year and month."""
    h = _horizon(horizon)
    steps = ends.select(*keys, *SERIES_END, *carry,
                        F.explode(F.sequence(F.lit(1), h)).alias("_h"))
    year, month = shift_month("last_year", "last_month", F.col("_h"))
    return steps.select(*keys, (F.col("last_t") + F.col("_h")).cast("int").alias("t"),
                        year.alias("year"), month.alias("month"), *carry)


def extrapolate_trend(periods: DataFrame, slope: str = "slope",
                      intercept: str = "intercept") -> DataFrame:
    """``trend = slope * t + intercept`` on future periods."""
    return periods.withColumn("trend", F.col(slope) * F.col("t") + F.col(intercept))


def forecast_from_indices(seasonality: DataFrame, keys: list[str], horizon=12,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Seasonal forecast rows from one row per series and calendar month.

    ``seasonality`` carries ``month``, ``seasonal_index``, ``slope``,
    ``intercept`` and the series end (``last_t``, ``last_year``,
    ``last_month``).  Returns ``(*keys, t, year, month, trend,
    seasonal_index, forecast, step, *carry)`` where ``step`` counts months
    after the series end; the forecast is not clamped at zero.
    """
    h = _horizon(horizon)
    first_step = (F.pmod(F.col("month") - F.col("last_month") - 1, F.lit(12)) + 1).cast("int")
    columns = (*keys, "month", "seasonal_index", "slope", "intercept", *SERIES_END, *carry)
    if isinstance(horizon, int):
        steps = F.when(F.col("month").between(1, 12) & (first_step <= h), F.sequence(first_step, h, F.lit(12)))
        rows = seasonality.select(*columns, F.explode(steps).alias("_h"))
    else:
        rows = spread_steps(seasonality.filter(F.col("month").between(1, 12)), "_h", first_step, h, 12).select(*columns, "_h")
    year, _ = shift_month("last_year", "last_month", F.col("_h"))
    t = (F.col("last_t") + F.col("_h")).cast("int")
    trend = F.col("slope") * t + F.col("intercept")
    return rows.select(*keys, t.alias("t"), year.alias("year"), "month",
                       trend.alias("trend"), "seasonal_index",
                       (trend * F.col("seasonal_index")).alias("forecast"),
                       F.col("_h").cast("int").alias("step"), *carry)


def check_percentages(pessimistic_pct: int, optimistic_pct: int) -> None:
    """Scenario percentages are whole numbers in -30..0 and 0..30."""
    for name, value, low, high in (("pessimistic_pct", pessimistic_pct, -30, 0),
                                   ("optimistic_pct", optimistic_pct, 0, 30)):
        if not isinstance(value, int) or isinstance(value, bool) or not low <= value <= high:
            raise ValueError(f"{name} must be a whole number in {low}..{high}, got {value!r}")


def with_scenarios(df: DataFrame, pessimistic_pct=-10, optimistic_pct=10,
                   value: str = "forecast") -> DataFrame:
    """``pessimistic`` and ``optimistic`` = forecast x (1 + pct / 100).

    Fixed percentages, not a confidence interval.  Percentages may be
    Python integers (validated) or columns (validated upstream).
    """
    if isinstance(pessimistic_pct, int) and isinstance(optimistic_pct, int):
        check_percentages(pessimistic_pct, optimistic_pct)
        p, o = F.lit(pessimistic_pct), F.lit(optimistic_pct)
    else:
        p = F.col(pessimistic_pct) if isinstance(pessimistic_pct, str) else pessimistic_pct
        o = F.col(optimistic_pct) if isinstance(optimistic_pct, str) else optimistic_pct
    f = F.col(value)
    return (df.withColumn("pessimistic", f * (F.lit(1.0) + p / F.lit(100.0)))
            .withColumn("optimistic", f * (F.lit(1.0) + o / F.lit(100.0))))
