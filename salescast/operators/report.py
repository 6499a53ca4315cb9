"""Result tables, display columns and the chart timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.calendar import month_label
from salescast.functions.formatting import format_amount, format_fixed
from salescast.operators.accuracy import best_of

TREND_COLUMNS = {"ols": "trend_ols", "ma": "trend_ma", "ses": "trend_ses"}
HISTORY_COLUMNS = ("year", "month", "t", "sales", "trend_ols", "trend_ma", "trend_ses")
TIMELINE_COLUMNS = ("t", "phase", "year", "month", "sales_raw", "sales", "is_outlier",
                    "trend_ols", "trend_ma", "trend_ses", "forecast", "pessimistic", "optimistic")


def normalize_method(method: str) -> str:
    """``ols``, ``ma`` or ``ses`` (trimmed, any case); anything else raises."""
    m = (method or "").strip().lower()
    if m not in TREND_COLUMNS:
        raise ValueError(f"method must be one of ols, ma, ses, got {method!r}")
    return m


def select_trend(history: DataFrame, method: str) -> DataFrame:
    """Expose the chosen trend as ``active_trend``.  Display only: indices
    and forecasts always come from the least-squares line."""
    m = normalize_method(method)
    return (history.withColumn("method", F.lit(m))
            .withColumn("active_trend", F.col(TREND_COLUMNS[m])))


def history_table(history: DataFrame, keys: list[str]) -> DataFrame:
    return history.select(*keys, *HISTORY_COLUMNS)


def seasonality_table(seasonality: DataFrame, keys: list[str]) -> DataFrame:
    return seasonality.select(*keys, "month", "mean_ratio", "seasonal_index")


def with_month_label(df: DataFrame) -> DataFrame:
    return df.withColumn("month_label", month_label("month", "year"))


def model_summary(models: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series: equation, smoothing weight and winning method."""
    method, score = best_of()
    equation = F.when(F.col("slope").isNotNull() & F.col("intercept").isNotNull(),
                      F.concat(F.lit("sales = "), format_fixed("slope", 2), F.lit(" × t + "),
                               format_fixed("intercept", 2)))
    return models.select(*keys, "slope", "intercept", equation.alias("equation"),
                         F.round("alpha", 4).alias("alpha"), method.alias("best_method"),
                         F.round(score, 2).alias("best_mape"))


def scenario_display(df: DataFrame, keys: list[str], pessimistic_pct: int,
                     optimistic_pct: int, unit: str = "kMAD") -> DataFrame:
    """Labelled months and amounts with one decimal and the unit."""
    return df.select(*keys, "t", "month_label",
                     format_amount("pessimistic", unit).alias("pessimistic_text"),
                     format_amount("forecast", unit).alias("central_text"),
                     format_amount("optimistic", unit).alias("optimistic_text"),
                     F.lit(pessimistic_pct).cast("int").alias("pessimistic_pct"),
                     F.lit(optimistic_pct).cast("int").alias("optimistic_pct"))


def timeline(history: DataFrame, forecast: DataFrame, keys: list[str]) -> DataFrame:
    """History and forecast stacked on one period axis for charting."""
    past = history.select(*keys, "t", F.lit("history").alias("phase"), "year", "month",
                          "sales_raw", "sales", "is_outlier", "trend_ols", "trend_ma", "trend_ses")
    future = forecast.select(*keys, "t", F.lit("forecast").alias("phase"), "year", "month",
                             F.col("trend").alias("trend_ols"), "forecast", "pessimistic", "optimistic")
    out = past.unionByName(future, allowMissingColumns=True)
    casts = {"sales_raw": "double", "sales": "double", "is_outlier": "boolean",
             "trend_ma": "double", "trend_ses": "double", "forecast": "double",
             "pessimistic": "double", "optimistic": "double"}
    return out.select(*keys, *[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
                               for c in TIMELINE_COLUMNS])
