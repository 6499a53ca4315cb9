"""Forecasts of other series of the feed (outlet, brand, channel, product)
and of the shared order tables, plus checks on degenerate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import monthly_totals, regroup_totals, to_series
from salescast.plans.feed_queries import (
    brand_monthly_sales,
    channel_monthly_sales,
    outlet_monthly_sales,
    product_monthly_sales_zero_fill,
)
from salescast.plans.forecasting import forecast_series
from salescast.sources.tables import read_table

OUTLIERS = 2
HORIZON = 12
ORDERS_ORIGIN_YEAR = 1995


def _forecast_rows(series: DataFrame, keys: list[str]) -> DataFrame:
    run = forecast_series(series, keys, OUTLIERS, 12, HORIZON, smoothing=None)
    return run.forecast.select(*keys, "t", "month", "trend", "seasonal_index", "forecast")


def outlet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve months per outlet, from the wholesale series to one-month ones."""
    return _forecast_rows(outlet_monthly_sales(spark, data_dir), ["outlet_id"])


def brand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast per product brand."""
    return _forecast_rows(brand_monthly_sales(spark, data_dir), ["brand"])


def channel_forecast(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
                     optimistic_pct: int = 10) -> DataFrame:
    """Twelve-month forecast per sales channel with the default scenario band."""
    run = forecast_series(channel_monthly_sales(spark, data_dir), ["channel"], OUTLIERS, 12,
                          HORIZON, smoothing=None)
    return run.scenarios(pessimistic_pct, optimistic_pct).select(
        "channel", "t", "month", "pessimistic", "forecast", "optimistic")


def product_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product forecast at once from its zero-filled 60-month series."""
    return _forecast_rows(product_monthly_sales_zero_fill(spark, data_dir), ["product_id"])


def degenerate_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet series whose forecast is incomplete, with the reason."""
    run = forecast_series(outlet_monthly_sales(spark, data_dir), ["outlet_id"], OUTLIERS, 12,
                          HORIZON, smoothing=None)
    series = (run.history.groupBy("outlet_id")
              .agg(F.count(F.lit(1)).alias("n_months"), F.countDistinct("t").alias("n_t"),
                   F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_forecast")))
    future = (run.forecast.groupBy("outlet_id")
              .agg(F.lit(0).cast("bigint").alias("n_months"), F.lit(0).cast("bigint").alias("n_t"),
                   F.count(F.lit(1)).alias("n_rows"), F.count("forecast").alias("n_forecast")))
    merged = (series.unionByName(future).groupBy("outlet_id")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_months", "n_t", "n_rows", "n_forecast")]))
    reason = (F.when(F.col("n_t") < 2, "too_short")
              .when(F.col("n_rows") < HORIZON, "missing_months")
              .otherwise("null_values"))
    return (merged.filter(F.col("n_forecast") < HORIZON)
            .select("outlet_id", "n_months", "n_forecast", reason.alias("reason")))


def seasonal_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do each outlet's seasonal indices sum to twelve?"""
    run = forecast_series(outlet_monthly_sales(spark, data_dir), ["outlet_id"], OUTLIERS, 12,
                          HORIZON, smoothing=None)
    checks = (run.seasonality.groupBy("outlet_id")
              .agg(F.count("seasonal_index").cast("bigint").alias("n_indices"),
                   F.sum("seasonal_index").alias("index_sum")))
    ok = (F.col("n_indices") >= 1) & (F.abs(F.col("index_sum") - 12.0) <= 12.0 * 1e-9)
    return checks.select("outlet_id", "n_indices", "index_sum", F.coalesce(ok, F.lit(False)).alias("ok"))


def _orders_in_range(orders: DataFrame) -> DataFrame:
    """Orders of the five full years 1995-1999 with a date and a price.

    The date bounds are plain comparisons, so they reach the Parquet scan.
    """
    return orders.filter((F.col("o_orderdate") >= F.lit("1995-01-01").cast("timestamp_ntz"))
                         & (F.col("o_orderdate") < F.lit("2000-01-01").cast("timestamp_ntz")))


def orders_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _orders_in_range(read_table(spark, data_dir, "orders")).filter(
        F.col("o_totalprice").isNotNull())
    totals = monthly_totals(orders, [], "o_orderdate", "o_totalprice", ORDERS_ORIGIN_YEAR, utc=False)
    return to_series(totals, [])


def orders_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global monthly order revenue, forecast twelve months ahead."""
    return _forecast_rows(orders_revenue_series(spark, data_dir), [])


def part_type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly line revenue per part type.

    Lines meet orders first (both large, joined on the order key); the result
    is aggregated by part and month before it meets the part table, so the
    type join sees one row per part and month.
    """
    orders = _orders_in_range(read_table(spark, data_dir, "orders")).select("o_orderkey", "o_orderdate")
    lines = (read_table(spark, data_dir, "lineitem")
             .select("l_orderkey", "l_partkey", "l_extendedprice")
             .filter(F.col("l_extendedprice").isNotNull()))
    dated = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
    per_part = monthly_totals(dated, ["l_partkey"], "o_orderdate", "l_extendedprice",
                              ORDERS_ORIGIN_YEAR, utc=False)
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_type")
    typed = per_part.join(parts, "l_partkey")
    return to_series(regroup_totals(typed, ["p_type"]), ["p_type"])


def part_type_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast of line revenue per part type from the shared order tables."""
    return _forecast_rows(part_type_series(spark, data_dir), ["p_type"])
