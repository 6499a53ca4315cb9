"""Forecasts that keep the effect of a moving holiday apart from the seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.text import normalize_label
from salescast.operators._windows import by_series
from salescast.operators.forecast import forecast_from_indices
from salescast.operators.holidays import holiday_share, month_shares, with_holiday_effect
from salescast.operators.series import regroup_totals, to_series
from salescast.plans.forecasting import analyse, seasonality_rows
from salescast.sources import invoice_feed as feed
from salescast.sources.tables import read_table


def holiday_forecasts(series: DataFrame, keys: list[str], shares: dict[tuple[int, int], float], horizon: int = 12) -> DataFrame:
    """``(*keys, t, month, trend, effect, seasonal_index, forecast)`` for every series.

    Repair, trend and ratios are those of the seasonal forecast; where a series
    shows no effect of the holiday, so are the forecasts.
    """
    history = analyse(series, keys, smoothing=None, scores=False).withColumn("share", holiday_share("year", "month", shares))
    fitted = with_holiday_effect(history, keys)
    total = F.sum(F.when(F.col("month_row") == 1, F.col("mean_ratio"))).over(by_series(keys))
    months = seasonality_rows(fitted.withColumn("ratios", total), keys, ("level", "effect", "ratios"))
    future = forecast_from_indices(months, keys, horizon, ("level", "effect", "ratios"))
    index = (F.col("level") + F.col("effect") * holiday_share("year", "month", shares)) * 12 / F.when(F.col("ratios") != 0, F.col("ratios"))
    return (future.withColumn("seasonal_index", index)
            .select(*keys, "t", "month", "trend", "effect", "seasonal_index", (F.col("trend") * F.col("seasonal_index")).alias("forecast")))


def holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per family and channel, with Ramadan kept apart from the monthly seasons."""
    kept = feed.kept_lines(read_table(spark, data_dir, "invoice_lines"), ("product_id", "outlet_id"))
    families = feed.product_family(read_table(spark, data_dir, "products"))
    channels = read_table(spark, data_dir, "outlets").select("outlet_id", normalize_label("channel").alias("channel"))
    # lines shrink to one row per product, outlet and month before they meet the lists
    totals = (feed.line_totals(kept, ["product_id", "outlet_id"]).join(families, "product_id", "left").join(channels, "outlet_id", "left"))
    keys = ["family", "channel"]
    return holiday_forecasts(to_series(regroup_totals(totals, keys), keys), keys, month_shares())
