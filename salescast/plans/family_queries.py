"""Step-by-step queries of the forecasting pipeline on family series.

Each function exposes one stage of ``forecasting.analyse`` on the monthly
sales of every product family (the null family included), so every stage
can be inspected and checked on its own.  They share one definition of the
pipeline; Catalyst prunes the stages a query does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import month_label
from salescast.operators import accuracy as acc
from salescast.operators import forecast as fc
from salescast.operators import report
from salescast.operators.outliers import month_stats as month_stats_of
from salescast.operators.outliers import top_deviations as top_deviations_of
from salescast.operators.outliers import with_month_stats, with_outlier_rank
from salescast.operators.smoothing import with_ses_fit, with_ses_fitted
from salescast.operators.trend import linear_fit as linear_fit_of
from salescast.operators.series import regroup_totals, to_series
from salescast.plans.feed_queries import family_monthly_sales
from salescast.plans.forecasting import Forecast, analyse, forecast_series
from salescast.sources import invoice_feed
from salescast.sources.tables import read_table

KEYS = ["family"]
OUTLIERS = 2
HORIZON = 12


def family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_monthly_sales(spark, data_dir)


def family_forecast(spark: SparkSession, data_dir: str, smoothing: str | None = "first",
                    carry_best: bool = False) -> Forecast:
    return forecast_series(family_series(spark, data_dir), KEYS, OUTLIERS, 12, HORIZON,
                           smoothing, carry_best)


def _history(spark, data_dir, smoothing: str | None = None) -> DataFrame:
    return analyse(family_series(spark, data_dir), KEYS, OUTLIERS, 12, smoothing,
                   scores=smoothing is not None)


# -- outliers -----------------------------------------------------------------

def month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of raw sales per family and calendar month."""
    return month_stats_of(family_series(spark, data_dir), KEYS).select(
        "family", "month", "month_mean", "month_std", "n")


def month_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every family row with its calendar month's mean, deviation and distance from the mean."""
    return with_month_stats(family_series(spark, data_dir).repartition("family"), KEYS).select(
        "family", "t", "year", "month", "sales", "month_mean", "month_std", "abs_deviation")


def top_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two rows of each family furthest from their calendar month's mean."""
    dev = with_month_stats(family_series(spark, data_dir).repartition("family"), KEYS)
    return top_deviations_of(with_outlier_rank(dev, KEYS), KEYS, OUTLIERS).select(
        "family", "t", F.col("outlier_rank").cast("int").alias("outlier_rank"),
        "abs_deviation", "sales", "month_mean")


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each family row is one of the two repaired outliers."""
    return _history(spark, data_dir).select("family", "t", "is_outlier")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired outliers with their observed value, month mean and rank, for review."""
    return (_history(spark, data_dir).filter("is_outlier")
            .select("family", "year", "month", "t", "sales_raw", "month_mean", "abs_deviation",
                    F.col("outlier_rank").cast("int").alias("outlier_rank"))
            .orderBy("family", "outlier_rank"))


def repaired_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family series with outliers replaced by their month mean, raw value kept beside."""
    return _history(spark, data_dir).select("family", "t", "year", "month", "sales_raw", "sales",
                                            "is_outlier")


# -- trends ---------------------------------------------------------------------

def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope and intercept of repaired sales on the period, per family."""
    repaired = _history(spark, data_dir).select("family", "t", "sales")
    return linear_fit_of(repaired, KEYS).select("family", "slope", "intercept",
                                                F.col("n").cast("bigint").alias("n"))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares line evaluated on each family's own history."""
    return _history(spark, data_dir).select("family", "t", "sales", "trend_ols")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-row centred moving average (six before, five after) of repaired sales."""
    return _history(spark, data_dir).select("family", "t", "sales", "trend_ma")


def smoothing_fixed_alpha(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """One-step-ahead smoothing at a fixed weight, with squared errors."""
    df = with_ses_fitted(_history(spark, data_dir), KEYS, alpha)
    return df.select("family", "t", "sales", "fitted",
                     F.pow(F.col("sales") - F.col("fitted"), 2).alias("sq_error"))


def smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothing weight with the smallest squared error, level starting at the first value."""
    df = with_ses_fit(_history(spark, data_dir), KEYS, "first")
    return (df.filter(F.col("t") == F.col("last_t"))
            .select("family", "alpha", F.col("ses_sse").alias("sse"), F.col("n").cast("bigint").alias("n")))


def smoothing_fit_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothing weight and start level that together minimise the squared error."""
    df = with_ses_fit(_history(spark, data_dir), KEYS, "estimated")
    return (df.filter(F.col("t") == F.col("last_t"))
            .select("family", "alpha", "level0", F.col("ses_sse").alias("sse")))


def smoothing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step-ahead smoothing at each family's fitted weight."""
    return _history(spark, data_dir, "first").select("family", "t", "sales", "trend_ses")


def smoothing_fitted_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothing with the start level fitted together with a continuous
    weight, the usual default of statistics packages when no start is given.

    Returns the fitted values with the weight and start level used, so the
    smoothing trend column can be compared with such a package's output.
    """
    df = _history(spark, data_dir, "continuous")
    return df.select("family", "t", "sales", "alpha", "level0", "trend_ses")


# -- seasonality and forecast ---------------------------------------------------

def seasonal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired sales over the least-squares trend, per family row."""
    return _history(spark, data_dir).select("family", "t", "month", "ratio")


def mean_seasonal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seasonal ratio per family and calendar month."""
    return family_forecast(spark, data_dir, None).seasonality.select(
        "family", "month", "mean_ratio", F.col("n_ratios").cast("bigint").alias("n"))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratios scaled to sum to twelve: the multiplicative seasonal indices."""
    return family_forecast(spark, data_dir, None).seasonality.select(
        "family", "month", "mean_ratio", "seasonal_index")


def future_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve periods after each family's last month, with calendar year and month."""
    ends = fc.series_end(family_series(spark, data_dir), KEYS)
    return fc.future_periods(ends, KEYS, HORIZON).select("family", "t", "year", "month")


def trend_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares line over each family's future periods."""
    models = family_forecast(spark, data_dir, None).history.filter(F.col("t") == F.col("last_t"))
    periods = fc.future_periods(models, KEYS, HORIZON, carry=("slope", "intercept"))
    return fc.extrapolate_trend(periods).select("family", "t", "month", "trend")


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast per family: extrapolated trend times seasonal index."""
    return family_forecast(spark, data_dir, None).forecast.select(
        "family", "t", "month", "trend", "seasonal_index", "forecast")


def scenarios(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
              optimistic_pct: int = 10) -> DataFrame:
    """Pessimistic and optimistic values around each family forecast."""
    return family_forecast(spark, data_dir, None).scenarios(pessimistic_pct, optimistic_pct).select(
        "family", "t", "pessimistic", "forecast", "optimistic")


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """French month abbreviation and year for every future period."""
    return future_periods(spark, data_dir).select("family", "t", month_label("month", "year").alias("month_label"))


def scenario_display(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
                     optimistic_pct: int = 10) -> DataFrame:
    """The scenario table formatted for display, amounts with one decimal and the unit."""
    rows = report.with_month_label(family_forecast(spark, data_dir, None)
                                   .scenarios(pessimistic_pct, optimistic_pct))
    return report.scenario_display(rows, KEYS, pessimistic_pct, optimistic_pct)


# -- accuracy and reports -------------------------------------------------------

def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAPE of the three trends, one row per family and method."""
    return family_forecast(spark, data_dir).accuracy.select("family", "method", "mape", "n_scored")


def best_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning trend per family (lowest MAPE; ties to least squares, then moving average)."""
    return family_forecast(spark, data_dir).best.select("family", "best_method", "mape")


def best_method_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trend whose MAPE equals its family's minimum."""
    return acc.flag_best_methods(method_comparison(spark, data_dir), KEYS).select(
        "family", "method", "mape", "is_best")


def rounded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accuracy table for export: MAPE rounded to two decimals."""
    return acc.round_scores(method_comparison(spark, data_dir)).select(
        "family", "method", "mape", "n_scored")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per family: trend equation, smoothing weight and winner."""
    return report.model_summary(family_forecast(spark, data_dir).models, KEYS)


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired sales per family with the three trend columns side by side."""
    return report.history_table(family_forecast(spark, data_dir).history, KEYS)


def active_trend(spark: SparkSession, data_dir: str, method: str = "ma") -> DataFrame:
    """The trend chosen for display as one column; it never changes the forecast."""
    return report.select_trend(family_forecast(spark, data_dir).history, method).select(
        "family", "t", "sales", "method", "active_trend")


def timeline(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
             optimistic_pct: int = 10) -> DataFrame:
    """History and forecast rows stacked on one period axis, for charting."""
    run = family_forecast(spark, data_dir)
    return report.timeline(run.history, run.scenarios(pessimistic_pct, optimistic_pct), KEYS)


# -- checks on the forecast -----------------------------------------------------

def holdout_backtest(spark: SparkSession, data_dir: str, holdout: int = 12) -> DataFrame:
    """Fit on all but the last ``holdout`` months of each family, score on them.

    Forecasts and actuals meet through a union and a grouping by family and
    period, which treats the null family like any other.
    """
    series = family_series(spark, data_dir)
    last = F.max("t").over(Window.partitionBy("family"))
    training = series.withColumn("_cut", last - holdout).filter(F.col("t") <= F.col("_cut")).drop("_cut")
    predicted = forecast_series(training, KEYS, OUTLIERS, 12, holdout, None).forecast
    pairs = (predicted.select("family", "t", "forecast", F.lit(None).cast("double").alias("actual"),
                              F.lit(1).alias("_trained"))
             .unionByName(series.select("family", "t", F.lit(None).cast("double").alias("forecast"),
                                        F.col("sales").alias("actual"), F.lit(0).alias("_trained")))
             .groupBy("family", "t")
             .agg(F.max("forecast").alias("forecast"), F.max("actual").alias("actual"),
                  F.max("_trained").alias("_trained")))
    scored = acc.scorable("actual", "forecast")
    trained = training.select("family").distinct()
    stats = (pairs.filter(F.col("_trained") == 1).groupBy("family")
             .agg(acc.n_scored("actual", "forecast").alias("n_scored"),
                  acc.mape("actual", "forecast").alias("mape"),
                  F.avg(F.when(scored, F.col("forecast") - F.col("actual"))).alias("bias")))
    return (trained.join(stats, trained["family"].eqNullSafe(stats["family"]), "left")
            .select(trained["family"], F.coalesce(stats["n_scored"], F.lit(0).cast("bigint")).alias("n_scored"),
                    stats["mape"], stats["bias"]))


def forecast_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global forecast against the sum of family forecasts per future month.

    Each family's exact monthly total counts once for its family and once
    for the global level (as grouping sets would), and both levels are
    forecast in one keyed run, so the feed is read and rolled up once.
    """
    kept = invoice_feed.kept_lines(read_table(spark, data_dir, "invoice_lines"))
    totals = invoice_feed.family_totals(kept, read_table(spark, data_dir, "products"))
    levels = F.array(F.struct(F.lit("family").alias("level"), F.col("family").alias("member")),
                     F.struct(F.lit("global").alias("level"), F.lit(None).cast("string").alias("member")))
    spread = totals.select("year", "month", "t", "amount_sum", "n_lines", F.inline(levels))
    keys = ["level", "member"]
    run = forecast_series(to_series(regroup_totals(spread, keys), keys), keys, OUTLIERS, 12, HORIZON, None)
    by_t = (run.forecast.groupBy("t")
            .agg(F.max(F.when(F.col("level") == "global", F.col("forecast"))).alias("global_forecast"),
                 F.max(F.when(F.col("level") == "global", F.lit(1))).alias("_global"),
                 F.sum(F.when(F.col("level") == "family", F.col("forecast"))).alias("family_sum"),
                 F.count(F.when(F.col("level") == "family", F.col("forecast"))).cast("bigint").alias("n_families")))
    return (by_t.filter(F.col("_global") == 1)
            .select("t", "global_forecast", "family_sum", "n_families",
                    (F.col("family_sum") - F.col("global_forecast")).alias("gap")))
