"""Queries that help planners act on a forecast: product figures that add up
to the family's, the products behind an outlier, and how often the scenario
band held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators._windows import by_series_month
from salescast.operators.accuracy import mape
from salescast.operators.bootstrap import win_shares
from salescast.operators.forecast import with_scenarios
from salescast.operators.level_shifts import level_shifts
from salescast.operators.outliers import top_deviations, with_month_stats
from salescast.operators.series import regroup_totals, to_series, zero_fill
from salescast.plans.as_of import as_of_series
from salescast.plans.feed_queries import family_monthly_sales
from salescast.plans.forecasting import forecast_series
from salescast.plans.jobs import materialise
from salescast.session import work_dir
from salescast.sources import invoice_feed as feed
from salescast.sources import sinks
from salescast.sources.tables import read_table

#: Month ends from which the scenario band is tested; the first has three years of history.
FIRST_ORIGIN, LAST_ORIGIN = 36, 59
#: Product forecasts of a family that sum to less give no shares.
LEAST_WEIGHT = 1e-9


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly totals per product with its family, stored once so that
    everything derived from them reads the feed only once."""
    kept = feed.kept_lines(read_table(spark, data_dir, "invoice_lines"))
    families = feed.product_family(read_table(spark, data_dir, "products"))
    path = work_dir(spark, "product_totals")
    sinks.write_table(feed.line_totals(kept, ["product_id"]).join(families, "product_id", "left"), path)
    return spark.read.parquet(path)


def shared_forecast(products: DataFrame, families: DataFrame) -> DataFrame:
    """Family forecasts shared among products in proportion to their own.

    ``products`` has ``product_id, t, month, family, forecast``, ``families``
    has ``family, t, forecast``.  Negative and missing product forecasts weigh
    nothing.  Weights are summed by family and month before they are joined,
    so a family that holds most products is not gathered anywhere.
    """
    weight = F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0))
    weighed = products.withColumn("weight", weight).alias("p")
    sums = weighed.groupBy("family", "t").agg(F.sum("weight").alias("weights"))
    whole = families.select("family", "t", F.col("forecast").alias("family_forecast"))
    levels = (sums.alias("s").join(whole.alias("f"), F.expr("s.family <=> f.family and s.t = f.t"), "left")
              .select("s.family", "s.t", "weights", "family_forecast"))
    share = F.when(F.col("weights") >= LEAST_WEIGHT, F.col("family_forecast") * F.col("weight") / F.col("weights"))
    return (weighed.join(levels.alias("l"), F.expr("p.family <=> l.family and p.t = l.t"))
            .select("product_id", "p.t", "month", "p.family", F.col("p.forecast").alias("product_forecast"),
                    "family_forecast", share.alias("forecast")))


def coherent_product_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product forecasts for purchasing that add up to their family's forecast."""
    totals = product_totals(spark, data_dir)
    filled = to_series(zero_fill(totals, ["product_id", "family"], 1, feed.HISTORY_MONTHS, feed.ORIGIN_YEAR),
                       ["product_id", "family"])
    families = to_series(regroup_totals(totals, ["family"]), ["family"])
    return shared_forecast(forecast_series(filled, ["product_id", "family"], smoothing=None).forecast,
                           forecast_series(families, ["family"], smoothing=None).forecast)


def outlier_breakdown_job(spark: SparkSession, data_dir: str, outliers: int = 2) -> DataFrame:
    """What each product added to its family's outlier months, against what it
    usually sells in that calendar month."""
    totals = product_totals(spark, data_dir)
    series = to_series(regroup_totals(totals, ["family"]), ["family"]).repartition("family")
    counted = with_month_stats(series, ["family"]).withColumn(
        "n_months", F.count(F.lit(1)).over(by_series_month(["family"])))
    found = top_deviations(counted, ["family"], outliers).select("family", "t", "month", "n_months")
    then = F.col("p.t") == F.col("o.t")
    thousands = lambda amount: F.coalesce(amount.cast("double"), F.lit(0.0)) / 1000.0
    return (totals.alias("p").join(found.alias("o"), F.expr("p.family <=> o.family and p.month = o.month"))
            .groupBy("o.family", "o.t", "product_id", "o.n_months")
            .agg(F.coalesce(F.sum(F.when(then, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("n_lines"),
                 thousands(F.sum(F.when(then, F.col("amount_sum")))).alias("sales"),
                 thousands(F.sum("amount_sum")).alias("_all_years"))
            .withColumn("usual_sales", F.col("_all_years") / F.col("n_months"))
            .select("family", "t", "product_id", "n_lines", "sales", "usual_sales",
                    F.round(F.col("sales") - F.col("usual_sales"), 9).alias("contribution")))


def scenario_band_backtest(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
                           optimistic_pct: int = 10) -> DataFrame:
    """How often actual sales fell below, inside and above the scenario band,
    per family and months ahead, over forecasts made at past month ends."""
    series = as_of_series(read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "products"),
                          FIRST_ORIGIN, LAST_ORIGIN)
    made = forecast_series(series, ["origin", "family"], smoothing=None).forecast
    band = (with_scenarios(made, pessimistic_pct, optimistic_pct)
            .withColumn("lead", (F.col("t") - F.col("origin")).cast("int"))
            .filter(F.col("lead").between(1, 12) & F.col("forecast").isNotNull()))
    actual = family_monthly_sales(spark, data_dir).select("family", "t", F.col("sales").alias("actual"))
    # a negative forecast turns the band around
    below = F.col("actual") < F.least("pessimistic", "optimistic")
    above = F.col("actual") > F.greatest("pessimistic", "optimistic")
    return (band.alias("b").join(actual.alias("a"), F.expr("b.family <=> a.family and b.t = a.t"))
            .groupBy("b.family", "lead")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(below).alias("n_below"),
                 F.count_if(~below & ~above).alias("n_inside"), F.count_if(above).alias("n_above"),
                 mape("actual", "forecast").alias("mape")))


def product_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose share of all sales moved to a lastingly other level, in percent.

    Shares leave out what moves the whole company, such as seasons.
    """
    totals = product_totals(spark, data_dir)
    products = to_series(zero_fill(totals, ["product_id"], 1, feed.HISTORY_MONTHS, feed.ORIGIN_YEAR), ["product_id"])
    company = to_series(regroup_totals(totals, []), []).filter("sales > 0").select("t", F.col("sales").alias("all_sales"))
    # one row per month of the history
    shares = products.join(F.broadcast(company.filter(F.col("t").between(1, feed.HISTORY_MONTHS))), "t")
    return level_shifts(shares.withColumn("share", 100 * F.col("sales") / F.col("all_sales")), ["product_id"], "share")


def best_method_confidence(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Each family's scores, and how often each method would win had the months fallen differently."""
    run = forecast_series(family_monthly_sales(spark, data_dir), ["family"])
    run = materialise(spark, run, work_dir(spark, "method_confidence"))
    shares = win_shares(run.history, ["family"], seed=seed)
    return (run.accuracy.alias("a").join(shares.alias("s"), F.expr("a.family <=> s.family and a.method = s.method"))
            .select("a.family", "a.method", "mape", "win_share"))
