"""Rolling-origin forecasts: each family as the feed stood at past month ends.

For origin ``c`` the feed is cut at the first instant of the month after
period ``c``: every line counts with its newest version loaded before the
cut, restricted to periods up to ``c``.  Instead of re-reading the feed once
per origin, each line's newest version per load month is given the range of
origins for which it is the newest loaded one (from its load month to the
month before the line's next load month), these are summed by product,
period and origin range, and only those small totals are spread over their
origins.  All origins are
then forecast together with the origin as a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index, utc_year_month
from salescast.operators.series import regroup_totals, to_series
from salescast.plans.forecasting import forecast_series
from salescast.sources import invoice_feed as feed
from salescast.sources.tables import read_table

FIRST_ORIGIN, LAST_ORIGIN = 48, 59


def as_of_series(lines: DataFrame, products: DataFrame, first: int = FIRST_ORIGIN,
                 last: int = LAST_ORIGIN) -> DataFrame:
    """Monthly family series keyed by ``(origin, family)``.

    Cut-offs fall on month boundaries, so only the newest version of a line
    within each load month matters: versions (and copies) are first reduced
    to one row per line and load month by a partial aggregation, which
    bounds every line by the number of months in the load history before
    the per-line window finds the next load month.
    """
    ly, lm = utc_year_month("loaded_ts")
    by_month = (lines.select("line_id", "loaded_ts", "invoice_ts", "net_amount", "product_id",
                             period_index(ly, lm, feed.ORIGIN_YEAR).alias("loaded_period"))
                .groupBy("line_id", "loaded_period")
                .agg(*[F.max_by(c, "loaded_ts").alias(c) for c in ("invoice_ts", "net_amount", "product_id")]))
    next_period = F.lead("loaded_period").over(Window.partitionBy("line_id").orderBy("loaded_period"))
    iy, im = utc_year_month("invoice_ts")
    t = period_index(iy, im, feed.ORIGIN_YEAR)
    ranged = (by_month.withColumn("_next", next_period)
              .filter(F.col("invoice_ts").isNotNull() & F.col("net_amount").isNotNull())
              .select("product_id", t.alias("t"), iy.alias("year"), im.alias("month"),
                      F.col("net_amount").cast("decimal(18,2)").alias("amount"),
                      F.greatest("loaded_period", t, F.lit(first)).alias("lo"),
                      F.least(F.coalesce(F.col("_next") - 1, F.lit(last)), F.lit(last)).alias("hi"))
              .filter(F.col("lo") <= F.col("hi")))
    totals = (ranged.groupBy("product_id", "year", "month", "t", "lo", "hi")
              .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("n_lines")))
    spread = totals.withColumn("origin", F.explode(F.sequence("lo", "hi")))
    fam = feed.product_family(products)
    keyed = spread.join(fam, "product_id", "left")
    return to_series(regroup_totals(keyed, ["origin", "family"]), ["origin", "family"])


def as_of_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per family as the feed stood at each month end of the last history year."""
    series = as_of_series(read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "products"))
    run = forecast_series(series, ["origin", "family"], 2, 12, 12, smoothing=None)
    return run.forecast.select("family", F.col("origin").cast("int").alias("origin"), "t", "month", "forecast")
