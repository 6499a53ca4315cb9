"""Forecast requests recomputed from the feed as it stood when they were asked.

Users compare today's forecast with the one they were given and ask why it
moved.  The replay gives both: one from the line versions loaded up to the
moment of the request, one from the whole feed.

The feed is not read once per request.  Every line version adds its amount to
its month when it is loaded and takes it back when the next version arrives,
so the sales known at any moment are the sum of these changes up to it.  The
sums run within short slices of time first and then over whole slices, so no
task holds all changes of a large scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import utc_year_month
from salescast.operators.forecast import spread_steps
from salescast.operators.series import MONEY, to_series
from salescast.plans.forecasting import forecast_series
from salescast.plans.request_queries import answer_requests, asked_scopes, by_scope, request_targets, validate_requests
from salescast.session import work_dir
from salescast.sources import invoice_feed as feed
from salescast.sources import sinks
from salescast.sources.tables import read_table

SLICE_SECONDS = 3600
SCOPE = ("scope", "target")
MONTH = (*SCOPE, "year", "month", "t")


def sales_changes(lines: DataFrame) -> DataFrame:
    """What each line version adds to its month, and takes back once it is replaced.

    Returns ``product_id, outlet_id, year, month, t, at, amount, n``: the
    sales known at some moment are the sums over ``at`` up to it.
    """
    fields = ("invoice_ts", "net_amount", "product_id", "outlet_id")
    versions = lines.groupBy("line_id", "loaded_ts").agg(*[F.first(c).alias(c) for c in fields])
    replaced = F.lead("loaded_ts").over(Window.partitionBy("line_id").orderBy("loaded_ts"))
    amount = F.col("net_amount").cast(MONEY)
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (amount * sign).cast(MONEY).alias("amount"),
                                       F.lit(sign).alias("n"))
    return (feed.valid_lines(versions.withColumn("_replaced", replaced))
            .select("product_id", "outlet_id", "year", "month", "t",
                    F.inline(F.array(change("loaded_ts", 1), change("_replaced", -1))))
            .filter(F.col("at").isNotNull()))


def changes_between_requests(changes: DataFrame, products: DataFrame, asked: DataFrame) -> DataFrame:
    """Changes of each requested scope by month and moment, up to its last request.

    Everything before a scope's first request is one change per month.
    """
    spans = asked.groupBy(*SCOPE).agg(F.min("requested_at").alias("_first"), F.max("requested_at").alias("_last"))
    return (by_scope(changes, products, ("year", "month", "t", "at", "amount", "n")).join(spans, list(SCOPE))
            .filter(F.col("at") <= F.col("_last"))
            .groupBy(*MONTH, F.greatest("at", "_first").alias("at"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("n").alias("n")))


def sales_when_asked(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """Monthly sales of each scope as known at each of its requests.

    ``asked`` has one row per scope, target and ``requested_at``; its other
    columns are kept.  A change at the very moment of a request counts.
    """
    time_slice = F.floor(F.unix_seconds("at") / SLICE_SECONDS)
    moments = asked.withColumn("at", F.col("requested_at")).join(changes.select(*MONTH).distinct(), list(SCOPE))
    both = changes.unionByName(moments, allowMissingColumns=True).withColumn("_slice", time_slice)
    within = Window.partitionBy(*MONTH, "_slice").orderBy("at")
    known = (both.withColumn("_amount", F.sum("amount").over(within)).withColumn("_n", F.sum("n").over(within))
             .filter(F.col("requested_at").isNotNull()).drop("amount", "n"))
    before = Window.partitionBy(*MONTH).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (both.groupBy(*MONTH, "_slice").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
              .select(*MONTH, "_slice", F.sum("amount").over(before).alias("amount"), F.sum("n").over(before).alias("n")))
    total = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    totals = (known.join(slices, [*MONTH, "_slice"])
              .withColumn("amount_sum", total("amount", "_amount")).withColumn("n_lines", total("n", "_n"))
              .filter(F.col("n_lines") > 0))
    return to_series(totals, asked.columns)


def replay_requests(valid: DataFrame, lines: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """``request_id, t, forecast_then, forecast_now`` for every valid request.

    ``folder`` takes the changes of the requested scopes, which several steps read.
    """
    requests = asked_scopes(valid, "requested_at")
    asked = requests.groupBy(*SCOPE, "requested_at").agg(F.max("horizon").alias("max_horizon"))
    sinks.write_table(changes_between_requests(sales_changes(lines), products, asked), f"{folder}/changes")
    changes = lines.sparkSession.read.parquet(f"{folder}/changes")
    keys = [*SCOPE, "requested_at"]
    past = forecast_series(sales_when_asked(changes, asked), keys, 2, 12, "max_horizon", smoothing=None).forecast
    months = spread_steps(requests.select("request_id", *keys, "horizon"), "step", F.lit(1), F.col("horizon"))
    then = past.join(months, [*keys, "step"]).select("request_id", "t", F.col("forecast").alias("forecast_then"))
    now = (answer_requests(valid, feed.kept_lines(lines, ("product_id", "outlet_id")), products)
           .select("request_id", "t", F.col("forecast").alias("forecast_now")))
    return (then.unionByName(now, allowMissingColumns=True).groupBy("request_id", "t")
            .agg(F.max("forecast_then").alias("forecast_then"), F.max("forecast_now").alias("forecast_now")))


def request_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered request's forecast as it was when asked, beside today's."""
    folder = work_dir(spark, "request_replay")
    requests = read_table(spark, data_dir, "scenario_requests")
    sinks.write_table(validate_requests(requests, request_targets(spark, data_dir)).filter("valid"), f"{folder}/valid")
    return replay_requests(spark.read.parquet(f"{folder}/valid"), read_table(spark, data_dir, "invoice_lines"),
                           read_table(spark, data_dir, "products"), folder)
