"""Forecast requests from the forecasting page: validation and answers.

Requests name a scope (global, a family or an outlet), a display trend,
scenario percentages and a horizon.  Valid requests are answered in bulk:
each distinct requested scope is rolled up and forecast once, up to the
longest horizon asked for it, and every request then takes its own first
``horizon`` months with its own percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.calendar import month_label
from salescast.functions.text import normalize_code, normalize_label, strip_whitespace
from salescast.operators.forecast import spread_steps
from salescast.operators.series import regroup_totals, to_series
from salescast.plans.forecasting import forecast_series
from salescast.session import work_dir
from salescast.sources import invoice_feed as feed
from salescast.sources import sinks
from salescast.sources.tables import read_table

SCOPES = ("global", "family", "outlet")
METHODS = ("ols", "ma", "ses")
# Rules in the order they are checked; the first failing one is the reason.
RULES = ("bad_scope", "bad_scope_value", "bad_method", "bad_pessimistic", "bad_optimistic",
         "bad_horizon")


def request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``(scope, target)`` pairs: family codes and outlet ids as text.

    Both lists are lookup tables (families are fixed; outlets are one row
    per trading point), so the check is an ordinary left join.
    """
    families = read_table(spark, data_dir, "product_families").select(
        F.lit("family").alias("_scope"), F.col("family_code").alias("_target"))
    outlets = read_table(spark, data_dir, "outlets").select(
        F.lit("outlet").alias("_scope"), F.col("outlet_id").cast("string").alias("_target"))
    return families.unionByName(outlets).distinct()


def validate_requests(requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Every distinct request with ``valid`` and the first failing ``reason``."""
    req = (requests.dropDuplicates(["request_id"])
           .withColumn("scope_n", normalize_label("scope"))
           .withColumn("method_n", normalize_label("method"))
           .withColumn("target", F.when(F.col("scope_n") == "family", normalize_code("scope_value"))
                       .when(F.col("scope_n") == "outlet", strip_whitespace("scope_value"))))
    joined = req.join(targets, (req["scope_n"] == targets["_scope"]) & (req["target"] == targets["_target"]),
                      "left")
    checks = [
        ~F.coalesce(F.col("scope_n").isin(*SCOPES), F.lit(False)),
        (F.col("scope_n") != "global") & F.col("_target").isNull(),
        ~F.coalesce(F.col("method_n").isin(*METHODS), F.lit(False)),
        ~F.coalesce(F.col("pessimistic_pct").between(-30, 0), F.lit(False)),
        ~F.coalesce(F.col("optimistic_pct").between(0, 30), F.lit(False)),
        ~F.coalesce(F.col("horizon") >= 1, F.lit(False)),
    ]
    reason = F.lit(None).cast("string")
    for rule, failed in reversed(list(zip(RULES, checks))):
        reason = F.when(failed, F.lit(rule)).otherwise(reason)
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def scenario_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "scenario_requests")
    return validate_requests(requests, request_targets(spark, data_dir)).select("request_id", "valid", "reason")


def by_scope(rows: DataFrame, products: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Each row of ``rows`` once for every scope it counts towards: all sales, its family
    and its outlet, as ``scope`` and ``target`` beside the ``carried`` columns."""
    with_family = rows.join(feed.product_family(products), "product_id", "left")
    scopes = F.array(
        F.struct(F.lit("global").alias("scope"), F.lit("").alias("target")),
        F.struct(F.lit("family").alias("scope"), F.col("family").alias("target")),
        F.struct(F.lit("outlet").alias("scope"), F.col("outlet_id").cast("string").alias("target")))
    return with_family.select(*carried, F.inline(scopes)).filter(F.col("target").isNotNull())


def scope_series(kept: DataFrame, products: DataFrame, wanted: DataFrame) -> DataFrame:
    """Monthly series keyed by ``(scope, target)`` for the requested scopes only.

    Kept lines are aggregated once by product, outlet and month.  Each of
    those rows then counts towards three scopes (global, its family, its
    outlet) - the same as grouping sets - and one more aggregation yields
    every scope series, so the feed is read and shuffled once.  The join keeps
    only scopes that some valid request asks for.
    """
    base = feed.line_totals(kept, ["product_id", "outlet_id"])
    spread = by_scope(base, products, ("year", "month", "t", "amount_sum", "n_lines"))
    return to_series(regroup_totals(spread, ["scope", "target"]), ["scope", "target"]).join(wanted, ["scope", "target"])


def asked_scopes(valid: DataFrame, *carried: str) -> DataFrame:
    """Valid requests with the ``scope`` and ``target`` of the series they ask for, and the ``carried`` columns."""
    return valid.select("request_id", *carried, F.col("scope_n").alias("scope"),
                        F.coalesce("target", F.lit("")).alias("target"), F.col("method_n").alias("method"),
                        "pessimistic_pct", "optimistic_pct", "horizon")


def answer_requests(valid: DataFrame, kept: DataFrame, products: DataFrame) -> DataFrame:
    """Scenario forecast rows for every valid request (one answer per id).

    Requests are spread over their months first, so each meets only the months
    it asks for and a popular scope is joined by scope and month.
    """
    req = asked_scopes(valid)
    wanted = req.groupBy("scope", "target").agg(F.max("horizon").alias("max_horizon"))
    series = scope_series(kept, products, wanted)
    run = forecast_series(series, ["scope", "target"], 2, 12, "max_horizon", smoothing=None)
    asked = spread_steps(req, "step", F.lit(1), F.col("horizon")).drop("horizon")
    rows = run.forecast.join(asked, ["scope", "target", "step"])
    f = F.col("forecast")
    return rows.select(
        "request_id", "t", month_label("month", "year").alias("month_label"),
        (f * (1.0 + F.col("pessimistic_pct") / 100.0)).alias("pessimistic"), "forecast",
        (f * (1.0 + F.col("optimistic_pct") / 100.0)).alias("optimistic"), "method")


def run_scenario_requests(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Answer every valid request and set the others aside with their reason
    (tables ``answers`` and ``rejected``); returns the run folder."""
    run_id, run_dir = sinks.new_run_dir(out_dir)
    requests = read_table(spark, data_dir, "scenario_requests")
    sinks.write_table(validate_requests(requests, request_targets(spark, data_dir)), f"{run_dir}/_checked")
    checked = spark.read.parquet(f"{run_dir}/_checked")
    sinks.write_table(checked.filter("not valid").select("request_id", "reason"), f"{run_dir}/rejected")
    kept = feed.kept_lines(read_table(spark, data_dir, "invoice_lines"), ("product_id", "outlet_id"))
    answers = answer_requests(checked.filter("valid"), kept, read_table(spark, data_dir, "products"))
    sinks.write_table(answers, f"{run_dir}/answers")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def scenario_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid request once with its scope, horizon and percentages."""
    out = work_dir(spark, "scenario_request_answers")
    run_scenario_requests(spark, data_dir, out)
    return sinks.read_result(spark, out, "answers")
