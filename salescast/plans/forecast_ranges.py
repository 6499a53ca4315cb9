"""Forecast ranges learned from the errors of past forecasts.

Every product is forecast again from each of the last 24 month ends.  The ratio
of what it then sold to what was forecast says how far forecasts go wrong.
Ratios are pooled by family and months ahead as quantile sketches, one for each
month in which they became known.  Sketches merge, so the ranges that could have
been given at any earlier month end follow from them without the ratios, and
show how often later sales fell inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import to_series, zero_fill
from salescast.plans import forecasting
from salescast.plans.forecasting import forecast_series
from salescast.plans.planning_queries import FIRST_ORIGIN, LAST_ORIGIN, product_totals
from salescast.session import work_dir
from salescast.sources import sinks
from salescast.sources.invoice_feed import HISTORY_MONTHS, ORIGIN_YEAR

#: Share of past errors below the range, and up to its upper end.
LOW, HIGH = 0.1, 0.9
#: Forecasts below this give no ratio and no range.
LEAST_FORECAST = 0.001
#: Size of a sketch; its quantiles are then off by about 0.2% of the ratios at most.
SKETCH_SIZE = 2000


def past_errors(series: DataFrame, keys: list[str], first: int = FIRST_ORIGIN, last: int = LAST_ORIGIN) -> DataFrame:
    """``(*keys, lead, t, ratio)``: actual over forecast sales, from every month end ``first..last``.

    ``series`` has a row for every month; each forecast sees only those up to its
    month end.  It is counted first, so it should be stored.  Products are dealt to
    tasks before their months are repeated for every month end: no task sends the
    repeated rows on, and their number decides how many products one task gets.
    """
    origins = F.sequence(F.greatest("t", F.lit(first)), F.lit(last))
    known = series.filter(F.col("t") <= last)
    n_seen = known.agg(F.sum(F.size(origins))).first()[0] or 0
    seen = known.repartition(1 + n_seen // forecasting.TASK_ROWS, *keys).withColumn("origin", F.explode(origins))
    made = forecast_series(seen, [*keys, "origin"], smoothing=None, dealt=True).forecast.filter(F.col("forecast") >= LEAST_FORECAST)
    actual = series.select(*[F.col(key).alias(f"_{key}") for key in keys], F.col("t").alias("_t"), "sales")
    same = F.col("t") == F.col("_t")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    # equal months make a small file, but a large table to broadcast
    return made.join(actual.hint("merge"), same).select(*keys, F.col("step").alias("lead"), "t", (F.col("sales") / F.col("forecast")).alias("ratio"))


def error_sketches(errors: DataFrame) -> DataFrame:
    """A mergeable sketch of the ratios per family, lead and month in which they became known."""
    return (errors.groupBy("family", "lead", "t")
            .agg(F.kll_sketch_agg_double("ratio", SKETCH_SIZE).alias("sketch"), F.count("*").alias("n_errors")))


def learned_ranges(sketches: DataFrame, by: list[str]) -> DataFrame:
    """``(*by, n_errors, low_ratio, high_ratio)`` of merged sketches."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("n_errors").alias("n_errors"))
    point = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return merged.select(*by, "n_errors", point(LOW).alias("low_ratio"), point(HIGH).alias("high_ratio"))


def range_trial(errors: DataFrame, sketches: DataFrame, last: int = LAST_ORIGIN) -> DataFrame:
    """How many sales fell inside ranges learned only from errors known when they were forecast.

    One row per family and lead: ``n_tested``, ``n_inside``, ``share_inside``.
    Forecasts made before any error was known aren't tested.  The join keeps the few
    ranges in memory, never the errors, however small their file is.
    """
    known = sketches.filter(F.col("t") <= last).withColumn("origin", F.explode(F.sequence("t", F.lit(last))))
    ranges = learned_ranges(known, ["family", "lead", "origin"]).hint("shuffle_hash").alias("r")
    tested = errors.withColumn("origin", F.col("t") - F.col("lead")).alias("e").join(
        ranges, F.expr("e.family <=> r.family and e.lead = r.lead and e.origin = r.origin"))
    inside = F.col("ratio").between(F.col("low_ratio"), F.col("high_ratio"))
    return (tested.groupBy("e.family", "e.lead").agg(F.count("*").alias("n_tested"), F.count_if(inside).alias("n_inside"))
            .withColumn("share_inside", F.col("n_inside") / F.col("n_tested")))


def with_ranges(forecasts: DataFrame, ranges: DataFrame) -> DataFrame:
    """``forecasts`` with ``n_errors``, ``low`` and ``high``, by ``family`` and ``step``."""
    joined = forecasts.alias("f").join(ranges.alias("r"), F.expr("f.family <=> r.family and f.step = r.lead"), "left")
    end = lambda ratio: F.when(F.col("forecast") >= LEAST_FORECAST, F.col("forecast") * F.col(ratio))
    return joined.select("f.*", F.coalesce("n_errors", F.lit(0)).alias("n_errors"), end("low_ratio").alias("low"), end("high_ratio").alias("high"))


def run_forecast_ranges(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Forecast every product with its range; returns the run folder.

    Writes ``forecast``, and ``trial``: how well the ranges held in the past.
    """
    run_id, run_dir = sinks.new_run_dir(out_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        sinks.write_table(df, f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    keys = ["product_id", "family"]
    series = stored(to_series(zero_fill(product_totals(spark, data_dir), keys, 1, HISTORY_MONTHS, ORIGIN_YEAR), keys), "_series")
    errors = stored(past_errors(series, keys).select("family", "lead", "t", "ratio"), "_errors")
    sketches = stored(error_sketches(errors), "_sketches")
    forecasts = forecast_series(series, keys, smoothing=None, n_rows=series.count()).forecast
    stored(with_ranges(forecasts, learned_ranges(sketches, ["family", "lead"])), "forecast")
    stored(range_trial(errors, sketches), "trial")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def forecast_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product forecasts with the range that 80% of past errors would have stayed in."""
    out = work_dir(spark, "forecast_ranges")
    run_forecast_ranges(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast").select("product_id", "t", "family", "forecast", "n_errors", "low", "high")


def forecast_range_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many later sales fell inside ranges learned only from earlier errors."""
    out = work_dir(spark, "forecast_ranges")
    run_forecast_ranges(spark, data_dir, out)
    return sinks.read_result(spark, out, "trial")
