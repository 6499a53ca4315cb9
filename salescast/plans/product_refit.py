"""Product forecasts kept current as invoice lines are loaded.

Each run merges the load days since the last one into a monthly store per
product and refits only the products whose sales these days changed.  What a
refit needs is kept per product: the exact monthly totals after the run
(``totals``) and how many load days changed it (``products``), beside the
forecast rows themselves (``forecasts``).  A run therefore reads the totals of
the products that its days touched, never their lines.

All three tables are appended to and carry the name of the run.  Their rows
count once the run stands in the log ``_refits`` with its last day, so a run
that stops half-way is repeated from the last logged day and no day is
counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators.series import to_series, zero_fill
from salescast.plans.forecasting import forecast_series
from salescast.plans.incremental import load_day, upsert_load_batches
from salescast.session import work_dir
from salescast.sources import invoice_feed as feed
from salescast.sources.sinks import read_or_empty, write_table
from salescast.sources.tables import read_table

REFITS = "version bigint, run string, last_day string"
PRODUCTS = "product_id bigint, changed_on string, n_changes bigint, run string"
TOTALS = "product_id bigint, year int, month int, t int, amount_sum decimal(28,2), n_lines bigint, run string"
FORECASTS = ("product_id bigint, t int, month int, trend double, seasonal_index double, forecast double, "
             "run string")


def changed_days(changes: DataFrame) -> DataFrame:
    """``product_id, changed_on, n_changes``: the load days that changed each product.

    ``changes`` holds exact differences per ``batch`` (a load day), product and
    month, and the totals before them under an empty ``batch``.  A day changes a
    product when its sales differ in a month of the history, or when the product
    gets its first line or loses its last one.
    """
    in_history = F.col("t").between(1, feed.HISTORY_MONTHS)
    days = changes.groupBy("product_id", "batch").agg(
        F.sum("n_lines").alias("n"), F.max(in_history & (F.col("amount_sum") != 0)).alias("moved"))
    after = F.sum("n").over(Window.partitionBy("product_id").orderBy("batch"))
    changed = (F.col("batch") != "") & (F.col("moved") | ((F.col("after") == 0) != (F.col("after") == F.col("n"))))
    return (days.withColumn("after", after).withColumn("_day", F.when(changed, F.col("batch")))
            .groupBy("product_id").agg(F.max("_day").alias("changed_on"), F.count("_day").alias("n_changes")))


class ProductForecasts:
    """Forecasts of all products under ``root``, refitted load by load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def head(self):
        """Log row of the last finished run, or None."""
        return read_or_empty(self.spark, f"{self.root}/_refits", REFITS).orderBy(F.desc("version")).first()

    def _committed(self, name: str, schema: str) -> DataFrame:
        runs = read_or_empty(self.spark, f"{self.root}/_refits", REFITS).select("run")
        return read_or_empty(self.spark, f"{self.root}/{name}", schema).join(runs, "run", "left_semi")

    def _write(self, rows: DataFrame, name: str, run: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}/run={run}"
        write_table(rows, path)
        return self.spark.read.schema(schema.rpartition(",")[0]).parquet(path)

    def apply(self, feed_rows: DataFrame, until_day: str) -> None:
        """Bring all forecasts to the state after load day ``until_day`` (``yyyy-MM-dd``, UTC)."""
        head = self.head()
        if head is not None and head.last_day >= until_day:
            return
        store = upsert_load_batches(self.spark, feed_rows, None, f"{self.root}/sales", until_day, "product_id")
        version = 0 if head is None else head.version + 1
        run = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        changes = store.changes(None if head is None else head.last_day, until_day).drop("run")
        if head is not None:
            touched = changes.select("product_id").distinct()
            newest = (self._committed("products", PRODUCTS).join(touched, "product_id", "left_semi")
                      .groupBy("product_id").agg(F.max("run").alias("run")))
            before = self._committed("totals", TOTALS).join(newest, ["product_id", "run"], "left_semi")
            changes = changes.unionByName(before.drop("run").withColumn("batch", F.lit("")))
        products = self._write(changed_days(changes), "products", run, PRODUCTS)
        totals = self._write(
            changes.groupBy("product_id", "year", "month", "t")
            .agg(F.sum("amount_sum").cast("decimal(28,2)").alias("amount_sum"), F.sum("n_lines").alias("n_lines"))
            .filter(F.col("n_lines") != 0), "totals", run, TOTALS)
        refit = totals.join(products.filter(F.col("n_changes") > 0), "product_id", "left_semi")
        series = to_series(zero_fill(refit, ["product_id"], 1, feed.HISTORY_MONTHS, feed.ORIGIN_YEAR), ["product_id"])
        rows = forecast_series(series, ["product_id"], smoothing=None).forecast
        self._write(rows.select("product_id", "t", "month", "trend", "seasonal_index", "forecast"), "forecasts", run,
                    FORECASTS)
        (self.spark.createDataFrame([(version, run, until_day)], REFITS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_refits"))

    def table(self) -> DataFrame:
        """Current forecast rows with the last day that changed the product and the number of such days."""
        changed = F.when(F.col("n_changes") > 0, F.col("run"))
        products = self._committed("products", PRODUCTS).groupBy("product_id").agg(
            F.max("changed_on").cast("date").alias("changed_on"), F.sum("n_changes").alias("n_changes"),
            F.max(changed).alias("run"))
        return self._committed("forecasts", FORECASTS).join(products, ["product_id", "run"]).select(
            "product_id", "t", "month", "trend", "seasonal_index", "forecast", "changed_on", "n_changes")


def daily_product_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every load day of the feed to new product forecasts and return them."""
    lines = read_table(spark, data_dir, "invoice_lines")
    last = lines.agg(F.max("loaded_ts").alias("loaded_ts")).select(load_day()).first()[0]
    forecasts = ProductForecasts(spark, work_dir(spark, "product_forecasts"))
    forecasts.apply(lines, last or "1970-01-01")
    return forecasts.table()
