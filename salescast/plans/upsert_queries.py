"""The monthly sales table kept current by daily load batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.plans.incremental import load_day, upsert_load_batches
from salescast.session import work_dir
from salescast.sources.tables import read_table


def monthly_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily load batch of the feed to a new incremental store and
    return the table after the last one."""
    feed_rows = read_table(spark, data_dir, "invoice_lines")
    last = feed_rows.agg(F.max("loaded_ts").alias("loaded_ts")).select(load_day()).first()[0]
    store = upsert_load_batches(spark, feed_rows, read_table(spark, data_dir, "products"),
                                work_dir(spark, "monthly_sales_upsert"), last or "1970-01-01")
    return store.table()
