"""Streaming monthly sales per family with late corrections applied.

The feed is read as a stream; each micro-batch is merged into a
``MonthlyStore`` (per-line state, newest version wins, retractions of
superseded versions).  Structured Streaming's checkpoint records the source
progress, and the store's progress log records the last merged batch id,
so a restarted query skips a batch that was merged before the stop and
never counts a version twice.  No row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.plans.incremental import MonthlyStore
from salescast.sources.tables import read_table
from salescast.streaming.sources import stream_table


def run_streaming_monthly_sales(spark: SparkSession, data_dir: str, store_root: str,
                                checkpoint: str) -> MonthlyStore:
    """Process everything available, then stop (``availableNow``)."""
    products = read_table(spark, data_dir, "products")
    store = MonthlyStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        head = store.head()
        if head is not None and head.batch_id is not None and head.batch_id >= batch_id:
            return  # merged before a restart
        name = f"batch-{batch_id:09d}"
        store.apply(batch.withColumn("batch", F.lit(name)), products, name, batch_id)

    query = (stream_table(spark, data_dir, "invoice_lines").writeStream
             .foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly family sales maintained from the feed read as a stream."""
    from salescast.session import work_dir
    root = work_dir(spark, "streaming_monthly_sales")
    store = run_streaming_monthly_sales(spark, data_dir, f"{root}/store", f"{root}/checkpoint")
    return store.table()
