"""Streaming report of feed rows that arrive behind an event-time watermark.

For a row, the watermark is the latest invoice time among rows loaded
strictly earlier, minus a delay (30 days).  A row whose invoice time lies
before its watermark is too late for an event-time aggregation with that
delay.

Each micro-batch is reduced to totals per load and invoice time and appended
to a log; the report is computed from the log.  It therefore depends neither on
the order in which files arrive nor on how the stream is cut.  Rows of a batch
count once the batch stands in the progress log, so a restart neither loses
nor recounts any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index, utc_year_month
from salescast.session import work_dir
from salescast.sources.invoice_feed import ORIGIN_YEAR
from salescast.sources.sinks import read_or_empty
from salescast.streaming.sources import BATCH_BYTES, stream_table

DELAY_SECONDS = 30 * 86400
ARRIVALS = "loaded_ts timestamp, invoice_ts timestamp, n_rows bigint, amount decimal(28,2), run string"
PROGRESS = "batch_id bigint, run string"


def arrivals(rows: DataFrame) -> DataFrame:
    """Number of rows and sum of amounts per load and invoice time."""
    return (rows.groupBy("loaded_ts", "invoice_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("net_amount").cast("decimal(28,2)").alias("amount")))


def late_arrivals(totals: DataFrame, delay_seconds: int = DELAY_SECONDS, ranges: int | None = None) -> DataFrame:
    """The ``arrivals`` whose rows are too late.

    The running maximum of invoice times over load instants is computed in
    ``ranges`` slices of equal size: slice boundaries are quantiles of the
    load instants (a bounded list of ``ranges - 1`` numbers), each slice folds
    its own instants in order, and a prefix over the slice maxima (one row per
    slice) joins them up.  No slice is hot, whatever the load pattern.
    """
    n = ranges or int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    instants = (totals.groupBy("loaded_ts").agg(F.max("invoice_ts").alias("m"))
                .withColumn("_us", F.unix_micros("loaded_ts")))
    bounds = []
    if n > 1:
        bounds = instants.agg(F.percentile_approx("_us", [i / n for i in range(1, n)], 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<bigint>")
    instants = instants.withColumn("_slice", F.size(F.filter(cuts, lambda b: b < F.col("_us"))))
    earlier_slices = F.max("slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = (instants.groupBy("_slice").agg(F.max("m").alias("slice_max"))
              .withColumn("prev_slices", earlier_slices).select("_slice", "prev_slices"))
    within = F.max("m").over(Window.partitionBy("_slice").orderBy("loaded_ts").rowsBetween(Window.unboundedPreceding, -1))
    marks = (instants.withColumn("prev_same_slice", within).join(slices, "_slice")
             .select("loaded_ts", F.greatest("prev_same_slice", "prev_slices").alias("prev_max")))
    limit = F.col("prev_max") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return totals.filter(F.col("invoice_ts").isNotNull()).join(marks, "loaded_ts").filter(F.col("invoice_ts") < limit)


def late_counts(late: DataFrame) -> DataFrame:
    """Late rows and their amount in thousands per invoice month."""
    year, month = utc_year_month("invoice_ts")
    return (late.groupBy(period_index(year, month, ORIGIN_YEAR).alias("t"))
            .agg(F.sum("n_rows").cast("bigint").alias("n_late_rows"),
                 (F.coalesce(F.sum("amount"), F.lit(0)).cast("double") / 1000.0).alias("late_amount")))


def run_streaming_late_lines(spark: SparkSession, data_dir: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the stream to the end of the available data; returns all arrivals so far."""
    root = root.rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        merged = read_or_empty(spark, f"{root}/_progress", PROGRESS).filter(F.col("batch_id") == batch_id)
        if not merged.isEmpty():
            return  # logged before a restart
        run = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        arrivals(batch).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/arrivals")
        spark.createDataFrame([(batch_id, run)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{root}/_progress")

    (stream_table(spark, data_dir, "invoice_lines", batch_bytes).writeStream.foreachBatch(append)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    logged = read_or_empty(spark, f"{root}/arrivals", ARRIVALS).join(
        read_or_empty(spark, f"{root}/_progress", PROGRESS), "run", "left_semi")
    return logged.groupBy("loaded_ts", "invoice_ts").agg(F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"))


def streaming_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind a 30-day event-time watermark per invoice month, from the feed read as a stream."""
    return late_counts(late_arrivals(run_streaming_late_lines(spark, data_dir, work_dir(spark, "streaming_late_lines"))))
