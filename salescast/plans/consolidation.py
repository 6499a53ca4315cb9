"""One consolidated series from the sales files of all agencies and entities.

Files count months in their own way, so rows are placed by calendar year and
month.  A month that a source lacks between its first and last one is filled
with the source's mean for that calendar month, since a blank cell does not
mean that nothing was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index
from salescast.plans.forecasting import forecast_series
from salescast.plans.jobs import materialise, result_tables
from salescast.session import work_dir
from salescast.sources import csv_uploads, loader, sinks, workbooks
from salescast.sources.invoice_feed import ORIGIN_YEAR
from salescast.sources.tables import read_table


def filled_sources(rows: DataFrame) -> DataFrame:
    """``source, t, sales, filled`` from ``source, year, month, sales``.

    Rows of one source and month are added up.  Months missing between the
    first and last of a source get the mean of its other years, if there are
    any.  Rows outside the months 1 to 12 or the years 1 to 9999 are ignored.
    """
    placed = rows.filter(F.col("month").between(1, 12) & F.col("year").between(1, 9999) & F.col("sales").isNotNull())
    monthly = (placed.withColumn("t", period_index("year", "month", ORIGIN_YEAR))
               .groupBy("source", "month", "t").agg(F.sum("sales").alias("sales")))
    ends = monthly.groupBy("source").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    known = monthly.groupBy("source", "month").agg(
        F.avg("sales").alias("usual"), F.map_from_entries(F.collect_list(F.struct("t", "sales"))).alias("known"))
    first = F.col("first_t") + F.pmod(F.col("month") - F.col("first_t"), F.lit(12))
    steps = F.when(first <= F.col("last_t"), F.sequence(first, F.col("last_t"), F.lit(12)))
    value = F.element_at("known", F.col("t"))
    return (known.join(ends, "source").select("source", "usual", "known", F.explode(steps).alias("t"))
            .select("source", "t", F.coalesce(value, "usual").alias("sales"), value.isNull().alias("filled")))


def consolidated_months(filled: DataFrame) -> DataFrame:
    """The sum of all sources per month, and how many values are real and filled."""
    year = F.floor((F.col("t") - 1) / 12) + ORIGIN_YEAR
    return (filled.groupBy("t")
            .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("n_sources"), F.count_if("filled").alias("n_filled"))
            .select("t", year.cast("int").alias("year"), (F.pmod(F.col("t") - 1, F.lit(12)) + 1).alias("month"),
                    "sales", "n_sources", "n_filled"))


def run_consolidated_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Forecast the sum of all uploaded files; returns the run folder.

    Besides the four result tables it writes ``months`` (values behind each
    month) and ``left_out`` (sources that give no rows, with the reason).
    Every file is parsed once.
    """
    run_id, run_dir = sinks.new_run_dir(out_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        sinks.write_table(df, f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    files = read_table(spark, data_dir, "workbook_files")
    lines = loader.csv_lines(read_table(spark, data_dir, "upload_lines"), files)
    parsed = stored(csv_uploads.parse_uploads(lines), "_parsed")
    decoded = stored(workbooks.decode_sheets(files.filter(~loader.is_csv("path"))), "_decoded")
    rejected = stored(csv_uploads.rejected_uploads(parsed, lines)
                      .union(workbooks.failures(decoded)).toDF("source", "reason"), "_rejected")
    sales = (csv_uploads.clean_uploads(parsed, rejected.withColumnRenamed("source", "file_name"))
             .select(F.col("file_name").alias("source"), "year", "month", "sales")
             .union(loader.accepted_rows(decoded).select("source", "year", "month", "sales")))
    filled = stored(filled_sources(sales), "_sources")
    months = stored(consolidated_months(filled), "months")

    complete = workbooks.typed_rows(decoded).dropna().select(F.col("path").alias("source")).distinct()
    repeated = complete.join(loader.accepted_rows(decoded), "source", "left_anti").withColumn("reason", F.lit("duplicate_period"))
    names = lines.select("file_name").union(files.select("path")).distinct().toDF("source")
    left_out = (names.join(filled, "source", "left_anti").join(rejected.union(repeated), "source", "left")
                .groupBy("source").agg(F.coalesce(F.min("reason"), F.lit("no_complete_rows")).alias("reason")))
    sinks.write_table(left_out, f"{run_dir}/left_out")

    run = materialise(spark, forecast_series(months, []), f"{run_dir}/_analysis")
    forecast = run.forecast.select("t", "year", "month", "trend", "seasonal_index", "forecast")
    for name, df in result_tables(run, forecast).items():
        sinks.write_table(df, f"{run_dir}/{name}")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def consolidated_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast of all agencies' and entities' sales together."""
    out = work_dir(spark, "consolidated_forecast")
    run_consolidated_forecast(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast")


def workbook_breakdown_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each workbook's sales per family add up to its global sales.

    One row per workbook and month of those that hold both sheets, with the gap
    and the number of families that lack a figure in that month.
    """
    files = read_table(spark, data_dir, "workbook_files")
    whole = workbooks.typed_rows(workbooks.decode_sheets(files, workbooks.GLOBAL_SHEET))
    parts = workbooks.typed_rows(workbooks.decode_sheets(files, workbooks.FAMILY_SHEET), with_family=True)
    rows = (whole.select("path", "t", F.lit(True).alias("whole"), F.lit(None).cast("string").alias("family"), "sales")
            .union(parts.select("path", "t", F.lit(False), "family", "sales")).filter("t is not null"))
    path = work_dir(spark, "workbook_months")
    sinks.write_table(rows.groupBy("path", "t", "whole", "family").agg(F.sum("sales").alias("sales")), path)
    months = spark.read.parquet(path)

    part = F.when(~F.col("whole"), F.struct("family"))
    books = (months.groupBy("path").agg(F.count_distinct(part).alias("families"), F.bool_or("whole").alias("has_whole"))
             .filter("has_whole and families > 0"))
    sums = months.groupBy("path", "t").agg(
        F.sum(F.when(F.col("whole"), F.col("sales"))).alias("global_sales"),
        F.sum(F.when(~F.col("whole"), F.col("sales"))).alias("family_sum"),
        F.count(F.when(~F.col("whole"), F.col("sales"))).alias("n_families"))
    return sums.join(books, "path").select(
        "path", "t", "global_sales", "family_sum", "n_families", (F.col("families") - F.col("n_families")).alias("n_missing"),
        F.round(F.col("family_sum") - F.col("global_sales"), 6).alias("gap"))
