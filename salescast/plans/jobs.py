"""Batch jobs that write their result tables.

Each job computes the row-level analysis once, writes it to the run folder
(cutting the lineage so that the four result tables do not recompute the
feed roll-up), derives the forecast, history, seasonality and accuracy
tables from that written table, and publishes the run atomically.  The
``*_job`` query functions take ``(spark, data_dir)`` and write below the
session's shared checkpoint folder; the ``run_*`` functions take an
explicit output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.calendar import month_label
from salescast.operators import accuracy as acc
from salescast.operators import report
from salescast.operators.forecast import forecast_from_indices, with_scenarios
from salescast.plans import family_queries, request_queries, upload_queries
from salescast.plans.forecasting import Forecast, forecast_series, seasonality_rows
from salescast.session import work_dir
from salescast.sources import csv_uploads, invoice_feed, sinks, workbooks
from salescast.sources.tables import read_table


def materialise(spark: SparkSession, run: Forecast, path: str) -> Forecast:
    """Write the analysed rows once and rebuild the run on the written table."""
    sinks.write_table(run.history, path)
    history = spark.read.parquet(path)
    carry = tuple(c for c in ("best_method",) if c in history.columns)
    if not isinstance(run.horizon, int):
        carry = carry + (run.horizon,)
    seasonality = seasonality_rows(history, run.keys, carry)
    forecast = forecast_from_indices(seasonality, run.keys, run.horizon, carry)
    return Forecast(run.keys, history, seasonality, forecast, run.smoothing, run.horizon)


def result_tables(run: Forecast, forecast: DataFrame, history_extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    keys = run.keys
    return {
        "forecast": forecast,
        "history": run.history.select(*keys, *report.HISTORY_COLUMNS, *history_extra),
        "seasonality": report.seasonality_table(run.seasonality, keys),
        "accuracy": acc.round_scores(run.accuracy).select(*keys, "method", "mape", "n_scored"),
    }


# -- invoice feed ---------------------------------------------------------------

def run_invoice_family_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Family forecast of the invoice feed; returns the committed run folder."""
    run_id, run_dir = sinks.new_run_dir(out_dir)
    run = materialise(spark, family_queries.family_forecast(spark, data_dir, carry_best=True),
                      f"{run_dir}/_analysis")
    forecast = run.forecast.select("family", "t", "year", "month", "trend", "seasonal_index", "forecast",
                                   "best_method")
    for name, df in result_tables(run, forecast).items():
        sinks.write_table(df, f"{run_dir}/{name}")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def invoice_family_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: forecast per family, with the four tables written."""
    out = work_dir(spark, "invoice_family_forecast")
    run_invoice_family_forecast(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast")


def results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four family result tables in Parquet and CSV and count them back."""
    out = work_dir(spark, "results_export")
    run_dir = run_invoice_family_forecast(spark, data_dir, f"{out}/forecast")
    counts = []
    for name in ("forecast", "history", "seasonality", "accuracy"):
        table = spark.read.parquet(f"{run_dir}/{name}")
        for fmt in ("parquet", "csv"):
            path = f"{out}/export/{fmt}/{name}"
            sinks.write_table(table, path, fmt, mode="overwrite")
            back = spark.read.format(fmt).option("header", True).load(path)
            counts.append(back.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_invoice_line_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the clean line table and the quarantine of invalid current versions.

    Versions are resolved once, into the run folder; both tables come from there.
    Each run is published under ``out_dir`` through the commit log, so the
    current tables are those of the latest run; a rerun on the same feed
    publishes identical tables and never deletes an earlier run.  Returns
    the run folder (tables ``clean_lines`` and ``quarantine``).
    """
    feed = read_table(spark, data_dir, "invoice_lines")
    products = read_table(spark, data_dir, "products")
    run_id, run_dir = sinks.new_run_dir(out_dir)
    fields = ("invoice_id", "invoice_ts", "outlet_id", "product_id", "quantity", "net_amount")
    sinks.write_table(invoice_feed.latest_versions(feed, fields), f"{run_dir}/_current")
    current = spark.read.parquet(f"{run_dir}/_current")
    clean = (invoice_feed.valid_lines(current).join(invoice_feed.product_family(products), "product_id", "left")
             .select("line_id", "invoice_id", "invoice_ts", "loaded_ts", "outlet_id", "product_id",
                     "quantity", "net_amount", "family", "t"))
    sinks.write_table(clean, f"{run_dir}/clean_lines")
    sinks.write_table(invoice_feed.invalid_lines(current), f"{run_dir}/quarantine")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def invoice_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid invoice lines with family and period, written with their quarantine."""
    out = work_dir(spark, "invoice_line_ingest")
    run_invoice_line_ingest(spark, data_dir, out)
    return sinks.read_result(spark, out, "clean_lines")


def invoice_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid current versions, written to their own table and read back."""
    path = f"{work_dir(spark, 'invoice_line_quarantine')}/quarantine"
    sinks.write_table(invoice_feed.quarantine(read_table(spark, data_dir, "invoice_lines")), path)
    return spark.read.parquet(path)


# -- page report and requests ---------------------------------------------------

def run_scenario_report(spark: SparkSession, data_dir: str, out_dir: str, method: str = "ses",
                        pessimistic_pct: int = -15, optimistic_pct: int = 20) -> str:
    """The page's report per family: scenario forecast with labels, history
    with the displayed trend, seasonality, accuracy and the timeline."""
    m = report.normalize_method(method)
    run_id, run_dir = sinks.new_run_dir(out_dir)
    run = materialise(spark, family_queries.family_forecast(spark, data_dir), f"{run_dir}/_analysis")
    run.history = report.select_trend(run.history, m)
    band = with_scenarios(run.forecast, pessimistic_pct, optimistic_pct)
    forecast = (report.with_month_label(band)
                .select("family", "t", "month_label", "pessimistic", "forecast", "optimistic",
                        F.lit(m).alias("active_method")))
    tables = result_tables(run, forecast, ("active_trend",))
    tables["timeline"] = report.timeline(run.history, band, run.keys)
    for name, df in tables.items():
        sinks.write_table(df, f"{run_dir}/{name}")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload page's report per family (method ses, -15/+20), with its tables written."""
    out = work_dir(spark, "scenario_report")
    run_scenario_report(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast")


def run_request_validation(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the verdict of every request and, apart, the rejected ones with
    their reason (tables ``verdicts`` and ``quarantine``); returns the run folder."""
    run_id, run_dir = sinks.new_run_dir(out_dir)
    sinks.write_table(request_queries.scenario_request_validation(spark, data_dir), f"{run_dir}/verdicts")
    verdicts = spark.read.parquet(f"{run_dir}/verdicts")
    sinks.write_table(verdicts.filter(~F.col("valid")), f"{run_dir}/quarantine")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def scenario_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdicts; rejected requests are also written to a quarantine table."""
    out = work_dir(spark, "scenario_requests")
    run_request_validation(spark, data_dir, out)
    return sinks.read_result(spark, out, "verdicts")


# -- uploads --------------------------------------------------------------------

def run_workbook_forecast(spark: SparkSession, data_dir: str, out_dir: str, family: bool = False) -> str:
    """Forecast every workbook (or workbook and family) and write the tables.

    Workbooks are decoded once into the run folder; the list of rejected
    workbooks and the series both come from that written table.
    """
    sheet = workbooks.FAMILY_SHEET if family else workbooks.GLOBAL_SHEET
    run_id, run_dir = sinks.new_run_dir(out_dir)
    sinks.write_table(workbooks.decode_sheets(read_table(spark, data_dir, "workbook_files"), sheet),
                      f"{run_dir}/_decoded")
    decoded = spark.read.parquet(f"{run_dir}/_decoded")
    sinks.write_table(workbooks.failures(decoded), f"{run_dir}/rejected")
    keys = ["path", "family"] if family else ["path"]
    series = upload_queries.workbook_series_from(workbooks.typed_rows(decoded, with_family=family), keys)
    run = materialise(spark, forecast_series(series, keys), f"{run_dir}/_analysis")
    forecast = run.forecast.select(*run.keys, "t", "month", "trend", "seasonal_index", "forecast")
    for name, df in result_tables(run, forecast).items():
        sinks.write_table(df, f"{run_dir}/{name}")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def workbook_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every workbook's global sheet, with the result tables written."""
    out = work_dir(spark, "workbook_forecast")
    run_workbook_forecast(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast")


def family_workbook_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every workbook and family, with the result tables written."""
    out = work_dir(spark, "family_workbook_forecast")
    run_workbook_forecast(spark, data_dir, out, family=True)
    return sinks.read_result(spark, out, "forecast")


def run_csv_upload_forecast(spark: SparkSession, data_dir: str, out_dir: str,
                            pessimistic_pct: int = -10, optimistic_pct: int = 10) -> str:
    """Forecast every uploaded CSV file with scenarios and write the tables.

    The uploads are parsed once into the run folder; rejected files and the
    clean series both come from that written table.
    """
    run_id, run_dir = sinks.new_run_dir(out_dir)
    uploads = read_table(spark, data_dir, "upload_lines")
    sinks.write_table(csv_uploads.parse_uploads(uploads), f"{run_dir}/_parsed")
    parsed = spark.read.parquet(f"{run_dir}/_parsed")
    sinks.write_table(csv_uploads.rejected_uploads(parsed, uploads), f"{run_dir}/rejected")
    series = csv_uploads.clean_uploads(parsed, spark.read.parquet(f"{run_dir}/rejected"))
    run = materialise(spark, forecast_series(series, ["file_name"]), f"{run_dir}/_analysis")
    band = with_scenarios(run.forecast, pessimistic_pct, optimistic_pct)
    forecast = band.select("file_name", "t", month_label("month", "year").alias("month_label"),
                           "pessimistic", "forecast", "optimistic")
    for name, df in result_tables(run, forecast).items():
        sinks.write_table(df, f"{run_dir}/{name}")
    sinks.commit_run(spark, out_dir, run_id)
    return run_dir


def csv_upload_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario forecast of every uploaded CSV file, with the result tables written."""
    out = work_dir(spark, "csv_upload_forecast")
    run_csv_upload_forecast(spark, data_dir, out)
    return sinks.read_result(spark, out, "forecast")
