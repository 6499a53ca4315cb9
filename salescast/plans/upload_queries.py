"""Queries over uploaded CSV files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import report
from salescast.plans.forecasting import forecast_series
from salescast.sources import csv_uploads, loader, workbooks
from salescast.sources.tables import read_table

OUTLIERS = 2
HORIZON = 12


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every uploaded CSV data line, columns matched by header name."""
    return csv_uploads.parse_uploads(_uploads(spark, data_dir)).select(
        "file_name", "line_no", "year", "month", "t", "sales_text", "family")


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file's header fields with trimmed and working names."""
    return csv_uploads.header_report(_uploads(spark, data_dir)).select(
        "file_name", "position", "raw_name", "name", "working_name", "complete")


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric row per file and period; rejected files give no rows."""
    return csv_uploads.clean_uploads(csv_uploads.parse_uploads(_uploads(spark, data_dir)))


def rejected_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files set aside by the cleaning step, with the reason."""
    uploads = _uploads(spark, data_dir)
    return csv_uploads.rejected_uploads(csv_uploads.parse_uploads(uploads), uploads)


def upload_forecast(spark: SparkSession, data_dir: str, smoothing: str | None = "first"):
    """Forecast run over every clean upload, one series per file."""
    return forecast_series(clean_sales(spark, data_dir), ["file_name"], OUTLIERS, 12, HORIZON, smoothing)


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload forecast from its own last month."""
    rows = report.with_month_label(upload_forecast(spark, data_dir, smoothing=None).forecast)
    return rows.select("file_name", "t", "year", "month", "month_label", "forecast")


def upload_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of the three trends for every uploaded file, as the
    upload page shows them side by side (one row per file and method)."""
    return upload_forecast(spark, data_dir).accuracy.select("file_name", "method", "mape", "n_scored")


def upload_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired monthly sales of every uploaded file with the three trend columns."""
    return report.history_table(upload_forecast(spark, data_dir).history, ["file_name"]).select(
        "file_name", *report.HISTORY_COLUMNS)


def upload_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal indices of every uploaded file, one row per file and calendar month."""
    return report.seasonality_table(upload_forecast(spark, data_dir, smoothing=None).seasonality,
                                    ["file_name"])


def csv_upload_forecast(spark: SparkSession, data_dir: str, pessimistic_pct: int = -10,
                        optimistic_pct: int = 10) -> DataFrame:
    rows = report.with_month_label(upload_forecast(spark, data_dir, smoothing=None)
                                   .scenarios(pessimistic_pct, optimistic_pct))
    return rows.select("file_name", "t", "month_label", "pessimistic", "forecast", "optimistic")


def _workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the global sales sheet of every uploaded workbook."""
    decoded = workbooks.decode_sheets(_workbooks(spark, data_dir), workbooks.GLOBAL_SHEET)
    return workbooks.typed_rows(decoded).select("path", "row_number", "year", "month", "t", "sales")


def workbook_family_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the per-family sales sheet of every uploaded workbook."""
    decoded = workbooks.decode_sheets(_workbooks(spark, data_dir), workbooks.FAMILY_SHEET)
    return workbooks.typed_rows(decoded, with_family=True).select(
        "path", "row_number", "family", "year", "month", "t", "sales")


def unreadable_workbooks(spark: SparkSession, data_dir: str,
                         sheet: str = workbooks.GLOBAL_SHEET) -> DataFrame:
    """Workbooks whose sheet cannot be read, with the first failing reason."""
    decoded = workbooks.decode_sheets(_workbooks(spark, data_dir), sheet)
    return workbooks.failures(decoded)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV uploads and workbooks through the single suffix-routed reader."""
    return loader.load_sales(upload_lines=_uploads(spark, data_dir),
                             binary_files=_workbooks(spark, data_dir))


def workbook_series_from(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Complete workbook rows as series keyed by ``keys``; a series holding
    two rows for one period is rejected as a whole (found by aggregation,
    then removed with an anti-join, so no series is gathered whole)."""
    rows = rows.dropna(subset=["year", "month", "t", "sales"])
    clashes = (rows.groupBy(*keys, "t").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
               .select(*keys).distinct())
    cond = [rows[k].eqNullSafe(clashes[k]) for k in keys]
    return rows.join(clashes, cond, "left_anti").drop("row_number")


def workbook_series(spark: SparkSession, data_dir: str, family: bool = False) -> DataFrame:
    if family:
        return workbook_series_from(workbook_family_ingest(spark, data_dir), ["path", "family"])
    return workbook_series_from(workbook_ingest(spark, data_dir), ["path"])


def workbook_forecast(spark: SparkSession, data_dir: str, family: bool = False):
    keys = ["path", "family"] if family else ["path"]
    return forecast_series(workbook_series(spark, data_dir, family), keys, OUTLIERS, 12, HORIZON)
