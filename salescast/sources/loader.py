"""One entry point for uploaded sales files, whatever their format.

The reader is chosen by the source name: a name ending in ``.csv`` is read
as CSV text, every other binary upload as a workbook, and Parquet tables
with the working columns are accepted as they are.  All return the same
cleaned monthly table ``(source, format, year, month, t, sales)``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.sources import csv_uploads, workbooks

OUTPUT = ("source", "format", "year", "month", "t", "sales")


def is_csv(name) -> F.Column:
    return F.col(name).endswith(".csv")


def csv_lines(upload_lines: DataFrame, binary_files: DataFrame) -> DataFrame:
    """Lines of all CSV files, whether they came as text lines or as files."""
    lines = csv_uploads.lines_from_text_files(binary_files.filter(is_csv("path")))
    return upload_lines.filter(is_csv("file_name")).select(lines.columns).union(lines)


def csv_sales(upload_lines: DataFrame) -> DataFrame:
    clean = csv_uploads.clean_uploads(csv_uploads.parse_uploads(upload_lines))
    return clean.select(F.col("file_name").alias("source"), F.lit("csv").alias("format"),
                        "year", "month", "t", "sales")


def workbook_sales(files: DataFrame) -> DataFrame:
    """Complete rows of readable workbooks; a workbook repeating a period is rejected.

    Workbooks are decoded once: repeats are counted by windows over the rows of
    one workbook, which one task has decoded before.
    """
    return accepted_rows(workbooks.decode_sheets(files))


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """``workbook_sales`` from sheets that are decoded already."""
    rows = workbooks.typed_rows(decoded).dropna(subset=["year", "month", "t", "sales"]).repartition("path")
    repeats = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("path", "t")))
    return (repeats.withColumn("_most", F.max("_n").over(Window.partitionBy("path"))).filter("_most = 1")
            .select(F.col("path").alias("source"), F.lit("xlsx").alias("format"),
                    "year", "month", "t", "sales"))


def load_sales(upload_lines: DataFrame | None = None, binary_files: DataFrame | None = None,
               parquet: DataFrame | None = None) -> DataFrame:
    """Union of all sources as one cleaned table, routed by name suffix.

    ``upload_lines`` holds text lines of uploads (``file_name, line_no,
    line``), ``binary_files`` a binary-file listing (``path, content``) and
    ``parquet`` ready monthly rows (``source, year, month, t, sales``).
    """
    parts = []
    texts = []
    if upload_lines is not None:
        texts.append(upload_lines.filter(is_csv("file_name")))
    if binary_files is not None:
        texts.append(csv_uploads.lines_from_text_files(binary_files.filter(is_csv("path"))))
        parts.append(workbook_sales(binary_files.filter(~is_csv("path"))))
    if texts:
        lines = texts[0]
        for extra in texts[1:]:
            lines = lines.unionByName(extra)
        parts.insert(0, csv_sales(lines))
    if parquet is not None:
        parts.append(parquet.select("source", F.lit("parquet").alias("format"), "year", "month", "t",
                                    F.col("sales").cast("double").alias("sales")))
    if not parts:
        raise ValueError("no source given")
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out.select(*OUTPUT)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned monthly rows of every CSV file under ``path`` (a folder or glob).

    Files are read line by line, a large one by several tasks; each file's own
    header decides its column order.
    """
    return csv_sales(csv_uploads.read_lines(spark, path))


def read_sales_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned monthly rows of the global sales sheet of every workbook under ``path``."""
    return workbook_sales(workbooks.read_workbook_files(spark, path))


def load_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path``: ``.parquet`` as tables, ``.csv`` as text,
    anything else as a workbook."""
    try:
        parquet = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                   .parquet(path))
    except AnalysisException:  # no Parquet file below the path
        parquet = None
    return load_sales(upload_lines=csv_uploads.read_lines(spark, path, "*.csv"),
                      binary_files=workbooks.read_workbook_files(spark, path, skip=(".csv", ".parquet")), parquet=parquet)
