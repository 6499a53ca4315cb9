"""The suffix-routed loader over a folder of CSV, workbook and Parquet files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salescast.sources import loader
from tests.test_plans import plan_text
from tests.test_workbooks import GLOBAL_ROWS, SHARED, build_workbook


def test_folder_of_mixed_uploads(spark):
    folder = tempfile.mkdtemp(prefix="salescast-loader-")
    # Made-up upload files.
    with open(os.path.join(folder, "north.csv"), "w", encoding="utf-8") as fh:
        fh.write('Mois, Année ,t,"Ventes (kMAD)"\n1,2021,1,10\n2,2021,2,"1,5"\n3,2021,3,12\n')
    with open(os.path.join(folder, "book.xlsx"), "wb") as fh:
        fh.write(build_workbook({"Ventes globales": GLOBAL_ROWS}, SHARED))
    ready = spark.createDataFrame([("south", 2021, 1, 1, 7.0)],
                                  "source string, year int, month int, t int, sales double")
    ready.write.parquet(os.path.join(folder, "south.parquet"))
    rows = {(os.path.basename(r.source), r.format, r.t): r.sales
            for r in loader.load_sales_files(spark, folder).collect()}
    assert rows[("north.csv", "csv", 1)] == 10.0 and rows[("north.csv", "csv", 3)] == 12.0
    assert ("north.csv", "csv", 2) not in rows
    assert rows[("book.xlsx", "xlsx", 1)] == 840.5
    assert rows[("south", "parquet", 1)] == 7.0
    csv_only = loader.read_sales_csv(spark, os.path.join(folder, "*.csv")).collect()
    assert sorted(r.t for r in csv_only) == [1, 3]


def test_folder_without_parquet(spark):
    folder = tempfile.mkdtemp(prefix="salescast-loader-")
    # Made-up upload file.
    with open(os.path.join(folder, "only.csv"), "w", encoding="utf-8") as fh:
        fh.write("Année,Mois,t,Ventes (kMAD)\n2021,1,1,5\n")
    rows = loader.load_sales_files(spark, folder).collect()
    assert [(r.format, r.t, r.sales) for r in rows] == [("csv", 1, 5.0)]


def test_workbook_with_repeated_period_is_rejected(spark):
    twice = [*GLOBAL_ROWS, (11, [("n", 2021), ("n", 1), ("n", 1), ("n", 3)])]
    files = [(name, build_workbook({"Ventes globales": rows}, SHARED)) for name, rows in (("once", GLOBAL_ROWS), ("twice", twice))]
    sales = loader.workbook_sales(spark.createDataFrame(files, "path string, content binary"))
    assert plan_text(sales).count("MapInPandas") == 1
    assert {r.source for r in sales.collect()} == {"once"}
