"""Consolidated sales of all uploads, and workbooks checked against themselves."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from salescast.plans import consolidation, upload_queries
from tests.conftest import data_root
from tests.test_workbooks import build_workbook


def mean(values):
    return sum(values) / len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_equal_a_plain_recount(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    sources = defaultdict(lambda: defaultdict(float))
    for r in upload_queries.load_sales(spark, data_dir).collect():
        if 1 <= r.month <= 12:
            sources[r.source][(r.year - 2021) * 12 + r.month] += r.sales
    expected = defaultdict(lambda: [0.0, 0, 0])
    for known in sources.values():
        for t in range(min(known), max(known) + 1):
            others = [value for other, value in known.items() if (other - t) % 12 == 0]
            if t in known or others:
                entry = expected[t]
                entry[0] += known[t] if t in known else mean(others)
                entry[1], entry[2] = entry[1] + 1, entry[2] + (t not in known)
    run = consolidation.run_consolidated_forecast(spark, data_dir, tempfile.mkdtemp(prefix="salescast-sum-"))
    got = {r.t: (r.sales, r.n_sources, r.n_filled) for r in spark.read.parquet(f"{run}/months").collect()}
    assert got.keys() == expected.keys()
    for t, (sales, n_sources, n_filled) in expected.items():
        assert got[t] == (pytest.approx(sales, rel=1e-9), n_sources, n_filled)
    uploads = {r.file_name for r in spark.read.parquet(f"{data_dir}/upload_lines.parquet").select("file_name").distinct().collect()}
    books = {r.path for r in spark.read.parquet(f"{data_dir}/workbook_files.parquet").select("path").collect()}
    left_out = {r.source: r.reason for r in spark.read.parquet(f"{run}/left_out").collect()}
    assert left_out.keys() == (uploads | books) - sources.keys()
    assert None not in left_out.values()
    assert spark.read.parquet(f"{run}/forecast").count() == 12
    assert {r.month for r in spark.read.parquet(f"{run}/seasonality").collect()} == set(range(1, 13))
    assert spark.read.parquet(f"{run}/history").count() == len(expected)
    assert spark.read.parquet(f"{run}/accuracy").count() == 3


def test_gaps_take_the_mean_of_other_years(spark):
    rows = [("a", 2021, 1, 10.0), ("a", 2021, 1, 5.0), ("a", 2023, 1, 25.0), ("a", 2021, 3, 7.0),
            ("a", 2022, 13, 99.0), ("a", 2**31 - 1, 1, 99.0), ("b", 2022, 2, -1.0), ("b", 2022, 5, None)]
    filled = consolidation.filled_sources(spark.createDataFrame(rows, "source string, year int, month int, sales double"))
    assert sorted(map(tuple, filled.collect())) == [
        ("a", 1, 15.0, False), ("a", 3, 7.0, False), ("a", 13, 20.0, True), ("a", 15, 7.0, True), ("a", 25, 25.0, False),
        ("b", 14, -1.0, False)]


def test_workbook_gaps(spark):
    # made-up workbooks: one that adds up in its first month only, one without the family sheet
    names = [("inline", name) for name in ("Famille", "Année", "Mois", "t", "Ventes (kMAD)")]
    month = lambda t, sales: [("n", 2021), ("n", t), ("n", t), ("n", sales)]
    whole = [(4, names[1:]), (5, month(1, 10)), (6, month(2, 20)), (7, month(3, 5))]
    parts = [(4, names), (5, [("inline", "pens"), *month(1, 4)]), (6, [("inline", " "), *month(1, 6)]),
             (7, [("inline", "PENS "), *month(2, 12.5)]), (8, [("inline", "pens"), *month(4, 1)])]
    books = [("both.xlsx", build_workbook({"Ventes globales": whole, "Ventes par famille": parts}, [])),
             ("one.xlsx", build_workbook({"Ventes globales": whole}, []))]
    folder = tempfile.mkdtemp(prefix="salescast-books-")
    spark.createDataFrame(books, "path string, content binary").write.parquet(f"{folder}/workbook_files.parquet")
    assert sorted(map(tuple, consolidation.workbook_breakdown_check(spark, folder).collect())) == [
        ("both.xlsx", 1, 10.0, 10.0, 2, 0, 0.0), ("both.xlsx", 2, 20.0, 12.5, 1, 1, -7.5),
        ("both.xlsx", 3, 5.0, None, 0, 2, None), ("both.xlsx", 4, None, 1.0, 1, 1, None)]
