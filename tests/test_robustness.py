"""Bad cells, files in any order and interrupted jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.functions.text import strip_whitespace
from salescast.operators.report import with_month_label
from salescast.operators.series import zero_fill
from salescast.plans import feed_queries, request_queries
from salescast.plans.incremental import MonthlyStore
from salescast.session import work_dir
from salescast.sources import sinks, workbooks
from salescast.sources.tables import read_table
from salescast.streaming import late_lines

UTC = dt.timezone.utc


def upload(name: str, months: list[int], header: str = "Année,Mois,t,Ventes (kMAD)"):
    rows = [header, *(f"{2021 + (t - 1) // 12},{month},{t},{100 + t}" for t, month in enumerate(months, 1))]
    return [(name, number, line) for number, line in enumerate(rows, 1)]


def test_no_break_spaces_are_trimmed(spark):
    frame = spark.createDataFrame([(" Année  ",)], "name string")
    assert frame.select(strip_whitespace("name")).first()[0] == "Année"


def workbook(cell: str, shared: str = "") -> bytes:
    """A workbook with one data row whose year cell is ``cell``."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in workbooks.GLOBAL_COLUMNS)
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="Ventes globales" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="r1" Target="sheet.xml"/></Relationships>',
        "xl/sheet.xml": f'<worksheet {main}><sheetData><row r="4">{names}</row><row r="5">{cell}'
                        "<c><v>1</v></c><c><v>1</v></c><c><v>5.5</v></c></row></sheetData></worksheet>"}
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        for name, text in parts.items():
            file.writestr(name, text)
    return data.getvalue()


def test_oversized_and_damaged_cells_do_not_stop_the_decoder(spark):
    files = [("big", workbook("<c><v>99999999999</v></c>")), ("damaged", workbook('<c t="s"><v>x7</v></c>')), ("fine", workbook("<c><v>2024</v></c>"))]
    decoded = workbooks.decode_sheets(spark.createDataFrame(files, "path string, content binary"))
    assert {(row.path, row.year, row.sales) for row in workbooks.typed_rows(decoded).collect()} == {("big", None, 5.5), ("fine", 2024, 5.5)}
    assert [tuple(row) for row in workbooks.failures(decoded).collect()] == [("damaged", "unreadable")]


def test_zero_fill_keeps_series_outside_the_range(spark):
    totals = spark.createDataFrame([(1, 61, 5, 1), (2, 3, 7, 2)], "product int, t int, amount_sum int, n_lines long").withColumn(
        "amount_sum", F.col("amount_sum").cast("decimal(18,2)"))
    rows = zero_fill(totals, ["product"], 1, 60, 2021).collect()
    assert len(rows) == 120 and sum(row.amount_sum for row in rows if row.product == 1) == 0
    assert [(row.t, row.n_lines) for row in rows if row.product == 2 and row.n_lines] == [(3, 2)]


def late_report(spark, rows, files, folder):
    """Feeds ``rows`` in the given files, one micro-batch each, and stops in between."""
    schema = "loaded_ts timestamp, invoice_ts timestamp, net_amount decimal(18,2)"
    totals = None
    for part in range(files):
        spark.createDataFrame(rows[part::files], schema).coalesce(1).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
        totals = late_lines.run_streaming_late_lines(spark, folder, f"{folder}/state", 1)
    return sorted(map(tuple, late_lines.late_counts(late_lines.late_arrivals(totals)).collect()))


def test_late_lines_do_not_depend_on_files_or_restarts(spark):
    rng = random.Random(6)
    start = dt.datetime(2023, 1, 1, tzinfo=UTC)
    rows = []
    for day in range(300):
        invoiced = None if day % 41 == 0 else start + dt.timedelta(days=day - rng.choice([0, 0, 0, 20, 50, 200]))
        rows.append((start + dt.timedelta(days=day // 3 * 3), invoiced, Decimal(day)))
    one = late_report(spark, rows, 1, work_dir(spark, "late-one"))
    rng.shuffle(rows)
    assert one and late_report(spark, rows, 3, work_dir(spark, "late-three")) == one


def test_same_load_instant_in_two_files_is_not_late(spark):
    loaded = dt.datetime(2023, 5, 1, tzinfo=UTC)
    rows = [(loaded, loaded, Decimal(1)), (loaded, loaded - dt.timedelta(days=90), Decimal(1))]
    assert late_report(spark, rows, 2, work_dir(spark, "late-same")) == []


def test_store_gives_every_day_and_ignores_unfinished_merges(spark):
    when = lambda month, day: dt.datetime(2022, month, day, 12, tzinfo=UTC)
    products = spark.createDataFrame([(1, "a"), (2, "b")], "product_id int, family_code string")
    versions = [("d1", 10, when(3, 1), when(2, 1), 1000, 1), ("d1", 11, when(3, 1), when(2, 2), 500, 2),
                ("d2", 10, when(3, 2), when(2, 1), 400, 1), ("d3", 11, when(3, 3), None, 500, 2), ("d3", 10, when(2, 9), when(2, 1), 9, 1)]
    schema = "batch string, line_id long, loaded_ts timestamp, invoice_ts timestamp, net_amount decimal(18,2), product_id int"
    frame = lambda *days: spark.createDataFrame([(*row[:4], Decimal(row[4]), row[5]) for row in versions if row[0] in days], schema)
    expected = {"d1": {("A", 1.0), ("B", 0.5)}, "d2": {("A", 0.4), ("B", 0.5)}, "d3": {("A", 0.4)}}
    for merges in ([("d1", "d2", "d3")], [("d1",), ("d2", "d3")], [("d1",), ("d2",), ("d3",)]):
        store = MonthlyStore(spark, work_dir(spark, "store"))
        for days in merges:
            # a merge that stopped before its log row leaves its rows behind
            unfinished = spark.createDataFrame([("d0", "A", 2022, 2, 14, 1, "dead")], "batch string, family string, year int, "
                                               "month int, t int, n_lines long, run string")
            unfinished.write.partitionBy("run").mode("append").parquet(f"{store.root}/changes")
            store.apply(frame(*days), products, days[-1])
        for day, rows in expected.items():
            assert {(row.family, row.sales) for row in store.table(day).collect()} == rows, (merges, day)
        assert {row.last_batch for row in store.progress().collect()} == {"d1", "d2", "d3"}
        # a line is written again only when a newer version arrives
        assert spark.read.parquet(f"{store.root}/lines").count() == 4


def test_other_read_errors_are_not_an_empty_table(spark):
    folder = work_dir(spark, "broken")
    assert sinks.read_or_empty(spark, folder, "a int").count() == 0
    spark.createDataFrame([("text",)], "a string").write.text(folder)
    with pytest.raises(Exception):
        sinks.read_or_empty(spark, folder, "a int").collect()


def test_requests_get_their_own_horizon_and_rejects_are_kept(spark, sf0001):
    products = read_table(spark, sf0001, "products")
    valid = spark.createDataFrame([(n, "global", None, "ols", -10, 10, horizon) for n, horizon in enumerate([1, 2, 3, 40])],
                                  "request_id long, scope_n string, target string, method_n string, pessimistic_pct int, optimistic_pct int, horizon int")
    kept = feed_queries.feed.kept_lines(read_table(spark, sf0001, "invoice_lines"), ("product_id", "outlet_id"))
    answers = request_queries.answer_requests(valid, kept, products)
    assert {row.request_id: row["count"] for row in answers.groupBy("request_id").count().collect()} == {0: 1, 1: 2, 2: 3, 3: 40}
    run_dir = request_queries.run_scenario_requests(spark, sf0001, work_dir(spark, "requests"))
    rejected = {row.request_id: row.reason for row in spark.read.parquet(f"{run_dir}/rejected").collect()}
    verdicts = request_queries.scenario_request_validation(spark, sf0001).filter("not valid").collect()
    assert rejected == {row.request_id: row.reason for row in verdicts} and rejected
