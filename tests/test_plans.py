"""The physical plans have the intended shape: one exchange for the whole
forecasting chain, no Python evaluation unless smoothing is asked for, and
filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from salescast.plans import as_of, family_queries, feed_queries, request_queries, series_queries
from salescast.plans.forecasting import analyse
from salescast.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("ArrowWindowPython", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def test_forecast_chain_adds_one_exchange(spark, sf001):
    series = feed_queries.family_monthly_sales(spark, sf001)
    base = plan_text(series).count("Exchange")
    full = plan_text(analyse(series, ["family"], smoothing="first"))
    assert full.count("Exchange") == base + 1
    assert "REPARTITION_BY_COL" in full


def test_no_python_without_smoothing(spark, sf001):
    text = plan_text(family_queries.seasonal_forecast(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    text = plan_text(series_queries.product_forecast_job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_smoothing_visits_python_once(spark, sf001):
    text = plan_text(family_queries.smoothing_trend(spark, sf001))
    assert sum(text.count(node) for node in PYTHON_NODES) == 1


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(feed_queries.family_monthly_sales(spark, sf001))
    schema = re.search(r"FileScan parquet \[([^\]]*)\].*invoice_lines", text).group(1)
    assert "line_note" not in schema and "unit_price" not in schema and "quantity" not in schema


def test_order_date_filter_reaches_the_scan(spark, sf001):
    text = plan_text(series_queries.orders_revenue_forecast(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "orders" in line][0]
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in scan
    assert "o_custkey" not in scan


def executed_plan(df) -> str:
    """The final adaptive plan of ``df`` after running it (shows reused stages)."""
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    return text.split("== Initial Plan ==")[0]


def scenario_answers(spark, data_dir):
    requests = spark.createDataFrame([(1, "global", None, "ols", -10, 10, 12)], "request_id long, scope_n string, target string, "
                                     "method_n string, pessimistic_pct int, optimistic_pct int, horizon int")
    kept = feed_queries.feed.kept_lines(read_table(spark, data_dir, "invoice_lines"), ("product_id", "outlet_id"))
    return request_queries.answer_requests(requests, kept, read_table(spark, data_dir, "products"))


@pytest.mark.parametrize("query", [
    feed_queries.family_monthly_sales, feed_queries.late_lines, family_queries.history_table,
    family_queries.forecast_coherence, family_queries.holdout_backtest,
    scenario_answers, as_of.as_of_forecasts,
], ids=lambda q: q.__name__)
def test_feed_is_scanned_once(spark, sf001, query):
    text = executed_plan(query(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line and "invoice_lines" in line]
    assert len(scans) == 1


def test_versions_are_counted_in_one_exchange_that_follows_the_feed(spark, monkeypatch):
    monkeypatch.setattr(feed_queries.feed, "TASK_ROWS", 10)
    lines = spark.createDataFrame([(n % 40, f"2025-01-0{1 + n % 3}", n % 3) for n in range(95)], "line_id long, loaded_ts string, net_amount int")
    counted = feed_queries.feed.latest_versions(lines, ("net_amount",), stats=True)
    text = plan_text(counted)
    assert text.count("Exchange") == 1 and "10), REPARTITION_BY_NUM" in text
    got = {row.line_id: (row.loaded_ts, row.net_amount, row.n_versions, row.n_rows) for row in counted.collect()}
    assert got[0] == ("2025-01-03", 2, 3, 3) and got[39] == ("2025-01-02", 1, 2, 2) and len(got) == 40
