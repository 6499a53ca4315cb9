"""Report tables: equation text, display trend, scenario report and timeline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescast.operators import report
from salescast.plans import jobs
from salescast.plans.forecasting import forecast_series
from salescast.session import work_dir
from tests.series_fixtures import SERIES_SCHEMA, synthetic


@pytest.fixture(scope="module")
def run(spark):
    return forecast_series(spark.createDataFrame(synthetic(), SERIES_SCHEMA), [])


def test_model_summary_text(spark, run):
    row = report.model_summary(run.models, []).first()
    assert row.equation == "sales = 11.10 × t + 970.10"
    assert row.alpha == 1.0 and row.best_method == "ses" and row.best_mape == 17.35
    neg = spark.createDataFrame([(-1.234, -5.678, 0.12345, 1.0, 2.0, None)],
                                "slope double, intercept double, alpha double, mape_ols double, "
                                "mape_ma double, mape_ses double")
    out = report.model_summary(neg, []).first()
    assert out.equation == "sales = -1.23 × t + -5.68" and out.alpha == 0.1235 and out.best_method == "ols"


def test_display_trend_is_display_only(run):
    for method, column in (("ols", "trend_ols"), ("MA ", "trend_ma"), ("Ses", "trend_ses")):
        rows = report.select_trend(run.history, method).select("active_trend", column, "method").collect()
        assert all(r.active_trend == r[column] or (r.active_trend is None and r[column] is None) for r in rows)
        assert {r.method for r in rows} == {method.strip().lower()}
    with pytest.raises(ValueError):
        report.select_trend(run.history, "wma")


def test_timeline_history_precedes_forecast(run):
    rows = report.timeline(run.history, run.scenarios(), []).collect()
    past = [r.t for r in rows if r.phase == "history"]
    future = [r for r in rows if r.phase == "forecast"]
    assert len(past) == 60 and len(future) == 12 and max(past) < min(r.t for r in future)
    assert all(r.sales is None and r.pessimistic == pytest.approx(0.9 * r.forecast) for r in future)


def test_scenario_report_method_does_not_change_numbers(spark, sf0001):
    out_ses = work_dir(spark, "report-ses")
    out_ols = work_dir(spark, "report-ols")
    ses_dir = jobs.run_scenario_report(spark, sf0001, out_ses, method="ses")
    ols_dir = jobs.run_scenario_report(spark, sf0001, out_ols, method="ols")
    a = spark.read.parquet(f"{ses_dir}/forecast").drop("active_method")
    b = spark.read.parquet(f"{ols_dir}/forecast").drop("active_method")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    band = spark.read.parquet(f"{ses_dir}/forecast").filter(F.col("forecast").isNotNull()).first()
    assert band.pessimistic == pytest.approx(0.85 * band.forecast)
    assert band.optimistic == pytest.approx(1.2 * band.forecast)
    history = spark.read.parquet(f"{ses_dir}/history")
    assert "active_trend" in history.columns
    assert spark.read.parquet(f"{ses_dir}/timeline").count() == history.count() + a.count()
