"""Every query with an equivalent SQL statement agrees with DuckDB, at sf0.01
and on the small copy of the tables with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from salescast.plans import as_of, jobs, upsert_queries
from salescast.plans import equivalent_sql as sql
from salescast.plans import planning_queries as pq
from salescast.plans import family_queries as fq
from salescast.plans import feed_queries as feq
from salescast.plans import request_queries as rq
from salescast.plans import series_queries as sq
from salescast.streaming import late_lines as streaming_late
from salescast.streaming import monthly_sales as streaming_monthly
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    ("family_monthly_sales", feq.family_monthly_sales, sql.FAMILY_MONTHLY_SALES_SQL, ["family", "t"]),
    ("monthly_sales", feq.monthly_sales, sql.MONTHLY_SALES_SQL, ["t"]),
    ("outlet_monthly_sales", feq.outlet_monthly_sales, sql.OUTLET_MONTHLY_SALES_SQL, ["outlet_id", "t"]),
    ("channel_monthly_sales", feq.channel_monthly_sales, sql.CHANNEL_MONTHLY_SALES_SQL, ["channel", "t"]),
    ("brand_monthly_sales", feq.brand_monthly_sales, sql.BRAND_MONTHLY_SALES_SQL, ["brand", "t"]),
    ("product_monthly_sales_zero_fill", feq.product_monthly_sales_zero_fill,
     sql.PRODUCT_MONTHLY_SALES_ZERO_FILL_SQL, ["product_id", "t"]),
    ("latest_line_versions", feq.latest_line_versions, sql.LATEST_LINE_VERSIONS_SQL, ["line_id"]),
    ("exact_duplicate_lines", feq.exact_duplicate_lines, sql.EXACT_DUPLICATE_LINES_SQL, ["line_id", "loaded_ts"]),
    ("invoice_line_quarantine", feq.invoice_line_quarantine_rows, sql.INVOICE_LINE_QUARANTINE_SQL, ["line_id"]),
    ("late_lines", feq.late_lines, sql.LATE_LINES_SQL, ["family", "t"]),
    ("orphan_product_lines", feq.orphan_product_lines, sql.ORPHAN_PRODUCT_LINES_SQL, ["product_id"]),
    ("family_code_normalization", feq.family_code_normalization, sql.FAMILY_CODE_NORMALIZATION_SQL, ["product_id"]),
    ("period_counts", feq.period_counts, sql.PERIOD_COUNTS_SQL, ["family"]),
    ("month_stats", fq.month_stats, sql.MONTH_STATS_SQL, ["family", "month"]),
    ("month_deviation", fq.month_deviation, sql.MONTH_DEVIATION_SQL, ["family", "t"]),
    ("top_deviations", fq.top_deviations, sql.TOP_DEVIATIONS_SQL, ["family", "t"]),
    ("outlier_flags", fq.outlier_flags, sql.OUTLIER_FLAGS_SQL, ["family", "t"]),
    ("outlier_report", fq.outlier_report, sql.OUTLIER_REPORT_SQL, ["family", "t"]),
    ("repaired_series", fq.repaired_series, sql.REPAIRED_SERIES_SQL, ["family", "t"]),
    ("linear_fit", fq.linear_fit, sql.LINEAR_FIT_SQL, ["family"]),
    ("linear_trend", fq.linear_trend, sql.LINEAR_TREND_SQL, ["family", "t"]),
    ("moving_average", fq.moving_average, sql.MOVING_AVERAGE_SQL, ["family", "t"]),
    ("smoothing_fixed_alpha", fq.smoothing_fixed_alpha, sql.SMOOTHING_FIXED_ALPHA_SQL, ["family", "t"]),
    ("seasonal_ratio", fq.seasonal_ratio, sql.SEASONAL_RATIO_SQL, ["family", "t"]),
    ("mean_seasonal_ratio", fq.mean_seasonal_ratio, sql.MEAN_SEASONAL_RATIO_SQL, ["family", "month"]),
    ("seasonal_indices", fq.seasonal_indices, sql.SEASONAL_INDICES_SQL, ["family", "month"]),
    ("future_periods", fq.future_periods, sql.FUTURE_PERIODS_SQL, ["family", "t"]),
    ("trend_extrapolation", fq.trend_extrapolation, sql.TREND_EXTRAPOLATION_SQL, ["family", "t"]),
    ("seasonal_forecast", fq.seasonal_forecast, sql.SEASONAL_FORECAST_SQL, ["family", "t"]),
    ("scenarios", fq.scenarios, sql.SCENARIOS_SQL, ["family", "t"]),
    ("month_labels", fq.month_labels, sql.MONTH_LABELS_SQL, ["family", "t"]),
    ("forecast_coherence", fq.forecast_coherence, sql.FORECAST_COHERENCE_SQL, ["t"]),
    ("outlet_forecast", sq.outlet_forecast, sql.OUTLET_FORECAST_SQL, ["outlet_id", "t"]),
    ("brand_forecast", sq.brand_forecast, sql.BRAND_FORECAST_SQL, ["brand", "t"]),
    ("channel_forecast", sq.channel_forecast, sql.CHANNEL_FORECAST_SQL, ["channel", "t"]),
    ("product_forecast_job", sq.product_forecast_job, sql.PRODUCT_FORECAST_JOB_SQL, ["product_id", "t"]),
    ("seasonal_index_check", sq.seasonal_index_check, sql.SEASONAL_INDEX_CHECK_SQL, ["outlet_id"]),
    ("orders_revenue_forecast", sq.orders_revenue_forecast, sql.ORDERS_REVENUE_FORECAST_SQL, ["t"]),
    ("part_type_forecast", sq.part_type_forecast, sql.PART_TYPE_FORECAST_SQL, ["p_type", "t"]),
    ("scenario_request_validation", rq.scenario_request_validation, sql.SCENARIO_REQUEST_VALIDATION_SQL,
     ["request_id"]),
    ("holdout_backtest", fq.holdout_backtest, sql.HOLDOUT_BACKTEST_SQL, ["family"]),
    ("degenerate_series_report", sq.degenerate_series_report, sql.DEGENERATE_SERIES_REPORT_SQL, ["outlet_id"]),
    ("scenario_display", fq.scenario_display, sql.SCENARIO_DISPLAY_SQL, ["family", "t"]),
    ("monthly_sales_upsert", upsert_queries.monthly_sales_upsert, sql.MONTHLY_SALES_UPSERT_SQL, ["family", "t"]),
    ("streaming_monthly_sales", streaming_monthly.streaming_monthly_sales, sql.STREAMING_MONTHLY_SALES_SQL,
     ["family", "t"]),
    ("streaming_late_lines", streaming_late.streaming_late_lines, sql.STREAMING_LATE_LINES_SQL, ["t"]),
    ("invoice_line_ingest", jobs.invoice_line_ingest, sql.INVOICE_LINE_INGEST_SQL, ["line_id"]),
    ("results_export", jobs.results_export, sql.RESULTS_EXPORT_SQL, ["table_name", "format"]),
    ("as_of_forecasts", as_of.as_of_forecasts, sql.AS_OF_FORECASTS_SQL, ["family", "origin", "t"]),
    ("scenario_request_job", rq.scenario_request_job, sql.SCENARIO_REQUEST_JOB_SQL, ["request_id", "t"]),
    ("coherent_product_forecast_job", pq.coherent_product_forecast_job, sql.COHERENT_PRODUCT_FORECAST_SQL, ["product_id", "t"]),
    ("outlier_breakdown_job", pq.outlier_breakdown_job, sql.OUTLIER_BREAKDOWN_SQL, ["family", "t", "product_id"]),
    ("scenario_band_backtest", pq.scenario_band_backtest, sql.SCENARIO_BAND_BACKTEST_SQL, ["family", "lead"]),
    ("active_trend", fq.active_trend, sql.ACTIVE_TREND_SQL, ["family", "t"]),
    ("scenario_report", jobs.scenario_report, sql.SCENARIO_REPORT_SQL, ["family", "t"]),
]

# Queries whose values depend on the fitted smoothing weight; any weight within
# the accepted error tolerance is right, so they compare at 1e-6.
SMOOTHING_CASES = [
    ("smoothing_fit", fq.smoothing_fit, sql.SMOOTHING_FIT_SQL, ["family"]),
    ("smoothing_fit_estimated", fq.smoothing_fit_estimated, sql.SMOOTHING_FIT_ESTIMATED_SQL, ["family"]),
    ("smoothing_trend", fq.smoothing_trend, sql.SMOOTHING_TREND_SQL, ["family", "t"]),
    ("method_comparison", fq.method_comparison, sql.METHOD_COMPARISON_SQL, ["family", "method"]),
    ("best_method", fq.best_method, sql.BEST_METHOD_SQL, ["family"]),
    ("best_method_flags", fq.best_method_flags, sql.BEST_METHOD_FLAGS_SQL, ["family", "method"]),
    ("rounded_scores", fq.rounded_scores, sql.ROUNDED_SCORES_SQL, ["family", "method"]),
    ("model_summary", fq.model_summary, sql.MODEL_SUMMARY_SQL, ["family"]),
    ("history_table", fq.history_table, sql.HISTORY_TABLE_SQL, ["family", "t"]),
    ("timeline", fq.timeline, sql.TIMELINE_SQL, ["family", "t"]),
    ("invoice_family_forecast_job", jobs.invoice_family_forecast_job, sql.INVOICE_FAMILY_FORECAST_JOB_SQL,
     ["family", "t"]),
]


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query,statement,key,tol",
                         [c + (1e-9,) for c in CASES] + [c + (1e-6,) for c in SMOOTHING_CASES],
                         ids=[c[0] for c in CASES + SMOOTHING_CASES])
def test_matches_sql(spark, connections, folder, name, query, statement, key, tol):
    data_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    con = connections.setdefault(folder, duck(data_dir))
    df = query(spark, data_dir)
    rel = con.sql(statement)
    assert df.columns == rel.columns, f"{name}: columns {df.columns} vs {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall(), rel.columns, key, rel=tol, abs_=1e-9)
