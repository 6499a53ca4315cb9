"""Forecasts of the shared order tables at sf0.01 against values worked out
independently from the formulas."""

from __future__ import annotations

import pytest

from salescast.plans import series_queries
from salescast.plans.forecasting import forecast_series


def test_global_order_revenue(spark, sf001):
    run = forecast_series(series_queries.orders_revenue_series(spark, sf001), [])
    outliers = {r.t: r.abs_deviation for r in run.history.filter("is_outlier").collect()}
    assert outliers == {59: pytest.approx(9423.8471, abs=1e-3), 43: pytest.approx(9357.8987, abs=1e-3)}
    m = run.models.first()
    assert m.slope == pytest.approx(31.4981, abs=1e-4) and m.intercept == pytest.approx(46314.0453, abs=1e-4)
    assert m.mape_ols == pytest.approx(6.5419, abs=1e-4) and m.mape_ma == pytest.approx(6.6484, abs=1e-4)
    assert m.mape_ses == pytest.approx(6.98, abs=0.01)
    assert m.alpha == pytest.approx(0.027, abs=0.0015)
    assert run.best.first().best_method == "ols"
    forecast = {r.t: r.forecast for r in run.forecast.collect()}
    assert forecast[61] == pytest.approx(48697.5435, abs=1e-3)
    assert forecast[72] == pytest.approx(49824.5600, abs=1e-3)


def test_part_type_smoothing_weights(spark, sf001):
    run = forecast_series(series_queries.part_type_series(spark, sf001), ["p_type"])
    alphas = {r.p_type: r.alpha for r in run.models.collect()}
    expected = {"ECONOMY": 0.005, "LARGE": 0.196, "MEDIUM": 0.000, "PROMO": 0.160, "SMALL": 0.013,
                "STANDARD": 0.174}
    assert set(alphas) == set(expected)
    for key, alpha in expected.items():
        assert alphas[key] == pytest.approx(alpha, abs=0.0015)
