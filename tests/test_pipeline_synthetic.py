"""The whole pipeline on one synthetic seasonal series with planted outliers.

Expected values were worked out from the formulas (least squares, moving
average, smoothing recursion, seasonal indices), independently of Spark.
"""

from __future__ import annotations

import pytest

from salescast.plans.forecasting import forecast_series
from tests.series_fixtures import KEYED_SCHEMA, SERIES_SCHEMA, synthetic

EXPECTED_FORECAST = {
    61: (1, 1647.0672, 0.8035, 1323.4869), 62: (2, 1658.1651, 0.7526, 1247.9427),
    63: (3, 1669.2629, 0.9018, 1505.3122), 64: (4, 1680.3607, 0.9015, 1514.7714),
    65: (5, 1691.4586, 0.9507, 1608.0360), 66: (6, 1702.5564, 0.8998, 1532.0407),
    67: (7, 1713.6542, 0.8491, 1455.0922), 68: (8, 1724.7521, 1.3973, 2410.0808),
    69: (9, 1735.8499, 1.7951, 3115.9919), 70: (10, 1746.9477, 1.0566, 1845.8971),
    71: (11, 1758.0456, 0.8463, 1487.8130), 72: (12, 1769.1434, 0.8456, 1496.0077),
}


@pytest.fixture(scope="module")
def run(spark):
    return forecast_series(spark.createDataFrame(synthetic(), SERIES_SCHEMA), [])


def test_outliers(run):
    rows = run.history.filter("is_outlier").orderBy("outlier_rank").collect()
    assert [r.t for r in rows] == [15, 46]
    assert rows[0].sales_raw == pytest.approx(1877.5)
    assert rows[0].month_mean == pytest.approx(1259.5)
    assert rows[0].month_std == pytest.approx(376.9748, abs=1e-4)
    assert rows[0].abs_deviation == pytest.approx(618)
    assert rows[1].month_mean == pytest.approx(1314)
    assert rows[1].abs_deviation == pytest.approx(508)
    assert rows[0].sales == pytest.approx(1259.5)


def test_trends(run):
    m = run.models.first()
    assert m.slope == pytest.approx(11.0978, abs=1e-4)
    assert m.intercept == pytest.approx(970.0994, abs=1e-4)
    ma = {r.t: r.trend_ma for r in run.history.select("t", "trend_ma").collect()}
    assert sum(v is not None for v in ma.values()) == 49
    assert ma[7] == pytest.approx(1068.75)
    assert ma[55] == pytest.approx(1548.75)
    assert ma[6] is None and ma[56] is None
    assert m.alpha == pytest.approx(1.0)
    assert m.ses_sse == pytest.approx(10045511, abs=1)


def test_scores(run):
    m = run.models.first()
    assert m.mape_ols == pytest.approx(19.7933, abs=1e-4)
    assert m.mape_ma == pytest.approx(19.3424, abs=1e-4)
    assert m.mape_ses == pytest.approx(17.3498, abs=1e-4)
    assert (m.n_ols, m.n_ma, m.n_ses) == (60, 49, 60)
    assert run.best.first().best_method == "ses"


def test_forecast(run):
    rows = {r.t: r for r in run.forecast.collect()}
    assert sorted(rows) == list(range(61, 73))
    for t, (month, trend, index, forecast) in EXPECTED_FORECAST.items():
        assert rows[t].month == month
        assert rows[t].year == 2026
        assert rows[t].trend == pytest.approx(trend, abs=1e-4)
        assert rows[t].seasonal_index == pytest.approx(index, abs=1e-4)
        assert rows[t].forecast == pytest.approx(forecast, abs=1e-4)
    assert sum(r.seasonal_index for r in run.seasonality.collect()) == pytest.approx(12.0)


def test_row_order_and_other_series_do_not_matter(spark, run):
    """Shuffled input beside a zero series and a one-row series gives the same
    forecast for the synthetic series, and the others yield nulls, not errors."""
    rows = synthetic(key="F2")[::-1]
    rows += [("ZERO", t, 2021 + (t - 1) // 12, (t - 1) % 12 + 1, 0.0) for t in range(1, 61)]
    rows += [("ONE", 1, 2021, 1, 5.0)]
    keyed = forecast_series(spark.createDataFrame(rows, KEYED_SCHEMA).repartition(3), ["family"])
    got = {(r.family, r.t): r.forecast for r in keyed.forecast.collect()}
    base = {r.t: r.forecast for r in run.forecast.collect()}
    for t, value in base.items():
        assert got[("F2", t)] == pytest.approx(value, rel=1e-12)
    assert all(got[("ZERO", t)] is None for t in range(61, 73))
    assert [got[("ONE", t)] for t in range(2, 14) if ("ONE", t) in got] == [None]


def test_scaling_scales_forecast_and_keeps_indices(spark, run):
    scaled = [(t, y, m, s * 3.0) for t, y, m, s in synthetic()]
    other = forecast_series(spark.createDataFrame(scaled, SERIES_SCHEMA), [], smoothing=None)
    base = {r.t: r for r in run.forecast.collect()}
    for r in other.forecast.collect():
        assert r.forecast == pytest.approx(3.0 * base[r.t].forecast, rel=1e-9)
        assert r.seasonal_index == pytest.approx(base[r.t].seasonal_index, rel=1e-9)
