"""Hand-worked edge cases of the operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescast.functions.formatting import format_amount
from salescast.functions.numbers import parse_decimal_text
from salescast.operators import accuracy as acc
from salescast.operators.forecast import check_percentages, with_scenarios
from salescast.operators.smoothing import with_ses_fitted
from salescast.operators.trend import with_moving_average
from salescast.plans.forecasting import analyse, forecast_series
from tests.series_fixtures import SERIES_SCHEMA, synthetic


def _series(spark, values, start_t=1, first_year=2021):
    rows = [(t, first_year + (t - 1) // 12, (t - 1) % 12 + 1, float(v))
            for t, v in zip(range(start_t, start_t + len(values)), values)]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def test_dirty_values(spark):
    # Made-up cell texts covering blanks, junk and number formats.
    texts = [" 12.5 ", "", "abc", "1,5", "NaN", "12d", "1e3", "inf", "1 200", None]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r.v for r in df.select(parse_decimal_text("s").alias("v")).collect()]
    assert [v for v in got if v is not None] == [12.5, 1000.0]


def test_repair_uses_mean_including_outlier(spark):
    rows = [(1 + 12 * i, 2021 + i, 1, v) for i, v in enumerate([100.0, 100.0, 100.0, 100.0, 600.0])]
    df = analyse(spark.createDataFrame(rows, SERIES_SCHEMA), [], outliers=1, smoothing=None)
    got = {r.t: r.sales for r in df.collect()}
    assert got[49] == pytest.approx(200.0)
    assert [got[t] for t in (1, 13, 25, 37)] == [100.0] * 4


def test_tied_deviations_and_flat_series(spark):
    run = forecast_series(_series(spark, [100.0] * 60), [])
    flagged = sorted(r.t for r in run.history.filter("is_outlier").collect())
    assert flagged == [1, 2]
    assert all(r.seasonal_index == pytest.approx(1.0) for r in run.seasonality.collect())
    assert all(r.forecast == pytest.approx(100.0) for r in run.forecast.collect())


def test_moving_average_frame(spark):
    df = with_moving_average(_series(spark, list(range(1, 15))), [])
    got = {r.t: r.trend_ma for r in df.collect()}
    assert (got[7], got[8], got[9]) == (6.5, 7.5, 8.5)
    assert all(got[t] is None for t in got if t not in (7, 8, 9))


def test_short_series_has_no_moving_average(spark):
    run = forecast_series(_series(spark, [float(x) for x in range(1, 12)]), [])
    m = run.models.first()
    assert m.mape_ma is None and m.n_ma == 0
    assert run.best.first().best_method != "ma"


def test_smoothing_recursion(spark):
    df = with_ses_fitted(_series(spark, [10, 20, 30, 20]), [], 0.5).orderBy("t")
    fitted = [r.fitted for r in df.collect()]
    assert fitted == [10.0, 10.0, 15.0, 22.5]
    assert sum((y - f) ** 2 for y, f in zip([10, 20, 30, 20], fitted)) == pytest.approx(331.25)


def test_mape_mask(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 5.0), (200.0, None), (50.0, 40.0)], "a double, f double")
    row = df.agg(acc.mape("a", "f").alias("m"), acc.n_scored("a", "f").alias("n")).first()
    assert row.m == pytest.approx(15.0) and row.n == 2


def test_tied_scores(spark):
    scores = spark.createDataFrame([("x", "ols", 5.0, 60), ("x", "ma", None, 0), ("x", "ses", 5.0, 60)],
                                   "family string, method string, mape double, n_scored long")
    assert acc.best_method(scores, ["family"]).first().best_method == "ols"
    flags = {r.method: r.is_best for r in acc.flag_best_methods(scores, ["family"]).collect()}
    assert flags == {"ols": True, "ma": False, "ses": True}


def test_scenarios_and_display(spark):
    df = with_scenarios(spark.createDataFrame([(200.0,)], "forecast double"))
    row = df.select("pessimistic", "optimistic", format_amount("pessimistic").alias("p"),
                    format_amount("optimistic").alias("o"), format_amount(F.lit(-0.04)).alias("z")).first()
    assert (row.pessimistic, row.optimistic) == (pytest.approx(180.0), pytest.approx(220.0))
    assert (row.p, row.o, row.z) == ("180.0 kMAD", "220.0 kMAD", "0.0 kMAD")
    with pytest.raises(ValueError):
        check_percentages(-31, 10)
    with pytest.raises(ValueError):
        check_percentages(-10, 31)


def test_rolling_horizon(spark):
    run = forecast_series(_series(spark, [float(100 + (t % 12)) for t in range(1, 31)]), [])
    rows = sorted((r.t, r.year, r.month) for r in run.forecast.collect())
    assert [r[0] for r in rows] == list(range(31, 43))
    assert rows[0][1:] == (2023, 7) and rows[-1][1:] == (2024, 6)


def test_absent_month(spark):
    rows = [r for r in synthetic() if r[2] != 2]
    run = forecast_series(spark.createDataFrame(rows, SERIES_SCHEMA), [])
    indices = [r.seasonal_index for r in run.seasonality.collect()]
    assert len(indices) == 11 and sum(indices) == pytest.approx(12.0)
    months = sorted(r.month for r in run.forecast.collect())
    assert months == [m for m in range(1, 13) if m != 2]


def test_linear_operators_agree(spark):
    from salescast.operators.trend import linear_fit, with_linear_trend
    df = spark.createDataFrame(synthetic(), SERIES_SCHEMA)
    fit = linear_fit(df, []).first()
    rows = with_linear_trend(df, []).collect()
    assert fit.n == 60
    for r in rows:
        assert r.slope == pytest.approx(fit.slope) and r.intercept == pytest.approx(fit.intercept)
        assert r.trend_ols == pytest.approx(fit.slope * r.t + fit.intercept)
    one = linear_fit(spark.createDataFrame([(1, 2021, 1, 5.0)], SERIES_SCHEMA), []).first()
    assert one.slope is None and one.intercept is None
