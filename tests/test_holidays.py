"""The holiday effect against NumPy's least squares, series by series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from salescast.operators.holidays import month_shares, with_holiday_effect
from salescast.plans.forecasting import forecast_series
from salescast.plans.holiday_queries import holiday_forecasts


def test_shares_count_the_days_of_each_month():
    shares = month_shares(("2023-03-23",), 30)
    assert shares == {(2023, 3): 9 / 31, (2023, 4): 21 / 30}
    days = [dt.date(2024, 2, 28) + dt.timedelta(n) for n in range(30)]
    assert month_shares(("2024-02-28",), 30) == {(2024, 2): sum(d.month == 2 for d in days) / 29, (2024, 3): 28 / 31}


def test_effect_and_levels_equal_least_squares(spark):
    draw, rows = np.random.default_rng(6), []
    for key in range(8):
        for t in range(1, 49):
            share = float(draw.choice([0, 0.3, 1])) if key and t % 12 in (3, 4) else 0.25
            ratio = None if draw.random() < 0.15 or (key == 2 and t % 12 == 5) else float(1 + 0.1 * (t % 12) + 0.5 * share + draw.normal(0, 0.05))
            rows.append((None if key == 1 else key, t, t % 12, ratio, share))
    df = spark.createDataFrame(rows, "id int, t int, month int, ratio double, share double")
    got = {(r.id, r.month): (r.effect, r.level) for r in with_holiday_effect(df, ["id"]).collect()}
    for key in {row[0] for row in rows}:
        scored = [row for row in rows if row[0] == key and row[3] is not None]
        months = sorted({row[2] for row in scored})
        design = np.array([[float(row[2] == month) for month in months] + [row[4]] for row in scored])
        if key == 0:
            design[:, -1] = 0  # a share that never changes has no effect
        fit = np.linalg.lstsq(design, np.array([row[3] for row in scored]), rcond=None)[0]
        assert got[key, 3] == pytest.approx((fit[-1], fit[months.index(3)]), abs=1e-9)
    assert got[2, 5][1] is None and got[0, 3][0] == 0


def test_without_an_effect_the_forecast_is_the_seasonal_one(spark):
    rows = [(t, 2021 + (t - 1) // 12, (t - 1) % 12 + 1, 100.0 + t + 10 * (t % 12) + 3 * (t % 5)) for t in range(1, 61)]
    series = spark.createDataFrame(rows, "t int, year int, month int, sales double").selectExpr("'a' id", "*")
    plain = {r.t: r.forecast for r in forecast_series(series, ["id"], smoothing=None).forecast.collect()}
    assert {r.t: r.forecast for r in holiday_forecasts(series, ["id"], {(1999, 1): 1.0}).collect()} == pytest.approx(plain)
