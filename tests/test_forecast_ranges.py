"""Ranges from past errors against plain recomputation on made-up series."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.plans import forecast_ranges as ranges
from salescast.plans import forecasting
from salescast.plans.forecasting import forecast_series


@pytest.fixture(scope="module")
def series(spark):
    draw = np.random.default_rng(3)
    rows = [(key, None if key % 3 == 0 else "A", t, 2021 + (t - 1) // 12, (t - 1) % 12 + 1,
             float(max(0, 20 + key + 5 * np.sin(t / 2) + draw.normal(0, 6)))) for key in range(12) for t in range(1, 61)]
    return spark.createDataFrame(rows, "product_id int, family string, t int, year int, month int, sales double").cache()


@pytest.fixture(scope="module")
def errors(series):
    return ranges.past_errors(series, ["product_id", "family"]).cache()


def test_errors_are_those_of_forecasts_from_the_cut_series(series, errors):
    for origin in (36, 55):
        made = forecast_series(series.filter(F.col("t") <= origin), ["product_id"], smoothing=None).forecast
        actual = {(r.product_id, r.t): r.sales for r in series.collect()}
        expected = {(r.product_id, r.t): actual[r.product_id, r.t] / r.forecast for r in made.collect() if r.t <= 60}
        got = {(r.product_id, r.t): r.ratio for r in errors.filter(F.col("t") - F.col("lead") == origin).collect()}
        assert got == pytest.approx(expected)


def test_ranges_hold_the_wanted_share_of_errors(errors):
    pools: dict[tuple, list] = {}
    for row in errors.collect():
        pools.setdefault((row.family, row.lead), []).append(row.ratio)
    learned = ranges.learned_ranges(ranges.error_sketches(errors), ["family", "lead"]).collect()
    assert {(r.family, r.lead): r.n_errors for r in learned} == {key: len(pool) for key, pool in pools.items()}
    for row in learned:
        pool = np.array(pools[row.family, row.lead])
        for share, point in ((0.1, row.low_ratio), (0.9, row.high_ratio)):
            assert (pool < point).mean() <= share + 0.01 and (pool <= point).mean() >= share - 0.01


def test_trial_uses_only_errors_known_at_the_time(errors):
    rows = [(r.family, r.lead, r.t, r.ratio) for r in errors.filter("lead = 3 and family = 'A'").collect()]
    inside = tested = 0
    for _, lead, t, ratio in rows:
        known = sorted(x for _, _, month, x in rows if month <= t - lead)
        if known:
            low, high = (known[int(np.ceil(share * len(known))) - 1] for share in (0.1, 0.9))
            tested, inside = tested + 1, inside + (low <= ratio <= high)
    trial = ranges.range_trial(errors, ranges.error_sketches(errors)).filter("lead = 3 and family = 'A'").first()
    assert trial.n_tested == tested and trial.n_inside == pytest.approx(inside, abs=2)


def test_forecasts_without_errors_or_of_nothing_have_no_range(spark):
    made = spark.createDataFrame([("A", 1, 10.0), (None, 1, 10.0), ("A", 1, 0.0), ("A", 1, None), ("B", 1, 5.0)], "family string, step int, forecast double")
    known = spark.createDataFrame([("A", 1, 9, 0.5, 1.5), (None, 1, 3, 0.8, 1.1)], "family string, lead int, n_errors long, low_ratio double, high_ratio double")
    got = {(r.family, r.forecast): (r.n_errors, r.low, r.high) for r in ranges.with_ranges(made, known).collect()}
    assert got == {("A", 10.0): (9, 5.0, 15.0), (None, 10.0): (3, 8.0, 11.0), ("A", 0.0): (9, None, None), ("A", None): (9, None, None),
                   ("B", 5.0): (0, None, None)}


def test_tasks_follow_the_rows_of_all_past_forecasts(series, monkeypatch, capsys):
    monkeypatch.setattr(forecasting, "TASK_ROWS", 500)
    ranges.past_errors(series, ["product_id", "family"]).explain()
    n_rows = 12 * sum(range(36, 60))
    assert f", {1 + n_rows // 500}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_repeated_months_are_not_sent_between_tasks(series, capsys):
    ranges.past_errors(series, ["product_id", "family"], last=58).explain()
    plan = capsys.readouterr().out
    # products to their tasks, then forecasts and later sales to each other
    assert plan.count(" Exchange ") == 3 and "Broadcast" not in plan
    assert plan.index("explode(") < plan.index("REPARTITION_BY_NUM")


def test_errors_are_never_gathered_in_one_task(errors, capsys):
    ranges.range_trial(errors, ranges.error_sketches(errors)).explain()
    plan = capsys.readouterr().out.split("InMemoryRelation")[0]
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Broadcast" not in plan
