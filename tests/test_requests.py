"""Forecast requests: answers equal the plain pipeline on the requested scope."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescast.operators.forecast import spread_steps
from salescast.plans import feed_queries, jobs, request_queries
from salescast.plans.forecasting import forecast_series
from salescast.session import work_dir


def test_answers_match_scope_forecasts(spark, sf001):
    verdicts = request_queries.scenario_request_validation(spark, sf001)
    answers = request_queries.scenario_request_job(spark, sf001).collect()
    by_request: dict[int, list] = {}
    for r in answers:
        by_request.setdefault(r.request_id, []).append(r)
    valid = {r.request_id for r in verdicts.filter("valid").collect()}
    assert set(by_request) <= valid
    requests = (spark.read.parquet(f"{sf001}/scenario_requests.parquet").dropDuplicates(["request_id"])
                .filter(F.col("request_id").isin(*sorted(valid)[:12])).collect())
    checked = 0
    for req in requests:
        scope = req.scope.strip().lower()
        if scope == "global":
            series, keys = feed_queries.monthly_sales(spark, sf001), []
        elif scope == "family":
            code = req.scope_value.strip().upper()
            series = feed_queries.family_monthly_sales(spark, sf001).filter(F.col("family") == code)
            keys = ["family"]
        else:
            series = feed_queries.outlet_monthly_sales(spark, sf001).filter(
                F.col("outlet_id") == int(req.scope_value.strip()))
            keys = ["outlet_id"]
        expected = {r.t: r.forecast for r in
                    forecast_series(series, keys, horizon=req.horizon, smoothing=None).forecast.collect()}
        got = {r.t: r for r in by_request.get(req.request_id, [])}
        assert set(got) == set(expected)
        for t, f in expected.items():
            assert got[t].forecast == pytest.approx(f, rel=1e-9)
            assert got[t].pessimistic == pytest.approx(f * (1 + req.pessimistic_pct / 100), rel=1e-9)
            assert got[t].optimistic == pytest.approx(f * (1 + req.optimistic_pct / 100), rel=1e-9)
            assert got[t].method == req.method.strip().lower()
        checked += 1
    assert checked > 0


def test_rejected_requests_are_set_aside(spark, sf0001):
    run_dir = jobs.run_request_validation(spark, sf0001, work_dir(spark, "requests"))
    verdicts = spark.read.parquet(f"{run_dir}/verdicts").collect()
    quarantine = {r.request_id: r.reason for r in spark.read.parquet(f"{run_dir}/quarantine").collect()}
    assert quarantine == {r.request_id: r.reason for r in verdicts if not r.valid}
    assert quarantine and all(reason is not None for reason in quarantine.values())
    assert len({r.request_id for r in verdicts}) == len(verdicts)


def test_steps_are_spread_in_blocks(spark):
    rows = spark.createDataFrame([(1, 3, 25_000), (2, 5, 4), (3, 1, None), (4, 7, 7)], "id int, first int, last int")
    got = spread_steps(rows, "step", F.col("first"), F.col("last"), 12).groupBy("id").agg(F.sort_array(F.collect_list("step")))
    assert dict(map(tuple, got.collect())) == {1: list(range(3, 25_001, 12)), 4: [7]}
