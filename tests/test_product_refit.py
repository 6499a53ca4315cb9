"""Product forecasts refitted by load equal a full run, and count each changing day once."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.plans import incremental, product_refit
from salescast.plans.feed_queries import family_monthly_sales
from salescast.plans.product_refit import ProductForecasts
from salescast.plans.series_queries import product_forecast_job
from salescast.session import work_dir
from salescast.sources.tables import read_table
from tests.conftest import data_root


def _days_that_change(rows) -> dict[int, tuple]:
    """Per product, the last changing day and their number, by replaying the feed line by line."""
    by_day: dict[dt.date, list] = {}
    for line_id, product, loaded, amount, day, t in map(tuple, rows):
        by_day.setdefault(day, []).append((line_id, loaded, product, amount, t))
    lines, n_lines, months, known, result = {}, Counter(), defaultdict(Counter), {}, {}

    def count(version, sign):
        _, product, amount, t = version
        if amount is not None and t is not None:
            n_lines[product] += sign
            months[product][t] += sign * amount

    for day in sorted(by_day):
        touched = set()
        for line_id, *version in by_day[day]:
            old = lines.get(line_id)
            if old is None or version[0] > old[0]:
                if old is not None:
                    count(old, -1)
                    touched.add(old[1])
                count(version, 1)
                touched.add(version[1])
                lines[line_id] = version
        for p in touched:
            sales = {t: v for t, v in months[p].items() if v != 0 and 1 <= t <= 60} if n_lines[p] else None
            if sales != known.get(p):
                known[p] = sales
                result[p] = (day, result.get(p, (None, 0))[1] + 1)
    return {p: r for p, r in result.items() if known[p] is not None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refits_equal_a_full_run(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    lines = read_table(spark, data_dir, "invoice_lines")
    forecasts = ProductForecasts(spark, work_dir(spark, "refit"))
    for day in ("2023-05-14", "2025-12-30", "2025-12-30", "2026-01-02", "2030-01-01"):
        forecasts.apply(lines, day)
    by_steps = {(r.product_id, r.t): r for r in forecasts.table().collect()}
    at_once = {(r.product_id, r.t): r for r in product_refit.daily_product_refit_job(spark, data_dir).collect()}
    full = {(r.product_id, r.t): r for r in product_forecast_job(spark, data_dir).collect()}
    assert set(by_steps) == set(at_once) == set(full)
    year, month = F.year("invoice_ts"), F.month("invoice_ts")
    days = _days_that_change(lines.select("line_id", "product_id", "loaded_ts", "net_amount", F.to_date("loaded_ts").alias("day"),
                                          ((year - 2021) * 12 + month).alias("t")).collect())
    for key, want in full.items():
        for got in (by_steps[key], at_once[key]):
            assert (got.changed_on, got.n_changes) == days[key[0]]
            for c in ("month", "trend", "seasonal_index", "forecast"):
                assert got[c] == (None if want[c] is None else pytest.approx(want[c], rel=1e-7, abs=1e-9))


def test_only_real_changes_count_and_a_stopped_run_is_repeated(spark, monkeypatch):
    """The lines are made up for this test."""
    at = lambda day, hour=8: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    sold = dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc)
    rows = [(1, 10, at(1), sold, Decimal("50.00")), (2, 20, at(1), sold, Decimal("70.00")),
            (1, 10, at(1), sold, Decimal("50.00")),   # a copy
            (1, 10, at(2), sold, Decimal("50.00")),   # a correction to the same amount
            (3, 10, at(3), sold, Decimal("5.00")), (3, 10, at(3, 9), sold, None),   # withdrawn the same day
            (2, 20, at(4), sold, None),               # the product's only line is withdrawn
            (4, 30, at(4), sold, Decimal("0.00")),    # a first line without value
            (1, 10, at(5), sold, Decimal("51.00"))]
    lines = spark.createDataFrame(rows, "line_id long, product_id long, loaded_ts timestamp, invoice_ts timestamp, "
                                        "net_amount decimal(18,2)")
    forecasts = ProductForecasts(spark, work_dir(spark, "refit"))
    forecasts.apply(lines, "2024-03-03")
    state = lambda: {r.product_id: (r.changed_on.day, r.n_changes) for r in forecasts.table().collect()}
    assert state() == {10: (1, 1), 20: (1, 1)}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(product_refit, "forecast_series", stop)
        with pytest.raises(RuntimeError):
            forecasts.apply(lines, "2024-03-04")
    assert state() == {10: (1, 1), 20: (1, 1)}
    forecasts.apply(lines, "2024-03-04")
    assert state() == {10: (1, 1), 30: (4, 1)}
    forecasts.apply(lines, "2024-03-05")
    assert state() == {10: (5, 2), 30: (4, 1)}


def test_snapshots_keep_every_state(spark, sf0001, monkeypatch):
    monkeypatch.setattr(incremental, "SNAPSHOT_EVERY", 2)
    lines, products = read_table(spark, sf0001, "invoice_lines"), read_table(spark, sf0001, "products")
    root = work_dir(spark, "store")
    for day in ("2022-06-30", "2023-06-30", "2024-06-30", "2025-06-30", "2030-01-01"):
        store = incremental.upsert_load_batches(spark, lines, products, root, day)
    key = lambda rows: sorted((str(r.family), r.t, r.sales, r.n_lines) for r in rows.collect())
    assert key(store.table()) == key(family_monthly_sales(spark, sf0001))
    early = incremental.upsert_load_batches(spark, lines, products, work_dir(spark, "store"), "2024-06-30")
    assert key(store.table("2024-06-30")) == key(early.table())
    assert spark.read.parquet(f"{root}/_snapshots").count() == 2
    assert store.stored_lines().count() < spark.read.parquet(f"{root}/lines").count()
