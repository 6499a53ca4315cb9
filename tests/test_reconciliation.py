"""The reconciled plan against a dense constrained least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.plans import forecasting, reconciliation

SCHEMA = "level string, family string, product_id long, outlet_id long, t int, base double"


def made_up_members(t: int, seed: int) -> list[tuple]:
    """Families with null among them, products, and outlets that buy from some families."""
    draw = np.random.default_rng(seed)
    value = lambda: float(round(draw.normal(50, 60), 3)) if draw.random() > 0.1 else 0.0
    families, outlets = ["A", "B", None], [1, 2, 3, None]
    cells = [(f, o) for f in families for o in outlets if (f, o) not in {("A", 2), (None, 3)}]
    return ([("global", None, None, None, t, value())] + [("family", f, None, None, t, value()) for f in families]
            + [("product", families[p % 3], p, None, t, value()) for p in range(7)] + [("outlet", None, None, o, t, value()) for o in outlets]
            + [("outlet_family", f, None, o, t, value()) for f, o in cells])


def conditions(members: list[tuple]) -> np.ndarray:
    """One row per sum that must hold."""
    rows = []
    for level, below, same in (("global", "family", lambda a, b: True), ("family", "product", lambda a, b: a[1] == b[1]),
                               ("family", "outlet_family", lambda a, b: a[1] == b[1]), ("outlet", "outlet_family", lambda a, b: a[3] == b[3])):
        for i, one in enumerate(members):
            if one[0] == level:
                row = np.array([-1.0 if other[0] == below and same(one, other) else 0.0 for other in members])
                row[i] = 1
                rows.append(row)
    return np.array(rows)


def test_plan_equals_the_dense_solution_and_adds_up(spark):
    months = {t: made_up_members(t, t) for t in (61, 62)}
    got = {tuple(row)[:5]: row.revised for row in
           reconciliation.reconciled(spark.createDataFrame([m for members in months.values() for m in members], SCHEMA)).collect()}
    for members in months.values():
        base, sums = np.array([m[5] for m in members]), conditions(members)
        weight = np.maximum(np.abs(base), 0.001)
        expected = base - weight * (sums.T @ np.linalg.solve(sums * weight @ sums.T, sums @ base))
        revised = np.array([got[m[:5]] for m in members])
        assert revised == pytest.approx(expected, abs=1e-6) and np.abs(sums @ revised).max() < 1e-6


def test_bases_that_add_up_stay(spark):
    cells = {("A", 1): 5.0, ("A", 2): -1.0, ("B", 2): 7.0}
    rows = [("global", None, None, None, 61, 11.0), ("family", "A", None, None, 61, 4.0), ("family", "B", None, None, 61, 7.0),
            ("product", "A", 1, None, 61, 4.0), ("product", "B", 2, None, 61, 7.0), ("outlet", None, None, 1, 61, 5.0), ("outlet", None, None, 2, 61, 6.0)]
    rows += [("outlet_family", f, None, o, 61, value) for (f, o), value in cells.items()]
    plan = reconciliation.reconciled(spark.createDataFrame(rows, SCHEMA))
    assert plan.count() == len(rows) and plan.filter(F.abs(F.col("revised") - F.col("base")) > 1e-9).count() == 0


def test_job_covers_every_level(spark, sf0001):
    plan = reconciliation.reconciled_forecast_job(spark, sf0001).cache()
    assert {r.level for r in plan.select("level").distinct().collect()} == set(reconciliation.LEVELS)
    totals = plan.groupBy("t").pivot("level", list(reconciliation.LEVELS)).agg(F.sum("revised")).collect()
    assert len(totals) == 12
    for row in totals:
        assert [row[name] for name in reconciliation.LEVELS] == pytest.approx([row["global"]] * 5, abs=1e-3)


def test_tasks_follow_the_rows_of_all_levels(spark, monkeypatch, capsys):
    monkeypatch.setattr(forecasting, "TASK_ROWS", 50)
    totals = spark.createDataFrame([("A", 1, 7, 2021, 1, 1, 5, 1), ("B", 2, 7, 2021, 2, 2, 6, 1)], "family string, product_id long, outlet_id long, "
                                   "year int, month int, t int, amount_sum long, n_lines long").withColumn("amount_sum", F.col("amount_sum").cast("decimal(18,2)"))
    series = reconciliation.level_series(totals)
    assert series.count() == 60 * 8  # company, two families, two products, an outlet and its two families
    reconciliation.level_forecasts(series).explain()
    assert f", {1 + 60 * 8 // 50}), REPARTITION_BY_NUM" in capsys.readouterr().out
