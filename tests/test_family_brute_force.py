"""Family scores and winners against a plain NumPy recomputation of the
pipeline from the monthly rows (repair, three trends, full-grid smoothing)."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.plans import family_queries, feed_queries

GRID = np.arange(10_001) / 10_000


def brute_force(rows):
    rows = sorted(rows, key=lambda r: r.t)
    t = np.array([r.t for r in rows], dtype=float)
    y = np.array([r.sales for r in rows], dtype=float)
    months = np.array([r.month for r in rows])
    mean = np.array([y[months == m].mean() for m in months])
    dev = np.round(np.abs(y - mean), 6)
    order = sorted(range(len(y)), key=lambda i: (-dev[i], t[i]))
    repaired = y.copy()
    for i in order[:2]:
        repaired[i] = mean[i]
    out = {}
    if len(set(t)) >= 2:
        slope, intercept = np.polyfit(t, repaired, 1)
        out["ols"] = slope * t + intercept
    else:
        slope = intercept = None
        out["ols"] = np.full(len(y), np.nan)
    ma = np.full(len(y), np.nan)
    for i in range(6, len(y) - 5):
        ma[i] = repaired[i - 6:i + 6].mean()
    out["ma"] = ma
    level = np.full(GRID.shape, repaired[0])
    sse = np.zeros(GRID.shape)
    for v in repaired:
        sse += (v - level) ** 2
        level += GRID * (v - level)
    alpha = GRID[np.argmin(sse)]
    fitted, f = [], repaired[0]
    for v in repaired:
        fitted.append(f)
        f += alpha * (v - f)
    out["ses"] = np.array(fitted)
    scores = {}
    for name, fit in out.items():
        mask = (repaired != 0) & ~np.isnan(fit)
        scores[name] = (100 * np.mean(np.abs((repaired[mask] - fit[mask]) / repaired[mask]))
                        if mask.any() else None, int(mask.sum()))
    return slope, intercept, alpha, scores, repaired, out


def test_scores_and_winner(spark, sf001):
    monthly = feed_queries.family_monthly_sales(spark, sf001).collect()
    families = {r.family for r in monthly}
    comparison = {(r.family, r.method): r for r in family_queries.method_comparison(spark, sf001).collect()}
    best = {r.family: r for r in family_queries.best_method(spark, sf001).collect()}
    summary = {r.family: r for r in family_queries.model_summary(spark, sf001).collect()}
    for fam in families:
        slope, intercept, alpha, scores, *_ = brute_force([r for r in monthly if r.family == fam])
        for method, (mape, n) in scores.items():
            got = comparison[(fam, method)]
            assert got.n_scored == n
            tol = 1e-3 if method == "ses" else 1e-9
            assert (mape is None and got.mape is None) or got.mape == pytest.approx(mape, rel=tol)
        ranked = sorted((round(v[0], 9), p, m) for p, (m, v) in enumerate(scores.items()) if v[0] is not None)
        if ranked:
            assert best[fam].best_method == ranked[0][2] or abs(ranked[0][0] - ranked[1][0]) < 1e-3
        assert summary[fam].slope == pytest.approx(slope, rel=1e-9)
        assert summary[fam].intercept == pytest.approx(intercept, rel=1e-9, abs=1e-9)
        assert abs(summary[fam].alpha - alpha) <= 1e-3 + 1e-9
