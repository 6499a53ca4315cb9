"""Win shares against a plain bootstrap with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators.bootstrap import poisson_count, win_shares


def test_counts_follow_the_poisson_distribution(spark):
    drawn = spark.range(100_000).select(poisson_count(1, F.col("id")).alias("n")).groupBy("n").count().collect()
    found = {row.n: row["count"] / 100_000 for row in drawn}
    assert [found[k] for k in range(4)] == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.006)


def test_shares_equal_a_plain_bootstrap_and_repeat(spark):
    draw = np.random.default_rng(2)
    actual = draw.uniform(50, 100, 40)
    fitted = np.stack([actual + draw.normal(0, scale, 40) for scale in (5, 5.5, 7)])
    fitted[1, :6] = np.nan  # a moving average has no value at the ends
    rows = [(None, t, float(actual[t]), *[None if np.isnan(x) else float(x) for x in fitted[:, t]]) for t in range(40)]
    rows += [("none", 1, 0.0, 1.0, None, 1.0), ("one", 1, 5.0, None, None, 4.0)]
    df = spark.createDataFrame(rows, "family string, t int, sales double, trend_ols double, trend_ma double, trend_ses double")
    got = {(r.family, r.method): r.win_share for r in win_shares(df, ["family"]).collect()}
    wins = np.zeros(3)
    for times in draw.poisson(1, (4000, 40)):
        error = np.abs((fitted - actual) / actual)
        wins[np.argmin([np.nansum(times * e) / times[~np.isnan(e)].sum() for e in error])] += 1
    assert [got[None, m] for m in ("ols", "ma", "ses")] == pytest.approx(wins / 4000, abs=0.05)
    assert got["none", "ols"] is None and got["one", "ses"] == 1 and got["one", "ma"] == 0
    again = win_shares(df.repartition(7, "t"), ["family"]).collect()
    assert {(r.family, r.method): r.win_share for r in again} == got
