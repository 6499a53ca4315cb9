"""In-sample accuracy of the trend models by mean absolute percentage error.

A row is scored when the actual value is not zero and the fitted value is
present.  The winner is the lowest error; scores equal after rounding to 9
decimals tie, and a tie goes to the first of least squares, moving average
and smoothing.  Rounding for display happens only after the choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series

# Method name, fitted column and tie-break priority.
METHODS = (("ols", "trend_ols", 1), ("ma", "trend_ma", 2), ("ses", "trend_ses", 3))
TIE_DECIMALS = 9


def scorable(actual, fitted) -> Column:
    a = F.col(actual) if isinstance(actual, str) else actual
    f = F.col(fitted) if isinstance(fitted, str) else fitted
    return a.isNotNull() & (a != 0) & f.isNotNull()


def mape(actual, fitted, over=None) -> Column:
    """Aggregate: 100 x mean |(actual - fitted) / actual| over scored rows,
    over the window ``over`` when given."""
    a = F.col(actual) if isinstance(actual, str) else actual
    f = F.col(fitted) if isinstance(fitted, str) else fitted
    mean = F.avg(F.when(scorable(a, f), F.abs((a - f) / a)))
    return F.lit(100.0) * (mean if over is None else mean.over(over))


def n_scored(actual, fitted, over=None) -> Column:
    count = F.count(F.when(scorable(actual, fitted), F.lit(1)))
    return (count if over is None else count.over(over)).cast("bigint")


def score_columns(actual: str = "sales", methods=METHODS, over=None) -> list[Column]:
    """Aggregates ``mape_<m>`` and ``n_<m>`` for every method (over a window
    when ``over`` is given)."""
    cols = []
    for name, fitted, _ in methods:
        cols.append(mape(actual, fitted, over).alias(f"mape_{name}"))
        cols.append(n_scored(actual, fitted, over).alias(f"n_{name}"))
    return cols


def with_scores(df: DataFrame, keys: list[str], actual: str = "sales", methods=METHODS) -> DataFrame:
    """Row-level form: every row carries its series' scores (one window)."""
    return df.select("*", *score_columns(actual, methods, by_series(keys)))


def best_of(methods=METHODS) -> tuple[Column, Column]:
    """``(best_method, best_mape)`` from the ``mape_<m>`` columns of one row."""
    cands = F.array(*[F.struct(F.round(F.col(f"mape_{n}"), TIE_DECIMALS).alias("r"),
                               F.lit(p).alias("p"), F.lit(n).alias("method"),
                               F.col(f"mape_{n}").alias("mape"))
                      for n, _, p in methods])
    best = F.array_min(F.filter(cands, lambda c: c["mape"].isNotNull()))
    return best["method"], best["mape"]


def compare_methods(scores_wide: DataFrame, keys: list[str], methods=METHODS) -> DataFrame:
    """One row per series and method: ``(*keys, method, mape, n_scored)``."""
    rows = F.array(*[F.struct(F.lit(n).alias("method"), F.col(f"mape_{n}").alias("mape"),
                              F.col(f"n_{n}").alias("n_scored")) for n, _, _ in methods])
    return scores_wide.select(*keys, F.inline(rows))


def best_method(scores: DataFrame, keys: list[str]) -> DataFrame:
    """One winner per series from long scores; series without a score are absent."""
    prio = F.when(F.col("method") == "ols", 1).when(F.col("method") == "ma", 2).otherwise(3)
    best = F.min(F.struct(F.round("mape", TIE_DECIMALS).alias("r"), prio.alias("p"),
                          F.col("method").alias("method"), F.col("mape").alias("mape")))
    return (scores.filter(F.col("mape").isNotNull())
            .groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.method").alias("best_method"), F.col("_b.mape").alias("mape")))


def flag_best_methods(scores: DataFrame, keys: list[str]) -> DataFrame:
    """``is_best`` on every method whose score equals the series minimum."""
    low = F.min(F.round("mape", TIE_DECIMALS)).over(by_series(keys))
    return scores.withColumn("is_best", F.coalesce(F.round("mape", TIE_DECIMALS) == low, F.lit(False)))


def round_scores(scores: DataFrame, digits: int = 2) -> DataFrame:
    """Scores rounded half away from zero for export."""
    return scores.withColumn("mape", F.round("mape", digits))
