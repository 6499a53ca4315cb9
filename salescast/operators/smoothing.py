"""Simple exponential smoothing (SES): fitted values and weight search.

One-step-ahead fitted values in period order: ``f1 = l0`` and
``f(i+1) = f(i) + alpha * (y(i) - f(i))``.  With ``init="first"`` the level
starts at the first value; with ``init="estimated"`` the start level that
minimises the squared error is found in closed form for every weight.

Each series is gathered once, smoothed once by a pandas UDF and spread over its
rows again, so the cost is linear in its length.  The weight search is the one
numerical optimisation of the library: it scans weights on a grid of multiples
of 0.0001, vectorised over the weights with NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series
from salescast.sources.shipping import ship_by_value

GRID_STEPS = 10_000      # weights are multiples of 1 / GRID_STEPS in [0, 1]
INITS = ("first", "estimated", "continuous")


def _sse_first(y: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Squared one-step errors for every weight, level starting at ``y[0]``."""
    level = np.full(alphas.shape, y[0], dtype=float)
    sse = np.zeros(alphas.shape, dtype=float)
    for value in y:
        err = value - level
        sse += err * err
        level += alphas * err
    return sse


def _sse_estimated(y: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest squared error over the start level, and that level, per weight.

    With errors ``e`` of the ``init="first"`` recursion and weights
    ``w(i) = (1 - alpha) ** (i - 1)``, moving the start by ``d`` changes each
    error by ``-w(i) * d``; the best ``d`` is ``sum(e * w) / sum(w * w)``.
    """
    level = np.full(alphas.shape, y[0], dtype=float)
    decay = np.ones(alphas.shape, dtype=float)
    s_ee = np.zeros(alphas.shape)
    s_ew = np.zeros(alphas.shape)
    s_ww = np.zeros(alphas.shape)
    for value in y:
        err = value - level
        s_ee += err * err
        s_ew += err * decay
        s_ww += decay * decay
        level += alphas * err
        decay *= (1.0 - alphas)
    shift = s_ew / s_ww
    sse = np.maximum(s_ee - s_ew * shift, 0.0)
    return sse, y[0] + shift


def search_weight(y: np.ndarray, estimated: bool = False) -> tuple[float, float, float]:
    """Weight (multiple of 0.0001) with the smallest squared error.

    Every weight of the grid is tried, vectorised over the weights.  Among
    equal errors the smallest weight wins.  Returns ``(alpha, sse, level0)``.
    """
    y = np.asarray(y, dtype=float)
    if y.size == 0:
        return float("nan"), float("nan"), float("nan")
    alphas = np.arange(GRID_STEPS + 1) / GRID_STEPS
    sse, level0 = _sse_estimated(y, alphas) if estimated else (_sse_first(y, alphas), np.full(alphas.shape, y[0]))
    pick = int(np.argmin(sse))
    return float(alphas[pick]), float(sse[pick]), float(level0[pick])


def refine_weight(y: np.ndarray, alpha: float, estimated: bool = True,
                  tolerance: float = 1e-10) -> tuple[float, float, float]:
    """Continuous weight by golden-section search within one grid step of
    ``alpha`` (the error is smooth there), as an unconstrained optimiser of
    the weight would report it.  Returns ``(alpha, sse, level0)``."""
    y = np.asarray(y, dtype=float)

    def cost(a: float) -> tuple[float, float]:
        arr = np.array([a])
        if estimated:
            sse, level = _sse_estimated(y, arr)
            return float(sse[0]), float(level[0])
        return float(_sse_first(y, arr)[0]), float(y[0])

    lo, hi = max(0.0, alpha - 1.0 / GRID_STEPS), min(1.0, alpha + 1.0 / GRID_STEPS)
    ratio = (np.sqrt(5.0) - 1.0) / 2.0
    a, b = hi - ratio * (hi - lo), lo + ratio * (hi - lo)
    fa, fb = cost(a)[0], cost(b)[0]
    while hi - lo > tolerance:
        if fa <= fb:
            hi, b, fb = b, a, fa
            a = hi - ratio * (hi - lo)
            fa = cost(a)[0]
        else:
            lo, a, fa = a, b, fb
            b = lo + ratio * (hi - lo)
            fb = cost(b)[0]
    best = min((alpha, lo, hi), key=lambda x: cost(x)[0])
    sse, level0 = cost(best)
    return best, sse, level0


def fitted_values(y: np.ndarray, alpha: float, level0: float) -> list[float]:
    """One-step-ahead fitted values: the level before each value is seen."""
    fitted, level = [], float(level0)
    for value in y.tolist():
        fitted.append(level)
        level += alpha * (value - level)
    return fitted


# The smoothing runs in Python workers; ship this module's code with the task
# so workers need not have the package installed.
ship_by_value(sys.modules[__name__])


def _smoothed(df: DataFrame, keys: list[str], value: str, out: str,
              weigh: Callable[[np.ndarray], tuple[float, float, float]]) -> DataFrame:
    """``df`` with ``alpha``, ``ses_sse``, ``level0`` and the fitted values in ``out``.

    ``weigh`` gives the first three for the values of a series in period order.
    """
    @F.pandas_udf("array<double>")
    def smooth(series: pd.Series) -> list:
        y = np.asarray(series.iloc[0], dtype=float)
        alpha, sse, level0 = weigh(y)
        return [alpha, sse, level0, *fitted_values(y, alpha, level0)]

    fit = ("alpha", "ses_sse", "level0")
    others = [c for c in df.columns if c not in (*keys, *fit, out)]
    row = F.struct(F.col("t").alias("_t"), F.col(value).cast("double").alias("_y"), F.struct(*others).alias("_row"))
    series = df.groupBy(*keys).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    # A window over the single row of each series: unlike a plain call of the
    # UDF it keeps the partitioning by the keys, so later windows need no shuffle.
    fits = series.withColumn("_fit", smooth(F.col("_rows._y")).over(by_series(keys)))
    pairs = F.arrays_zip(F.col("_rows._row").alias("_row"), F.slice("_fit", 4, F.size("_fit")).alias("_fitted"))
    return (fits.select(*keys, *(F.col("_fit")[i].alias(c) for i, c in enumerate(fit)), F.explode(pairs).alias("_pair"))
            .select(*keys, *(F.col(f"_pair._row.{c}").alias(c) for c in others), *fit,
                    F.col("_pair._fitted").alias(out)))


def with_ses_fit(df: DataFrame, keys: list[str], init: str = "first",
                 value: str = "sales", out: str = "fitted") -> DataFrame:
    """One-step-ahead fitted values at the best weight of each series.

    Adds the series' ``alpha``, ``ses_sse`` and ``level0`` to each row, and the
    fitted value as ``out``.  ``init`` is ``"first"`` (level starts at the first
    value), ``"estimated"`` (best start level; weight on the 0.0001 grid) or
    ``"continuous"`` (best start level; weight refined off the grid).
    """
    if init not in INITS:
        raise ValueError("init must be 'first', 'estimated' or 'continuous'")

    def weigh(y: np.ndarray) -> tuple[float, float, float]:
        found = search_weight(y, estimated=init != "first")
        return refine_weight(y, found[0]) if init == "continuous" and y.size > 1 else found

    return _smoothed(df, keys, value, out, weigh)


def with_ses_fitted(df: DataFrame, keys: list[str], alpha: float, level0: float | None = None,
                    value: str = "sales", out: str = "fitted") -> DataFrame:
    """One-step-ahead fitted values at the given weight ``alpha``, as ``out``.

    ``level0`` defaults to the first value of each series.
    """
    def weigh(y: np.ndarray) -> tuple[float, float, float]:
        start = level0 if level0 is not None else y[0] if y.size else np.nan
        return float(alpha), np.nan, float(start)

    return _smoothed(df, keys, value, out, weigh).drop("ses_sse", "alpha", "level0")
