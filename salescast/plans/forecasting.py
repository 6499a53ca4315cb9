"""The forecasting pipeline for many series at once.

``analyse`` runs, per series: outlier repair, least-squares and moving
average trends, exponential smoothing, seasonal ratios and indices, and the
in-sample scores - as one chain of windows over a single
``repartition(*keys)`` of the monthly table.  Every window is partitioned by
the keys (or the keys and the calendar month), which that partitioning
already satisfies, so the chain adds no further exchange; and because no
step joins, null keys need no special care.  Per-series results (slope,
weight, scores, series end) ride along on every row, and Catalyst prunes
whatever a query does not select.  Only the smoothing gathers each series, so
forecasts that need no smoothing trend leave it out.

``forecast_series`` derives the four result tables from it: history,
seasonality (one row per series and calendar month), forecast and accuracy.
The forecast always multiplies the least-squares trend by the seasonal
index; the chosen display trend and the winning method never change it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators._windows import by_series
from salescast.operators.accuracy import METHODS, best_of, compare_methods, with_scores
from salescast.operators.forecast import forecast_from_indices, with_scenarios
from salescast.operators.outliers import flag_outliers, repair_outliers, with_month_stats, with_outlier_rank
from salescast.operators.seasonality import with_seasonal_indices, with_seasonal_ratio
from salescast.operators.smoothing import with_ses_fit
from salescast.operators.trend import with_moving_average

SERIES_LEVEL = ("n", "slope", "intercept", "last_t", "last_year", "last_month")
#: Rows that one task analyses when their number is known.  Long runs of like
#: months shrink so much in a shuffle that its size in bytes says little.
TASK_ROWS = 1 << 17


def analyse(series: DataFrame, keys: list[str], outliers: int = 2, window: int = 12,
            smoothing: str | None = "first", scores: bool = True,
            keep: tuple[str, ...] = (), n_rows: int | None = None, dealt: bool = False) -> DataFrame:
    """Row-level analysis of monthly series ``(*keys, t, year, month, sales)``.

    ``series`` must hold at most one row per series and ``t``.  With
    ``smoothing=None`` the exponential smoothing trend is left out; ``keep``
    names series-level columns to carry through unchanged.  ``n_rows`` says how
    many rows ``series`` has, so that no task gets more than it can sort in memory.
    ``dealt`` leaves ``series`` in the partitions it has been given by some of ``keys``.
    """
    base = series.select(*keys, "t", "year", "month", F.col("sales").cast("double").alias("sales"),
                         *keep)
    if keys and not dealt:
        parts = [] if n_rows is None else [1 + n_rows // TASK_ROWS]
        base = base.repartition(*parts, *keys)
    w = by_series(keys)
    df = with_month_stats(base, keys)
    df = flag_outliers(with_outlier_rank(df, keys), keys, outliers)
    df = repair_outliers(df)
    df = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.max("t").over(w).alias("last_t"),
                   F.max_by("year", "t").over(w).alias("last_year"),
                   F.max_by("month", "t").over(w).alias("last_month"),
                   F.regr_slope("sales", "t").over(w).alias("slope"),
                   F.regr_intercept("sales", "t").over(w).alias("intercept"))
    df = df.withColumn("trend_ols", F.col("slope") * F.col("t") + F.col("intercept"))
    df = with_moving_average(df, keys, window)
    df = with_seasonal_indices(with_seasonal_ratio(df), keys)
    methods = METHODS
    if smoothing:
        df = with_ses_fit(df, keys, init=smoothing, out="trend_ses")
    else:
        methods = tuple(m for m in METHODS if m[0] != "ses")
    if scores:
        df = with_scores(df, keys, "sales", methods)
    return df


def seasonality_rows(history: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per series and calendar month present in its history."""
    return (history.filter(F.col("month_row") == 1)
            .select(*keys, "month", "mean_ratio", F.col("ratio_n").alias("n_ratios"),
                    "seasonal_index", *SERIES_LEVEL, *carry))


def model_rows(history: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per series with its series-level columns."""
    return history.filter(F.col("t") == F.col("last_t")).select(*keys, *columns)


@dataclass
class Forecast:
    """The result tables of one forecasting run (all lazy)."""

    keys: list[str]
    history: DataFrame
    seasonality: DataFrame
    forecast: DataFrame
    smoothing: bool
    horizon: object = 12

    @property
    def models(self) -> DataFrame:
        cols = ["slope", "intercept", "n"]
        if self.smoothing:
            cols += ["alpha", "ses_sse", "level0"]
        cols += [f"{p}_{m}" for m, _, _ in self.methods for p in ("mape", "n")]
        return model_rows(self.history, self.keys, tuple(cols))

    @property
    def methods(self):
        return METHODS if self.smoothing else tuple(m for m in METHODS if m[0] != "ses")

    @property
    def accuracy(self) -> DataFrame:
        """``(*keys, method, mape, n_scored)``, three rows per series."""
        return compare_methods(self.models, self.keys, self.methods)

    @property
    def best(self) -> DataFrame:
        method, score = best_of(self.methods)
        return (self.models.select(*self.keys, method.alias("best_method"), score.alias("mape"))
                .filter(F.col("best_method").isNotNull()))

    def scenarios(self, pessimistic_pct=-10, optimistic_pct=10) -> DataFrame:
        return with_scenarios(self.forecast, pessimistic_pct, optimistic_pct)


def forecast_series(series: DataFrame, keys: list[str], outliers: int = 2, window: int = 12,
                    horizon=12, smoothing: str | None = "first",
                    carry_best: bool = False, n_rows: int | None = None, dealt: bool = False) -> Forecast:
    """Repair, fit, score and forecast every series of ``series``.

    ``horizon`` may be an integer or a column of the series table (one value
    per series).  With ``carry_best`` the forecast rows also carry the
    winning in-sample method of their series as ``best_method``.  ``n_rows`` is
    the number of rows of ``series``, if known; ``dealt`` says that ``series``
    already has partitions by some of ``keys``.
    """
    keep = () if isinstance(horizon, int) else (horizon,)
    history = analyse(series, keys, outliers, window, smoothing, keep=keep, n_rows=n_rows, dealt=dealt)
    carry: tuple[str, ...] = ()
    if carry_best:
        method, _ = best_of(METHODS if smoothing else tuple(m for m in METHODS if m[0] != "ses"))
        history = history.withColumn("best_method", method)
        carry = ("best_method",)
    carry = carry + keep
    seasonality = seasonality_rows(history, keys, carry)
    forecast = forecast_from_indices(seasonality, keys, horizon, carry)
    return Forecast(keys, history, seasonality, forecast, bool(smoothing), horizon)
