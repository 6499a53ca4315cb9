"""SQL statements that compute the same results as the queries, written for
DuckDB over the input tables registered as views under their own names.

They state each result independently of the Spark plans (different join
orders, explicit calendars, joins instead of windows) and serve as cross-
checks in the tests.  Statements are assembled from shared common table
expressions; every constant below is one complete statement.
"""

from __future__ import annotations

# -- shared building blocks -------------------------------------------------------

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

KEPT_LINES_CTE = """
latest AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts DESC) AS rn
  FROM invoice_lines
),
kept AS (
  SELECT *, year(timezone('UTC', invoice_ts)) AS year, month(timezone('UTC', invoice_ts)) AS month,
         (year(timezone('UTC', invoice_ts)) - 2021) * 12 + month(timezone('UTC', invoice_ts)) AS t
  FROM latest WHERE rn = 1 AND invoice_ts IS NOT NULL AND net_amount IS NOT NULL
),
fam AS (
  SELECT product_id, NULLIF(upper(""" + _TRIM.format(c="family_code") + """), '') AS family FROM products
)"""


def _series(key_expr: str, key: str, join: str = "") -> str:
    return f"""
series AS (
  SELECT {key_expr} AS {key}, k.year, k.month, k.t,
         CAST(sum(k.net_amount) AS DOUBLE) / 1000 AS sales, count(*) AS n_lines
  FROM kept k {join}
  GROUP BY ALL
)"""


FAMILY_SERIES_CTE = KEPT_LINES_CTE + "," + _series(
    "f.family", "family", "LEFT JOIN fam f ON k.product_id = f.product_id")
GLOBAL_SERIES_CTE = KEPT_LINES_CTE + """,
series AS (
  SELECT year, month, t, CAST(sum(net_amount) AS DOUBLE) / 1000 AS sales, count(*) AS n_lines
  FROM kept GROUP BY year, month, t
)"""
OUTLET_SERIES_CTE = KEPT_LINES_CTE + "," + _series("k.outlet_id", "outlet_id")
CHANNEL_SERIES_CTE = KEPT_LINES_CTE + "," + _series(
    "NULLIF(lower(" + _TRIM.format(c="o.channel") + "), '')", "channel",
    "LEFT JOIN outlets o ON k.outlet_id = o.outlet_id")
BRAND_SERIES_CTE = KEPT_LINES_CTE + "," + _series(
    _TRIM.format(c="p.brand"), "brand", "LEFT JOIN products p ON k.product_id = p.product_id")


def _same(keys: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys) or "TRUE"


def _part(keys: list[str], extra: str = "") -> str:
    cols = ", ".join(keys + ([extra] if extra else []))
    return f"PARTITION BY {cols}" if cols else ""


def pipeline_cte(keys: list[str], horizon: int | str = 12, outliers: int = 2) -> str:
    """CTEs ``ranked, repaired, fit, trend, ratios, means, idx, ends, future,
    forecast`` over a CTE ``series`` keyed by ``keys``.  ``horizon`` is a
    number of months or the name of a per-series column of ``series``."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    gb = f"GROUP BY {k}" if keys else ""
    if isinstance(horizon, int):
        steps, end_h = f"range(1, {horizon + 1}) AS r(h)", ""
    else:
        steps, end_h = "LATERAL (SELECT unnest(range(1, e.horizon + 1)) AS h) AS r", f", max({horizon}) AS horizon"
    return f"""
stats AS (
  SELECT s.*, avg(sales) OVER ({_part(keys, 'month')}) AS month_mean,
         stddev_samp(sales) OVER ({_part(keys, 'month')}) AS month_std
  FROM series s
),
ranked AS (
  SELECT *, abs(sales - month_mean) AS abs_deviation,
         row_number() OVER ({_part(keys)} ORDER BY round(abs(sales - month_mean), 6) DESC, t) AS outlier_rank
  FROM stats
),
repaired AS (
  SELECT {kc}t, year, month, sales AS sales_raw, month_mean, month_std, abs_deviation, outlier_rank,
         outlier_rank <= {outliers} AS is_outlier,
         CASE WHEN outlier_rank <= {outliers} THEN month_mean ELSE sales END AS sales
  FROM ranked
),
fit AS (
  SELECT {kc}CASE WHEN count(DISTINCT t) >= 2 THEN regr_slope(sales, t) END AS slope,
         CASE WHEN count(DISTINCT t) >= 2 THEN regr_intercept(sales, t) END AS intercept,
         count(*) AS n
  FROM repaired {gb}
),
trend AS (
  SELECT r.*, f.slope * r.t + f.intercept AS trend_ols
  FROM repaired r JOIN fit f ON {_same(keys, 'r', 'f')}
),
ratios AS (
  SELECT *, CASE WHEN trend_ols <> 0 THEN sales / trend_ols END AS ratio FROM trend
),
means AS (
  SELECT {kc}month, avg(ratio) AS mean_ratio, count(ratio) AS n FROM ratios GROUP BY ALL
),
idx AS (
  SELECT m.*, CASE WHEN sum(mean_ratio) OVER ({_part(keys)}) <> 0
                   THEN mean_ratio * 12 / sum(mean_ratio) OVER ({_part(keys)}) END AS seasonal_index
  FROM means m
),
ends AS (
  SELECT {kc}max(t) AS last_t, arg_max(year, t) AS last_year, arg_max(month, t) AS last_month{end_h}
  FROM series {gb}
),
future AS (
  SELECT {''.join(f'e.{c}, ' for c in keys)}e.last_t + r.h AS t,
         CAST((e.last_year * 12 + e.last_month - 1 + r.h) // 12 AS INTEGER) AS year,
         CAST((e.last_year * 12 + e.last_month - 1 + r.h) % 12 + 1 AS INTEGER) AS month
  FROM ends e CROSS JOIN {steps}
),
forecast AS (
  SELECT {''.join(f'u.{c}, ' for c in keys)}u.t, u.year, u.month, f.slope * u.t + f.intercept AS trend,
         i.seasonal_index, (f.slope * u.t + f.intercept) * i.seasonal_index AS forecast
  FROM future u JOIN fit f ON {_same(keys, 'u', 'f')}
  JOIN idx i ON {_same(keys, 'u', 'i')} AND u.month = i.month
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks)


FAMILY_PIPELINE = _with(FAMILY_SERIES_CTE, pipeline_cte(["family"]))

# -- invoice feed -------------------------------------------------------------------

FAMILY_MONTHLY_SALES_SQL = _with(FAMILY_SERIES_CTE) + "\nSELECT family, year, month, t, sales, n_lines FROM series"
MONTHLY_SALES_SQL = _with(GLOBAL_SERIES_CTE) + "\nSELECT year, month, t, sales, n_lines FROM series"
OUTLET_MONTHLY_SALES_SQL = _with(OUTLET_SERIES_CTE) + "\nSELECT outlet_id, year, month, t, sales, n_lines FROM series"
CHANNEL_MONTHLY_SALES_SQL = _with(CHANNEL_SERIES_CTE) + "\nSELECT channel, year, month, t, sales, n_lines FROM series"
BRAND_MONTHLY_SALES_SQL = _with(BRAND_SERIES_CTE) + "\nSELECT brand, year, month, t, sales, n_lines FROM series"

PRODUCT_MONTHLY_SALES_ZERO_FILL_SQL = _with(KEPT_LINES_CTE, """
sold AS (SELECT DISTINCT product_id FROM kept),
calendar AS (SELECT CAST(r.t AS INTEGER) AS t FROM range(1, 61) AS r(t)),
totals AS (SELECT product_id, t, sum(net_amount) AS amount, count(*) AS n FROM kept GROUP BY ALL)""") + """
SELECT s.product_id, CAST(2021 + (c.t - 1) // 12 AS INTEGER) AS year, CAST((c.t - 1) % 12 + 1 AS INTEGER) AS month,
       c.t, COALESCE(CAST(x.amount AS DOUBLE) / 1000, 0.0) AS sales, COALESCE(x.n, 0) AS n_lines
FROM sold s CROSS JOIN calendar c LEFT JOIN totals x ON x.product_id = s.product_id AND x.t = c.t"""

LATEST_LINE_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts DESC) AS rn FROM invoice_lines
), stats AS (
  SELECT line_id, min(loaded_ts) AS first_loaded_ts, count(DISTINCT loaded_ts) AS n_versions, count(*) AS n_rows
  FROM invoice_lines GROUP BY line_id
)
SELECT r.line_id, r.loaded_ts, r.net_amount, s.first_loaded_ts, s.n_versions, s.n_rows
FROM ranked r JOIN stats s USING (line_id) WHERE r.rn = 1"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT line_id, loaded_ts, count(*) AS copies FROM invoice_lines GROUP BY line_id, loaded_ts HAVING count(*) > 1"""

INVOICE_LINE_QUARANTINE_SQL = _with(KEPT_LINES_CTE) + """
SELECT line_id, loaded_ts,
       CASE WHEN invoice_ts IS NULL THEN 'missing_invoice_ts' ELSE 'missing_amount' END AS reason
FROM latest WHERE rn = 1 AND (invoice_ts IS NULL OR net_amount IS NULL)"""

LATE_LINES_SQL = _with(FAMILY_SERIES_CTE, """
first_load AS (SELECT line_id, min(loaded_ts) AS first_loaded_ts FROM invoice_lines GROUP BY line_id),
late AS (
  SELECT f.family, k.t, count(*) AS n_late, CAST(sum(k.net_amount) AS DOUBLE) / 1000 AS late_sales
  FROM kept k JOIN first_load l USING (line_id) LEFT JOIN fam f ON k.product_id = f.product_id
  WHERE epoch_us(l.first_loaded_ts) - epoch_us(k.invoice_ts) > CAST(30 * 86400 AS BIGINT) * 1000000
  GROUP BY ALL
)""") + """
SELECT l.family, l.t, l.n_late, l.late_sales, CASE WHEN s.sales <> 0 THEN l.late_sales / s.sales END AS share
FROM late l JOIN series s ON l.family IS NOT DISTINCT FROM s.family AND l.t = s.t"""

ORPHAN_PRODUCT_LINES_SQL = _with(KEPT_LINES_CTE) + """
SELECT product_id, count(*) AS n_lines, CAST(sum(net_amount) AS DOUBLE) / 1000 AS sales,
       min(t) AS first_t, max(t) AS last_t
FROM kept WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id"""

FAMILY_CODE_NORMALIZATION_SQL = """
SELECT p.product_id, p.family_code, NULLIF(upper(""" + _TRIM.format(c="p.family_code") + """), '') AS family,
       NULLIF(upper(""" + _TRIM.format(c="p.family_code") + """), '') IN (SELECT family_code FROM product_families)
         IS TRUE AS known
FROM products p"""

PERIOD_COUNTS_SQL = _with(FAMILY_SERIES_CTE) + """
SELECT family, count(*) AS n_months, min(t) AS first_t, max(t) AS last_t,
       max(t) - min(t) + 1 - count(*) AS gaps
FROM series GROUP BY family"""

# -- family pipeline steps -----------------------------------------------------------

MONTH_STATS_SQL = _with(FAMILY_SERIES_CTE) + """
SELECT family, month, avg(sales) AS month_mean, stddev_samp(sales) AS month_std, count(*) AS n
FROM series GROUP BY family, month"""

MONTH_DEVIATION_SQL = FAMILY_PIPELINE + """
SELECT family, t, year, month, sales, month_mean, month_std, abs_deviation FROM ranked"""

TOP_DEVIATIONS_SQL = FAMILY_PIPELINE + """
SELECT family, t, CAST(outlier_rank AS INTEGER) AS outlier_rank, abs_deviation, sales, month_mean
FROM ranked WHERE outlier_rank <= 2"""

OUTLIER_FLAGS_SQL = FAMILY_PIPELINE + "\nSELECT family, t, is_outlier FROM repaired"

OUTLIER_REPORT_SQL = FAMILY_PIPELINE + """
SELECT family, year, month, t, sales_raw, month_mean, abs_deviation, CAST(outlier_rank AS INTEGER) AS outlier_rank
FROM repaired WHERE is_outlier"""

REPAIRED_SERIES_SQL = FAMILY_PIPELINE + "\nSELECT family, t, year, month, sales_raw, sales, is_outlier FROM repaired"

LINEAR_FIT_SQL = FAMILY_PIPELINE + "\nSELECT family, slope, intercept, n FROM fit"

LINEAR_TREND_SQL = FAMILY_PIPELINE + "\nSELECT family, t, sales, trend_ols FROM trend"

MOVING_AVERAGE_SQL = FAMILY_PIPELINE + """
SELECT family, t, sales,
       CASE WHEN count(*) OVER w = 12 THEN avg(sales) OVER w END AS trend_ma
FROM repaired
WINDOW w AS (PARTITION BY family ORDER BY t ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)"""

SMOOTHING_FIXED_ALPHA_SQL = "WITH RECURSIVE " + FAMILY_PIPELINE[len("WITH "):] + """,
numbered AS (
  SELECT family, t, sales, row_number() OVER (PARTITION BY family ORDER BY t) AS i FROM repaired
),
fold AS (
  SELECT family, i, t, sales, sales AS fitted FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.family, n.i, n.t, n.sales, 0.5 * f.sales + 0.5 * f.fitted
  FROM fold f JOIN numbered n ON n.family IS NOT DISTINCT FROM f.family AND n.i = f.i + 1
)
SELECT family, t, sales, fitted, (sales - fitted) * (sales - fitted) AS sq_error FROM fold"""

SEASONAL_RATIO_SQL = FAMILY_PIPELINE + "\nSELECT family, t, month, ratio FROM ratios"

MEAN_SEASONAL_RATIO_SQL = FAMILY_PIPELINE + "\nSELECT family, month, mean_ratio, n FROM means"

SEASONAL_INDICES_SQL = FAMILY_PIPELINE + "\nSELECT family, month, mean_ratio, seasonal_index FROM idx"

FUTURE_PERIODS_SQL = FAMILY_PIPELINE + "\nSELECT family, t, year, month FROM future"

TREND_EXTRAPOLATION_SQL = FAMILY_PIPELINE + """
SELECT u.family, u.t, u.month, f.slope * u.t + f.intercept AS trend
FROM future u JOIN fit f ON u.family IS NOT DISTINCT FROM f.family"""

SEASONAL_FORECAST_SQL = FAMILY_PIPELINE + "\nSELECT family, t, month, trend, seasonal_index, forecast FROM forecast"

SCENARIOS_SQL = FAMILY_PIPELINE + """
SELECT family, t, forecast * 0.9 AS pessimistic, forecast, forecast * 1.1 AS optimistic FROM forecast"""

MONTH_LABELS_SQL = FAMILY_PIPELINE + """
SELECT family, t,
       list_extract(['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc'], month)
         || ' ' || lpad(CAST(year AS VARCHAR), 4, '0') AS month_label
FROM future"""

FORECAST_COHERENCE_SQL = _with(
    FAMILY_SERIES_CTE.replace("series AS", "fam_series AS"),
    """
series AS (SELECT family, year, month, t, sales FROM fam_series)""",
    pipeline_cte(["family"]).replace("forecast AS (", "fam_forecast AS ("),
    """
gseries AS (
  SELECT year, month, t, CAST(sum(net_amount) AS DOUBLE) / 1000 AS sales FROM kept GROUP BY year, month, t
)""",
    pipeline_cte([]).replace("FROM series", "FROM gseries").replace(
        "stats AS", "gstats AS").replace("FROM stats", "FROM gstats").replace(
        "ranked AS", "granked AS").replace("FROM ranked", "FROM granked").replace(
        "repaired AS", "grepaired AS").replace("FROM repaired", "FROM grepaired").replace(
        "fit AS", "gfit AS").replace("JOIN fit", "JOIN gfit").replace(
        "trend AS", "gtrend AS").replace("FROM trend", "FROM gtrend").replace(
        "ratios AS", "gratios AS").replace("FROM ratios", "FROM gratios").replace(
        "means AS", "gmeans AS").replace("FROM means", "FROM gmeans").replace(
        "idx AS", "gidx AS").replace("JOIN idx", "JOIN gidx").replace(
        "ends AS", "gends AS").replace("FROM ends", "FROM gends").replace(
        "future AS", "gfuture AS").replace("FROM future", "FROM gfuture").replace(
        "forecast AS (", "gforecast AS (")) + """
SELECT g.t, g.forecast AS global_forecast, sum(f.forecast) AS family_sum, count(f.forecast) AS n_families,
       sum(f.forecast) - g.forecast AS gap
FROM gforecast g LEFT JOIN fam_forecast f ON f.t = g.t
GROUP BY g.t, g.forecast"""


def _forecast_sql(series_cte: str, key: str) -> str:
    return _with(series_cte, pipeline_cte([key])) + \
        f"\nSELECT {key}, t, month, trend, seasonal_index, forecast FROM forecast"


OUTLET_FORECAST_SQL = _forecast_sql(OUTLET_SERIES_CTE, "outlet_id")
BRAND_FORECAST_SQL = _forecast_sql(BRAND_SERIES_CTE, "brand")
CHANNEL_FORECAST_SQL = _with(CHANNEL_SERIES_CTE, pipeline_cte(["channel"])) + """
SELECT channel, t, month, forecast * 0.9 AS pessimistic, forecast, forecast * 1.1 AS optimistic FROM forecast"""

SEASONAL_INDEX_CHECK_SQL = _with(OUTLET_SERIES_CTE, pipeline_cte(["outlet_id"])) + """
SELECT outlet_id, count(seasonal_index) AS n_indices, sum(seasonal_index) AS index_sum,
       COALESCE(count(seasonal_index) >= 1 AND abs(sum(seasonal_index) - 12) <= 12e-9, false) AS ok
FROM idx GROUP BY outlet_id"""

PRODUCT_FORECAST_JOB_SQL = _with(KEPT_LINES_CTE, """
sold AS (SELECT DISTINCT product_id FROM kept),
calendar AS (SELECT CAST(r.t AS INTEGER) AS t FROM range(1, 61) AS r(t)),
totals AS (SELECT product_id, t, sum(net_amount) AS amount FROM kept GROUP BY ALL),
series AS (
  SELECT s.product_id, CAST(2021 + (c.t - 1) // 12 AS INTEGER) AS year,
         CAST((c.t - 1) % 12 + 1 AS INTEGER) AS month, c.t,
         COALESCE(CAST(x.amount AS DOUBLE) / 1000, 0.0) AS sales
  FROM sold s CROSS JOIN calendar c LEFT JOIN totals x ON x.product_id = s.product_id AND x.t = c.t
)""", pipeline_cte(["product_id"])) + "\nSELECT product_id, t, month, trend, seasonal_index, forecast FROM forecast"

# -- shared order tables --------------------------------------------------------------

ORDERS_REVENUE_FORECAST_SQL = _with("""
series AS (
  SELECT year(o_orderdate) AS year, month(o_orderdate) AS month,
         (year(o_orderdate) - 1995) * 12 + month(o_orderdate) AS t,
         CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) AS DOUBLE) / 1000 AS sales
  FROM orders
  WHERE o_orderdate >= TIMESTAMP '1995-01-01' AND o_orderdate < TIMESTAMP '2000-01-01'
    AND o_totalprice IS NOT NULL
  GROUP BY ALL
)""", pipeline_cte([])) + "\nSELECT t, month, trend, seasonal_index, forecast FROM forecast"

PART_TYPE_FORECAST_SQL = _with("""
series AS (
  SELECT p.p_type, year(o.o_orderdate) AS year, month(o.o_orderdate) AS month,
         (year(o.o_orderdate) - 1995) * 12 + month(o.o_orderdate) AS t,
         CAST(sum(CAST(l.l_extendedprice AS DECIMAL(18, 2))) AS DOUBLE) / 1000 AS sales
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
  WHERE o.o_orderdate >= TIMESTAMP '1995-01-01' AND o.o_orderdate < TIMESTAMP '2000-01-01'
    AND l.l_extendedprice IS NOT NULL
  GROUP BY ALL
)""", pipeline_cte(["p_type"])) + "\nSELECT p_type, t, month, trend, seasonal_index, forecast FROM forecast"

# -- requests ---------------------------------------------------------------------------

REQUEST_CHECKS_CTE = """
req AS (
  SELECT DISTINCT request_id, scope, scope_value, method, pessimistic_pct, optimistic_pct, horizon
  FROM scenario_requests
), norm AS (
  SELECT *, lower(""" + _TRIM.format(c="scope") + """) AS s, lower(""" + _TRIM.format(c="method") + """) AS m,
         """ + _TRIM.format(c="scope_value") + """ AS v
  FROM req
), checked AS (
  SELECT request_id,
    CASE
      WHEN s IS NULL OR s NOT IN ('global', 'family', 'outlet') THEN 'bad_scope'
      WHEN s = 'family' AND (upper(v) NOT IN (SELECT family_code FROM product_families) OR v IS NULL)
        THEN 'bad_scope_value'
      WHEN s = 'outlet' AND (v NOT IN (SELECT CAST(outlet_id AS VARCHAR) FROM outlets) OR v IS NULL)
        THEN 'bad_scope_value'
      WHEN m IS NULL OR m NOT IN ('ols', 'ma', 'ses') THEN 'bad_method'
      WHEN pessimistic_pct IS NULL OR pessimistic_pct NOT BETWEEN -30 AND 0 THEN 'bad_pessimistic'
      WHEN optimistic_pct IS NULL OR optimistic_pct NOT BETWEEN 0 AND 30 THEN 'bad_optimistic'
      WHEN horizon < 1 THEN 'bad_horizon'
    END AS reason
  FROM norm
)"""

SCENARIO_REQUEST_VALIDATION_SQL = _with(REQUEST_CHECKS_CTE) + """
SELECT request_id, reason IS NULL AS valid, reason FROM checked"""

SCENARIO_REQUEST_JOB_SQL = _with(REQUEST_CHECKS_CTE, """
valid AS (
  SELECT n.request_id, n.s AS scope,
         CASE WHEN n.s = 'family' THEN upper(n.v) WHEN n.s = 'outlet' THEN n.v ELSE '' END AS target,
         n.m AS method, n.pessimistic_pct, n.optimistic_pct, n.horizon
  FROM norm n JOIN checked c USING (request_id) WHERE c.reason IS NULL
),
wanted AS (SELECT scope, target, max(horizon) AS max_h FROM valid GROUP BY scope, target)""", KEPT_LINES_CTE, """
lines AS (SELECT k.*, f.family FROM kept k LEFT JOIN fam f ON k.product_id = f.product_id),
scoped AS (
  SELECT 'global' AS scope, '' AS target, year, month, t, net_amount FROM lines
  UNION ALL SELECT 'family', family, year, month, t, net_amount FROM lines WHERE family IS NOT NULL
  UNION ALL SELECT 'outlet', CAST(outlet_id AS VARCHAR), year, month, t, net_amount FROM lines
    WHERE outlet_id IS NOT NULL
),
series AS (
  SELECT s.scope, s.target, s.year, s.month, s.t, CAST(sum(s.net_amount) AS DOUBLE) / 1000 AS sales, w.max_h
  FROM scoped s JOIN wanted w USING (scope, target)
  GROUP BY ALL
)""", pipeline_cte(["scope", "target"], horizon="max_h")) + """
SELECT v.request_id, f.t,
       list_extract(['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc'], f.month)
         || ' ' || lpad(CAST(f.year AS VARCHAR), 4, '0') AS month_label,
       f.forecast * (1 + v.pessimistic_pct / 100.0) AS pessimistic, f.forecast,
       f.forecast * (1 + v.optimistic_pct / 100.0) AS optimistic, v.method
FROM forecast f JOIN ends e ON f.scope = e.scope AND f.target = e.target
JOIN valid v ON f.scope = v.scope AND f.target = v.target
WHERE f.t - e.last_t <= v.horizon"""


# -- checks on forecasts -----------------------------------------------------------------

HOLDOUT_BACKTEST_SQL = _with(
    FAMILY_SERIES_CTE.replace("series AS", "full_series AS"),
    """
series AS (
  SELECT s.family, s.year, s.month, s.t, s.sales
  FROM full_series s JOIN (SELECT family, max(t) AS last_t FROM full_series GROUP BY family) m
    ON s.family IS NOT DISTINCT FROM m.family
  WHERE s.t <= m.last_t - 12
)""",
    pipeline_cte(["family"]),
    """
scored AS (
  SELECT f.family, f.forecast, a.sales AS actual,
         a.sales IS NOT NULL AND a.sales <> 0 AND f.forecast IS NOT NULL AS ok
  FROM forecast f LEFT JOIN full_series a ON f.family IS NOT DISTINCT FROM a.family AND f.t = a.t
)""") + """
SELECT tr.family, count(s.ok) FILTER (WHERE s.ok) AS n_scored,
       100 * avg(abs((s.actual - s.forecast) / s.actual)) FILTER (WHERE s.ok) AS mape,
       avg(s.forecast - s.actual) FILTER (WHERE s.ok) AS bias
FROM (SELECT DISTINCT family FROM series) tr
LEFT JOIN scored s ON tr.family IS NOT DISTINCT FROM s.family
GROUP BY tr.family"""

DEGENERATE_SERIES_REPORT_SQL = _with(OUTLET_SERIES_CTE, pipeline_cte(["outlet_id"]), """
hist AS (SELECT outlet_id, count(*) AS n_months, count(DISTINCT t) AS n_t FROM series GROUP BY outlet_id),
fut AS (SELECT outlet_id, count(*) AS n_rows, count(forecast) AS n_forecast FROM forecast GROUP BY outlet_id)""") + """
SELECT h.outlet_id, h.n_months, COALESCE(f.n_forecast, 0) AS n_forecast,
       CASE WHEN h.n_t < 2 THEN 'too_short' WHEN COALESCE(f.n_rows, 0) < 12 THEN 'missing_months'
            ELSE 'null_values' END AS reason
FROM hist h LEFT JOIN fut f ON h.outlet_id IS NOT DISTINCT FROM f.outlet_id
WHERE COALESCE(f.n_forecast, 0) < 12"""

SCENARIO_DISPLAY_SQL = FAMILY_PIPELINE + """,
band AS (SELECT family, t, year, month, forecast * 0.9 AS p, forecast AS c, forecast * 1.1 AS o FROM forecast)
SELECT family, t,
       list_extract(['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc'], month)
         || ' ' || lpad(CAST(year AS VARCHAR), 4, '0') AS month_label,
       printf('%.1f kMAD', round(p, 1) + 0.0) AS pessimistic_text,
       printf('%.1f kMAD', round(c, 1) + 0.0) AS central_text,
       printf('%.1f kMAD', round(o, 1) + 0.0) AS optimistic_text,
       -10 AS pessimistic_pct, 10 AS optimistic_pct
FROM band"""

# -- incremental, streaming and job results ----------------------------------------------

MONTHLY_SALES_UPSERT_SQL = _with(FAMILY_SERIES_CTE) + "\nSELECT family, t, year, month, sales, n_lines FROM series"

STREAMING_MONTHLY_SALES_SQL = MONTHLY_SALES_UPSERT_SQL

STREAMING_LATE_LINES_SQL = """
WITH instants AS (
  SELECT loaded_ts, max(invoice_ts) AS m FROM invoice_lines GROUP BY loaded_ts
), marks AS (
  SELECT loaded_ts, max(m) OVER (ORDER BY loaded_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM instants
)
SELECT CAST((year(timezone('UTC', l.invoice_ts)) - 2021) * 12 + month(timezone('UTC', l.invoice_ts)) AS INTEGER) AS t,
       count(*) AS n_late_rows, COALESCE(CAST(sum(l.net_amount) AS DOUBLE), 0) / 1000 AS late_amount
FROM invoice_lines l JOIN marks k USING (loaded_ts)
WHERE l.invoice_ts IS NOT NULL AND k.prev_max IS NOT NULL
  AND epoch_us(l.invoice_ts) < epoch_us(k.prev_max) - CAST(30 * 86400 AS BIGINT) * 1000000
GROUP BY 1"""

INVOICE_LINE_INGEST_SQL = _with(KEPT_LINES_CTE) + """
SELECT k.line_id, k.invoice_id, k.invoice_ts, k.loaded_ts, k.outlet_id, k.product_id, k.quantity, k.net_amount,
       f.family, CAST(k.t AS INTEGER) AS t
FROM kept k LEFT JOIN fam f ON k.product_id = f.product_id"""

RESULTS_EXPORT_SQL = FAMILY_PIPELINE + """,
counts AS (
  SELECT 'forecast' AS table_name, count(*) AS rows FROM forecast
  UNION ALL SELECT 'history', count(*) FROM series
  UNION ALL SELECT 'seasonality', count(*) FROM idx
  UNION ALL SELECT 'accuracy', 3 * count(*) FROM fit
)
SELECT c.table_name, f.format, c.rows FROM counts c CROSS JOIN (VALUES ('parquet'), ('csv')) AS f(format)"""

def _as_of_forecasts(first: int, last: int) -> str:
    return _with(f"""
origins AS (SELECT CAST(r.c AS INTEGER) AS origin FROM range({first}, {last + 1}) AS r(c)),
cut AS (
  SELECT o.origin, l.*,
         row_number() OVER (PARTITION BY o.origin, l.line_id ORDER BY l.loaded_ts DESC) AS rn
  FROM origins o JOIN invoice_lines l
    ON timezone('UTC', l.loaded_ts) < make_timestamp(2021 + o.origin // 12, o.origin % 12 + 1, 1, 0, 0, 0)
),
kept AS (
  SELECT *, year(timezone('UTC', invoice_ts)) AS year, month(timezone('UTC', invoice_ts)) AS month,
         (year(timezone('UTC', invoice_ts)) - 2021) * 12 + month(timezone('UTC', invoice_ts)) AS t
  FROM cut WHERE rn = 1 AND invoice_ts IS NOT NULL AND net_amount IS NOT NULL
),
fam AS (
  SELECT product_id, NULLIF(upper(""" + _TRIM.format(c="family_code") + """), '') AS family FROM products
),
series AS (
  SELECT k.origin, f.family, k.year, k.month, k.t, CAST(sum(k.net_amount) AS DOUBLE) / 1000 AS sales
  FROM kept k LEFT JOIN fam f ON k.product_id = f.product_id
  WHERE k.t <= k.origin
  GROUP BY ALL
)""", pipeline_cte(["origin", "family"])) + "\nSELECT family, origin, t, month, forecast FROM forecast"


AS_OF_FORECASTS_SQL = _as_of_forecasts(48, 59)

SCENARIO_BAND_BACKTEST_SQL = f"""
WITH scored AS (
  SELECT f.family, f.t - f.origin AS lead, f.forecast, s.sales AS actual,
         least(f.forecast * 0.9, f.forecast * 1.1) AS low, greatest(f.forecast * 0.9, f.forecast * 1.1) AS high
  FROM ({_as_of_forecasts(36, 59)}) f
  JOIN ({FAMILY_MONTHLY_SALES_SQL}) s ON f.family IS NOT DISTINCT FROM s.family AND f.t = s.t
  WHERE f.forecast IS NOT NULL AND f.t - f.origin BETWEEN 1 AND 12
)
SELECT family, lead, count(*) AS n_scored, count(*) FILTER (actual < low) AS n_below,
       count(*) FILTER (actual BETWEEN low AND high) AS n_inside, count(*) FILTER (actual > high) AS n_above,
       100 * avg(abs((actual - forecast) / actual)) FILTER (actual <> 0) AS mape
FROM scored GROUP BY family, lead"""

COHERENT_PRODUCT_FORECAST_SQL = f"""
WITH weighed AS (
  SELECT p.*, upper(trim(d.family_code)) AS code, greatest(coalesce(p.forecast, 0), 0) AS weight
  FROM ({PRODUCT_FORECAST_JOB_SQL}) p LEFT JOIN products d ON p.product_id = d.product_id
)
SELECT w.product_id, w.t, w.month, NULLIF(w.code, '') AS family, w.forecast AS product_forecast,
       f.forecast AS family_forecast,
       CASE WHEN sum(weight) OVER same >= 1e-9 THEN f.forecast * weight / sum(weight) OVER same END AS forecast
FROM weighed w LEFT JOIN ({SEASONAL_FORECAST_SQL}) f
  ON NULLIF(w.code, '') IS NOT DISTINCT FROM f.family AND w.t = f.t
WINDOW same AS (PARTITION BY NULLIF(w.code, ''), w.t)"""

OUTLIER_BREAKDOWN_SQL = f"""
WITH {KEPT_LINES_CTE},
lines AS (
  SELECT f.family, k.product_id, k.month, k.t, k.net_amount
  FROM kept k LEFT JOIN fam f ON k.product_id = f.product_id
),
months AS (SELECT family, month, count(DISTINCT t) AS n_months FROM lines GROUP BY family, month),
summed AS (
  SELECT o.family, o.t, l.product_id, count(*) FILTER (l.t = o.t) AS n_lines,
         coalesce(CAST(sum(l.net_amount) FILTER (l.t = o.t) AS DOUBLE), 0) / 1000 AS sales,
         CAST(sum(l.net_amount) AS DOUBLE) / 1000 / any_value(m.n_months) AS usual_sales
  FROM ({TOP_DEVIATIONS_SQL}) o
  JOIN lines l ON o.family IS NOT DISTINCT FROM l.family AND (o.t - l.t) % 12 = 0
  JOIN months m ON l.family IS NOT DISTINCT FROM m.family AND l.month = m.month
  GROUP BY o.family, o.t, l.product_id
)
SELECT *, round(sales - usual_sales, 9) AS contribution FROM summed"""

ACTIVE_TREND_SQL = FAMILY_PIPELINE + """
SELECT family, t, sales, 'ma' AS method,
       CASE WHEN count(*) OVER w = 12 THEN avg(sales) OVER w END AS active_trend
FROM repaired
WINDOW w AS (PARTITION BY family ORDER BY t ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)"""

SCENARIO_REPORT_SQL = FAMILY_PIPELINE + """
SELECT family, t,
       list_extract(['Jan', 'Fév', 'Mar', 'Avr', 'Mai', 'Jun', 'Jul', 'Aoû', 'Sep', 'Oct', 'Nov', 'Déc'], month)
         || ' ' || lpad(CAST(year AS VARCHAR), 4, '0') AS month_label,
       forecast * 0.85 AS pessimistic, forecast, forecast * 1.2 AS optimistic, 'ses' AS active_method
FROM forecast"""

# -- exponential smoothing on the full weight grid ----------------------------------------

SMOOTHING_CTE = """
numbered AS (
  SELECT family, t, year, month, sales, sales_raw, is_outlier,
         row_number() OVER (PARTITION BY family ORDER BY t) AS i
  FROM repaired
),
grid AS (SELECT CAST(r.a AS DOUBLE) / 10000 AS alpha FROM range(0, 10001) AS r(a)),
ses AS (
  SELECT n.family, g.alpha, n.i, n.sales AS y, n.sales AS f, CAST(0 AS DOUBLE) AS sse
  FROM numbered n CROSS JOIN grid g WHERE n.i = 1
  UNION ALL
  SELECT s.family, s.alpha, s.i + 1, n.sales, s.f + s.alpha * (s.y - s.f),
         s.sse + (n.sales - (s.f + s.alpha * (s.y - s.f))) * (n.sales - (s.f + s.alpha * (s.y - s.f)))
  FROM ses s JOIN numbered n ON n.family IS NOT DISTINCT FROM s.family AND n.i = s.i + 1
),
sse_final AS (
  SELECT s.family, s.alpha, s.sse FROM ses s
  JOIN (SELECT family, max(i) AS n FROM numbered GROUP BY family) m
    ON s.family IS NOT DISTINCT FROM m.family AND s.i = m.n
),
ses_fit AS (
  SELECT family, alpha, sse FROM (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY sse, alpha) AS k FROM sse_final) WHERE k = 1
),
history AS (
  SELECT n.family, n.year, n.month, n.t, n.sales, n.sales_raw, n.is_outlier, tr.trend_ols,
         CASE WHEN count(*) OVER w = 12 THEN avg(n.sales) OVER w END AS trend_ma, s.f AS trend_ses
  FROM numbered n
  JOIN trend tr ON tr.family IS NOT DISTINCT FROM n.family AND tr.t = n.t
  JOIN ses_fit a ON a.family IS NOT DISTINCT FROM n.family
  JOIN ses s ON s.family IS NOT DISTINCT FROM n.family AND s.alpha = a.alpha AND s.i = n.i
  WINDOW w AS (PARTITION BY n.family ORDER BY n.t ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
),
scores AS (
  SELECT family, m.method,
         100 * avg(abs((sales - fitted) / sales)) FILTER (WHERE sales <> 0 AND fitted IS NOT NULL) AS mape,
         count(*) FILTER (WHERE sales <> 0 AND fitted IS NOT NULL) AS n_scored
  FROM history CROSS JOIN LATERAL (
    VALUES ('ols', trend_ols, 1), ('ma', trend_ma, 2), ('ses', trend_ses, 3)) AS m(method, fitted, priority)
  GROUP BY family, m.method
),
ranked_scores AS (
  SELECT *, CASE method WHEN 'ols' THEN 1 WHEN 'ma' THEN 2 ELSE 3 END AS priority,
         min(round(mape, 9)) OVER (PARTITION BY family) AS low
  FROM scores
),
winner AS (
  SELECT family, method AS best_method, mape FROM (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY round(mape, 9), priority) AS k
    FROM ranked_scores WHERE mape IS NOT NULL) WHERE k = 1
)"""

FAMILY_SMOOTHING = "WITH RECURSIVE " + FAMILY_PIPELINE[len("WITH "):] + "," + SMOOTHING_CTE

SMOOTHING_FIT_SQL = FAMILY_SMOOTHING + """
SELECT a.family, a.alpha, a.sse, f.n FROM ses_fit a JOIN fit f ON a.family IS NOT DISTINCT FROM f.family"""

SMOOTHING_TREND_SQL = FAMILY_SMOOTHING + "\nSELECT family, t, sales, trend_ses FROM history"

METHOD_COMPARISON_SQL = FAMILY_SMOOTHING + "\nSELECT family, method, mape, n_scored FROM scores"

BEST_METHOD_SQL = FAMILY_SMOOTHING + "\nSELECT family, best_method, mape FROM winner"

BEST_METHOD_FLAGS_SQL = FAMILY_SMOOTHING + """
SELECT family, method, mape, COALESCE(round(mape, 9) = low, false) AS is_best FROM ranked_scores"""

ROUNDED_SCORES_SQL = FAMILY_SMOOTHING + "\nSELECT family, method, round(mape, 2) AS mape, n_scored FROM scores"

MODEL_SUMMARY_SQL = FAMILY_SMOOTHING + """
SELECT f.family, f.slope, f.intercept,
       CASE WHEN f.slope IS NOT NULL THEN
         'sales = ' || printf('%.2f', round(f.slope, 2) + 0.0) || ' × t + ' || printf('%.2f', round(f.intercept, 2) + 0.0)
       END AS equation,
       round(a.alpha, 4) AS alpha, w.best_method, round(w.mape, 2) AS best_mape
FROM fit f
LEFT JOIN ses_fit a ON a.family IS NOT DISTINCT FROM f.family
LEFT JOIN winner w ON w.family IS NOT DISTINCT FROM f.family"""

HISTORY_TABLE_SQL = FAMILY_SMOOTHING + """
SELECT family, year, month, t, sales, trend_ols, trend_ma, trend_ses FROM history"""

TIMELINE_SQL = FAMILY_SMOOTHING + """
SELECT family, t, 'history' AS phase, year, month, sales_raw, sales, is_outlier, trend_ols, trend_ma, trend_ses,
       CAST(NULL AS DOUBLE) AS forecast, CAST(NULL AS DOUBLE) AS pessimistic, CAST(NULL AS DOUBLE) AS optimistic
FROM history
UNION ALL
SELECT family, t, 'forecast', year, month, NULL, NULL, NULL, trend, NULL, NULL,
       forecast, forecast * 0.9, forecast * 1.1
FROM forecast"""

INVOICE_FAMILY_FORECAST_JOB_SQL = FAMILY_SMOOTHING + """
SELECT f.family, f.t, f.year, f.month, f.trend, f.seasonal_index, f.forecast, w.best_method
FROM forecast f LEFT JOIN winner w ON w.family IS NOT DISTINCT FROM f.family"""

SMOOTHING_FIT_ESTIMATED_SQL = "WITH RECURSIVE " + FAMILY_PIPELINE[len("WITH "):] + """,
numbered AS (SELECT family, t, sales, row_number() OVER (PARTITION BY family ORDER BY t) AS i FROM repaired),
grid AS (SELECT CAST(r.a AS DOUBLE) / 10000 AS alpha FROM range(0, 10001) AS r(a)),
est AS (
  SELECT n.family, g.alpha, n.i, n.sales AS y, n.sales AS y1, n.sales AS f, CAST(1 AS DOUBLE) AS w,
         CAST(0 AS DOUBLE) AS s_ee, CAST(0 AS DOUBLE) AS s_ew, CAST(1 AS DOUBLE) AS s_ww
  FROM numbered n CROSS JOIN grid g WHERE n.i = 1
  UNION ALL
  SELECT s.family, s.alpha, s.i + 1, n.sales, s.y1, s.f + s.alpha * (s.y - s.f), s.w * (1 - s.alpha),
         s.s_ee + (n.sales - (s.f + s.alpha * (s.y - s.f))) * (n.sales - (s.f + s.alpha * (s.y - s.f))),
         s.s_ew + (n.sales - (s.f + s.alpha * (s.y - s.f))) * (s.w * (1 - s.alpha)),
         s.s_ww + (s.w * (1 - s.alpha)) * (s.w * (1 - s.alpha))
  FROM est s JOIN numbered n ON n.family IS NOT DISTINCT FROM s.family AND n.i = s.i + 1
),
final AS (
  SELECT s.family, s.alpha, s.y1 + s.s_ew / s.s_ww AS level0,
         greatest(s.s_ee - s.s_ew * s.s_ew / s.s_ww, 0) AS sse
  FROM est s JOIN (SELECT family, max(i) AS n FROM numbered GROUP BY family) m
    ON s.family IS NOT DISTINCT FROM m.family AND s.i = m.n
)
SELECT family, alpha, level0, sse FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY sse, alpha) AS k FROM final) WHERE k = 1"""
