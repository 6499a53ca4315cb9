"""Monthly series from transactions (roll-up, zero fill, length checks).

Money is summed exactly as ``decimal(18,2)`` and converted to a double in
thousands only once the monthly total is known.  Roll-ups aggregate by the
most detailed key first (for instance product and month) so that partial
aggregation absorbs skewed keys before any shuffle or dimension join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index, utc_year_month, wall_year_month

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monthly_totals(lines: DataFrame, by: list[str], ts_col: str, amount_col: str,
                   origin_year: int, utc: bool = True) -> DataFrame:
    """Exact monthly totals: ``(*by, year, month, t, amount_sum, n_lines)``.

    ``utc=True`` reads calendar fields of a time-zone aware timestamp in UTC;
    use ``utc=False`` for ``TIMESTAMP_NTZ`` or date columns.
    """
    year, month = (utc_year_month if utc else wall_year_month)(ts_col)
    return (lines
            .select(*by, year.alias("year"), month.alias("month"),
                    _col(amount_col).cast(MONEY).alias("_amount"))
            .groupBy(*by, "year", "month")
            .agg(F.sum("_amount").alias("amount_sum"), F.count(F.lit(1)).alias("n_lines"))
            .withColumn("t", period_index("year", "month", origin_year)))


def to_series(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Monthly totals as a series in thousands: ``(*keys, year, month, t, sales, n_lines)``."""
    return totals.select(*keys, "year", "month", "t",
                         (F.col("amount_sum").cast("double") / F.lit(1000.0)).alias("sales"),
                         F.col("n_lines").cast("bigint").alias("n_lines"))


def regroup_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge finer monthly totals into coarser keys (exact)."""
    return (totals.groupBy(*keys, "year", "month", "t")
            .agg(F.sum("amount_sum").alias("amount_sum"),
                 F.sum("n_lines").alias("n_lines")))


def rollup_through(totals: DataFrame, dimension: DataFrame, on: str, key: str,
                   attribute: Column) -> DataFrame:
    """Re-key monthly totals by an attribute of a dimension table.

    ``totals`` are keyed by ``on`` (for instance ``product_id``); rows without
    a dimension match get a null ``key``, which is a series of its own.  The
    join sees one row per ``on`` and month, never the raw transactions, and
    AQE broadcasts the dimension when its measured size allows it.
    """
    dim = dimension.select(F.col(on), attribute.alias(key))
    joined = totals.join(dim, on=on, how="left")
    return regroup_totals(joined, [key])


def zero_fill(totals: DataFrame, keys: list[str], first_t: int, last_t: int,
              origin_year: int) -> DataFrame:
    """One row per series and every ``t`` in ``first_t..last_t``; months with
    no lines get a zero total, also when all lines lie outside that range.

    The months of each series (at most ``last_t - first_t + 1`` entries) are
    gathered into a map and the full range is exploded from it, so no join
    with a generated calendar is needed.
    """
    month = F.when(F.col("t").between(first_t, last_t), F.struct("t", F.struct("amount_sum", "n_lines")))
    packed = totals.groupBy(*keys).agg(F.map_from_entries(F.collect_list(month)).alias("_m"))
    exploded = packed.select(*keys, "_m", F.explode(F.sequence(F.lit(first_t), F.lit(last_t))).alias("t"))
    cell = F.element_at("_m", F.col("t"))
    return exploded.select(
        *keys,
        (F.lit(origin_year) + F.floor((F.col("t") - 1) / 12)).cast("int").alias("year"),
        (F.pmod(F.col("t") - 1, F.lit(12)) + 1).cast("int").alias("month"),
        "t",
        F.coalesce(cell["amount_sum"], F.lit(0).cast(MONEY)).alias("amount_sum"),
        F.coalesce(cell["n_lines"], F.lit(0).cast("bigint")).alias("n_lines"))


def count_periods(series: DataFrame, keys: list[str]) -> DataFrame:
    """Months loaded per series with first and last period and the gap count."""
    return (series.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_months"),
                 F.min("t").alias("first_t"), F.max("t").alias("last_t"))
            .withColumn("gaps", (F.col("last_t") - F.col("first_t") + 1 - F.col("n_months")).cast("bigint")))
