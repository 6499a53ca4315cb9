"""The invoice line feed: versions, corrections, copies and validity.

The feed holds one row per delivered version of an invoice line.  The same
version can arrive twice (identical rows, same ``loaded_ts``); a correction
arrives later with a new ``loaded_ts`` and replaces the earlier version.
The current version of a line is the one with the greatest ``loaded_ts``;
it is kept when it has an invoice date and an amount.

Resolving versions is one aggregation by ``line_id``: one shuffle of the
feed, partially aggregated map-side, so even a line delivered many times
leaves each task as a single row.  Roll-ups then aggregate kept lines by
product or outlet and month before any dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index, utc_year_month
from salescast.functions.text import normalize_code, normalize_label, strip_whitespace
from salescast.operators.series import monthly_totals, rollup_through, to_series, zero_fill

ORIGIN_YEAR = 2021          # t = 1 is January 2021
HISTORY_MONTHS = 60         # January 2021 to December 2025
LATE_SECONDS = 30 * 86400   # a line is late when it first arrives after this
TASK_ROWS = 1 << 18         # feed rows whose versions one task counts
LINE_FIELDS = ("invoice_id", "invoice_ts", "outlet_id", "product_id", "quantity",
               "unit_price", "net_amount", "line_note")


def latest_versions(feed: DataFrame, fields=LINE_FIELDS, stats: bool = False,
                    first_loaded: bool = False) -> DataFrame:
    """One row per ``line_id``: ``loaded_ts`` and ``fields`` of its current version.

    Each field is taken with ``max_by(field, loaded_ts)``: identical copies
    share ``loaded_ts``, so ties are harmless, and a null value of the
    current version stays null.  Only the requested fields are read, and for
    numeric and time fields the aggregation is hash-based with partial
    aggregation before the shuffle.  ``first_loaded`` adds the line's first
    load time.  With ``stats`` the row also carries ``first_loaded_ts``,
    ``n_versions`` (distinct load times) and ``n_rows``: copies are first
    counted per ``(line_id, loaded_ts)``.  Both groupings share one exchange by
    line, in as many partitions as the feed's rows ask for, so what a task holds
    does not grow with the feed.
    """
    if stats:
        dealt = feed.select("line_id", "loaded_ts", *fields).repartition(1 + feed.count() // TASK_ROWS, "line_id")
        versions = (dealt.groupBy("line_id", "loaded_ts")
                    .agg(*[F.first(c).alias(c) for c in fields], F.count(F.lit(1)).alias("_copies")))
        return (versions.groupBy("line_id")
                .agg(F.max("loaded_ts").alias("loaded_ts"),
                     *[F.max_by(c, "loaded_ts").alias(c) for c in fields],
                     F.min("loaded_ts").alias("first_loaded_ts"),
                     F.count(F.lit(1)).alias("n_versions"),
                     F.sum("_copies").cast("bigint").alias("n_rows")))
    aggs = [F.max("loaded_ts").alias("loaded_ts")]
    aggs += [F.max_by(c, "loaded_ts").alias(c) for c in fields]
    if first_loaded:
        aggs.append(F.min("loaded_ts").alias("first_loaded_ts"))
    return feed.groupBy("line_id").agg(*aggs)


def invalid_reason() -> F.Column:
    return (F.when(F.col("invoice_ts").isNull(), F.lit("missing_invoice_ts"))
            .when(F.col("net_amount").isNull(), F.lit("missing_amount")))


def kept_lines(feed: DataFrame, fields=("invoice_ts", "net_amount", "product_id"),
               first_loaded: bool = False) -> DataFrame:
    """Current versions that can be placed in a month and valued, with
    ``year``, ``month`` and ``t``.  ``fields`` must include ``invoice_ts``
    and ``net_amount``; ``first_loaded`` adds the line's first load time."""
    wanted = tuple(dict.fromkeys(("invoice_ts", "net_amount", *fields)))
    return valid_lines(latest_versions(feed, wanted, first_loaded=first_loaded))


def valid_lines(latest: DataFrame) -> DataFrame:
    """Current versions with an invoice date and an amount, with ``year``, ``month`` and ``t``."""
    year, month = utc_year_month("invoice_ts")
    return (latest.filter(F.col("invoice_ts").isNotNull() & F.col("net_amount").isNotNull())
            .withColumn("year", year).withColumn("month", month)
            .withColumn("t", period_index("year", "month", ORIGIN_YEAR)))


def quarantine(feed: DataFrame) -> DataFrame:
    """Lines whose current version is invalid, with the first failing reason."""
    return invalid_lines(latest_versions(feed, ("invoice_ts", "net_amount")))


def invalid_lines(latest: DataFrame) -> DataFrame:
    """Current versions without an invoice date or an amount, with the reason."""
    return (latest.withColumn("reason", invalid_reason())
            .filter(F.col("reason").isNotNull())
            .select("line_id", "loaded_ts", "reason"))


def exact_duplicates(feed: DataFrame) -> DataFrame:
    """Versions delivered more than once, with their number of copies."""
    return (feed.groupBy("line_id", "loaded_ts").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def product_family(products: DataFrame) -> DataFrame:
    """``product_id -> family`` (family code trimmed, upper-cased; blank is null)."""
    return products.select("product_id", normalize_code("family_code").alias("family"))


def line_totals(kept: DataFrame, by: list[str]) -> DataFrame:
    """Exact monthly totals of kept lines by ``by`` (before any join)."""
    return monthly_totals(kept, by, "invoice_ts", "net_amount", ORIGIN_YEAR)


def family_totals(kept: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly totals per family; unknown products and missing codes are null."""
    fam = product_family(products)
    return rollup_through(line_totals(kept, ["product_id"]), fam, "product_id", "family",
                          F.col("family"))


def family_series(kept: DataFrame, products: DataFrame) -> DataFrame:
    return to_series(family_totals(kept, products), ["family"])


def global_series(kept: DataFrame) -> DataFrame:
    return to_series(line_totals(kept, []), [])


def outlet_series(kept: DataFrame) -> DataFrame:
    return to_series(line_totals(kept, ["outlet_id"]), ["outlet_id"])


def brand_series(kept: DataFrame, products: DataFrame) -> DataFrame:
    brands = products.select("product_id", strip_whitespace("brand").alias("brand"))
    totals = rollup_through(line_totals(kept, ["product_id"]), brands, "product_id", "brand",
                            F.col("brand"))
    return to_series(totals, ["brand"])


def channel_series(kept: DataFrame, outlets: DataFrame) -> DataFrame:
    channels = outlets.select("outlet_id", normalize_label("channel").alias("channel"))
    totals = rollup_through(line_totals(kept, ["outlet_id"]), channels, "outlet_id", "channel",
                            F.col("channel"))
    return to_series(totals, ["channel"])


def product_series_zero_fill(kept: DataFrame, first_t: int = 1,
                             last_t: int = HISTORY_MONTHS) -> DataFrame:
    filled = zero_fill(line_totals(kept, ["product_id"]), ["product_id"], first_t, last_t,
                       ORIGIN_YEAR)
    return to_series(filled, ["product_id"])


def late_flag(seconds: int = LATE_SECONDS) -> F.Column:
    """First arrival more than ``seconds`` after the kept version's invoice time."""
    return (F.unix_micros("first_loaded_ts") - F.unix_micros("invoice_ts")) > F.lit(seconds * 1_000_000)


__all__ = [
    "ORIGIN_YEAR", "HISTORY_MONTHS", "latest_versions", "kept_lines", "valid_lines", "quarantine", "invalid_lines",
    "exact_duplicates", "product_family", "line_totals", "family_totals", "family_series",
    "global_series", "outlet_series", "brand_series", "channel_series",
    "product_series_zero_fill", "late_flag", "invalid_reason",
]
