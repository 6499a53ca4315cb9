"""Queries over the invoice feed: version resolution, data quality and
monthly roll-ups per family, outlet, channel, brand and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.text import normalize_code
from salescast.operators.series import count_periods
from salescast.sources import invoice_feed as feed
from salescast.sources.tables import read_table


def _kept(spark: SparkSession, data_dir: str, *fields: str, first_loaded: bool = False) -> DataFrame:
    lines = read_table(spark, data_dir, "invoice_lines")
    return feed.kept_lines(lines, fields or ("invoice_ts", "net_amount", "product_id"), first_loaded)


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every line with version and copy counts."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return feed.latest_versions(lines, ("net_amount",), stats=True).select(
        "line_id", "loaded_ts", "net_amount", "first_loaded_ts", "n_versions", "n_rows")


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions the feed delivered more than once."""
    return feed.exact_duplicates(read_table(spark, data_dir, "invoice_lines"))


def invoice_line_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose current version has no invoice date or no amount."""
    return feed.quarantine(read_table(spark, data_dir, "invoice_lines"))


def family_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales in kMAD per normalised product family (null included)."""
    products = read_table(spark, data_dir, "products")
    return feed.family_series(_kept(spark, data_dir), products).select(
        "family", "year", "month", "t", "sales", "n_lines")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single global monthly series of the whole feed."""
    return feed.global_series(_kept(spark, data_dir)).select(
        "year", "month", "t", "sales", "n_lines")


def outlet_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per buying outlet (null outlet is its own series)."""
    return feed.outlet_series(_kept(spark, data_dir, "outlet_id")).select(
        "outlet_id", "year", "month", "t", "sales", "n_lines")


def channel_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per sales channel of the buying outlet (trimmed, lower case)."""
    outlets = read_table(spark, data_dir, "outlets")
    return feed.channel_series(_kept(spark, data_dir, "outlet_id"), outlets).select(
        "channel", "year", "month", "t", "sales", "n_lines")


def brand_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per product brand (trimmed; unknown products form the null brand)."""
    products = read_table(spark, data_dir, "products")
    return feed.brand_series(_kept(spark, data_dir), products).select(
        "brand", "year", "month", "t", "sales", "n_lines")


def product_monthly_sales_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold product over all 60 months, zero where nothing sold."""
    return feed.product_series_zero_fill(_kept(spark, data_dir)).select(
        "product_id", "year", "month", "t", "sales", "n_lines")


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months loaded per family with first and last period and gaps."""
    return count_periods(family_monthly_sales(spark, data_dir), ["family"]).select(
        "family", "n_months", "first_t", "last_t", "gaps")


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and month: lines first loaded more than 30 days after invoicing.

    Late and total amounts come out of one aggregation, so the share needs
    no join back to the monthly table.
    """
    kept = _kept(spark, data_dir, "product_id", first_loaded=True).withColumn("_late", feed.late_flag())
    by_product = (kept.groupBy("product_id", "t")
                  .agg(F.sum("net_amount").alias("amount_sum"),
                       F.sum(F.when(F.col("_late"), F.col("net_amount"))).alias("late_sum"),
                       F.count(F.when(F.col("_late"), F.lit(1))).alias("n_late")))
    fam = feed.product_family(read_table(spark, data_dir, "products"))
    by_family = (by_product.join(fam, "product_id", "left")
                 .groupBy("family", "t")
                 .agg(F.sum("amount_sum").alias("amount_sum"), F.sum("late_sum").alias("late_sum"),
                      F.sum("n_late").alias("n_late")))
    sales = F.col("amount_sum").cast("double") / 1000.0
    late_sales = F.col("late_sum").cast("double") / 1000.0
    return (by_family.filter(F.col("n_late") > 0)
            .select("family", "t", F.col("n_late").cast("bigint").alias("n_late"),
                    late_sales.alias("late_sales"),
                    F.when(sales != 0, late_sales / sales).alias("share")))


def orphan_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in the feed but missing from the product list."""
    per_product = (_kept(spark, data_dir).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("net_amount").alias("_amount"),
                        F.min("t").alias("first_t"), F.max("t").alias("last_t")))
    products = read_table(spark, data_dir, "products").select("product_id")
    return (per_product.join(products, "product_id", "left_anti")
            .select("product_id", "n_lines", (F.col("_amount").cast("double") / 1000.0).alias("sales"),
                    "first_t", "last_t"))


def family_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's normalised family and whether the family list knows it."""
    products = read_table(spark, data_dir, "products")
    families = read_table(spark, data_dir, "product_families").select(
        F.col("family_code").alias("_code")).distinct()
    norm = products.select("product_id", "family_code", normalize_code("family_code").alias("family"))
    joined = norm.join(families, norm["family"] == families["_code"], "left")
    return joined.select("product_id", "family_code", "family",
                         F.col("_code").isNotNull().alias("known"))
