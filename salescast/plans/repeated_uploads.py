"""Uploaded sales files whose figures another upload already contains.

Files with the same figures are one set, however many they are, so copies are
never paired with each other.  Different sets meet only through figures that they
share: a year and month with the same sales, which unrelated files seldom have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.plans.upload_queries import load_sales
from salescast.session import work_dir
from salescast.sources import sinks

#: Percent of a file's figures that another one holds when it repeats them.
REPEATED_PERCENT = 80


def repeated_sources(rows: DataFrame, percent: int = REPEATED_PERCENT) -> DataFrame:
    """``source, n_figures, closest, n_shared, is_repeat`` from ``source, year, month, sales``.

    ``closest`` has the most figures in common (then the most figures, then the
    smaller name).  A source is a repeat when another one holds ``percent`` of its
    figures and has more in all, or as many and a smaller name.  Zero and missing
    sales are no figures; sources without any give no row.
    """
    spark, store = rows.sparkSession, work_dir(rows.sparkSession, "upload_figures")
    figure = F.struct("year", "month", "sales")
    sources = (rows.filter("sales != 0").groupBy("source").agg(F.sort_array(F.collect_set(figure)).alias("figures")))
    sinks.write_table(sources.withColumn("n", F.size("figures")), store)
    sources = spark.read.parquet(store)

    first = F.min("source").alias("first")
    sets = sources.groupBy("figures", "n").agg(first, F.count("*").alias("members"))
    second = (sources.join(sets.select("figures", "first"), "figures").filter("source != first")
              .groupBy("first").agg(F.min("source").alias("second")))
    held = sets.select("first", "n", F.explode("figures").alias("figure"))
    other = held.select(F.col("first").alias("other"), F.col("n").alias("other_n"), "figure")
    pairs = held.join(other, "figure").filter("first != other").groupBy("first", "n", "other", "other_n").agg(F.count("*").alias("shared"))
    enough = F.col("shared") * 100 >= F.col("n") * percent
    order = lambda shared, size, name: F.struct((-F.col(shared)).cast("long").alias("shared"), (-F.col(size)).cast("long").alias("size"), name.alias("name"))
    met = pairs.groupBy("first").agg(
        F.min(order("shared", "other_n", F.col("other"))).alias("best"),
        F.coalesce(F.bool_or(enough & (F.col("other_n") > F.col("n"))), F.lit(False)).alias("in_larger"),
        F.min(F.when(enough & (F.col("other_n") == F.col("n")), F.col("other"))).alias("in_equal"))

    named = (sources.join(sets.select("figures", "first"), "figures").select("source", "n", "first")
             .join(second, "first", "left").join(met, "first", "left"))
    twin = F.when(F.col("source") != F.col("first"), F.col("first")).otherwise(F.col("second"))
    best = F.least("best", F.when(twin.isNotNull(), order("n", "n", twin)))
    repeat = F.coalesce("in_larger", F.lit(False)) | F.coalesce(F.col("in_equal") < F.col("source"), F.lit(False)) | (F.col("source") != F.col("first"))
    return named.withColumn("best", best).select(
        "source", F.col("n").cast("long").alias("n_figures"), F.col("best.name").alias("closest"),
        F.coalesce(-F.col("best.shared"), F.lit(0)).alias("n_shared"), repeat.alias("is_repeat"))


def repeated_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that the consolidated forecast would count twice."""
    return repeated_sources(load_sales(spark, data_dir))
