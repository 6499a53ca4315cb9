"""Incremental monthly sales per family or product, kept current load by load.

The store keeps two append-only tables.  ``lines`` gets a row whenever a load
batch brings a newer version of an invoice line; ``changes`` gets, per batch,
series and month, what these versions added less what the versions they
replace had contributed.  The monthly table after any batch is the sum of the
changes up to it, so every intermediate state can be read.

A merge reads the stored versions of the lines it brings and writes only what
changed.  Its rows carry the id of the run; they count once the run stands in
the progress log ``_progress``, with one row per batch.  A merge that stops
half-way leaves rows of a run that is in no log, so the next merge resumes
from the last logged batch and nothing is lost or counted twice.

After every ``SNAPSHOT_EVERY`` merges a snapshot keeps one row per line, its
newest version.  Later merges read the last snapshot and the merges after it
instead of all versions.  The changes stay as they are, so earlier states can
still be read.  A snapshot counts once it stands in the log ``_snapshots``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import period_index, utc_date, utc_year_month
from salescast.sources import invoice_feed as feed
from salescast.sources.sinks import read_or_empty

MONEY = "decimal(18,2)"
PROGRESS = "version bigint, run string, last_batch string, batch_id bigint"
SNAPSHOTS = "version bigint, folder string"
#: Merges from one snapshot of the stored lines to the next.
SNAPSHOT_EVERY = 16


class MonthlyStore:
    """A monthly sales table with its line versions under ``root``.

    ``key`` names the series: ``family`` (looked up in the product list) or
    ``product_id``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "family"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        series = f"{key} {'string' if key == 'family' else 'bigint'}, year int, month int, t int"
        placed = f"{series}, amount decimal(18,2), valid boolean"
        self.fields = (key, "year", "month", "t", "amount", "valid")
        self.newest_schema = f"line_id bigint, loaded_ts timestamp, {placed}"
        self.lines_schema = f"batch string, {self.newest_schema}, replaced struct<{placed}>, run string"
        self.changes_schema = f"batch string, {series}, amount_sum decimal(28,2), n_lines bigint, run string"

    # -- state ------------------------------------------------------------------
    def progress(self) -> DataFrame:
        """One row per applied batch."""
        return read_or_empty(self.spark, f"{self.root}/_progress", PROGRESS)

    def head(self):
        """Progress row of the last applied batch, or None for an empty store."""
        return self.progress().orderBy(F.desc("version"), F.desc("last_batch")).first()

    def _committed(self, name: str, schema: str) -> DataFrame:
        return (read_or_empty(self.spark, f"{self.root}/{name}", schema)
                .join(self.progress().select("run").distinct(), "run", "left_semi"))

    def changes(self, after: str | None = None, until: str | None = None) -> DataFrame:
        """What each batch changed per series and month, from batches in ``(after, until]``."""
        changes = self._committed("changes", self.changes_schema)
        if after is not None:
            # Runs are named in order, so those before the first one needed are not read.
            first = self.progress().filter(F.col("last_batch") > after).agg(F.min("run")).first()[0]
            changes = changes.filter((F.col("run") >= F.lit(first)) & (F.col("batch") > after))
        return changes if until is None else changes.filter(F.col("batch") <= until)

    def table(self, until: str | None = None) -> DataFrame:
        """``family`` (or ``product_id``), ``t, year, month, sales, n_lines`` after batch
        ``until``, or the last."""
        return (self.changes(until=until).groupBy(self.key, "t", "year", "month")
                .agg(F.sum("amount_sum").alias("_sum"), F.sum("n_lines").cast("bigint").alias("n_lines"))
                .filter(F.col("n_lines") != 0)
                .select(self.key, "t", "year", "month", (F.col("_sum").cast("double") / 1000.0).alias("sales"), "n_lines"))

    def stored_lines(self) -> DataFrame:
        """Line versions that hold the newest one of every line merged so far."""
        lines = self._committed("lines", self.lines_schema)
        last = read_or_empty(self.spark, f"{self.root}/_snapshots", SNAPSHOTS).orderBy(F.desc("version")).first()
        columns = ("line_id", "loaded_ts", *self.fields)
        if last is None:
            return lines.select(*columns)
        snapshot = self.spark.read.schema(self.newest_schema).parquet(f"{self.root}/snapshots/{last.folder}")
        return snapshot.unionByName(lines.filter(F.col("run") >= f"{last.version + 1:06d}").select(*columns))

    def take_snapshot(self) -> None:
        """Write the newest version of every line, for later merges to start from."""
        version = self.head().version
        folder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        newest = self.stored_lines().groupBy("line_id").agg(
            F.max("loaded_ts").alias("loaded_ts"), *[F.max_by(c, "loaded_ts").alias(c) for c in self.fields])
        newest.write.parquet(f"{self.root}/snapshots/{folder}")
        (self.spark.createDataFrame([(version, folder)], SNAPSHOTS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_snapshots"))

    # -- merge --------------------------------------------------------------------
    def apply(self, versions: DataFrame, products: DataFrame | None, last_batch: str,
              batch_id: int | None = None) -> None:
        """Merge raw feed rows and commit them; ``last_batch`` is their last batch.

        ``versions`` carries ``batch``, text that sorts in the order of the
        batches; batches of one merge are told apart in the result.
        ``products`` is needed for families only.
        """
        head = self.head()
        version = 0 if head is None else head.version + 1
        run = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        wanted = ("invoice_ts", "net_amount", "product_id")
        newest = versions.groupBy("batch", "line_id").agg(
            F.max("loaded_ts").alias("loaded_ts"), *[F.max_by(c, "loaded_ts").alias(c) for c in wanted])
        year, month = utc_year_month("invoice_ts")
        if self.key == "family":
            newest = newest.join(feed.product_family(products), "product_id", "left")
        incoming = (newest
                    .select("batch", "line_id", "loaded_ts", self.key, year.alias("year"), month.alias("month"),
                            period_index(year, month, feed.ORIGIN_YEAR).alias("t"),
                            F.col("net_amount").cast(MONEY).alias("amount"),
                            (F.col("invoice_ts").isNotNull() & F.col("net_amount").isNotNull()).alias("valid")))
        both = incoming
        if head is not None:
            stored = self.stored_lines().join(versions.select("line_id").distinct(), "line_id", "left_semi")
            both = incoming.unionByName(stored.select(F.lit("").alias("batch"), "line_id", "loaded_ts", *self.fields))
        earlier = Window.partitionBy("line_id").orderBy("batch", "loaded_ts").rowsBetween(Window.unboundedPreceding, -1)
        changed = (both.withColumn("_newest", F.max("loaded_ts").over(earlier))
                   .withColumn("replaced", F.max_by(F.struct(*self.fields), "loaded_ts").over(earlier))
                   .filter((F.col("batch") != "") & (F.col("_newest").isNull() | (F.col("loaded_ts") > F.col("_newest"))))
                   .drop("_newest"))
        self._append(changed, "lines", run)
        lines = self.spark.read.schema(self.lines_schema).parquet(f"{self.root}/lines").filter(F.col("run") == run)
        part = lambda source, sign: F.struct(
            *[F.col(f"{source}{c}").alias(c) for c in (self.key, "year", "month", "t", "valid")],
            (F.col(f"{source}amount") * sign).cast(MONEY).alias("amount"), F.lit(sign).alias("n"))
        changes = (lines.select("batch", F.inline(F.array(part("", 1), part("replaced.", -1)))).filter("valid")
                   .groupBy("batch", self.key, "year", "month", "t")
                   .agg(F.sum("amount").cast("decimal(28,2)").alias("amount_sum"), F.sum("n").alias("n_lines")))
        self._append(changes, "changes", run)
        last = self.spark.createDataFrame([(last_batch,)], "last_batch string")
        log = lines.select(F.col("batch").alias("last_batch")).union(last).distinct().select(
            F.lit(version).cast("bigint").alias("version"), F.lit(run).alias("run"), "last_batch",
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_progress")
        if (version + 1) % SNAPSHOT_EVERY == 0:
            self.take_snapshot()

    def _append(self, rows: DataFrame, name: str, run: str) -> None:
        rows.withColumn("run", F.lit(run)).write.partitionBy("run").mode("append").parquet(f"{self.root}/{name}")


def load_day(ts="loaded_ts") -> F.Column:
    """The UTC calendar day of a load time, as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def _day_after(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def upsert_load_batches(spark: SparkSession, feed_rows: DataFrame, products: DataFrame | None, store_root: str,
                        until_day: str, key: str = "family") -> MonthlyStore:
    """Apply every daily load batch after the store's last one, up to ``until_day``.

    Batches are UTC calendar days of ``loaded_ts``.  All pending days go into
    one merge, which keeps them apart: ``MonthlyStore.table`` gives the state
    after each.  The scan reads only rows loaded on pending days.
    """
    store = MonthlyStore(spark, store_root, key)
    head = store.head()
    if head is not None and head.last_batch >= until_day:
        return store
    pending = feed_rows.filter(F.col("loaded_ts") < F.lit(_day_after(until_day)))
    if head is not None:
        pending = pending.filter(F.col("loaded_ts") >= F.lit(_day_after(head.last_batch)))
    store.apply(pending.withColumn("batch", load_day()), products, until_day)
    return store
