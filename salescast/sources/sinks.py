"""Writing result tables.

A run writes every table under a fresh folder ``<out>/runs/<run_id>/`` and
is published by appending one row to the commit log ``<out>/_commits``.
Readers resolve the latest committed run, so a run that stops half-way is
never seen and a new run replaces the previous one atomically.  Nothing is
deleted: earlier runs stay until the owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_dir(out_dir: str) -> tuple[str, str]:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return run_id, f"{out_dir.rstrip('/')}/runs/{run_id}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows while the path does not exist.

    Any other failure, for instance of the storage, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """One table as its own dataset; CSV gets a header line and no row index."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def commit_run(spark: SparkSession, out_dir: str, run_id: str) -> None:
    record = spark.createDataFrame([(run_id,)], "run_id string").withColumn(
        "committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/_commits")


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
            fmt: str = "parquet") -> str:
    """Write all ``tables`` of one run, then commit it; returns the run folder."""
    run_id, run_dir = new_run_dir(out_dir)
    for name, df in tables.items():
        write_table(df, f"{run_dir}/{name}", fmt)
    commit_run(spark, out_dir, run_id)
    return run_dir


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the most recently committed run under ``out_dir``."""
    last = (spark.read.parquet(f"{out_dir.rstrip('/')}/_commits")
            .orderBy(F.desc("committed_at"), F.desc("run_id")).select("run_id").first())
    if last is None:
        raise FileNotFoundError(f"no committed run under {out_dir}")
    return f"{out_dir.rstrip('/')}/runs/{last.run_id}"


def read_result(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(f"{latest_run(spark, out_dir)}/{name}")
