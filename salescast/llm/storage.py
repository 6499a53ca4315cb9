"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read again.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and fixes row ids and samples that a second evaluation could change.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_keyed(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key that equal rows share and others don't, and that column's name.

    The key is 128 bits of hashes over all columns, so rows can be found again
    without storing them with a number.  ``df`` must give the same rows each time
    it is read, and can't have columns of type map.
    """
    name = "row_key"
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    # hashing skips nulls, so where they are counts too
    values = [*(F.col(column).isNull() for column in df.columns), *df.columns]
    return df.withColumn(name, F.struct(F.xxhash64(*values).alias("low"), F.xxhash64(F.lit(1), *values).alias("high"))), name
