"""Streaming reads of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.sources.tables import table_path


#: Input of one micro-batch; a single larger file is a batch of its own.
BATCH_BYTES = 4 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``data_dir/<name>.parquet`` (a file or a folder of files) as a stream.

    The path is written as a glob that matches exactly that entry, with the
    folder as base path, so the file source accepts a single file too.
    """
    path = table_path(data_dir, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("basePath", data_dir.rstrip("/"))
            .option("maxBytesPerTrigger", batch_bytes).parquet(glob))
