"""Exact duplicates by composable polynomial fingerprints.

The fingerprint of a text is the polynomial with its bytes as coefficients, at
two fixed points modulo a prime.  Fingerprints of consecutive chunks combine:
the left one is shifted by the length of the right one and added.  So huge
texts are hashed as many chunks at once.  Texts with equal length and
fingerprint are then compared chunk by chunk; should two of them differ, a
SHA-256 of the text tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.storage import content_keyed, saved

PRIME = (1 << 31) - 1
POINTS = (1_103_515_245, 1_566_083_941)
#: Bytes hashed in one product: 255 * PRIME * CHUNK stays below 2**53, so float64 is exact.
CHUNK = 8192
#: Bytes of two texts that are compared at once.
COMPARED_BYTES = 65_536


def combine(left: int, right: int, right_length: int, point: int) -> int:
    """Fingerprint of two texts in a row from the fingerprints of both."""
    return (left * pow(point, right_length, PRIME) + right) % PRIME


def _powers() -> np.ndarray:
    table = np.ones((CHUNK, len(POINTS)))
    for column, point in enumerate(POINTS):
        power = 1
        for row in range(CHUNK - 2, -1, -1):
            power = power * point % PRIME
            table[row, column] = power
    return table


def fingerprint_bytes(data: bytes, powers: np.ndarray) -> int:
    """Both fingerprints of ``data`` in one 62-bit number."""
    head = len(data) % CHUNK
    coefficients = np.frombuffer(data, np.uint8)
    first = coefficients[:head].astype(np.float64) @ powers[CHUNK - head:]
    rest = coefficients[head:].reshape(-1, CHUNK)
    result = []
    for column, point in enumerate(POINTS):
        value = int(first[column]) % PRIME
        for start in range(0, len(rest), 256):
            for chunk in rest[start:start + 256].astype(np.float64) @ powers[:, column]:
                value = combine(value, int(chunk) % PRIME, CHUNK, point)
        result.append(value)
    return result[0] << 31 | result[1]


def fingerprint(text: Column) -> Column:
    """62-bit polynomial fingerprint of the UTF-8 bytes; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        powers = _powers()
        for texts in batches:
            yield pd.Series([fingerprint_bytes(text.encode(), powers) for text in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def differing_groups(docs: DataFrame, prints: DataFrame, id_column: str, text: str) -> DataFrame:
    """Fingerprints that texts share without being equal, found by comparing
    the texts chunk by chunk: a chunk number with two contents tells.

    Equal chunks merge before the shuffle, so a large group of copies costs
    one row per task.
    """
    key = ["n_bytes", "fingerprint"]
    repeated = prints.groupBy(key).count().filter("count > 1").drop("count")
    suspects = prints.join(repeated, key, "left_semi").select(F.col(id_column).alias("_id"), *key).distinct()
    data = F.coalesce(text, F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).alias("_id"), data.alias("data"))
    chunks = (texts.join(suspects, "_id")
              .filter(F.length("data") == F.col("n_bytes"))
              .select(*key, "data", F.explode(F.expr(f"sequence(0, n_bytes div {COMPARED_BYTES})")).alias("chunk"))
              .select(*key, "chunk", F.expr(f"substring(data, int(chunk * {COMPARED_BYTES}) + 1, {COMPARED_BYTES})").alias("part")))
    return (chunks.groupBy(*key, "chunk", "part").agg(F.lit(1).alias("one"))
            .groupBy(*key, "chunk").agg(F.sum("one").alias("contents"))
            .filter("contents > 1").select(*key).distinct())


def exact_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows with equal texts form a group, of which the largest id stays.  Null
    counts as the empty text.  Rows that repeat an id and its text are copies
    of one document: each counts in ``group_size`` and shares its fate.  Other
    columns of ``docs`` are not read.
    """
    whole = F.coalesce(text, F.lit(""))
    prints = saved(docs.select(F.col(id_column), F.octet_length(whole).cast("long").alias("n_bytes"),
                               fingerprint(F.col(text)).alias("fingerprint"),
                               F.sha2(whole.cast("binary"), 256).alias("text_sha256")), "fingerprints")
    key = ["n_bytes", "fingerprint"]
    differing = differing_groups(docs, prints, id_column, text).withColumn("differs", F.lit(True))
    told = saved(prints.join(differing, key, "left")
                 .withColumn("told_by", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit(""))), "compared")
    key.append("told_by")
    groups = told.groupBy(key).agg(F.max(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    return (told.join(groups.filter("group_size > 1"), key, "left")
            .select(id_column, F.coalesce("keep_id", id_column).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_column))))


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the largest id.

    Null counts as the empty text.  Of rows that repeat an id and its text one
    stays; different texts under one id all do.  A row without an id stays only
    if its group has no id.
    """
    rows, row = content_keyed(docs)
    keyed = rows.select(F.struct(F.col(id_column).alias("id"), F.col(row).alias("row")).alias("key"), F.col(text).alias("text"))
    kept = exact_copy_groups(keyed, "key", "text").filter("kept").select(F.col("key")["row"].alias(row)).distinct()
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)
