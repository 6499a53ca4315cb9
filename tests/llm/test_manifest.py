"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from salescast.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and the siblings of each leaf from its run upwards."""
    proofs, at, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, node in enumerate(at):
            run = node // 16 * 16
            proofs[leaf] += "".join(level[run:node] + level[node + 1:run + 16])
        level, at = [H(*level[k:k + 16]) for k in range(0, len(level), 16)], [node // 16 for node in at]
    return level[0], proofs


def expected(rows: list[tuple]) -> dict:
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2]))
    groups = {source: list(members) for source, members in groupby(ordered, key=lambda r: r[1])}
    trees = {source: plain_tree([r[2] for r in members]) for source, members in groups.items()}
    root, upper = plain_tree([top for top, _ in trees.values()])
    return {(r[0], r[1]): (r[2], trees[source][0], root, H(proof + above))
            for (source, members), above in zip(groups.items(), upper, strict=True)
            for r, proof in zip(members, trees[source][1], strict=True)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 16, "b": 17, "": 300}, {"big": 4500, "é": 2} | {f"s{k}": 1 for k in range(20)}])
def test_digests_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(key, source, H(str(source), str(key))) for source, n in sizes.items() for key in range(n)]
    df = spark.createDataFrame(rows, "id long, source string, leaf string")
    damaged = F.when(F.col("id") % 7 == 3, F.lit("0" * 64)).otherwise(F.col("leaf"))
    got = manifest.verified_rows(df.withColumn("claimed", damaged), "source", "id", claimed="claimed")
    found = got.collect()
    assert len(found) == len(rows)
    by_leaf = {values[0]: values for values in expected(rows).values()}
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == by_leaf[row.leaf]
        assert row.verified == (row.id % 7 != 3) == (row.folded_root == row.root)


def test_empty_table_and_rows_that_repeat_a_key(spark):
    schema = "id long, source string, leaf string"
    assert manifest.verified_rows(spark.createDataFrame([], schema), "source", "id").count() == 0
    twice = spark.createDataFrame([(2**60 + 1, "a", "x"), (2**60 + 1, "a", "x"), (None, "a", "y")], schema)
    rows = manifest.verified_rows(twice, "source", "id").collect()
    assert [row.id for row in rows].count(2**60 + 1) == 2 and len(rows) == 3 and all(row.verified for row in rows)


def test_row_digest_tells_null_from_text(spark):
    row = spark.sql("select cast(null as string) a, '-' b, 12 c, 'é' d")
    a, b = row.select(manifest.row_digest(*map(F.col, "ac")), manifest.row_digest(*map(F.col, "bd"))).first()
    assert a == H("-", "2:12") and b == H("1:-", "2:é")
