"""A Merkle manifest of a dataset: digests, proofs and their verification.

Each group of rows (for instance a source) is a tree over its rows in key
order, and the roots of all groups are the leaves of one more tree.  Sixteen
neighbouring digests make the next level's digest.  Only every third level is
stored.  A proof needs the levels between as well: they are computed anew from
the stored nodes below, one aligned subtree of at most 4096 nodes at a time, and
dropped again.  So neither a tree nor its proofs are ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.storage import saved

#: Children of a node, and levels from one stored level to the next.
CHILDREN, LEVELS = 16, 3
#: Nodes of the lower stored level that one task call handles.
SUBTREE = CHILDREN ** LEVELS


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each with its length, null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def interior(nodes: list[str], remaining: int) -> list[list[str]]:
    """``nodes`` and the levels above them in their subtree, ``remaining`` at most."""
    levels = [nodes]
    for _ in range(min(remaining, LEVELS)):
        last = levels[-1]
        levels.append([digest("".join(last[at:at + CHILDREN])) for at in range(0, len(last), CHILDREN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The digests before and after node ``at`` in its run, then those of its ancestors."""
    path = []
    for level in levels[:-1]:
        start = at - at % CHILDREN
        path += ["".join(level[start:at]), "".join(level[at + 1:start + CHILDREN])]
        at //= CHILDREN
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that follows from ``node`` and its siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = digest(before + node + after)
    return node


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 within their ``tree``, and its ``height`` in levels.

    Rows are dealt in order to all tasks; the numbers of rows in the parts before
    give the places, so a tree of any size spreads over many tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = saved(rows.repartitionByRange(tasks, "tree", *order).withColumn("part", F.spark_partition_id()), "dealt-leaves")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("tree", "part").agg(F.count("*").alias("rows"))
             .withColumn("earlier", F.coalesce(F.sum("rows").over(before), F.lit(0)))
             .withColumn("last", F.sum("rows").over(Window.partitionBy("tree")) - 1).drop("rows"))
    height = F.when(F.col("last") > 0, F.length(F.hex("last"))).otherwise(0)  # a level for each hexadecimal digit
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (dealt.withColumn("within", within).join(parts, ["tree", "part"])
            .withColumn("place", F.col("earlier") + F.col("within") - 1).withColumn("height", height)
            .drop("part", "earlier", "within", "last"))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every third level of all trees above ``leaves``, up to their roots.

    Each has ``tree``, ``place``, ``node``, and ``height``: the levels above it.
    """
    def raised(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        height = int(nodes["height"].iat[0])
        top, = interior(nodes["node"].tolist(), height)[-1]
        return pd.DataFrame({"tree": nodes["tree"].iloc[:1].to_numpy(), "place": nodes["place"].iat[0] // SUBTREE,
                             "node": top, "height": max(height - LEVELS, 0)})

    levels = []
    for _ in range(0, max(leaves.agg(F.max("height")).first()[0] or 0, 1), LEVELS):
        below = (levels or [leaves])[-1].select("tree", "place", "node", "height")
        levels.append(saved(below.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("subtree"))
                            .applyInPandas(raised, "tree string, place long, node string, height int"), "tree-level"))
    return levels


def _descend(nodes: DataFrame, above: DataFrame, emit: Callable[[pd.DataFrame, list], pd.DataFrame], schema: str) -> DataFrame:
    """``emit`` for the nodes of each subtree and their siblings up to the overall root.

    ``above`` has ``tree``, ``place`` and ``path`` of the roots of these subtrees.
    """
    def open_subtree(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        levels, upper = interior(nodes["node"].tolist(), int(nodes["height"].iat[0])), list(above["path"].iat[0])
        return emit(nodes, [siblings(levels, at) + upper for at in range(len(nodes))])

    return (nodes.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("subtree"))
            .cogroup(above.groupBy("tree", F.col("place").alias("subtree"))).applyInPandas(open_subtree, schema))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``path`` of the nodes of the lowest of ``levels``."""
    def path(nodes: pd.DataFrame, paths: list) -> pd.DataFrame:
        return nodes[["tree", "place"]].assign(path=paths)

    for nodes in reversed(levels):
        above = saved(_descend(nodes, above, path, "tree string, place long, path array<string>"), "tree-paths")
    return above


def verified_rows(rows: DataFrame, group: str, key: str, leaf: str = "leaf", claimed: str | None = None) -> DataFrame:
    """The manifest of ``rows``, and whether each row's ``claimed`` digest fits it.

    ``leaf`` holds the rows' digests when the manifest was made, ``claimed`` those
    to be verified (the same ones by default).  Returns for every row ``key``,
    ``leaf``, ``subroot`` (the root of its ``group``), ``root``, ``proof_sha256``
    (digest of its siblings, from its run up to the root), ``folded_root`` (what
    follows from the claimed digest and the siblings) and ``verified``.  Rows
    without a group are a group, the first one; rows that repeat a key are all
    kept, ordered by digest.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    placed = numbered(rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"),
                                  F.col(claimed or leaf).alias("claimed")), ["key", "node"])
    leaves = saved(placed.withColumn("key", F.col("key").cast("string")), "leaves")  # pandas rounds large ids beside nulls
    levels = stored_levels(leaves)
    groups = saved(numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), ["key"]), "groups")
    tops = stored_levels(groups)
    top = tops[-1].first()
    root = top["node"] if top else ""
    start = tops[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    above = (_paths([groups, *tops[:-1]], start).join(groups.select("place", "key"), "place")
             .select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "path"))
    bottom = _paths(levels[:-1], above)

    def verdicts(nodes: pd.DataFrame, paths: list) -> pd.DataFrame:
        return nodes[["tree", "key", "node"]].assign(
            proof_sha256=[digest("".join(path)) for path in paths],
            folded_root=[fold(node, path) for node, path in zip(nodes["claimed"], paths, strict=True)])

    found = _descend(leaves, bottom, verdicts, "tree string, key string, node string, proof_sha256 string, folded_root string")
    return (found.join(groups.select(F.col("key").alias("tree"), F.col("node").alias("subroot")), "tree")
            .select(F.col("key").cast(rows.schema[key].dataType).alias(key), F.col("node").alias("leaf"), "subroot",
                    F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")))
