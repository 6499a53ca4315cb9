"""Near-duplicate embeddings by an inverted multi-index.

Vectors are cut in two halves with a codebook each; the pairs of code words are
the cells of a grid.  A cell is compared with the cells nearest to it, found by
a multi-sequence traversal: the cells come in order of the summed distances of
both halves without all of them being computed.  How many cells are visited
follows from the recall that is asked for, measured on pairs that lie exactly
at the threshold.  All comparisons are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected_components, merge_links
from salescast.llm.storage import saved

#: Vectors that the codebooks are fitted on, and code words of a half at most.
TRAINING_VECTORS, CODE_WORDS = 20_000, 512
#: Vectors of a cell, on average, and of one block of a cell at most, on average.
CELL_VECTORS, BLOCK_VECTORS = 4096, 4096
RECALL = 0.98


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres of ``points``."""
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(12):
        code = _nearest(points, centres)
        counts = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class Grid:
    """Two codebooks and the number of cells that each cell is compared with."""

    left: np.ndarray
    right: np.ndarray
    visited: int = 1

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return _nearest(vectors[:, :half], self.left) * len(self.right) + _nearest(vectors[:, half:], self.right)

    def visits(self, cell: int, count: int | None = None) -> list[int]:
        """The cells nearest to ``cell``, itself first, by multi-sequence traversal."""
        row, column = divmod(cell, len(self.right))
        sides = []
        for book, word in ((self.left, row), (self.right, column)):
            distance = ((book - book[word]) ** 2).sum(1)
            order = np.argsort(distance, kind="stable")
            sides.append((order.tolist(), distance[order].tolist()))
        (rows, row_gap), (columns, column_gap) = sides
        heap, seen, found = [(0.0, 0, 0)], {(0, 0)}, []
        while heap and len(found) < (count or self.visited):
            _, i, j = heapq.heappop(heap)
            found.append(rows[i] * len(columns) + columns[j])
            for step in ((i + 1, j), (i, j + 1)):
                if step not in seen and step[0] < len(rows) and step[1] < len(columns):
                    seen.add(step)
                    heapq.heappush(heap, (row_gap[step[0]] + column_gap[step[1]], *step))
        return found


def fit_grid(vectors: np.ndarray, total: int, threshold: float, recall: float = RECALL) -> Grid:
    """A grid for ``total`` vectors like the sampled unit ``vectors``."""
    rng = np.random.default_rng(7)
    half = (vectors.shape[1] + 1) // 2
    size = int(np.clip(np.sqrt(total / CELL_VECTORS), 1, CODE_WORDS))
    grid = Grid(_codebook(vectors[:, :half], size, rng), _codebook(vectors[:, half:], size, rng))
    # pairs at the threshold: each vector turned by that angle in a random direction
    some = vectors[rng.choice(len(vectors), min(len(vectors), 2000), replace=False)]
    turn = rng.normal(size=some.shape)
    turn -= (turn * some).sum(1, keepdims=True) * some
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    there, here = grid.cells(threshold * some + np.sqrt(1 - threshold ** 2) * turn), grid.cells(some)
    order = {cell: {other: rank for rank, other in enumerate(grid.visits(cell, len(grid.left) * len(grid.right)))}
             for cell in set(here.tolist()) | set(there.tolist())} if size > 1 else {0: {0: 0}}
    ranks = np.array([min(order[a][b], order[b][a]) for a, b in zip(here.tolist(), there.tolist(), strict=True)])
    grid.visited = int(np.quantile(ranks, recall, method="higher")) + 1
    return grid


@dataclass
class Grids:
    """A grid for each length that many vectors have; those of any other length are one cell."""

    by_length: dict[int, Grid]

    def cells(self, vectors: pd.Series) -> np.ndarray:
        lengths = vectors.map(len).to_numpy(np.int64)
        cells = lengths * CODE_WORDS ** 2
        for length in set(lengths.tolist()) & self.by_length.keys():
            cells[lengths == length] += self.by_length[length].cells(_units(vectors[lengths == length]))
        return cells

    def visits(self, cell: int) -> list[int]:
        length, inner = divmod(cell, CODE_WORDS ** 2)
        if length not in self.by_length:
            return [cell]
        return [cell - inner + other for other in self.by_length[length].visits(inner)]


def fit_grids(vectors: DataFrame, threshold: float, recall: float = RECALL) -> Grids:
    """Grids for the usable ``vector`` of each ``id``."""
    size = F.size("vector")
    totals = {row["size"]: row["count"] for row in vectors.groupBy(size.alias("size")).count().collect()}
    grids = {}
    for length, total in sorted(totals.items()):
        if total >= 4 * CELL_VECTORS:  # fewer make a single cell
            sample = vectors.filter(size == length).orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).toPandas()
            grids[length] = fit_grid(_units(sample["vector"]), total, threshold, recall)
    return Grids(grids)


def _units(column: pd.Series) -> np.ndarray:
    values = np.array(column.tolist(), dtype=np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(vectors: DataFrame, grids: Grids) -> DataFrame:
    """Each vector once per task that needs it.

    A task compares two blocks of two cells, or of one.  Cells are split in
    blocks by the hash of the id, so that none grows beyond a task.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=grids.cells(batch["vector"]))

    columns = ", ".join(f"{column.name} {column.dataType.simpleString()}" for column in vectors.schema)
    located = saved(vectors.mapInPandas(cells, f"{columns}, cell long"), "vector-cells")
    sizes = located.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = {(min(cell, other), max(cell, other)) for cell in batch["cell"].tolist() for other in grids.visits(cell)}
            yield pd.DataFrame(sorted(pairs), columns=["low", "high"], dtype="int64")

    pairs = (sizes.select("cell").mapInPandas(visits, "low long, high long").distinct()
             .join(sizes.toDF("low", "low_blocks"), "low").join(sizes.toDF("high", "high_blocks"), "high"))
    # a member of the lower cell meets every block of the higher one, and the reverse
    ends = pairs.select(F.col("low").alias("cell"), "*", F.lit(0).alias("side")).union(
        pairs.filter("low != high").select(F.col("high").alias("cell"), "*", F.lit(1).alias("side")))
    located = located.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("blocks")
    across = F.when(F.col("side") == 0, F.col("high_blocks")).otherwise(F.col("low_blocks"))
    met = located.join(ends, "cell").withColumn("other", F.explode(F.sequence(F.lit(0), across - 1)))
    swap = (F.col("side") == 1) | ((F.col("low") == F.col("high")) & (F.col("other") < F.col("block")))
    return met.select("id", "vector", "copies", "low", "high", "cell", "block",
                      F.when(swap, F.col("other")).otherwise(F.col("block")).alias("low_block"),
                      F.when(swap, F.col("block")).otherwise(F.col("other")).alias("high_block"))


def _compared(placed: DataFrame, id_type: str, threshold: float) -> DataFrame:
    """Per task and vector with links: ``id``, ``links`` and the smallest id it is joined with there."""
    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("id").reset_index(drop=True)
        low, high = task["low"].iat[0], task["high"].iat[0]
        low_block, high_block = task["low_block"].iat[0], task["high_block"].iat[0]
        first = np.flatnonzero((task["cell"] == low) & (task["block"] == low_block))
        second = np.flatnonzero((task["cell"] == high) & (task["block"] == high_block))
        units, copies, parent = _units(task["vector"]), task["copies"].to_numpy(), np.arange(len(task))
        links, same = np.zeros(len(task), np.int64), (low, low_block) == (high, high_block)
        for at in range(0, len(first), 512):
            some = first[at:at + 512]
            close = units[some] @ units[second].T >= threshold
            if same:
                close &= some[:, None] != second[None, :]
            links[some] += close @ copies[second]
            if not same:
                links[second] += copies[some] @ close
            row, column = np.nonzero(close)
            parent = merge_links(parent, some[row], second[column])
        linked = links > 0
        ids = task["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[parent[linked]]})

    return (placed.groupBy("low", "low_block", "high", "high_block")
            .applyInPandas(compare, f"id {id_type}, links long, root {id_type}"))


def near_vector_groups(vectors: DataFrame, threshold: float = 0.95, recall: float = RECALL, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if the index finds them and their cosine in double
    precision is at least ``threshold``.  ``n_links`` counts the others linked
    directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks that row.  Vectors that are null, empty, all zero or have
    null or non-finite components link with nothing; others link with vectors
    of their own length.  Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    sound = rows.filter(usable(F.col("vector")))
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    distinct = saved(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = saved(_compared(_placed(distinct, fit_grids(distinct, threshold, recall)), kind, threshold), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root")).toDF("id", "component")
    named = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    linked = sound.join(named, "vector").select("id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    rest = alone.join(linked.select("id").distinct(), "id", "left_anti")
    return linked.union(rest).select(F.col("id").alias(id_column), "n_links", "component_id",
                                     (F.col("id") == F.col("component_id")).alias("kept"))
