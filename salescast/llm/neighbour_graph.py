"""Approximate nearest neighbours by a robustly pruned directed graph.

Vectors are dealt to shards.  In each shard a graph is grown in batches: the
new vectors search the graph so far, and what they meet is pruned to few edges
that lead in different directions.  A candidate is dropped when an edge already
chosen leads clearly closer to it.  Queries walk the graph of every shard with a
beam of the best vectors met, and the shards' answers are merged.  Vectors are
stored once with their edges, so the index can be searched again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.storage import saved

#: Vectors of a shard on average, and queries that search a shard in one task.
SHARD_VECTORS, QUERY_BLOCK = 8192, 20_000
#: Edges that a vector keeps when it is pruned, and those it may gather until then.
EDGES, SLOTS = 24, 36
#: Width of the beam while the graph grows and for queries.
BEAM, QUERY_BEAM = 64, 160
#: How much closer an edge must lead to a candidate for it to be dropped.
RELAXATION = 1.2
#: Vectors that enter or search the graph together.
BATCH = 512


def _rows(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _units(column: pd.Series) -> np.ndarray:
    values = _rows(column)
    values /= np.abs(values).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def beam_search(units: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and squared distances of the ``beam`` vectors nearest to each query.

    ``edges`` holds the neighbours' places of each vector, -1 where it has fewer.
    Missing answers have place -1 and an infinite distance.
    """
    n = len(queries)
    places = np.full((n, beam), -1)
    places[:, :len(starts)] = starts[:beam]
    distance = np.where(places < 0, np.inf, 2 - 2 * np.einsum("qd,qbd->qb", queries, units[places]))
    open_ = places >= 0
    seen = np.zeros((n, len(units) + 1), bool)  # the last column stands for place -1
    seen[:, -1] = True
    seen[np.arange(n)[:, None], places] = True
    active = np.arange(n)
    while len(active):
        some = np.where(open_[active], distance[active], np.inf)
        at = some.argmin(axis=1)
        going = np.isfinite(some[np.arange(len(active)), at])
        active, at = active[going], at[going]
        open_[active, at] = False
        met = edges[places[active, at]]
        known = seen[active[:, None], met]
        seen[active[:, None], met] = True
        row, column = np.nonzero(~known)
        gap = np.full(met.shape, np.inf)
        gap[row, column] = 2 - 2 * np.einsum("nd,nd->n", queries[active[row]], units[met[row, column]])
        joined = np.concatenate([distance[active], gap], axis=1)
        order = np.argpartition(joined, beam - 1, axis=1)[:, :beam]
        row = np.arange(len(active))[:, None]
        distance[active] = joined[row, order]
        places[active] = np.where(np.isfinite(distance[active]), np.concatenate([places[active], met], axis=1)[row, order], -1)
        open_[active] = np.concatenate([open_[active], ~known], axis=1)[row, order]
    order = np.argsort(distance, axis=1, kind="stable")
    return np.take_along_axis(places, order, 1), np.take_along_axis(distance, order, 1)


def robust_prune(units: np.ndarray, own: np.ndarray, candidates: np.ndarray, width: int = EDGES) -> np.ndarray:
    """Up to ``width`` diverse edges for each vector ``own`` out of its ``candidates`` (places, -1 for none)."""
    order = np.sort(candidates, axis=1)
    repeated = np.zeros(order.shape, bool)
    repeated[:, 1:] = order[:, 1:] == order[:, :-1]
    around = units[order]
    distance = 2 - 2 * (around @ units[own][:, :, None])[:, :, 0]
    distance[repeated | (order < 0) | (order == own[:, None])] = np.inf
    chosen, row = np.full((len(own), width), -1), np.arange(len(own))
    for slot in range(width):
        at = distance.argmin(axis=1)
        found = np.isfinite(distance[row, at])
        if not found.any():
            break
        pick = order[row, at]
        chosen[found, slot] = pick[found]
        between = 2 - 2 * (around @ units[pick][:, :, None])[:, :, 0]
        covered = RELAXATION ** 2 * between <= distance
        covered[row, at] = True
        distance[covered] = np.inf
    return chosen


def build_graph(units: np.ndarray) -> np.ndarray:
    """Edges of every vector; each batch that enters is at most as large as the graph before it."""
    edges = np.full((len(units), SLOTS), -1)
    done = min(len(units), 2 * EDGES)
    edges[:done, :EDGES] = robust_prune(units, np.arange(done), np.tile(np.arange(done), (done, 1)))
    while done < len(units):
        new = np.arange(done, min(len(units), done + min(done, BATCH)))
        met, _ = beam_search(units, edges, _starts(done), units[new], BEAM)
        edges[new, :EDGES] = robust_prune(units, new, met)
        # edges lead back as well; a vector that has no slot left keeps the diverse ones
        back, source = edges[new, :EDGES].ravel(), np.repeat(new, EDGES)
        order = np.argsort(back, kind="stable")
        order = order[back[order] >= 0]
        targets, first, count = np.unique(back[order], return_index=True, return_counts=True)
        wide = np.full((len(targets), SLOTS + count.max(initial=0)), -1)
        wide[:, :SLOTS] = edges[targets]
        place = (wide >= 0).sum(axis=1)
        nth = np.arange(len(order)) - np.repeat(first, count)
        wide[np.repeat(np.arange(len(targets)), count), np.repeat(place, count) + nth] = source[order]
        full = place + count > SLOTS
        edges[targets[~full]] = wide[~full, :SLOTS]
        for some in np.array_split(np.flatnonzero(full), max(1, full.sum() // BATCH)):
            edges[targets[some]] = -1
            edges[targets[some], :EDGES] = robust_prune(units, targets[some], wide[some])
        done = new[-1] + 1
    return edges


def _starts(size: int) -> np.ndarray:
    """Places spread over the first ``size`` vectors, from which walks begin."""
    return np.unique(np.linspace(0, size - 1, min(size, BEAM // 4)).astype(int))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The stored index: ``length``, ``shard``, ``place``, ``vector``, ``ids`` and ``edges``.

    Equal vectors are one entry with their ``copies`` smallest ids, enough for any
    answer of that many.  Vectors of different lengths are never in one shard.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(rows.withColumn("nth", nth).filter(F.col("nth") <= copies)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .withColumn("length", F.size("vector")), "distinct-vectors")
    shards = distinct.groupBy("length").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.iloc[np.argsort(shard["order"].to_numpy(), kind="stable")]
        return shard.assign(place=np.arange(len(shard)), edges=list(build_graph(_units(shard["vector"]).astype(np.float32))))[
            ["length", "shard", "place", "vector", "ids", "edges"]]

    ids = distinct.schema["ids"].dataType.simpleString()
    dealt = distinct.join(shards, "length").withColumn("order", F.xxhash64("vector"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # shards are small to move but long to work on, so they must not be joined into fewer tasks
    return saved(dealt.withColumn("shard", F.pmod("order", F.col("shards"))).drop("shards").repartition(tasks, "length", "shard")
                 .groupBy("length", "shard").applyInPandas(
                     graph, f"length int, shard long, place long, vector array<double>, ids {ids}, edges array<long>"), "neighbour-graph")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest found to each query by cosine.

    A vector is no answer to a query with its own id.  Equal scores are ranked by
    id.  Vectors that are null, empty, all zero or have null or non-finite
    components take no part, as queries neither.  Queries get fewer answers where
    there are fewer vectors of their length.  Scores are exact, in double precision.
    """
    index = build_index(vectors, k + 1, id_column, vector)
    asked = queries.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    # every shard of a vector's length is asked, so the shards' numbers follow from the greatest
    shards = index.groupBy(F.col("length").alias("of_length")).agg(F.max("shard").alias("last"))
    spread = (asked.withColumn("block", block).join(shards, F.size("vector") == F.col("of_length"))
              .select("id", "vector", "block", "of_length", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("of_shard")))
    repeated = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def search(shard: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if shard.empty or some.empty:
            return pd.DataFrame([], columns=columns)
        shard = shard.sort_values("place")
        units, wanted, edges, found = _units(shard["vector"]), _units(some["vector"]), np.stack(shard["edges"].to_numpy()), []
        walked = units.astype(np.float32)  # precise enough to find the way, not for scores
        ids, names = shard["ids"].tolist(), some["id"].tolist()
        for at in range(0, len(wanted), BATCH):
            places, _ = beam_search(walked, edges, _starts(len(units)), wanted[at:at + BATCH].astype(np.float32), QUERY_BEAM)
            for query, near in enumerate(places[:, :k + 1], start=at):
                near = near[near >= 0]
                scores = (units[near] * wanted[query]).sum(axis=1)
                found += [(names[query], id_, score) for place, score in zip(near.tolist(), scores.tolist(), strict=True)
                          for id_ in ids[place] if id_ != names[query]]
        return pd.DataFrame(found, columns=columns)

    kind = asked.schema["id"].dataType.simpleString()
    found = (repeated.groupBy("length", "shard", "copy").cogroup(spread.groupBy("of_length", "of_shard", "block"))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
