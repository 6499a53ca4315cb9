"""Connected components, inside one task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.storage import saved


def merge_links(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``parent`` after joining the items ``left[k]`` and ``right[k]``.

    ``parent`` maps each item to the smallest item of its component.
    """
    while True:
        low, high = np.minimum(parent[left], parent[right]), np.maximum(parent[left], parent[right])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of one type.  Alternates two steps until nothing
    changes: every node passes its smallest neighbour first to the larger and
    then to the smaller ones.  Each round writes its links to the shared
    folder; their number never grows.
    """
    a, b = links.columns
    pairs = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct(), "links")
    state, before = _state(pairs), None
    while state != before and state[0]:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        larger = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        pairs = saved(lowest.select("a", F.col("low").alias("b"))
                      .union(smaller.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        state, before = _state(pairs), state
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select("b", "b")).distinct())
