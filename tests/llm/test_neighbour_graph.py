"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.llm import neighbour_graph


def made_up_vectors(n: int) -> np.ndarray:
    """Vectors around a few centres, so that many lie close together."""
    draw = np.random.default_rng(5)
    return draw.normal(size=(20, 16))[draw.integers(0, 20, n)] + 0.4 * draw.normal(size=(n, 16))


def answers(rows) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    for row in sorted(rows.collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


@pytest.mark.parametrize("shard, block", [(8192, 20_000), (900, 20)])
def test_most_nearest_vectors_are_found_with_exact_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(neighbour_graph, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbour_graph, "QUERY_BLOCK", block)
    values = made_up_vectors(3000)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = answers(neighbour_graph.nearest(df, df.filter("vec_id % 50 = 0")))
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    assert list(found) == list(range(0, 3000, 50))
    for query, near in found.items():
        cosine = units @ units[query]
        assert [score for _, score in near] == pytest.approx([cosine[i] for i, _ in near], abs=1e-12)
        cosine[query] = -2
        hits += len({i for i, _ in near} & set(np.argsort(-cosine)[:5].tolist()))
        assert len(near) == 5 and query not in dict(near)
    assert hits / 5 / len(found) >= 0.95


def test_copies_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, None), (21, [0.0, 0.0]), (22, [nan, 1.0]), (23, [inf, 1.0]), (24, [None, 1.0]),
                                                 (25, []), (30, [1.0, 2.0, 3.0]), (31, [1e200, 2e200, 3e200]), (40, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = answers(neighbour_graph.nearest(df, df))
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and [i for i, _ in found[3]] == [0, 1, 2, 4, 5]
    assert found[30] == [(31, pytest.approx(1))] and sorted(found) == [*range(9), 30, 31]
    assert neighbour_graph.nearest(df.filter("vec_id < 0"), df).count() == 0


def test_pruning_keeps_edges_that_lead_in_different_directions():
    angles = np.array([0.0, 0.10, 0.11, 0.12, -0.3])
    units = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    edges = neighbour_graph.robust_prune(units, np.array([0]), np.array([[4, 3, 2, 1, 0, -1]]))
    assert edges[0][edges[0] >= 0].tolist() == [1, 4]
