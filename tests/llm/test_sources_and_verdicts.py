"""Source mixing, vector near duplicates, toxicity and URL verdicts on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.llm import near_vectors, toxicity
from salescast.llm.mixing import mix_documents, mix_schedule, mixed_words, source_targets
from salescast.llm.url_filter import Rule, judge_pages, propagate


def shared_out(sizes: list[int], weights: list[int], epochs: int = 3) -> list[float]:
    """Targets by repeated resharing of what exceeds a bound."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = sum(sizes) - sum(targets[k] for k in range(len(sizes)) if k not in free)
        level = rest / sum(weights[k] for k in free)
        above = {k for k in free if weights[k] * level > epochs * sizes[k]}
        for k in above or free:
            targets[k] = min(weights[k] * level, epochs * sizes[k]) if not above else epochs * sizes[k]
        free = free - above if above else set()
    return targets


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1, 500, 3], [0, 7, 0, 90, 4, 4, 4000], [5], [0, 0]])
def test_targets_equal_repeated_resharing(spark, sizes):
    frame = spark.createDataFrame([(f"s{k}", size) for k, size in enumerate(sizes)], "source string, source_size long")
    got = [row.target for row in source_targets(frame).orderBy("source").collect()]
    assert got == pytest.approx(shared_out(sizes, [(5, 2, 1)[k % 3] for k in range(len(sizes))]))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randrange(80), rng.choice(["a", "b", "c", "É", None]), 1) for n in range(600)]
    rows += [(600, None, "a", 1), (601, "", None, 1), (602, "w " * 9_000, "c", 1), (602, "w " * 9_000, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    first, second = (sorted(map(str, mixed_words(frame).collect())) for frame in (docs, docs.repartition(7)))
    assert first == second and len(first) == len(rows)
    taken, target, sizes = Counter(), {}, Counter()
    for row in mixed_words(docs).collect():
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
        sizes[row.source] += row.size
        target[row.source] = row.target
    for source, size in sizes.items():
        assert abs(taken[source] - target[source]) <= 4 + 0.001 * target[source], source
    assert mixed_words(docs.limit(0)).count() == 0
    mix = mix_documents(docs)
    assert mix.columns == docs.columns
    assert sum(len(re.findall(r"\S+", row.text or "")) for row in mix.filter("source = 'a'").collect()) == pytest.approx(target["a"], rel=0.1)


def test_small_sources_get_their_share_of_a_large_mix(spark):
    rows = [(n, "large", 5_000_000) for n in range(1000)] + [(1000 + n, f"small{n % 40}", 100) for n in range(200)]
    mix, targets = mix_schedule(spark.createDataFrame(rows, "row long, source string, size long").withColumn("order", F.xxhash64("row")))
    taken, early = Counter(), Counter()
    for row in mix.groupBy("source", (mix.place < 0.25).alias("early")).sum("words").collect():
        taken[row.source] += row[2]
        early[row.source] += row[2] * row.early
    wanted = {row.source: row.target for row in targets.collect()}
    assert len(wanted) == 41 and min(wanted.values()) == 1500
    for source, target in wanted.items():
        assert taken[source] == pytest.approx(target, abs=1), source
        assert early[source] == pytest.approx(target / 4, rel=0.02), source


def test_every_tenth_of_the_mix_has_the_target_weights(spark):
    rng = random.Random(5)
    rows = [(n, "w " * rng.randrange(1, 60), "abc"[n % 10 // 4]) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {row.source: row.target for row in mixed_words(docs).select("source", "target").distinct().collect()}
    order = [(row.doc_id, row.source, len(row.text) // 2) for row in mix_documents(docs).collect()]
    total, before, tenths, seen = sum(target.values()), 0, Counter(), {}
    for doc_id, source, size in order:
        tenths[min(9, int(10 * before / total)), source] += size
        if doc_id in seen:  # other documents of the source come between two copies
            assert before - seen[doc_id] > 0.25 * total
        seen[doc_id] = before
        before += size
    assert len(order) > len(seen)
    for tenth in range(10):
        for source, words in target.items():
            assert tenths[tenth, source] == pytest.approx(words / 10, rel=0.06), (tenth, source)


def test_mixed_documents_keep_rows_without_an_id(spark):
    rows = [(None, "one two", "a"), (None, "three four", "a"), (None, "", "b"), (None, "five six", None), (1, "seven eight", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter(map(tuple, mix_documents(docs, weights=(1,), epochs=1).collect()))
    assert got == Counter(rows)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 12)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[k % 40] + rng.normal(size=16) * 0.12 * (k % 3)).tolist() for k in range(400)]
    vectors += [vectors[5]] * 60 + [(2 * np.array(vectors[5])).tolist()]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [1.0] * 9]
    rows = [(k, vector, 0) for k, vector in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")
    got = {row.vec_id: row for row in near_vectors.near_vector_groups(frame).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    links = close.sum(1) - 1
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    for k in range(len(vectors)):
        assert got[k].component_id <= k and got[k].kept == (got[k].component_id == k)
        assert close[k][got[k].component_id] or links[k] > 0 or got[k].component_id == k
    for k in range(len(vectors), len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True)
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0


def test_vectors_link_within_each_length(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 12)
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=length).tolist() for length, count in ((16, 60), (8, 50), (5, 3)) for _ in range(count)]
    rows = list(enumerate(vectors + vectors))
    got = {row.vec_id: row for row in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9999).collect()}
    assert len(got) == len(rows)
    for key, row in got.items():
        assert (row.n_links, row.component_id) == (1, key % len(vectors)), key


def test_multi_sequence_visits_cells_by_distance():
    rng = np.random.default_rng(1)
    grid = near_vectors.Grid(rng.normal(size=(5, 3)), rng.normal(size=(6, 3)))
    for cell in range(30):
        gap = [((grid.left[c // 6] - grid.left[cell // 6]) ** 2).sum() + ((grid.right[c % 6] - grid.right[cell % 6]) ** 2).sum() for c in range(30)]
        assert [gap[c] for c in grid.visits(cell, 30)] == pytest.approx(sorted(gap))


def test_chain_finds_held_out_texts(spark):
    # invented insults and filler; "rude" texts are a part of the "angry" ones
    rng = random.Random(8)
    filler = [f"word{n}" for n in range(300)]
    def text(angry, rude):
        words = [rng.choice(filler) for _ in range(rng.randrange(5, 200))]
        return " ".join(words + ["grumbl" + rng.choice("aeiou") + "x"] * angry + [f"snark{rng.randrange(50)}"] * rude)
    truth = [(angry := rng.random() < 0.4, angry and rng.random() < 0.6) for _ in range(900)]
    rows = [(n, text(*labels), int(labels[0]), int(labels[1])) for n, labels in enumerate(truth)]
    docs = spark.createDataFrame([row[:2] + ("x",) for row in rows], "doc_id long, text string, p_rude string")
    labels = spark.createDataFrame([(n, a, r) for n, _, a, r in rows[:600]] + [(3, None, 1)], "doc_id long, angry int, rude int")
    chain = toxicity.train(docs, labels, ["angry", "rude"])
    assert len(chain.links[1].earlier) == 1
    scores = {row.doc_id: row for row in toxicity.score(docs, chain).collect()}
    right = [(scores[n].p_angry >= 0.5) == a and (scores[n].p_rude >= 0.5) == r for n, _, a, r in rows[600:]]
    assert np.mean(right) > 0.97
    kept = toxicity.drop_toxic(docs.union(spark.createDataFrame([(9999, None, "x"), (9998, "", "x")], docs.schema)), chain, "rude")
    ids = {row.doc_id for row in kept.collect()}
    assert kept.columns == docs.columns and {9998, 9999} <= ids and len(ids & {n for n, *_, r in rows if r}) < 10


def test_training_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels, ["toxic"])).first().p_toxic < 0.5


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("bad.com", "/x/", "block"))


def test_rules_and_url_parts(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?q#f", "http://example.net/de/", "http://notexample.net", "ftp://net/",
            "http://www.bad.com/x/y", "http://bad.com?/x/", "http://org/http://net/a"]
    pages = spark.createDataFrame([(n, url, None, "old") for n, url in enumerate(urls)], "page_id int, url string, html string, rule string")
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judge_pages(pages, RULES, rounds=2).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
                   3: ("example.net", "/de/", "net/", "block"), 4: ("notexample.net", "", None, "block"), 5: ("net", "/", "net/", "block"),
                   6: ("www.bad.com", "/x/y", "bad.com/x/", "block"), 7: ("bad.com", "", None, "allow"),
                   8: ("org", "/http://net/a", None, "allow")}
    assert judge_pages(pages.limit(0), RULES, rounds=1).count() == 0


def test_distrust_follows_links_backwards(spark):
    link = lambda host: f'<a class="x" href="http://{host}/p">'
    pages = spark.createDataFrame([(1, "http://farm.org/", link("spam.net") * 3), (2, "http://good.org/", link("a.example.net") + link("farm.org")),
                                   (3, "http://friend.org/", '<a href="/own">'), (4, "http://a.example.net/en/", link("friend.org"))],
                                  "page_id int, url string, html string")
    got = {row.page_id: row for row in judge_pages(pages, RULES).collect()}
    assert got[1].verdict == "block" and got[1].distrust > 0.1
    assert got[3].verdict == "allow" and got[3].trust > got[3].distrust


def test_propagation_equals_matrix_iteration(spark):
    shares = np.array([[0, .5, .5], [0, 0, 1], [1, 0, 0]])
    edges = [(str(a), str(b), float(shares[a, b])) for a in range(3) for b in range(3) if shares[a, b]]
    got = propagate(spark.createDataFrame(edges, "source string, target string, share double"),
                    spark.createDataFrame([("0",)], "host string"), rounds=6)
    seed = ranks = np.array([0.15, 0, 0])
    for _ in range(6):
        ranks = seed + 0.85 * ranks @ shares
    assert {row.host: row.rank for row in got.collect()} == pytest.approx({str(k): rank for k, rank in enumerate(ranks)})


def test_ranks_are_final(spark):
    shares = np.array([[.9, .1, 0, 0], [0, .5, .5, 0], [.2, 0, 0, .8], [0, 0, 1, 0]])
    edges = [(str(a), str(b), float(shares[a, b])) for a in range(4) for b in range(4) if shares[a, b]]
    got = propagate(spark.createDataFrame(edges, "source string, target string, share double"), spark.createDataFrame([("0",)], "host string"))
    ranks = np.linalg.solve(np.eye(4) - 0.85 * shares.T, [0.15, 0, 0, 0])
    assert {row.host: row.rank for row in got.collect()} == pytest.approx({str(k): rank for k, rank in enumerate(ranks)}, abs=1e-5)


def test_few_links_to_a_blocked_site_count_in_full(spark):
    own = '<a href="/own">'
    pages = spark.createDataFrame([(1, "http://shop.org/", own * 197 + '<a href="http://spam.net/">' * 3), (2, "http://spam.net/", own)],
                                  "page_id int, url string, html string")
    shop = judge_pages(pages, RULES).filter("page_id = 1").first()
    assert shop.distrust == pytest.approx(0.0783, abs=1e-4) and shop.verdict == "block"
