"""Exact and near copies against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from salescast.llm import exact_copies, simhash
from salescast.llm.components import connected_components


def closure(nodes, linked):
    """Smallest reachable node of each node."""
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[b] < lowest[a] and linked(a, b):
                    lowest[a], changed = lowest[b], True
    return lowest


def test_fingerprints_combine_and_match_the_polynomial():
    random.seed(1)
    powers = exact_copies._powers()
    for size in (0, 1, 500, exact_copies.CHUNK, 3 * exact_copies.CHUNK + 17):
        data = random.randbytes(size)
        values = []
        for point in exact_copies.POINTS:
            value = 0
            for byte in data:
                value = (value * point + byte) % exact_copies.PRIME
            values.append(value)
            left, right = data[:size // 3], data[size // 3:]
            parts = [sum(b * pow(point, len(x) - 1 - i, exact_copies.PRIME) for i, b in enumerate(x)) for x in (left, right)]
            assert exact_copies.combine(*parts, len(right), point) == value
        assert exact_copies.fingerprint_bytes(data, powers) == values[0] << 31 | values[1]


def test_exact_copy_groups(spark):
    long = "long text " * 20_000
    texts = [None, "", "a", "b", "a", "A", long, long, long[:-1] + "x", "a"]
    docs = spark.createDataFrame([(n, text, n) for n, text in enumerate(texts)] + [(4, "a", 0)], "doc_id long, text string, kept int")
    got = exact_copies.exact_copy_groups(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row.doc_id] or ""
        same = [n for n, other in enumerate(texts) if (other or "") == text]
        assert row.keep_id == max(same) and row.kept == (row.doc_id == max(same))
        assert row.group_size == len(same) + (text == "a")
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [1, 3, 5, 7, 8, 9]
    assert exact_copies.exact_copy_groups(docs.limit(0)).count() == 0


def test_texts_with_a_common_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "fingerprint", lambda text: exact_copies.F.lit(7).cast("long"))
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")], "doc_id long, text string")
    got = {row.doc_id: (row.keep_id, row.group_size) for row in exact_copies.exact_copy_groups(docs).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}


def plain_simhash(text: str, size: int) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for text in ("", "  ", "One", "one two Three", "a b c d", "A b\x0bc\td \n e f É a b c d", "x y z " * 300):
        for size in (1, 4):
            assert simhash.simhash_bytes(text.encode(), size) & (1 << 64) - 1 == plain_simhash(text, size)


def test_every_word_has_one_anchor_in_three_bits():
    patterns = simhash.error_patterns()
    assert patterns.shape[0] == 2048 and (np.bitwise_count(patterns[:, 0]) <= 3).all()
    assert (patterns[:, 1:][patterns[:, 1:] >= 0] >= 0b1111).all()


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(12)] + [0]
    values = {seed ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7))) for seed in seeds for _ in range(25)}
    values = sorted(value - (1 << 64) if value >> 63 else value for value in values)
    found = connected_components(simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")))
    got = {row.node: row.component for row in found.collect()}
    expected = closure(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {value: got.get(value, value) for value in values} == expected


def test_near_copy_groups_and_removal(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words), " ".join(words[:399]), "other text " * 9, None, "", " ".join(words).upper(), "b c", "b c"]
    docs = spark.createDataFrame([(9 - n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {9 - n: plain_simhash(text or "", 4) for n, text in enumerate(texts)}
    expected = closure(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {row.doc_id: row.component_id for row in simhash.near_copy_groups(docs).collect()}
    assert got == expected
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(expected.values())
    assert simhash.near_copy_groups(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)}
