"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from salescast.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else len(b) - len(a) == 1 and a[start:] == b[start + 1:])


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, set()
    neighbours = {word: [other for other in counts if near(word, other)] for word in counts}
    for word, others in neighbours.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(neighbours[word]), counts[form] if form else None))
    return rows


def made_up_words(seed: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(150)}
    words |= {"x" * k for k in (40, 41, 42, 64)} | {"x" * 20 + "y" + "x" * 20, "a", "ÿ", "straße", "strasse", "strase"}
    return {word: draw.choice([1, 2, 4, 4, 9, 40]) for word in words}


@pytest.mark.parametrize("seed", [1, 2])
def test_forms_equal_those_of_all_pairs(spark, seed):
    counts = made_up_words(seed)
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(row) for row in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == plain_forms(counts)


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_all_documents(spark):
    text = "Straße, ÀB x\u0141y-×\u2019\u0100b 1b"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "b B")], "doc_id long, text string")
    expected = Counter(run.translate({i: i + 32 for i in range(65, 91)}) for t in (text, "b B") for run in re.findall("[A-Za-z\u00C0-\u00FF]+", t))
    assert dict(map(tuple, spelling.count_words(docs).collect())) == expected
    changed = spelling.count_words(docs, lambda key, words: [key.encode()] if words else [])
    assert dict(map(tuple, changed.collect())) == {"1": 1, "3": 1}
