"""What each stage of the corpus pipeline keeps, on made-up documents with planted cases."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from salescast.llm.exact_copies import drop_exact_copies
from salescast.llm.mixing import mix_documents
from salescast.llm.simhash import drop_near_copies
from salescast.session import checkpoint_root

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"


def test_copies_are_dropped_by_row(spark):
    rows = [(1, "a", 0), (2, "a", 1), (2, "a", 1), (1, "b", 2), (None, "a", 3), (None, "c", 4), (None, "d", 5), (7, None, 6), (6, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number int")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[3], rows[5], rows[6], rows[7]])
    kept = drop_near_copies(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[5], rows[6], rows[8]])
    assert drop_exact_copies(docs.limit(0)).count() == drop_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies, mix_documents])
def test_stages_store_no_texts_of_their_own(spark, stage):
    rng = random.Random(4)
    rows = [(n, rng.randbytes(20_000).hex(), "ab"[n % 2]) for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shared = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(shared.rglob("*.parquet"))
    assert stage(docs).count() >= 100
    assert sum(path.stat().st_size for path in set(shared.rglob("*.parquet")) - before if path.is_file()) < 1_000_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 299 are clean; then come 30 toxic texts, 20 copies and 20 texts with one more word."""
    rng = random.Random(12)
    words = [f"word{n}" for n in range(2000)]
    clean = [" ".join(rng.choices(words, k=400)) for _ in range(300)]
    toxic = [" ".join([*rng.choices(words, k=60), *["grumblex", "snarkox"] * 5]) for _ in range(230)]  # invented insults
    texts = clean + toxic[:30] + clean[:20] + [text + " more" for text in clean[20:40]] + toxic[30:]
    rows = [(n, text, "abc"[n % 3], "en", len(text)) for n, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(n, 1, 0) for n in range(0, 300, 2)] + [(n, 1, 1) for n in range(370, 570)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def after(name, rows):
        kept = stages[name](spark, rows, folder)
        assert kept.columns == docs.columns
        return kept, Counter(row.doc_id for row in kept.select("doc_id").collect())

    rows, ids = after("toxicity", docs)
    assert ids == Counter([*range(300), *range(330, 370)])
    rows, ids = after("exact copies", rows)
    assert ids == Counter([*range(20, 300), *range(330, 370)])
    rows, ids = after("near copies", rows)
    once = {*range(20, 300), *range(330, 350)}
    assert once <= set(ids) and max(ids.values()) == 1
    assert len(set(ids) - once) <= 4  # one word can change more bits than the stage allows
    mixed, turns = after("source mix", rows)
    assert set(turns) <= set(ids) and max(turns.values()) <= 3
    sizes = {source: sum(turns[row.doc_id] for row in rows.filter(rows.source == source).collect()) for source in "abc"}
    assert sizes["a"] == pytest.approx(5 / 8 * sum(sizes.values()), rel=0.05)
    pieces = stages["packing"](spark, mixed, folder).select("doc_id", "length", "doc_tokens", "start").collect()
    assert Counter(row.doc_id for row in pieces if row.start == 0) == turns
