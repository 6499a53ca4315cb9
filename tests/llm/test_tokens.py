"""Token counts and packed sequences against the tokenizer library itself."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from salescast.llm import tokenizers_cache
from salescast.llm.packing import HarmonicBins, Piece, pack_documents, text_slices
from salescast.llm.token_counts import count_by_chunks, with_token_counts
from salescast.llm.tokenizers_cache import PartCache, WordCache, bare_words, load_tokenizer, spaced_parts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with awkward white space, marks and special strings.
ODD = ["", " ", " a", "a ", "a  b", "  a   b  c \n\n d", "\n \n a", "a \n b\r\n\tc", "x <|endoftext|> y<|endoftext|>z",
       "don't I'll 'sun ab'sx a_b x²y z_'s", "café café é. a.́", "a\x1cb \x1c!\x1d", "ΣΑΣ İstanbul ﬁ ǅ",
       "nb sp 　wide", "한국어 각 12345 1a2b", "x" * 5000, "word. " * 700]


def ids(path: str, text: str) -> list[int]:
    return load_tokenizer(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("path, cut", [(BYTES, spaced_parts), (WORDS, bare_words)])
def test_cached_parts_give_the_ids_of_the_whole_text(path, cut):
    cache = PartCache(path, cut)
    for text in ODD + ODD:
        assert np.frombuffer(b"".join(cache(text)), "<u4").tolist() == ids(path, text), text[:40]


@pytest.mark.parametrize("block", [1, 300, 1 << 24])
def test_many_texts_have_the_ids_of_each(monkeypatch, block):
    monkeypatch.setattr(tokenizers_cache, "BLOCK_CHARS", block)
    found = list(WordCache(WORDS).each(ODD + ODD))
    assert [np.frombuffer(text_ids, "<u4").tolist() for text_ids in found] == [ids(WORDS, text) for text in ODD + ODD]
    assert list(WordCache(WORDS).each([])) == []


def test_a_word_is_tokenised_once_in_any_case_and_before_any_mark():
    cache, tokenised = PartCache(WORDS, bare_words), []
    merge = cache._merge
    cache._merge = lambda word: tokenised.append(word) or merge(word)
    for text in ["Été the", "The THE, the. (the) été!", "the tHe; ÉTÉ"]:
        assert np.frombuffer(b"".join(cache(text)), "<u4").tolist() == ids(WORDS, text)
    assert len(tokenised) == 2


@pytest.mark.parametrize("chunk, overlap", [(7, 2), (60, 3), (1000, 20)])
def test_overlapping_chunks_count_as_the_whole_text(chunk, overlap):
    def starts(text):
        return [start for start, _ in load_tokenizer(BYTES).encode(text, add_special_tokens=False).offsets]

    for text in [*ODD, "ab" * 700 + " c " + "é" * 300]:
        assert count_by_chunks(text, starts, chunk, overlap) == len(ids(BYTES, text)), text[:40]


def test_token_counts_keep_rows_and_replace_clashing_columns(spark):
    rows = [(1, None, 9), (1, "", 9), (2, "two words", 9), (2, "two words", 9), (3, "w " * 40_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, with_token_counts(docs, BYTES).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()))
    long = len(ids(BYTES, "w " * 40_000))
    assert got == [(1, 0, 0, False), (1, 0, 0, False), (2, 9, 2, False), (2, 9, 2, False), (3, 80_000, long, True)]
    assert with_token_counts(docs.limit(0), BYTES).count() == 0


@pytest.mark.parametrize("lengths", ["mixed", "half", "empty", "third empty", "long"])
def test_sequences_hold_whole_documents_and_one_cut_piece(lengths):
    rng = np.random.default_rng(3)
    draw = {"mixed": lambda n: int(rng.lognormal(5.5, 1.3)) + 1, "half": lambda n: 2060, "empty": lambda n: 1,
            "third empty": lambda n: 1 if n % 3 else 700, "long": lambda n: 4096 * (n % 3) + n % 130 + 1}[lengths]
    sizes = [draw(n) for n in range(3000)]
    bins = HarmonicBins(4096, 0)
    for key, size in enumerate(sizes):
        bins.add(Piece(key, 0, bytes(4 * size), size))
        assert len(bins.roomy) < 80
    bins.finish()
    sequences, documents = defaultdict(list), defaultdict(list)
    for key, start, length, _, tokens, sequence, offset in bins.placed:
        assert length >= 64 or length == tokens == sizes[key]
        sequences[sequence].append((offset, length))
        documents[key].append((start, length))
    for pieces in [*sequences.values(), *documents.values()]:
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [start for start, _ in sorted(pieces)] == ends[:-1].tolist()
    assert {key: sum(length for _, length in pieces) for key, pieces in documents.items()} == dict(enumerate(sizes))
    used = [sum(length for _, length in pieces) for pieces in sequences.values()]
    assert max(used) <= 4096 and sum(used) >= 0.97 * 4096 * (len(used) - 1)
    if lengths != "empty":  # no sequence of end tokens alone
        assert all(max(length for _, length in pieces) > 1 for pieces in sequences.values())


def test_text_slices():
    text = "ab cd\nefg " * 50
    assert "".join(text_slices(text, 30)) == text and len(list(text_slices(text, 30))) > 10


def test_packing_is_gapless_and_keeps_every_id(spark):
    texts = [None, "", *ODD, *["some more words " * n for n in range(60)], "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, WORDS, end_id=2, capacity=64).collect():
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in enumerate(texts):
        whole = [token for _, piece, _ in sorted(documents[doc_id]) for token in piece]
        assert whole == [*ids(WORDS, text or ""), 2]
        assert {tokens for _, _, tokens in documents[doc_id]} == {len(whole)}
    assert pack_documents(docs.limit(0), WORDS, end_id=2).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, WORDS, end_id=2, capacity=0)
