"""Repeated strings and lines against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from salescast.llm import repeated_strings
from salescast.llm.repeated_lines import normalised, remove_repeated_lines
from salescast.llm.repeated_strings import remove_repeated_strings


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    """What is left of each text, straight from the definition."""
    seen, left = set(), {}
    for key in sorted(texts):
        data = texts[key]
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                covered[start:start + length] = b"\1" * length
            seen.add(string)
        left[key] = bytes(byte for byte, gone in zip(data, covered, strict=True) if not gone)
    return left


def made_up_texts() -> dict[int, str | None]:
    """Random words with shared passages of all lengths around the limit."""
    rng = random.Random(5)
    words = ["alpha", "bé", "gamma", "d", "epsilon", "zeta,", "eta", "theta.", "ñandú"]
    text = lambda size: " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(size))
    passages = [text(40)[:size] for size in (60, 99, 100, 101, 102, 140, 176, 177, 230)]
    common = text(12)[:70]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a" * 700, 3: "a" * 99, 4: "a" * 100, 5: "abcde" * 90, 6: "cdeab" * 40}
    for key in range(7, 70):
        texts[key] = text(rng.randrange(30)) + rng.choice(passages) + text(rng.randrange(9)) + common + text(4) + rng.choice(passages)
    texts[70] = texts[20]
    texts[71] = (texts[21] or "") + "x"
    return texts


def check(spark, texts, length=100):
    rows = [(key, text, "other") for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = {row.doc_id: row for row in remove_repeated_strings(docs, length).collect()}
    data = {key: (text or "").encode() for key, text in texts.items()}
    expected = brute_force(data, length)
    assert got.keys() == expected.keys()
    for key, left in expected.items():
        assert bytes(got[key].kept) == left, (key, texts[key])
        assert got[key].n_bytes == len(data[key]) == len(left) + sum(run.end - run.start for run in got[key].removed)


def test_repeated_strings_equal_brute_force(spark):
    check(spark, made_up_texts())
    check(spark, made_up_texts(), length=40)


def test_many_ranges_pieces_and_crowded_prefixes(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "RANGE_BYTES", 4_000)
    monkeypatch.setattr(repeated_strings, "SEARCHED_BYTES", 150)
    monkeypatch.setattr(repeated_strings, "SHARED_SUFFIXES", 3)
    monkeypatch.setattr(repeated_strings, "COMPARED_ROWS", 5)
    check(spark, made_up_texts())


def test_crowded_prefixes_and_copies_are_dealt_to_many_tasks_in_small_rows(spark, monkeypatch):
    # made-up texts: one beginning that different endings follow, and one passage with many copies
    rng = random.Random(7)
    ending = lambda: "".join(rng.choice("bcdefgh") for _ in range(76))
    texts = {key: "a" * 60 + ending() if key % 3 else "the same passage in many texts, " * 4 for key in range(3_000)}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").coalesce(1)
    monkeypatch.setattr(repeated_strings, "RANGE_BYTES", 20_000)
    bounds = repeated_strings.splitters(docs, 100)
    dealt = repeated_strings._dealt_suffixes(docs, bounds, 100, repeated_strings.utf8)
    suffixes = {row.part: row.n for row in dealt.groupBy("part").agg(F.sum(F.octet_length("at") / 4).alias("n")).collect()}
    assert max(suffixes.values()) < sum(suffixes.values()) / 8
    values = np.arange(100_000)
    rows = repeated_strings._batches_of({"one": values, "two": values.astype(np.uint8)}, values % 2)
    assert (rows["one"].str.len() + rows["two"].str.len()).max() <= repeated_strings.ROW_BYTES
    for part in (0, 1):
        assert b"".join(rows["one"][rows["part"] == part]) == values[part::2].tobytes()
    monkeypatch.setattr(repeated_strings, "SHARED_SUFFIXES", 50)
    monkeypatch.setattr(repeated_strings, "AROUND_BYTES", 20_000)
    check(spark, texts)


def test_no_rows_and_repeated_rows(spark):
    text = "a passage that is long enough to count " * 4
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    assert remove_repeated_strings(docs.limit(0)).count() == 0
    alone = remove_repeated_strings(spark.createDataFrame([(1, text)], docs.schema)).first()
    assert [bytes(row.kept) for row in remove_repeated_strings(docs).filter("doc_id = 1").collect()] == 2 * [bytes(alone.kept)]


def test_repeated_lines_keep_the_earliest_and_their_offsets(spark):
    long = "this line has a few more words than the limit asks for"
    texts = {1: f"{long}\nshort", 2: f"first\n  {long.upper()} \nshort\nlast", 3: None, 4: "", 5: f"{long}\n{long}", 6: "short\nshort"}
    docs = spark.createDataFrame([(key, text, 1) for key, text in texts.items()] + [(1, texts[1], 1)], "doc_id long, text string, removed int")
    got = {row.doc_id: row for row in remove_repeated_lines(docs, min_words=5).collect()}
    assert got[1].text == texts[1] and got[1].n_removed == 0
    assert got[2].text == "first\nlast" and texts[2][got[2].removed[0].start:got[2].removed[0].end].strip() == long.upper()
    assert got[3].text is None and got[4].text == "" and got[5].text == "" and got[5].n_removed == 2
    assert got[6].text == texts[6]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_without_a_limit_every_repeated_line_is_cut(spark):
    wrapped = "a passage that is wrapped\nafter a few words,\n\nas mail is"
    tabbed = "\t".join(f"word{n}" for n in range(25))
    texts = {1: f"{wrapped}\n{tabbed}\nEnd", 2: f"new\n{wrapped}\n \nend", 3: f"{tabbed}\nlast"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row.doc_id: (row.text, row.n_removed) for row in remove_repeated_lines(docs, min_words=1).collect()}
    assert got == {1: (texts[1], 0), 2: ("new\n\n \n", 4), 3: ("last", 1)}
    limited = {row.doc_id: (row.n_removed, row.n_words_removed, len(row.repeated)) for row in remove_repeated_lines(docs).collect()}
    assert limited == {1: (0, 0, 0), 2: (0, 0, 4), 3: (1, 25, 1)}


def plain_line_removal(texts: list[tuple], min_words: int) -> dict:
    """What is left of each text, and its repeated lines, going through all texts in order."""
    seen, left = set(), {}
    for key, text in sorted(texts, key=lambda row: (row[0] is not None, row[0])):
        lines = [(k, normalised(line)) for k, line in enumerate((text or "").split("\n")) if normalised(line)]
        repeated, joined = [], []
        for k, (_, line) in enumerate(lines):
            pair = (lines[k - 1][1], line) if k else None
            repeated.append(line in seen)
            joined.append(pair in seen)
            seen |= {line, pair}
        gone, run = set(), []
        for k in range(len(lines) + 1):
            if run and (k == len(lines) or not repeated[k] or not joined[k]):
                gone |= set(run) if sum(len(lines[i][1].split()) for i in run) >= min_words else set()
                run = []
            if k < len(lines) and repeated[k]:
                run.append(k)
        kept = [line for k, line in enumerate((text or "").split("\n")) if k not in {lines[i][0] for i in gone}]
        left[key] = ("\n".join(kept), len(gone), sum(repeated))
    return left


def test_wrapped_passages_are_cut_and_greetings_stay(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 3, 7, 12]))) for _ in range(40)] + ["", " "]
    texts = [(key, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9)))) for key in range(60)]
    texts += [(key, texts[key % 50][1] + "\nlast") for key in range(60, 80)] + [(None, texts[3][1]), (2**60 + 1, texts[5][1])]
    got = {row.doc_id: row for row in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), 20).collect()}
    for key, (text, n_removed, n_repeated) in plain_line_removal(texts, 20).items():
        assert (got[key].n_removed, len(got[key].repeated)) == (n_removed, n_repeated)
        assert got[key].text.split() == text.split()
    assert any(row.n_removed for row in got.values()) and any(row.repeated and not row.removed for row in got.values())


def test_texts_that_share_an_id_keep_what_is_their_own(spark):
    long = " ".join(f"word{n}" for n in range(30))
    docs = spark.createDataFrame([(1, long), (2, f"new\n{long}"), (2, "something else\n" + long.upper())], "doc_id long, text string")
    assert sorted(row.text for row in remove_repeated_lines(docs).collect()) == ["new\n", "something else\n", long]


def test_passages_are_cut_wherever_lines_break(spark):
    words = lambda name, size: " ".join(f"{name}{n}" for n in range(size))
    passage, wrapped = words("w", 51), words("w", 51).replace(" w30 ", "\nW30  ")
    texts = {1: f"own start {passage} own end", 2: f"other words {wrapped} and more\nlast", 3: f"Dear all\nbegun {passage}\nlast",
             4: f"Dear all\n{words('x', 60)}", 5: "a " * 49 + "b", 6: "c " + "a " * 49 + "b d", 7: None}
    for ids in (int, str):
        docs = spark.createDataFrame([(ids(key), text) for key, text in texts.items()], f"doc_id {'long' if ids is int else 'string'}, text string")
        got = {int(row.doc_id): row for row in remove_repeated_lines(docs).collect()}
        assert {key: row.text for key, row in got.items()} == texts | {2: "other words and more\nlast", 3: "Dear all\nbegun \nlast", 6: "c d"}
        assert [texts[2][span.start:span.end] for span in got[2].passages] == [wrapped] and got[2].n_words_removed == 51
        assert got[4].repeated and not got[4].passages
