"""Removal of passages that an earlier document has already.

Lines are normalised and hashed; of all lines with one digest the earliest, by
document id and offset, stays.  A greeting or heading that recurs is no repeated
passage, and a passage may be wrapped over several short lines.  So neighbouring
repeated lines form a stretch when the same two lines follow each other earlier
as well, and a stretch is cut when it has enough words.

A passage may also begin or end inside a line, or have been wrapped differently.
So repeated strings of the normalised text are cut too, where they hold enough
whole words.  All offsets refer to the original text, so the removal can be
checked or undone.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salescast.llm.repeated_strings import merged, repeated_spans
from salescast.llm.storage import saved

#: Words that a repeated stretch has at least to be cut.
MIN_WORDS = 20
#: Bytes of a repeat that is found wherever lines break.  Fifty words have as many at least.
PASSAGE_BYTES = 99
WORD = re.compile(r"\S+")
LINE = "struct<start:bigint,end:bigint>"


def normalised(line: str) -> str:
    """The line without differences in case, spacing and character composition."""
    return " ".join(unicodedata.normalize("NFKC", line).casefold().split())


def plain_words(text: str) -> list[str]:
    """The words of ``text`` as in ``normalised``, one for each that the text has."""
    words, plain = text.split(), normalised(text).split(" ") if text.strip() else []
    # some characters turn into a space and a mark
    return plain if len(plain) == len(words) else [normalised(word).replace(" ", "") for word in words]


def plain_bytes(text: str) -> bytes:
    """The words of a text, however its lines break."""
    return " ".join(plain_words(text)).encode()


def _digests(rows: DataFrame) -> DataFrame:
    """Digest of every line with a word, and of it and the next one together (``paired``).

    ``number`` counts these lines in each of ``rows`` (``id``, ``version``, ``text``).
    """
    def hashed(*lines: str) -> bytes:
        return hashlib.blake2b("\n".join(lines).encode(), digest_size=16).digest()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, version, text in zip(batch["id"], batch["version"], batch["text"], strict=True):
                start, before, number = 0, None, 0
                for line in (text or "").split("\n"):
                    plain = normalised(line)
                    if plain:
                        if before:
                            found.append((*before[1:], True, hashed(before[0], plain)))
                        before = (plain, key, version, number, start, start + len(line), plain.count(" ") + 1)
                        found.append((*before[1:], False, hashed(plain)))
                        number += 1
                    start += len(line) + 1
            yield pd.DataFrame(found, columns=["id", "version", "number", "start", "end", "words", "paired", "digest"])

    return rows.mapInPandas(digest, "id string, version long, number long, start long, end long, words long, paired boolean, digest binary")


def stretches(lines: list, min_words: int) -> list[tuple[int, int, int]]:
    """Start, end and words of the lines to cut, from a document's repeated lines and pairs."""
    pairs = {line["number"] for line in lines if line["paired"]}
    cut, run, last = [], [], None
    for line in sorted((line for line in lines if not line["paired"]), key=lambda line: line["number"]):
        if last is not None and (line["number"] != last + 1 or last not in pairs):
            cut += run if sum(words for *_, words in run) >= min_words else []
            run = []
        run.append((line["start"], line["end"], line["words"]))
        last = line["number"]
    cut += run if sum(words for *_, words in run) >= min_words else []
    return cut


def to_cut(text: str, lines: list[tuple[int, int]], runs: list[tuple[int, int]], min_words: int) -> tuple[list, list, int]:
    """Pieces to cut, the passages that they make up, and their number of words.

    ``lines`` are cut whole; ``runs`` are bytes of the normalised text and count
    where they hold ``min_words`` whole words.
    """
    places = np.array([word.span() for word in WORD.finditer(text)], np.int64).reshape(-1, 2)
    piece = np.zeros(len(places), np.int64)
    if runs:
        sizes = np.array([len(word.encode()) for word in plain_words(text)], np.int64)
        ends = np.cumsum(sizes + 1) - 1
        for start, end in runs:
            first, last = np.searchsorted(ends - sizes, start), np.searchsorted(ends, end, side="right")
            if last - first >= min_words:
                piece[first:last] = 1
    for number, (start, end) in enumerate(lines, 2):
        piece[slice(*np.searchsorted(places[:, 0], (start, end)))] = number

    def spans(marks: np.ndarray) -> list[tuple[int, int]]:
        edges = np.flatnonzero(np.diff(marks, prepend=0, append=0))
        return [(first, last) for first, last in zip(edges[:-1], edges[1:], strict=True) if marks[first]]

    cut = [lines[piece[first] - 2] if piece[first] > 1 else (int(places[first, 0]), int(places[last - 1, 1])) for first, last in spans(piece)]
    passages = [(int(places[first, 0]), int(places[last - 1, 1])) for first, last in spans((piece > 0).astype(np.int64))]
    return cut, passages, int((piece > 0).sum())


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans`` and the blank or line break after each.

    The line break stays where the line keeps its beginning.
    """
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        begun = start > 0 and text[start - 1] != "\n"
        at = end if begun and text[end:end + 1] == "\n" else end + 1
    kept.append(text[at:])
    return "".join(kept)


def _repeated_passages(rows: DataFrame) -> DataFrame:
    """``_id``, ``_version``, ``_starts`` and ``_ends`` of repeats in the normalised texts.

    Strings are compared by integers in the order of the ids.  Ids that are
    integers and have one text each serve themselves, others are numbered.
    """
    keys = saved(rows.select("key", "version").distinct(), "document-keys")
    if (isinstance(rows.schema["key"].dataType, IntegralType) and keys.filter("key is null").isEmpty()
            and keys.groupBy("key").count().filter("count > 1").isEmpty()):
        numbers = keys.withColumn("number", F.col("key").cast("long"))
        numbered = rows.withColumn("number", F.col("key").cast("long"))
    else:
        numbers = saved(keys.orderBy(F.col("key").asc_nulls_first(), "version").withColumn("number", F.monotonically_increasing_id()), "document-numbers")
        numbered = rows.alias("r").join(numbers.alias("n"), F.expr("r.key <=> n.key and r.version = n.version")).select("number", "text")
    spans = repeated_spans(numbered.select(F.col("number").alias("id"), "text"), PASSAGE_BYTES, plain_bytes)
    return (spans.join(numbers, F.col("id") == F.col("number"))
            .select(F.col("key").alias("_id"), F.col("version").alias("_version"), F.col("starts").alias("_starts"), F.col("ends").alias("_ends")))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated stretches of ``min_words`` words or more, and what was cut.

    Adds ``repeated`` (start and end in the original text of every line that has an
    earlier occurrence, in order), ``removed`` (what was cut: whole lines, and parts
    of others), ``passages`` (the same with neighbours joined), ``n_removed`` (pieces
    cut) and ``n_words_removed``; columns of these names are replaced.  Null and
    empty texts stay as they are.  Rows that repeat an id and a text are one
    document, so they keep their lines.  Rows without an id come first.  A table
    without repeats comes back unchanged.

    Parts of lines are found if they have ``PASSAGE_BYTES`` bytes, which
    every passage of fifty words has.
    """
    version = F.xxhash64(text)
    rows = docs.select(F.col(id_column).alias("key"), F.col(id_column).cast("string").alias("id"), version.alias("version"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType
    # ids travel as text, since pandas rounds large ones beside nulls
    units = saved(_digests(rows.drop("key")).withColumn("id", F.col("id").cast(kind)), "line-digests")
    place = F.struct("id", "version", "number")
    first = saved(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
                  .drop("last"), "repeated-digests")
    lines = (units.join(first, "digest").filter(place > F.col("first")).drop("digest", "first").distinct()
             .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_list(F.struct("number", "start", "end", "words", "paired")).alias("_lines")))
    some = lambda name: F.first(name, ignorenulls=True).alias(name)
    found = (lines.unionByName(_repeated_passages(rows.drop("id")), allowMissingColumns=True)
             .groupBy("_id", "_version").agg(some("_lines"), some("_starts"), some("_ends")))

    @F.pandas_udf(f"text string, removed array<{LINE}>, passages array<{LINE}>, words bigint")
    def cut(texts: pd.Series, lines: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        result = []
        for whole, some, *run in zip(texts, lines, starts, ends, strict=True):
            gone = [] if some is None else [(start, end) for start, end, _ in stretches(list(some), min_words)]
            runs = [] if run[0] is None else merged(*map(np.asarray, run))
            pieces, passages, words = to_cut(whole, gone, runs, min_words) if gone or runs else ([], [], 0)
            named = [[{"start": start, "end": end} for start, end in spans] for spans in (pieces, passages)]
            result.append((without_spans(whole, pieces) if pieces else whole, *named, words))
        return pd.DataFrame(result, columns=["text", "removed", "passages", "words"])

    whole = F.transform(F.filter("_lines", lambda line: ~line["paired"]), lambda line: F.struct(line["start"].alias("start"), line["end"].alias("end")))
    return (docs.join(found, docs[id_column].eqNullSafe(F.col("_id")) & (version == F.col("_version")), "left")
            .withColumn("_cut", cut(text, "_lines", "_starts", "_ends"))
            .withColumn(text, F.col("_cut.text")).withColumn("repeated", F.coalesce(F.array_sort(whole), F.array().cast(f"array<{LINE}>")))
            .withColumn("removed", F.col("_cut.removed")).withColumn("passages", F.col("_cut.passages"))
            .withColumn("n_removed", F.size("removed").cast("long")).withColumn("n_words_removed", F.col("_cut.words"))
            .drop("_id", "_version", "_lines", "_starts", "_ends", "_cut"))
