"""Removal of byte strings that occur earlier, by a sampled suffix array.

A string of ``length`` bytes that occurs twice is found by sorting suffixes.
Sorting all of them would move each byte a hundred times, so only some suffixes
are sorted: in every string of that length the position whose 24 bytes have the
smallest hash is its anchor.  Equal strings have their anchors at the same
place, so no repeat is lost, and an anchor serves some thirty strings at once.

1. Suffixes at anchors are dealt to tasks by ranges of their leading bytes,
   with splitters from a sample, and sorted there.  Neighbours that agree in
   everything their strings cover are repeats as a whole.  Leading bytes that
   fill several ranges are dealt to these by the text that follows.
2. Of the others, those that share their leading 24 bytes with another suffix
   are sent with the text around them, and their strings are compared one by
   one.  Where very many share them, the hashes of the strings are sent instead.
3. The repeats found by both steps are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.storage import saved

#: Bytes that are hashed to choose an anchor.
GRAM = 24
#: Bytes of text for each range of suffixes, and documents in the sample for the splitters.
RANGE_BYTES, SAMPLED_DOCS, SAMPLED_CHARS = 8 << 20, 1_000, 20_000
#: Bytes of text searched at once, and rows of text compared at once.
SEARCHED_BYTES, COMPARED_ROWS = 1 << 19, 8_192
#: Bytes of text around suffixes in one task, and rows of it that leave a task at once.
AROUND_BYTES, SENT_ROWS = 4 << 20, 30_000
#: Suffixes that leave a task at once.
SENT_SUFFIXES = 200_000
#: Bytes in a row of a shuffle; Java's heap fills up with rows of half a megabyte and more.
ROW_BYTES = 128 << 10
#: Suffixes that share their leading bytes in one task; the strings of more are dealt to several.
SHARED_SUFFIXES = 50_000
#: Odd, so it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Anchors(NamedTuple):
    """Anchors of a text: where they are, and what they serve.

    ``key`` orders suffixes by five leading bytes and a hash of the first 24;
    ``before`` and ``after`` are the distances from the anchor back to the
    first and the last string that it serves; ``print`` identifies the text of
    all of them.
    """

    at: np.ndarray
    key: np.ndarray
    before: np.ndarray
    after: np.ndarray
    print: np.ndarray


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return values ^ values >> np.uint64(32)


def find_anchors(data: bytes, length: int) -> Anchors:
    """Anchors of all strings of ``length`` bytes in ``data`` (below 16 MB)."""
    strings = len(data) - length + 1
    if strings <= 0:
        return Anchors(*[np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64, np.uint64)])
    words = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):  # the eight bytes from each position on
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    hashes = _mixed(_mixed(_mixed(words[:-16]) + words[8:-8]) + words[16:])
    # the place in the low bits makes the leftmost of equal hashes the smallest
    lowest = hashes & ~np.uint64((1 << 24) - 1) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, length - GRAM + 1
    while 2 * width <= window:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:strings], lowest[window - width:][:strings])
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    last = np.concatenate([first[1:], [strings]]) - 1
    at = (lowest[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
    # the hash of any stretch follows from sums of hashed words times powers
    powers = np.full(len(words), BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words) * powers)])
    stretch = (sums[last + length - 7] - sums[first]) * powers[len(words) - 1 - first]
    stretch = _mixed(stretch * _shift(len(words))) + (at - first).astype(np.uint64) * BASE + (at - last).astype(np.uint64)
    key = words[at] & ~np.uint64((1 << 24) - 1) | hashes[at] >> np.uint64(40)
    return Anchors(at, key, at - first, at - last, _mixed(stretch))


def _shift(size: int) -> np.uint64:
    """What makes a stretch hash independent of the size of its text."""
    return np.uint64(pow(int(BASE), -(size - 1), 1 << 64))


def anchors_in_pieces(data: bytes, length: int) -> Iterator[Anchors]:
    """The anchors of a text of any size, searched piece by piece.

    Pieces overlap by a string less one byte, so every string lies in one.
    """
    for start in range(0, max(len(data) - length + 1, 0), SEARCHED_BYTES):
        found = find_anchors(data[start:start + SEARCHED_BYTES + length - 1], length)
        yield found._replace(at=found.at + start)


def _batches_of(columns: dict[str, np.ndarray], part: np.ndarray) -> pd.DataFrame:
    """Each part's values as bytes, in rows of at most ``ROW_BYTES``."""
    order = np.argsort(part, kind="stable")
    most = ROW_BYTES // (sum(values.nbytes for values in columns.values()) // len(part))
    starts = np.union1d(np.flatnonzero(_changed(part[order])), np.arange(0, len(part), most))
    ends = [*starts[1:], len(part)]
    table = {name: [values[order[start:end]].tobytes() for start, end in zip(starts, ends, strict=True)]
             for name, values in columns.items()}
    return pd.DataFrame({"part": part[order[starts]].astype(np.int64)} | table)


def _changed(values: np.ndarray) -> np.ndarray:
    """Whether a value differs from the one before; the first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _column(group: pd.DataFrame, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(group[name]), kind)


def utf8(text: str) -> bytes:
    """The bytes that are compared, unless a caller has others in mind."""
    return text.encode()


def splitters(docs: DataFrame, length: int, encode: Callable[[str], bytes] = utf8) -> np.ndarray:
    """Keys that cut the suffixes into ranges of about equal size.

    A key that fills several ranges comes several times.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")).first()
    ranges = -(-(size["bytes"] or 0) // RANGE_BYTES)
    if ranges <= 1:
        return np.zeros(0, np.uint64)
    every = max(1, size["rows"] // SAMPLED_DOCS)
    sample = docs.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select(F.left("text", F.lit(SAMPLED_CHARS)))
    keys = [found.key for (text,) in sample.limit(4 * SAMPLED_DOCS).collect() for found in anchors_in_pieces(encode(text or ""), length)]
    keys = np.sort(np.concatenate([*keys, np.zeros(1, np.uint64)]))
    return keys[np.arange(1, ranges) * len(keys) // ranges]


def ranges_of(bounds: np.ndarray, key: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Each suffix's range; equal texts share one, and a key has as many as it has splitters."""
    last = np.searchsorted(bounds, key, side="right")
    several = np.maximum(last - np.searchsorted(bounds, key), 1)
    return last - (prints % several.astype(np.uint64)).astype(np.int64)


def _copies(ids: np.ndarray, at: np.ndarray, key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of suffixes by text and place, and which of them then begin a text or repeat one."""
    order = np.lexsort((at, ids, prints, key))
    ids, at = ids[order], at[order]
    first = _changed(key[order]) | _changed(prints[order])
    leader = np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
    return order, first, (ids != ids[leader]) | (at != at[leader])


def _sorted_suffixes(docs: DataFrame, length: int, encode: Callable[[str], bytes]) -> DataFrame:
    """Step 1: repeats as a whole (``shares`` null) and suffixes that need a closer look.

    ``id``, ``at``, ``before``, ``after``, ``key`` and ``shares``, the number
    of different suffixes with the same leading bytes, or 0 if these fill
    several ranges.
    """
    bounds = splitters(docs, length, encode)
    several = np.unique(bounds[1:][bounds[1:] == bounds[:-1]])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, at, key = _column(group, "ids", "i8"), _column(group, "at", "u4"), _column(group, "key", "u8")
        before, after = _column(group, "before", "u1"), _column(group, "after", "u1")
        if group["part"].iloc[0] > len(bounds):
            order, repeat = np.arange(len(ids)), np.ones(len(ids), bool)
            told, shares = repeat, np.zeros(len(ids), np.int64)
        else:
            order, first, repeat = _copies(ids, at, key, _column(group, "print", "u8"))
            number = np.cumsum(_changed(key[order])) - 1
            shares = np.bincount(number, weights=first)[number].astype(np.int64)
            shares[np.isin(key[order], several)] = 0
            told = repeat | first & (shares != 1)
        rows = order[told]
        return pd.DataFrame({"id": ids[rows], "at": at[rows].astype(np.int64), "before": before[rows].astype(np.int32),
                             "after": after[rows].astype(np.int32), "key": key[rows].view(np.int64),
                             "shares": pd.Series(shares[told]).mask(repeat[told]).astype("Int64")})

    return (_dealt_suffixes(docs, bounds, length, encode).groupBy("part")
            .applyInPandas(compare, "id long, at long, before int, after int, key long, shares long"))


def _dealt_suffixes(docs: DataFrame, bounds: np.ndarray, length: int, encode: Callable[[str], bytes]) -> DataFrame:
    """The suffixes at anchors by range, many in a row.

    Those that repeat one sent with them need no range.  They go to parts
    above all ranges, so a passage with very many copies crowds none.
    """
    def deal(ids: list, found: list) -> pd.DataFrame:
        ids, (at, key, before, after, prints) = np.concatenate(ids), (np.concatenate(column) for column in zip(*found, strict=True))
        part = ranges_of(bounds, key, prints)
        order, _, repeat = _copies(ids, at, key, prints)
        known = order[repeat]
        part[known] = len(bounds) + 1 + ids[known] % (len(bounds) + 1)
        return _batches_of({"ids": ids, "at": at.astype(np.uint32), "key": key, "print": prints,
                            "before": before.astype(np.uint8), "after": after.astype(np.uint8)}, part)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, suffixes = [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"], strict=True):
                for piece in anchors_in_pieces(encode(text or ""), length):
                    ids.append(np.full(len(piece.at), key, np.int64))
                    found.append(piece)
                    suffixes += len(piece.at)
                    if suffixes >= SENT_SUFFIXES:
                        yield deal(ids, found)
                        ids, found, suffixes = [], [], 0
        if found:
            yield deal(ids, found)

    return docs.mapInPandas(place, "part long, ids binary, at binary, key binary, print binary, before binary, after binary")


def _texts_around(text: bytes, marks: np.ndarray, length: int) -> np.ndarray:
    """A row per mark with the bytes of its strings, the anchor always in the same column."""
    reach, data = length - GRAM, np.frombuffer(text, np.uint8)
    table = np.zeros((len(marks), reach + length), np.uint8)
    for row, (at, before, after) in enumerate(marks[:, :3].tolist()):
        table[row, reach - before:reach - after + length] = data[at - before:at - after + length]
    return table


def _string_hashes(around: np.ndarray, key: np.ndarray, length: int) -> np.ndarray:
    """By row and first column: hash of the string that starts there, its place and ``key``."""
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(around.shape[1] - 1, BASE)]))
    sums = np.zeros((len(around), around.shape[1] + 1), np.uint64)
    np.cumsum((around + np.uint64(1)) * powers, axis=1, out=sums[:, 1:])
    places = np.arange(around.shape[1] - length + 1, dtype=np.uint64) * _MIX
    return _mixed(_mixed(sums[:, length:] - sums[:, :-length]) + _mixed(key)[:, None] + places)


def _served(before: np.ndarray, after: np.ndarray, reach: int) -> np.ndarray:
    """By row and first column: whether the row's anchor serves the string."""
    back = np.arange(reach, -1, -1)
    return (back <= before[:, None]) & (back >= after[:, None])


def _shared_strings(docs: DataFrame, suffixes: DataFrame, length: int, encode: Callable[[str], bytes]) -> DataFrame:
    """Step 2: ``id``, ``start``, ``end`` of repeats among suffixes with common leading bytes."""
    reach = length - GRAM
    shared = suffixes.filter("shares is not null")
    # few keys fill several ranges; each of their texts has one row here
    several = shared.filter("shares = 0").groupBy("key").agg(F.count("*").alias("texts"))
    shared = (shared.join(F.broadcast(several), "key", "left")
              .withColumn("shares", F.coalesce("texts", "shares")).filter("shares > 1"))
    sent = F.when(F.col("shares") > SHARED_SUFFIXES, (F.col("before") - F.col("after") + 1) * 22).otherwise(reach + length + 22)
    parts = (shared.agg(F.sum(sent)).first()[0] or 0) // AROUND_BYTES + 1
    fields = ("at", "before", "after", "key", "shares")
    marks = (shared.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("marks"))
             .select("id", *(F.col(f"marks.{field}").alias(field) for field in fields)))

    def rows_of(ids: np.ndarray, at: np.ndarray, key: np.ndarray, before: np.ndarray, after: np.ndarray, around: np.ndarray) -> pd.DataFrame:
        return _batches_of({"ids": ids, "at": at.astype(np.uint32), "key": key, "before": before.astype(np.uint8),
                            "after": after.astype(np.uint8), "around": around}, _mixed(key) % np.uint64(parts))

    def deal(ids: list, marked: list, tables: list) -> Iterator[pd.DataFrame]:
        ids, (at, before, after, key, shares), around = np.concatenate(ids), np.concatenate(marked).T, np.concatenate(tables)
        key, crowded = key.astype(np.uint64), np.flatnonzero(shares > SHARED_SUFFIXES)
        if len(crowded) < len(ids):
            alone = shares <= SHARED_SUFFIXES
            yield rows_of(ids[alone], at[alone], key[alone], before[alone], after[alone], around[alone]).assign(hashed=False)
        for start in range(0, len(crowded), COMPARED_ROWS):
            some = crowded[start:start + COMPARED_ROWS]
            row, column = np.nonzero(_served(before[some], after[some], reach))
            hashes, back = _string_hashes(around[some], key[some], length)[row, column], reach - column
            yield rows_of(ids[some][row], at[some][row], hashes, back, back, np.zeros((len(row), 0), np.uint8)).assign(hashed=True)

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = ([], [], []), 0
        for batch in batches:
            for key, text, *found in batch.itertuples(index=False):
                marks = np.stack(found, axis=1).astype(np.int64)
                for part, value in zip(waiting, (np.full(len(marks), key, np.int64), marks,
                                                 _texts_around(encode(text), marks, length)), strict=True):
                    part.append(value)
                rows += len(marks)
                if rows >= SENT_ROWS:
                    yield from deal(*waiting)
                    waiting, rows = ([], [], []), 0
        if rows:
            yield from deal(*waiting)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("hashed", kind="stable")
        ids, at, key = _column(group, "ids", "i8"), _column(group, "at", "u4").astype(np.int64), _column(group, "key", "u8")
        before, after = _column(group, "before", "u1"), _column(group, "after", "u1")
        around = _column(group, "around", "u1").reshape(-1, reach + length)
        order, rank = np.lexsort((at, ids)), np.empty(len(ids), np.uint32)
        rank[order] = np.arange(len(ids))
        with_text = order[order < len(around)]
        strings = [(key[len(around):], rank[len(around):], reach - before[len(around):])]
        for start in range(0, len(with_text), COMPARED_ROWS):
            some = with_text[start:start + COMPARED_ROWS]
            row, column = np.nonzero(_served(before[some], after[some], reach))
            strings.append((_string_hashes(around[some], key[some], length)[row, column], rank[some][row], column.astype(np.uint8)))
        hashes, row, column = (np.concatenate(part) for part in zip(*strings, strict=True))
        # equal strings side by side, the earliest first
        ranked = np.lexsort((row, hashes)) if len(around) < len(ids) else np.argsort(hashes, kind="stable")
        row, column, first = order[row[ranked]], column[ranked], _changed(hashes[ranked])
        leader = row[np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))]
        again = (ids[row] != ids[leader]) | (at[row] != at[leader])
        ids, starts = ids[row[again]], at[row[again]] - reach + column[again]
        ranked = np.lexsort((starts, ids))
        ids, starts = ids[ranked], starts[ranked]
        new = _changed(ids)
        new[1:] |= starts[1:] > starts[:-1] + length
        last = np.append(new[1:], True)[:len(ids)]
        return pd.DataFrame({"id": ids[new], "start": starts[new], "end": starts[last] + length})

    columns = ", ".join(f"{name} binary" for name in ("ids", "at", "key", "before", "after", "around"))
    around = docs.join(marks, "id").select("id", "text", *fields).mapInPandas(surround, f"part long, {columns}, hashed boolean")
    return around.groupBy("part").applyInPandas(compare, "id long, start long, end long")


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs that the spans cover together, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reached[:-1]])
    return list(zip(starts[new].tolist(), reached[np.concatenate([new[1:], [True]])].tolist(), strict=True))


def repeated_spans(rows: DataFrame, length: int, encode: Callable[[str], bytes] = utf8) -> DataFrame:
    """Where each text of ``rows`` (``id``, ``text``) repeats earlier bytes.

    ``id``, ``starts`` and ``ends`` of spans that may overlap, for texts with
    repeats only.  ``encode`` turns a text into the bytes that count.
    """
    if not GRAM + 1 <= length <= 255:
        raise ValueError(f"length must lie between {GRAM + 1} and 255")
    suffixes = saved(_sorted_suffixes(rows, length, encode), "repeated-suffixes")
    shared = saved(_shared_strings(rows, suffixes, length, encode), "shared-strings")
    whole = suffixes.filter("shares is null").select("id", (F.col("at") - F.col("before")).alias("start"),
                                                     (F.col("at") - F.col("after") + length).alias("end"))
    return whole.union(shared).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes``, ``removed`` and ``kept``.

    Removes each byte that a string of ``length`` bytes covers which also
    starts earlier, in a document with a smaller id or further left in the same
    one.  Strings are judged on the input and never cross documents.
    ``removed`` lists start and end of the maximal removed runs in bytes;
    ``kept`` holds the remaining bytes, which may cut a character.  Null counts
    as the empty text.  Ids are integers; rows that repeat an id must repeat
    its text and are one document.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(rows, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = []
            for key, value, starts, ends in batch.itertuples(index=False):
                data = utf8(value or "")
                runs = merged(np.asarray(starts), np.asarray(ends)) if starts is not None else []
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept = b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True))
                result.append((key, len(data), [{"start": start, "end": end} for start, end in runs], kept))
            yield pd.DataFrame(result, columns=["id", "n_bytes", "removed", "kept"])

    return (rows.join(spans, "id", "left").select("id", "text", "starts", "ends")
            .mapInPandas(cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_column))

