"""SimHash near-duplicates, found by covering the fingerprints with anchors.

A fingerprint has 64 bits in three segments.  Two fingerprints that differ in
at most four bits differ in at most one bit of some segment.  The codewords of
the binary Golay code are the anchors of a segment: every 23-bit word has
exactly one anchor within three bits.  A fingerprint lives at that anchor and
visits every anchor within four bits, three for the covering radius and one
for the difference.  Whatever is close enough therefore meets at an anchor,
and only there fingerprints are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import connected_components, merge_links
from salescast.llm.storage import content_keyed, saved

#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: The most differing bits for which one segment differs in one bit at most.
MAX_BITS = 4
#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Rows of one group of anchors, on average, and pairs compared at once.
GROUP_ROWS, COMPARED_PAIRS = 100_000, 1 << 21
#: Anchors of all segments, and those that a fingerprint meets on average.
ANCHORS, MEETINGS = len(SEGMENTS) * 4096, 16


def simhash_bytes(text: bytes, shingle: int) -> int:
    """Fingerprint of lower-cased UTF-8 text; bit k is set if most shingles' XXH64 have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle, 0)
    ones, size = np.zeros(64, np.int64), last + 1
    for at in range(0, size, COUNTED):
        spans = zip(starts[at:min(at + COUNTED, size)].tolist(), ends[min(shingle, len(words)) - 1 + at:][:COUNTED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], 42) for start, end in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > size, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit fingerprint of word shingles as a signed long; no words give zero.

    Words are runs without ASCII white space, A-Z are lower-cased, repeated
    shingles count each time, and a text with fewer words is one shingle.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash_bytes(text.encode(), shingle) for text in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def error_patterns() -> np.ndarray:
    """By syndrome: what to flip in a word to reach its anchors, nearest first, -1 for none."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << bit for bit in bits) for bits in itertools.combinations(range(23), weight)], dtype=np.int64)
        for syndrome, pattern in zip(_syndrome(patterns).tolist(), patterns.tolist(), strict=True):
            found[syndrome].append(pattern)
    width = max(map(len, found))
    return np.array([patterns + [-1] * (width - len(patterns)) for patterns in found], dtype=np.int64)


def _at_anchors(prints: DataFrame, groups: int, blocks: int) -> DataFrame:
    """A row for each fingerprint and anchor: ``part``, ``anchor``, ``home``, ``fingerprint``.

    A part holds one block of the residents of some anchors, and all visitors.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = error_patterns()
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for number, (first, width) in enumerate(SEGMENTS):
                words = values >> first & (1 << width) - 1
                flips = patterns[_syndrome(words)]
                row, column = np.nonzero(flips >= 0)
                anchors = words[row] ^ flips[row, column] | number << 23
                for block in range(blocks):
                    yield pd.DataFrame({"part": anchors % groups * blocks + block, "anchor": anchors,
                                        "home": (column == 0) & (values[row] % blocks == block),
                                        "fingerprint": values[row]})

    return prints.select("fingerprint").mapInPandas(place, "part long, anchor long, home boolean, fingerprint long")


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    The links of a part form stars, not all pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("anchor")
        values, place = np.unique(part["fingerprint"].to_numpy(), return_inverse=True)
        home, parent = part["home"].to_numpy(), np.arange(len(values))
        edges = np.flatnonzero(np.diff(part["anchor"].to_numpy(), prepend=-1, append=-1))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            residents, everyone = place[start:end][home[start:end]], place[start:end]
            step = max(1, COMPARED_PAIRS // len(everyone))
            for at in range(0, len(residents) if len(everyone) > 1 else 0, step):
                some = residents[at:at + step]
                differing = np.bitwise_count((values[some][:, None] ^ values[everyone]).view(np.uint64))
                row, column = np.nonzero(differing <= max_bits)
                if len(row) > len(some):  # more than each with itself
                    parent = merge_links(parent, some[row], everyone[column])
        linked = parent != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[parent[linked]]})

    rows = MEETINGS * prints.count()
    groups, blocks = min(ANCHORS, 1 + rows // GROUP_ROWS), 1 + rows // (ANCHORS * GROUP_ROWS)
    return _at_anchors(prints, groups, blocks).groupBy("part").applyInPandas(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable by links.  Null
    counts as the empty text, whose fingerprint is zero and links like any
    other.  Repeated rows belong together.  Equal fingerprints are compared
    once.  Other columns of ``docs`` are not read.
    """
    marked = saved(docs.select(id_column, simhash(F.col(text), shingle).alias("fingerprint")), "simhashes")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-simhashes")
    found = connected_components(close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest id.

    Null counts as the empty text; such rows form a group.  Of repeated rows
    one stays; unlike texts under one id all do.  A row without an id stays
    only if its group has no id.
    """
    rows, row = content_keyed(docs)
    key = F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    groups = near_copy_groups(rows.select(key.alias("key"), F.col(text).alias("text")), shingle, max_bits, "key", "text")
    kept = groups.filter("key = component_id").select(F.col("key")["row"].alias(row)).distinct()
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)
