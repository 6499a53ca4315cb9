"""Token counts of whole texts, huge ones by overlapping chunks.

A text of up to ``chunk_chars`` characters is encoded in one go.  A longer one
is encoded in chunks that overlap; two neighbours are spliced at a position in
their overlap that both encodings have as a token boundary and that is stable,
which means that a word ends and white space begins there.  The split pattern
of a byte-level tokenizer never joins the end of a word to the white space
after it, so left of such a position the first chunk and right of it the
second chunk have exactly the tokens of the whole text.  If an overlap holds
no such position, it is widened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.tokenizers_cache import PartCache, load_tokenizer, spaced_parts

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


def _splice_point(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
    """The last stable boundary that both encodings have inside ``(start, end)``."""
    for at in np.intersect1d(left[left > start], right[right < end])[::-1].tolist():
        if text[at] in " \t\r\n" and not text[at - 1].isspace():
            return at
    return None


def count_by_chunks(text: str, token_starts: Callable[[str], list[int]], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``; never encodes more than it must at once.

    ``token_starts`` gives the character offset at which each token of a text
    starts.  A stretch without white space that is longer than a chunk makes
    that chunk grow until it ends.
    """
    def encode(start: int, end: int) -> np.ndarray:
        return np.asarray(token_starts(text[start:end]), dtype=np.int64) + start

    start, end, counted_to, total = 0, min(chunk, len(text)), 0, 0
    current = encode(start, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None and end - width > max(start, counted_to):
            next_start = end - width
            next_end = min(next_start + max(chunk, 2 * width), len(text))
            following = encode(next_start, next_end)
            splice = _splice_point(text, current, following, next_start, end)
            width *= 4
        if splice is None:
            end = min(end + (end - start), len(text))
            current = encode(start, end)
            continue
        total += int(np.count_nonzero((current >= counted_to) & (current < splice)))
        start, end, counted_to, current = next_start, next_end, splice, following
    return total + int(np.count_nonzero(current >= counted_to))


def token_count(text: Column, tokenizer_file: str, chunk: int = CHUNK_CHARS,
                overlap: int = OVERLAP_CHARS) -> Column:
    """Number of ids the tokenizer gives for the whole text, without added
    begin or end ids; null counts as the empty text and gives 0."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(tokenizer_file)
        ids_of = PartCache(tokenizer_file, spaced_parts)

        def starts(piece: str) -> list[int]:
            return [start for start, _ in tokenizer.encode(piece, add_special_tokens=False).offsets]

        for texts in batches:
            yield pd.Series([sum(map(len, ids_of(text))) // 4 if len(text) <= chunk
                             else count_by_chunks(text, starts, chunk, overlap) for text in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Columns of these names are replaced.  Null and empty texts have 0 bytes
    and 0 tokens; repeated rows are counted each; an empty table stays empty.
    """
    return (docs.withColumn("n_tokens", token_count(F.col(text), tokenizer_file))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
