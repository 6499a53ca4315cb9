"""Harmonic packing of tokenised documents into fixed-length sequences.

Lengths fall into reciprocal-capacity classes: a document longer than 1/(k+1)
and at most 1/k of a sequence is in class k, and k documents of a class share a
sequence.  So documents stay whole; the room that such a sequence has left,
less than 1/(k+1) of it, takes one piece cut from the next document that is long
enough.  Documents longer than a sequence fill sequences of their own first.

No cut leaves a piece shorter than 1/64 of a sequence, so the token that ends a
document stays with the text before it.  Every task fills its own sequences, so
nothing is shuffled; its last one may stay partly empty.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice
from typing import Any, NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salescast.llm.tokenizers_cache import WordCache

PIECES = ("{id} {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")
#: Characters that are tokenised at once; longer texts are cut at white space.
SLICE_CHARS = 1 << 20
#: Pieces handed to Spark at once.
BATCH_PIECES = 4_000
#: Classes of documents by length; the last one takes all shorter ones.
CLASSES = 64
#: Sequences that wait for a piece of the right length before any piece will do.
MAX_ROOMY = 8
#: Bytes of an id.
ID_BYTES = 4


def text_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in order, cut at a space or line break at or after each ``size``."""
    start = 0
    while len(text) - start > size:
        ends = [at for at in (text.find(mark, start + size) for mark in " \n") if at >= 0]
        if not ends:
            break
        yield text[start:min(ends)]
        start = min(ends)
    yield text[start:]


class Piece(NamedTuple):
    """Consecutive ids of a document."""

    key: Any
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        at = ID_BYTES * length
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


class HarmonicBins:
    """The open sequences of one task; ``placed`` gathers the rows of full ones."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.shortest = max(1, capacity // CLASSES)
        self.waiting: dict[int, list[Piece]] = {}
        self.roomy: list[list[Piece]] = []
        self.placed: list[tuple] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.placed.append((piece.key, piece.start, piece.length, piece.ids, piece.doc_tokens, self.next_id, offset))
            offset += piece.length
        self.next_id += 1

    def _room(self, pieces: list[Piece]) -> int:
        return self.capacity - sum(piece.length for piece in pieces)

    def _fitting(self, length: int, room: int) -> int:
        """How many of ``length`` ids go into ``room`` so that no part gets too short; 0 if none."""
        if length <= room:
            return length
        most = min(room, length - self.shortest)
        return most if most >= self.shortest else 0

    def add(self, document: Piece) -> None:
        """Takes a whole document."""
        while document.length > self.capacity:
            full, document = document.cut(self._fitting(document.length, self.capacity))
            self._sort_in(full)
        for at, pieces in enumerate(self.roomy):
            room = self._room(pieces)
            exact = document.length == room or document.length >= room + self.shortest
            if exact or len(self.roomy) > MAX_ROOMY and self._fitting(document.length, room):
                del self.roomy[at]
                filler, document = document.cut(self._fitting(document.length, room))
                self._settle([*pieces, filler])
                break
        if document.ids:
            self._sort_in(document)

    def _sort_in(self, piece: Piece) -> None:
        share = min(self.capacity // piece.length, CLASSES)
        pieces = self.waiting.setdefault(share, [])
        pieces.append(piece)
        if len(pieces) == share:
            self._settle(self.waiting.pop(share))

    def _settle(self, pieces: list[Piece]) -> None:
        if self._room(pieces) < self.shortest:
            self._close(pieces)
        else:
            self.roomy.append(pieces)

    def finish(self) -> None:
        """Fills sequences with what is left, one after the other, short pieces first."""
        left = [piece for pieces in [*self.waiting.values(), *self.roomy] for piece in pieces]
        self.waiting, self.roomy = {}, []
        pieces: list[Piece] = []
        for piece in sorted(left, key=lambda piece: piece.length):
            while piece.ids:
                fitting = self._fitting(piece.length, self._room(pieces))
                if fitting:
                    part, piece = piece.cut(fitting)
                    pieces.append(part)
                if piece.ids:
                    self._close(pieces)
                    pieces = []
        if pieces:
            self._close(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, each with its place in a training sequence.

    A document is the ids of its text followed by ``end_id``; a null or empty
    text is ``end_id`` alone.  Per piece: the document's id, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Repeated
    rows are packed each.  Documents that follow each other in a partition of
    ``docs`` come close to each other in the sequences.  Other columns of
    ``docs`` are not read.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    columns = [name.split()[0] for name in PIECES.split(", ")][1:]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordCache(tokenizer_file)
        end = array("I", [end_id]).tobytes()
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 40)

        def table() -> pd.DataFrame:
            frame = pd.DataFrame(bins.placed, columns=[id_column, *columns])
            bins.placed.clear()
            return frame

        for batch in batches:
            texts = [text_value or "" for text_value in batch.iloc[:, 1]]
            slice_ids = words.each(piece for text_value in texts for piece in text_slices(text_value))
            for key, text_value in zip(batch.iloc[:, 0], texts, strict=True):
                slices = sum(1 for _ in text_slices(text_value))
                ids = b"".join([*islice(slice_ids, slices), end])
                bins.add(Piece(key, 0, ids, len(ids) // ID_BYTES))
                if len(bins.placed) >= BATCH_PIECES:
                    yield table()
        bins.finish()
        yield table()

    schema = PIECES.format(id=f"`{id_column}`", id_type=docs.schema[id_column].dataType.simpleString())
    return docs.select(id_column, text).mapInPandas(pack, schema)
