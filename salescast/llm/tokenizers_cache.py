"""Exact token ids at dictionary speed: each distinct word is encoded once.

Byte-pair encoding works inside the pieces that a tokenizer's split pattern
cuts a text into.  Where a text can be cut without changing those pieces, the
ids of the text are the ids of the parts in order, so a part that was seen
before needs a dictionary look-up only.  The functions here say where such
cuts are safe; everything else is encoded whole by the library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

#: Texts in each of the two generations of a cache, about 50 MB.
CACHE_PARTS = 300_000
#: Longer parts are unlikely to come again and would fill the cache.
CACHE_CHARS = 48
#: Characters of the texts whose words are told apart at once.
BLOCK_CHARS = 1 << 24

#: A space between two white-space characters, or a second one at the end:
#: the split pattern takes such a run as one piece, so no cut there is safe.
_SPACE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")
#: Python counts these as white space, the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Latin letters, and what follows them from an ASCII mark on: another piece always.
_WORD = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-/:-@\[-^`{-~\n].*)?\Z", re.DOTALL)
#: What such a word may consist of.
_LETTERS = [" ", *filter(_WORD.match, map(chr, range(0x250)))]


def load_tokenizer(path: str) -> Any:
    """The tokenizer of a ``.json`` file, loaded once per Python worker.

    It is kept with the tokenizer library, since this module's code travels
    with each task and starts anew there.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    import tokenizers

    loaded = vars(tokenizers).setdefault("_loaded_files", {})
    if path not in loaded:
        loaded[path] = tokenizers.Tokenizer.from_file(path)
    return loaded[path]


def spaced_parts(text: str) -> list[str] | None:
    """``text`` cut before each space, or None where a run of spaces forbids it.

    For byte-level tokenizers that attach one leading space to a word.
    """
    if _SPACE_RUN.search(text):
        return None
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


def bare_words(text: str) -> list[str] | None:
    """The white-space separated words, or None where the two notions of white
    space differ.  For tokenizers that drop white space."""
    return None if _SEPARATORS.search(text) else text.split()


class Remembered(dict[str, bytes]):
    """Results of ``compute`` by text, worked out when first asked for.

    A full cache becomes the older generation, from which texts that come again
    are taken over.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, text: str) -> bytes:
        value = self.older.pop(text, None)
        if value is None:
            value = self.compute(text)
        if len(text) <= CACHE_CHARS:
            if len(self) >= CACHE_PARTS:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class PartCache:
    """Ids of texts, put together from the ids of their parts.

    ``cut`` gives the parts of a text, or None where it must stay whole.  Ids
    are little-endian unsigned 32-bit, so four bytes each.
    """

    def __init__(self, path: str, cut: Callable[[str], list[str] | None]) -> None:
        self.tokenizer, self.cut = load_tokenizer(path), cut
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str if normalizer else str
        split, self._merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        # Latin letters are normalised one by one, so that step is a table.
        self.letters = {ord(letter): "".join(piece for piece, _ in split(normal(letter))) for letter in _LETTERS}
        self.parts, self.words, self.others = map(Remembered, (self._part, self._word, self._whole))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, normalised: str) -> bytes:
        """Ids of a normalised word by the library's own last step."""
        return array("I", [token.id for token in self._merge(normalised)]).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a part.  A word has the same ids in any case and before any
        mark that normalise alike, so it is looked up without them."""
        if part.isascii() and part.isalpha():
            return self.words[part.translate(self.letters)]
        match = _WORD.match(part)
        if not match:
            return self.others[part]
        word, rest = match.groups()
        ids = self.words[word.translate(self.letters)]
        return ids + self.others[rest] if rest else ids

    def __call__(self, text: str) -> list[bytes]:
        """The ids of the text's parts, in order."""
        parts = self.cut(text)
        return [self._whole(text)] if parts is None else [*map(self.parts.__getitem__, parts)]


class WordCache(PartCache):
    """The same for tokenizers that drop white space, also for many texts at once."""

    def __init__(self, path: str) -> None:
        super().__init__(path, bare_words)

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids = [*map(self._part, coded.dictionary.to_numpy(zero_copy_only=False).tolist())]
        codes = coded.indices.to_numpy()
        for start, end in pairwise(words.offsets.to_pylist()):
            yield b"".join([*map(ids.__getitem__, codes[start:end].tolist())])

    def each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order.  A word that occurs often in a block
        of texts is looked up once."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._block(block)
                block, chars = [], 0
        yield from self._block(block)
