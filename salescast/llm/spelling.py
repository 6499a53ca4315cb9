"""Grouping the spelling variants of a vocabulary by walking a trie.

All words share a trie that is a table of edges.  A walk is a state (word,
position, node) that has left the word's own path once, by passing over one of
its letters or taking another letter instead, and must then follow the rest of
the word exactly.  All walks advance together by joins with the edges.  Edges
span 1, 2, 4, 8, ... letters, so a walk needs as many joins as its rest has
binary digits, not letters.  The longest go first, which ends most walks at
once.  A walk that ends on a word has found a neighbour at one edit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.storage import saved


#: Bytes of a text in Latin-1 as lower-case letters, and spaces for all that is no letter.
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 192 else 32 for code in range(256))


def latin_words(text: str) -> list[bytes]:
    """Runs of ``A-Z``, ``a-z`` and the letters from U+00C0 to U+00FF, as Latin-1, with ``A-Z`` in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, change: Callable[[str, list[bytes]], list[bytes]] | None = None,
                id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each of the ``latin_words`` stands in all documents.

    ``change(id, words)`` may replace a document's words before they are counted.
    Null texts have no words.  Each batch of documents is counted before anything
    is shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = Counter()
            for key, value in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                words = latin_words(value or "")
                total.update(change(key, words) if change else words)
            yield pd.DataFrame({"word": [word.decode("latin-1") for word in total], "n": list(total.values())}).astype(
                {"word": object, "n": "int64"})

    return (docs.select(F.col(id_column).cast("string"), text).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def trie_words(words: DataFrame) -> DataFrame:
    """Each ``word`` with ``shared``: how many of its first letters the word before it has too.

    Words are sorted, so a word adds to the trie what lies beyond these letters.
    The first word of a part counts as sharing none.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = ""
        for batch in batches:
            shared = []
            for word in batch["word"]:
                shared.append(len(commonprefix((before, word))))
                before = word
            yield batch.assign(shared=shared)

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = words.select("word").repartitionByRange(tasks, "word").sortWithinPartitions("word")
    return saved(ordered.mapInPandas(compare, "word string, shared int"), "trie-words")


def _node(word: str, length: Column) -> Column:
    """Name of the trie node that the first ``length`` letters of ``word`` lead to."""
    return F.xxhash64(F.substring(F.col(word), F.lit(1), length))


def _advanced(walks: DataFrame, trie: DataFrame, step: int, replace: bool = False) -> DataFrame:
    """``walks`` after the next ``step`` letters of their words, where the trie has them.

    With ``replace`` they take another letter before these instead of their own.
    """
    skip = int(replace)
    span = F.lit(skip + step)
    first = F.greatest(F.lit(0), F.col("shared") + 1 - span)  # edges that end before belong to an earlier word
    starts = (trie.filter(F.length("word") >= F.greatest(span, F.col("shared") + 1))
              .withColumn("at", F.explode(F.sequence(first, F.length("word") - span))))
    edges = starts.select(F.xxhash64(_node("word", F.col("at")), F.substring("word", F.col("at") + skip + 1, F.lit(step))).alias("edge"),
                          F.substring("word", F.col("at") + 1, F.lit(skip)).alias("letter"), _node("word", F.col("at") + span).alias("child"))
    asked = walks.select("word", "next", F.xxhash64("node", F.substring("word", F.col("next") + skip, F.lit(step))).alias("edge"))
    # of two replaced letters only the smaller is, the other word's walk finds the same pair
    other = F.col("letter") > F.substring("word", F.col("next"), F.lit(1)) if replace else F.lit(True)
    return asked.join(edges, "edge").filter(other).select("word", (F.col("next") + span).alias("next"), F.col("child").alias("node"))


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of ``words`` at exactly one edit, both ways round.

    An edit inserts, deletes or replaces one code point.
    """
    trie = trie_words(words)
    longest = trie.agg(F.max(F.length("word"))).first()[0] or 0
    rest = F.length("word") - F.col("next")
    on_path = trie.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("next")).withColumn("node", _node("word", F.col("next") - 1))
    walks = on_path.withColumn("next", F.col("next") + 1)  # the other way round, a letter passed over is an inserted one
    for bit in reversed(range(longest.bit_length())):
        step = 1 << bit
        due = (rest + 1).bitwiseAND(F.lit(step)) != 0
        leaving = on_path.filter((rest >= step) & (rest < 2 * step))
        walks = saved(walks.filter(~due).union(_advanced(walks.filter(due), trie, step))
                      .union(_advanced(leaving, trie, step, replace=True)), "trie-walks")
    walks = walks.union(_advanced(on_path.filter(rest == 0), trie, 0, replace=True))
    ends = words.select(F.col("word").alias("near"), F.xxhash64("word").alias("node"))
    # nodes are hashes; this keeps two that share one apart
    found = walks.join(ends, "node").filter((F.col("word") != F.col("near")) & (F.levenshtein("word", "near") == 1))
    pairs = found.select("word", "near")
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_forms(words: DataFrame, factor: float = 2) -> DataFrame:
    """Each word's usual spelling and the number of words near it.

    ``words`` has ``word`` and its count ``n``, no word twice.  ``form`` is the near word with
    the largest count (among equals the first by code points) if that is at least
    ``factor`` times the word's own, else null.  ``root`` follows the forms to the
    last; ``form_n`` is the form's count and ``n_near`` counts near words.  An
    empty table gives no rows.
    """
    words = saved(words.select("word", "n"), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    chosen = (near_words(words).join(counts, "near").groupBy("word")
              .agg(best.alias("best"), F.count("*").alias("n_near")))
    usual = F.coalesce(-F.col("best.order") >= factor * F.col("n"), F.lit(False))
    forms = saved(words.join(chosen, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    # every round doubles how far a word looks ahead
    ahead = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = saved(ahead.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        if ahead.filter("beyond is not null").isEmpty():
            break
        ahead = ahead.drop("beyond")
    return (forms.join(ahead.drop("beyond"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
