"""Toxicity by a classifier chain.

The categories are predicted one after the other by linear models over the
words of a text and their beginnings.  Each model also sees the probabilities
of the categories before it.  In training these come from models that did not
see the text (out-of-fold), as they will when the chain meets new texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The training sample: at most so many labelled texts.
TRAINING_ROWS = 8_000
FOLDS = 3
#: Features of one model, and the positive texts that each must occur in.
FEATURES, LEAST_TEXTS = 600, 4
#: Lengths of word beginnings; they catch inflected and compound forms.
PREFIXES = (4, 5, 6)
#: Weight of the L1 penalty, chosen by held-out texts, and steps of the descent.
PENALTY, STEPS = 1e-5, 600
_WORD = re.compile(r"\w+")


def distinct_words(text: str) -> tuple[set[str], str]:
    """Distinct lower-case words, and a mark that tells how repetitive the text is."""
    words = _WORD.findall(text.lower())
    distinct = set(words)
    return distinct, f"#repeats{10 * len(distinct) // max(len(words), 1)}" if len(words) > 20 else "#short"


def with_beginnings(distinct: set[str], mark: str) -> set[str]:
    """Features of a text: its words, their beginnings (marked ``*``) and its mark."""
    found = {mark, *distinct}
    for size in PREFIXES:
        found |= {word[:size] + "*" for word in distinct if len(word) > size}
    return found


def features(text: str) -> set[str]:
    return with_beginnings(*distinct_words(text))


def condensed(text: Column) -> Column:
    """What training needs of a text, however long: its mark and distinct words."""

    @F.pandas_udf("string")
    def condense(texts: pd.Series) -> pd.Series:
        found = map(distinct_words, texts)
        return pd.Series([" ".join([mark, *sorted(words)]) for words, mark in found], dtype="object")

    return condense(text)


@dataclass
class Link:
    """One model of the chain: a bias, a weight per feature and one per earlier category."""

    bias: float
    weights: dict[str, float]
    earlier: list[float]

    def probability(self, found: set[str], before: list[float]) -> float:
        score = self.bias + sum(self.weights[name] for name in self.weights.keys() & found)
        score += sum(weight * value for weight, value in zip(self.earlier, before, strict=True))
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


@dataclass
class Chain:
    categories: list[str]
    links: list[Link] = field(default_factory=list)

    def probabilities(self, text: str | None) -> list[float]:
        found, before = features(text or ""), []
        for link in self.links:
            before.append(link.probability(found, before))
        return before


def _fit(texts: list[np.ndarray], names: list[str], before: np.ndarray, truth: np.ndarray) -> Link:
    """A logistic model with non-negative word weights, so that a long harmless
    text cannot outweigh its harmful words."""
    positive, size = truth.sum(), len(truth)
    if positive in (0, size):
        return Link(30.0 if positive else -30.0, {}, [0.0] * before.shape[1])
    count = lambda rows: np.bincount(np.concatenate(rows), minlength=len(names))
    inside = count([text for text, true in zip(texts, truth, strict=True) if true])
    outside = count([text for text, true in zip(texts, truth, strict=True) if not true])
    lift = np.log((inside + 0.1) / (positive + 1)) - np.log((outside + 0.1) / (size - positive + 1))
    gain = np.where((inside >= LEAST_TEXTS) & (lift > 1), inside * lift, 0)
    chosen = np.argsort(-gain, kind="stable")[:FEATURES]
    chosen = chosen[gain[chosen] > 0]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    table = np.zeros((size, len(chosen) + before.shape[1] + 1))
    for row, text in enumerate(texts):
        columns = place[text]
        table[row, columns[columns >= 0]] = 1
    table[:, len(chosen):-1] = before
    table[:, -1] = 1
    # accelerated proximal gradient descent; the step follows from the largest singular value
    vector = np.ones(table.shape[1])
    for _ in range(15):
        vector = table.T @ (table @ vector)
        vector /= np.linalg.norm(vector)
    step = 4 * size / np.linalg.norm(table.T @ (table @ vector))
    weights, ahead, pace = np.zeros(table.shape[1]), np.zeros(table.shape[1]), 1.0
    for _ in range(STEPS):
        slope = table.T @ (1 / (1 + np.exp(-np.clip(table @ ahead, -30, 30))) - truth) / size
        new = ahead - step * slope
        new[:len(chosen)] = np.maximum(new[:len(chosen)] - step * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = new + (pace - 1) / faster * (new - weights), new, faster
    return Link(float(weights[-1]), {names[k]: float(w) for k, w in zip(chosen, weights, strict=False) if w > 0},
                weights[len(chosen):-1].tolist())


def fit_chain(texts: Iterable[set[str]], labels: dict[str, list[int]]) -> Chain:
    """The chain for ``labels`` (0 or 1 per text and category), in their order;
    ``texts`` gives the features of each text, one text at a time."""
    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(name, len(numbers)) for name in sorted(found)], np.int32) for found in texts]
    names, chain = list(numbers), Chain(list(labels))
    before, fold = np.zeros((len(coded), 0)), np.arange(len(coded)) % FOLDS
    for truth in map(np.asarray, labels.values()):
        held_out = np.zeros(len(coded))
        for part in range(FOLDS):
            rows = np.flatnonzero(fold != part)
            if len(rows):
                link = _fit([coded[row] for row in rows], names, before[rows], truth[rows])
                for row in np.flatnonzero(fold == part):
                    held_out[row] = link.probability({names[number] for number in coded[row]}, before[row].tolist())
        chain.links.append(_fit(coded, names, before, truth) if len(coded) else Link(-30.0, {}, [0.0] * before.shape[1]))
        before = np.column_stack([before, held_out])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> Chain:
    """The chain fitted on at most ``rows`` labelled texts, chosen by hashed id.

    ``labels`` has the id and a 0/1 column per category.  Rows with a null
    label, null texts and ids that ``docs`` lacks are left out of the training.
    Only the distinct words of a text leave its task.
    """
    sample = (labels.select(id_column, *categories).dropna().dropDuplicates([id_column])
              .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    texts = docs.filter(F.col(text).isNotNull()).select(id_column, F.col(text).alias("_text"))
    # the sample's ids are bounded by ``rows``, so every task can hold them
    found = (texts.join(F.broadcast(sample), id_column).withColumn("_text", condensed(F.col("_text")))
             .toPandas().drop_duplicates(id_column).sort_values(id_column))
    known = (text.split(" ") for text in found["_text"])
    return fit_chain((with_beginnings(set(words), mark) for mark, *words in known), {name: found[name].tolist() for name in categories})


def score(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Id and ``p_<category>`` of each row of ``docs``; a null text counts as empty."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([chain.probabilities(value) for value in batch.iloc[:, 1]]).reshape(len(batch), -1)
            yield pd.DataFrame({id_column: batch.iloc[:, 0]} | {f"p_{name}": values[:, k] for k, name in enumerate(chain.categories)})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInPandas(
        scored, ", ".join([f"`{id_column}` {kind}", *(f"`p_{name}` double" for name in chain.categories)]))


def drop_toxic(docs: DataFrame, chain: Chain, category: str = "toxic", threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text the chain finds to be of ``category``."""
    place = chain.categories.index(category)

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series([chain.probabilities(value)[place] >= threshold for value in texts], dtype=bool)

    return docs.filter(~toxic(F.coalesce(text, F.lit(""))))
