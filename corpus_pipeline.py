"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the
stage before it kept.  All but the last give rows with the columns of
``documents``; the last gives the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.llm.exact_copies import drop_exact_copies
from salescast.llm.mixing import mix_documents
from salescast.llm.packing import pack_documents
from salescast.llm.queries import END_ID, tokenizer_file, toxicity_chain
from salescast.llm.simhash import drop_near_copies
from salescast.llm.storage import saved
from salescast.llm.toxicity import drop_toxic
from salescast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    return drop_toxic(docs, toxicity_chain(spark, data_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits at most."""
    return drop_near_copies(docs, shingle=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stores its rows for the next."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = saved(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
