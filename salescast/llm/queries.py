"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os
import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.exact_copies import exact_copy_groups
from salescast.llm import toxicity
from salescast.llm.manifest import row_digest, verified_rows
from salescast.llm.mixing import mixed_words
from salescast.llm.near_vectors import near_vector_groups
from salescast.llm.neighbour_graph import nearest
from salescast.llm.packing import pack_documents
from salescast.llm.repeated_lines import remove_repeated_lines
from salescast.llm.repeated_strings import remove_repeated_strings
from salescast.llm.simhash import near_copy_groups
from salescast.llm.spelling import count_words, spelling_forms
from salescast.llm.token_counts import with_token_counts
from salescast.llm.url_filter import Rule, judge_pages
from salescast.sources.tables import read_table

#: Which pages may be used: the longest rule that fits a url decides.
PAGE_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
              Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))
#: Letters and occurrences that make a word part of the vocabulary.
MIN_LETTERS, MIN_COUNT = 5, 3
#: One in so many words of a document loses a letter, so that the vocabulary holds known variants.
MISSPELT = 97
#: Token that ends a document in the packed sequences.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the document that stays."""
    return exact_copy_groups(read_table(spark, data_dir, "documents"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    return mixed_words(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near duplicates of every embedding."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """The chain junk, toxic, fitted on a bounded sample of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train(read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"])


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of junk and toxicity of every document, and the verdict."""
    scores = toxicity.score(read_table(spark, data_dir, "documents"), toxicity_chain(spark, data_dir))
    return scores.withColumn("toxic", F.col("p_toxic") >= 0.5)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rule or by the links between hosts."""
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and what was cut.

    ``repeated`` has these passages; ``known_lines`` also has greetings and other
    short lines that occur earlier.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "n_words_removed", "removed", F.col("passages").alias("repeated"), "text",
                                              F.col("repeated").alias("known_lines"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def manifest_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents by source, held against copies in
    which every fifth document (by the hash of its id) has lost its capitals."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", row_digest(*fields).alias("leaf"),
        F.when(tampered, row_digest(*fields[:-1], lowered)).otherwise(row_digest(*fields)).alias("claimed"))
    return verified_rows(docs, "source", "doc_id", claimed="claimed")


def with_misspelt_words(doc_id: str, words: list[bytes]) -> list[bytes]:
    """The words of a document, some of them without one letter."""
    start, wrong = zlib.crc32(f"{doc_id}:".encode()), {}
    for word in set(words):
        code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if code % MISSPELT == 0:
            at = code % len(word)
            wrong[word] = word[:at] + word[at + 1:]
    return [wrong.get(word, word) for word in words] if wrong else words


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual spelling and near words of every word that documents hold repeatedly."""
    words = count_words(read_table(spark, data_dir, "documents"), with_misspelt_words)
    return spelling_forms(words.filter((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
