"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept.  `run` writes every stage as Parquet on the
cluster's shared storage and reads it again, so a lost executor never sets the work back by more
than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgraph.llm.corpus import read_documents, tokenizer_path
from creditgraph.llm.exact_copies import without_copies
from creditgraph.llm.language import fit, has_letter, language_column
from creditgraph.llm.mixing import mix_sources
from creditgraph.llm.near_copies import without_near_copies
from creditgraph.llm.packing import pack_documents
from creditgraph.session import staged

CLEAR_SCORE = 0.5  # how likely the language of a document must be, at least


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear.

    A document goes if its text has no letter or if no language is likelier than all others together.  Without labelled
    texts there is nothing to learn from, and the letters alone decide.
    """
    labels, matrix = fit(docs, "text", "lang")
    if not labels:
        return docs.where(F.udf(has_letter, "boolean")("text"))
    return docs.where(language_column(spark, labels, matrix)(F.col("text"))["score"] > CLEAR_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return without_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that near-equal word sequences link."""
    return without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than their size, in shuffled order."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("known language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_documents),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs
