"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as documents with their columns;
the last gives the packed pieces.  Every stage's result is written as Parquet
and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.llm import language, minhash, mixing, packing, personal_data
from rentwise.llm.tokens import tokenizer_path
from rentwise.session import materialize
from rentwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language.in_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("known_language", known_language), ("without_copies", without_copies), ("without_personal_data", without_personal_data),
          ("mixed", mixed), ("packed", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
