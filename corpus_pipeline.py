"""Cleans a documents table and packs it into training sequences.

Each stage takes a session, the documents that the one before left, and the
data folder, and returns a DataFrame. ``run`` writes each result as Parquet to
the shared folder and reads it back, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.llm import exact_dedup, language, packing, secret_scan, simhash
from merchlens.llm.common import saved


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents in none of the labelled languages, and those without letters."""
    return language.in_known_languages(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of those that are equal but for the case of A-Z."""
    return exact_dedup.without_copies(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.without_near_copies(docs, shingle=3, max_bits=2)


def secrets_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens in the texts; every document stays."""
    return secret_scan.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2,048 tokens, with their token ids."""
    return packing.pack_documents(docs, window=2048)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", one_of_equal_texts),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("secret scans", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
