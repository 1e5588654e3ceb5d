"""The corpus operators applied to the tables of a data folder.

Every job takes a session and the folder, reads the whole table and returns a
lazy DataFrame with one row per document, page or piece. Long results, such as
texts and token ids, are given as digests; the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm import (
    exact_dedup,
    filter_audit,
    host_reputation,
    language,
    license_scan,
    line_dedup,
    main_text,
    order_minhash,
    packing,
    secret_scan,
    segmentation,
    simhash,
)

#: What is known about addresses: verdict, host with its subdomains, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_texts(_pages(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles are linked by at most two bits."""
    return simhash.near_duplicates(_documents(spark, data_dir), shingle=3, max_bits=2)


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of half-replaced copies, and how alike they are."""
    return order_minhash.compare_with_edits(_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document: the one with the largest id."""
    return exact_dedup.exact_copies(_documents(spark, data_dir), keep=F.max)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to other documents, and a digest of the rest."""
    left = line_dedup.drop_repeated_lines(_documents(spark, data_dir), min_chars=40, min_documents=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page address, by rule or by the reputation of its host."""
    return host_reputation.judge_urls(_pages(spark, data_dir), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    found = secret_scan.scan_secrets(_documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("pattern_spans", 256).alias("base_sha256"),
                        F.col("all_spans").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by a hash of the id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_languages(_documents(spark, data_dir), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as pieces of training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), window=2048, with_ids=False).drop("ids")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different random segmentations of every document, as token ids."""
    return segmentation.sample_segmentations(_documents(spark, data_dir), k=2)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or states, and where it names them first and last."""
    found = license_scan.scan_licenses(_documents(spark, data_dir))
    named, stated = F.col("phrases.label"), F.col("statements.label")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("statements.share"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, stated)), ",").alias("labels"), score.alias("score"))


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each order that they can run in."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit_filters(_documents(spark, data_dir), labels)
