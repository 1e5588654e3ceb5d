"""Rows that repeat an id, or have none, in every operator and in the pipeline."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from merchlens.llm import (
    exact_dedup,
    host_reputation,
    language,
    line_dedup,
    main_text,
    order_minhash,
    packing,
    secret_scan,
    segmentation,
    simhash,
)
from merchlens.llm.common import saved

# Made-up rows: an exact repeat, one id with two texts, missing ids, missing texts.
ROWS = [(1, "One text here", "en"), (1, "One text here", "en"), (2, "first text of two", None),
        (2, "second text of two", "en"), (None, "one text here", None), (None, "without any id", "en"),
        (None, None, None), (None, None, None), (3, None, "de"), (4, "", "de")]
OPERATORS = {
    "exact_copies": exact_dedup.exact_copies,
    "drop_repeated_lines": line_dedup.drop_repeated_lines,
    "near_duplicates": simhash.near_duplicates,
    "compare_with_edits": order_minhash.compare_with_edits,
    "identify_languages": language.identify_languages,
    "scan_secrets": secret_scan.scan_secrets,
    "pack_documents": packing.pack_documents,
    "one_segmentation": lambda docs: segmentation.sample_segmentations(docs, k=1),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_its_result(docs, name):
    found = OPERATORS[name](docs)
    if name == "pack_documents":  # one row per piece: count the first ones
        found = found.where("start = 0")
    got = Counter(r["doc_id"] for r in found.select("doc_id").collect())
    assert got == Counter(r[0] for r in ROWS)


def test_pages_without_ids(spark):
    rows = [(None, None, None), (None, "x://a.org/b", "<p>text</p>"), (1, None, ""), (1, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for found in (main_text.extract_main_texts(pages), host_reputation.judge_urls(pages, [])):
        assert Counter(r["page_id"] for r in found.collect()) == Counter({None: 2, 1: 2})


def test_one_row_per_text_stays(docs):
    got = Counter((r["doc_id"], r["text"]) for r in exact_dedup.without_copies(docs).collect())
    assert got == Counter([(1, "One text here"), (2, "first text of two"), (2, "second text of two"),
                           (None, "without any id"), (3, None)])


def test_a_shared_id_keeps_its_other_text(spark):
    # Made-up rows: one text of id 2 is nearly that of id 1, the other is not.
    rows = [(1, "a b c d"), (2, "A B C D"), (2, "something else"), (3, "a  b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in left.collect()) == ["a b c d", "something else"]


def test_near_copies_without_ids_go(spark):
    # Made-up rows: a group without any id, and one where a single row has an id.
    rows = [(None, "a b c d"), (None, "a  b c d"), (None, "a b  c d"), (None, "one two three"),
            (7, "one  two three"), (None, "one two  three"), (None, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(7, "one  two three"), (None, "a  b c d"), (None, "something else")]


def test_pipeline_stages(spark, data_root, scratch, docs):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    (stored.unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
     .write.parquet(os.path.join(scratch, "documents.parquet")))
    left = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, saved(stage(spark, left, scratch), "stage")
        assert left.columns == columns and 0 < left.count() <= before.count(), name
        if name == "exact dedup":
            lower = F.lower(F.coalesce("text", F.lit("")))
            assert left.count() == before.select(lower).distinct().count() == left.select(lower).distinct().count()
    packed = corpus_pipeline.run(spark, scratch)
    assert Counter(r[0] for r in left.select("doc_id").collect()) == Counter(
        r[0] for r in packed.where("start = 0").select("doc_id").collect())
