"""Exact deduplication of whole texts by content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import ascii_lower, saved, without_ids


def exact_copies(docs: DataFrame, keep: Callable[[Column], Column] = F.min,
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Texts are equal when they are identical after lower-casing A-Z; a missing
    text counts as empty. Rows are grouped by a 128-bit ``content_hash`` and,
    inside a hash, by the bytes of the text, so a collision never merges two
    texts. ``keep`` picks the id that stays (the smallest by default).

    Copies collapse into one row per task before the shuffle, however many
    there are. Ids then find their group by the hash alone; only if some hash
    belongs to several texts are the documents with that hash matched by text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the
    normalised text), one row per input row. Ids are expected to be unique:
    rows that repeat an id count as copies and are kept or dropped together.
    Rows without an id are never the copy that stays, unless no copy has one.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", text.alias("body")).select(
        "doc_id", "body", F.unhex(content_hash(F.col("body"))).alias("hash"))

    def groups(members: DataFrame) -> DataFrame:
        return members.groupBy("hash", "body").agg(
            keep(F.col("doc_id")).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    texts = saved(groups(rows).select(
        "hash", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")), "exact-copies")
    shared = texts.groupBy("hash").count().where("count > 1").select("hash")
    if shared.isEmpty():
        found = rows.drop("body").join(texts, "hash")
    else:
        alone = texts.join(shared, "hash", "left_anti")
        colliding = rows.join(shared, "hash", "left_semi")
        by_text = colliding.join(groups(colliding), ["hash", "body"]).withColumn(
            "text_sha256", F.sha2("body", 256))
        found = rows.drop("body").join(alone, "hash").unionByName(by_text.drop("body"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs`` per text: the one with the smallest id.

    Where ids are unique, the copies are left out by id. Where rows repeat an
    id or lack one, an id doesn't name a row; then the rows themselves are
    grouped by text, and a row without an id stays only if no copy has one.
    """
    unclear = docs.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull())
    if unclear.isEmpty():
        return without_ids(docs, exact_copies(docs).where(~F.col("kept")))
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id", "text"))
    return docs.groupBy(ascii_lower(F.coalesce("text", F.lit(""))).alias("body")).agg(
        first.alias("row")).select("row.*")
