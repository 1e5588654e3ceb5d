"""Removal of lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import ASCII_SPACE, ascii_lower, saved


def line_key(line: Column) -> Column:
    """128 bits, as text, that name a line without its outer white space and the case of A-Z.

    As text, since Spark removes repeated values of an array by hashing only for plain types.
    """
    return F.md5(ascii_lower(F.btrim(line, F.lit(ASCII_SPACE))))


def _is_in(value: Column, ordered: Column, steps: Column) -> Column:
    """Whether an array in ascending order has a value, by halving: ``steps`` are powers of two, the
    largest first, up to its size."""
    def ahead(at: Column, step: Column) -> Column:
        there = F.get(ordered, at + step - 1)
        return F.when(there <= value, at + step).otherwise(at)

    return F.coalesce(F.get(ordered, F.aggregate(steps, F.lit(0), ahead) - 1) == value, F.lit(False))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them hold.

    Lines are compared without outer white space and the case of A-Z, and only
    those of ``min_chars`` characters or more count. A repeated line stays in
    the document with the largest id that holds it, and goes everywhere else.

    Each document gives one row of 16 bytes and its id per distinct long line;
    these are counted with partial sums, so a line in a third of all documents
    is one row per task. Only keys of repeated lines travel back, as one small
    list per document, and the text is put together again by position.

    Returns doc_id, text, n_lines (before) and n_dropped, one row per input
    row. A missing or empty text is one empty line. Each row counts as one
    document; rows without an id are not counted and keep all their lines.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    long_lines = F.filter(F.split(body, "\n"), lambda x: F.char_length(
        F.btrim(x, F.lit(ASCII_SPACE))) >= min_chars)
    held = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(F.transform(long_lines, line_key))).alias("key"))
    held = held.select("doc_id", F.unhex("key").alias("key"))
    # Written first: the join can then deal a very common line to several tasks.
    repeated = saved(held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("holder"))
                     .where(F.col("n") >= min_documents).select("key", "holder"), "repeated-lines")
    losses = (held.join(repeated, "key").where(F.col("doc_id") < F.col("holder"))
              .groupBy("doc_id").agg(F.collect_set("key").alias("lost"))
              .select("doc_id", F.array_sort(F.transform("lost", lambda x: F.lower(F.hex(x)))).alias("lost")))
    powers = F.array(*[F.lit(1 << i) for i in reversed(range(31))])
    losses = losses.withColumn("steps", F.filter(powers, lambda x: x <= F.size("lost")))
    lines = F.split(F.col("body"), "\n")
    keys = F.when(F.col("lost").isNotNull(), F.transform(lines, lambda x: F.when(
        F.char_length(F.btrim(x, F.lit(ASCII_SPACE))) >= min_chars, line_key(x))))
    stays = F.filter(F.col("lines"), lambda x, i: F.get("keys", i).isNull()
                     | ~_is_in(F.get("keys", i), F.col("lost"), F.col("steps")))
    return (docs.select("doc_id", body.alias("body")).join(losses, "doc_id", "left")
            .select("doc_id", lines.alias("lines"), keys.alias("keys"), "lost", "steps")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("lost").isNull(), F.col("lines")).otherwise(stays).alias("left"))
            .select("doc_id", F.array_join("left", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("left")).alias("n_dropped")))
