"""What each quality filter removes under every order in which the filters can run."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import saved

#: The filters on a document's own text, in order: too few words, repetitive, shouting, markup.
#: ``COPY`` is the one that compares documents: the text of an earlier document again.
TEXT_FILTERS = "ABCD"
COPY = "E"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
_CAPITALS, _MARKS = bytes(range(65, 91)), b"#$%&*|"


def failed_text_filters(text: str) -> int:
    """The filters of ``TEXT_FILTERS`` that a text fails, as a bit set."""
    raw = text.encode()
    words = raw.split()
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text)) << 2
            | (len(raw) > len(raw.translate(None, _MARKS))) << 3)


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, the text filters that fail as a bit set, and a digest of the whole text."""
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([failed_text_filters(x) for x in texts], pa.int32()),
                 pa.array([hashlib.sha256(x.encode()).digest() for x in texts], pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    return rows.mapInArrow(judge, rows.select("doc_id", "part").schema
                           .add("failed", "integer").add("digest", "binary"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: how many, good ones and toxic ones.

    A copy is a row whose text an earlier row has, earlier meaning a smaller
    doc_id; a missing id counts as the largest, and of equal rows one is no copy.
    Instead of joining every document with its copies, all are counted as copies
    and the first of each text is moved over afterwards, so a text that a third
    of all rows share is reduced to one row before anything is shuffled.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    judged = text_failures(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    # One grouping serves both counts: rows per text and kind, with the first id among them.
    texts = saved(judged.groupBy("digest", *kind).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
        .alias("first")), "filter-audit")
    copy = 1 << len(TEXT_FILTERS)
    firsts = texts.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("row")).select("row.*")
    every = texts.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", "n")
    moved = firsts.select("part", "good", "toxic", F.explode(F.array(
        F.struct((F.col("failed") + copy).alias("failed"), F.lit(-1).cast("long").alias("n")),
        F.struct(F.col("failed").alias("failed"), F.lit(1).cast("long").alias("n")))).alias("x"))
    rows = every.unionByName(moved.select("part", "good", "toxic", "x.*"))
    return rows.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(filters applied before, next filter, orders that take this step) for every such pair.

    The sets of applied filters form a lattice from none to all. The orders that
    reach a set are counted forward, as the sum over the sets one filter smaller;
    the orders that lead from it to the end are counted backward. Their product
    over an edge is the number of orders that apply the filter in that situation.
    """
    states = 1 << filters
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(states):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(states)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f])
            for state in range(states) for f in range(filters) if not state >> f & 1]


def order_steps(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, filters applied before, filter) for every order of the filters."""
    found = []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            found.append(("".join(names[i] for i in order), step, before, f))
            before |= 1 << f
    return found


def order_effects(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """What every filter removes in every order of ``names``, from ``failure_counts``.

    Removals are worked out once for each edge of the lattice (see
    ``lattice_edges``). All orders read their steps from these edges, and the
    edges weighted by their orders add up to a filter's Shapley total. Parts are
    never gathered: what is joined to them depends on the number of filters alone.
    """
    spark, n = counts.sparkSession, len(names)
    edges = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(f).alias("filter"),
                               F.lit(orders).cast("long").alias("orders"))
                      for before, f, orders in lattice_edges(n)])
    steps = F.broadcast(spark.createDataFrame(order_steps(names),
                                              "filter_order string, step int, before int, filter int"))
    bit = F.expr("shiftleft(1, filter)")
    fails = F.col("failed").bitwiseAND(bit) != 0
    here = fails & (F.col("failed").bitwiseAND(F.col("before")) == 0)
    left = F.col("failed").bitwiseAND(F.col("before").bitwiseOR(bit)) == 0

    def total(rows: Column, value: str = "n") -> Column:
        return F.sum(F.when(rows, F.col(value)).otherwise(0))

    # Every part has at most 2^n sets of failed filters, each met by n * 2^(n-1) edges.
    met = counts.select("*", F.explode(edges).alias("edge")).select("*", "edge.*")
    at_edges = met.groupBy("part", "before", "filter", "orders").agg(
        total(left).alias("kept"), total(here).alias("removed"),
        (total(fails) - total(here)).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"))
    shapley = F.aggregate("edges", F.lit(0).cast("long"),
                          lambda sum_, e: sum_ + e["orders"] * e["removed"]).alias("shapley")
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    by_filter = (at_edges.groupBy("part", "filter")
                 .agg(F.collect_list(F.struct("before", "orders", *measures)).alias("edges"))
                 .select("part", "filter", shapley, F.explode("edges").alias("edge"))
                 .select("part", "filter", "shapley", "edge.*"))
    return by_filter.join(steps, ["before", "filter"]).select(
        "part", "filter_order", "step", *measures, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of five quality filters on each source, at every step of every order.

    The filters fail a text with under 50 words (A), with under 65% distinct
    words (B), with over 5% capitals A-Z (C), with any of ``#$%&*|`` (D), or
    that an earlier document already has (E). Words are runs without ASCII white
    space, in their own case.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and
    toxic. Returns per part (source), filter_order and step: documents kept,
    removed, redundant (failing, but removed earlier), unique_fails (failing
    this filter only), good_lost, toxic_lost, and shapley, the filter's removals
    summed over all orders.

    A missing text is empty; a missing source is the empty one. An id that
    labels repeat is good, or toxic, if any of its rows says so. An empty table
    has no parts and gives no rows.
    """
    return order_effects(failure_counts(docs, labels), TEXT_FILTERS + COPY)
