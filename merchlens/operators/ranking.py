"""Ranking operators over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.workspace import ensure_checkpoint_dir


def top_k_dense(df: DataFrame, partition_by: list[str], measure: str | Column,
                k: int, rank_col: str | None = None) -> DataFrame:
    """Rows whose dense rank by ``measure`` (highest first) is 1..k per partition.

    Equal values share a rank, so a partition can return more than ``k`` rows.
    NULL measures rank after every number and tie with each other. Spark plans
    the rank-and-filter as a ``WindowGroupLimit`` that trims each partition
    before the shuffle; apply it to aggregates, never to raw rows.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    w = Window.partitionBy(*partition_by).orderBy(m.desc_nulls_last())
    name = rank_col or "_dense_rank"
    ranked = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def sorted_limit(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``: a top-n report, planned as TakeOrdered."""
    return df.orderBy(*order).limit(n)


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number") -> DataFrame:
    """Add ``out``, the 1-based position of each row in the total order ``order``.

    A window without a partition would pull every row into one task. Instead
    the rows are range-partitioned on the order and sorted inside each
    partition; each row takes its place within its partition, plus the row
    counts of all earlier partitions. That offset table has one row per
    partition, so broadcasting it is bounded by the partition count. The
    numbered rows are checkpointed so that partition ids and in-partition
    positions are computed once, and a lost executor cannot renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + local + F.lit(1))
            .drop("_pid", "_mono", "_offset"))


def running_total_by_group(df: DataFrame, group: str, order: str, value: str,
                           out: str = "running_total") -> DataFrame:
    """Add ``out``, the sum of ``value`` over rows of the same group up to this row's order.

    ``order`` must be distinct within a group. A window per group would hold a
    whole group in one task; instead rows are range-partitioned on (group,
    order), summed within each (partition, group), and offset by the totals
    of the group's earlier partitions. The offsets table has at most one row
    per partition and group that meet, and the window over it sees one row
    per partition a group spans. Partition ids are pinned by a checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pinned = (df.repartitionByRange(F.col(group).asc_nulls_first(), F.col(order).asc())
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    in_part = (Window.partitionBy("_pid", group).orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = pinned.withColumn("_local", F.sum(value).over(in_part))
    parts = pinned.groupBy("_pid", group).agg(F.sum(value).alias("_part"))
    offsets = parts.select(
        F.col("_pid").alias("_opid"), F.col(group).alias("_ogroup"),
        (F.sum("_part").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_part"))
        .alias("_offset"))
    joined = local.join(offsets, (local["_pid"] == offsets["_opid"])
                        & local[group].eqNullSafe(offsets["_ogroup"]))
    return (joined.withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_opid", "_ogroup", "_offset"))


def lower_median_by_group(df: DataFrame, group: str, value: str, out: str = "median",
                          count: str | None = None) -> DataFrame:
    """The smallest ``value`` of each group that at least half of its values don't exceed.

    NULL values don't count; a NULL group is one group. Rows are counted per
    distinct value first, and the running counts come from
    ``running_total_by_group``, so no task holds a whole group. Rows that are
    counted already have their number in the column ``count``.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(group, value)
               .agg((F.sum(count) if count else F.count(F.lit(1))).alias("_k")))
    running = running_total_by_group(counted, group, value, "_k", "_upto")
    totals = counted.groupBy(F.col(group).alias("_total_of")).agg(F.sum("_k").alias("_n"))
    return (running.join(totals, running[group].eqNullSafe(totals["_total_of"]))
            .where(F.col("_upto") * 2 >= F.col("_n")).groupBy(group).agg(F.min(value).alias(out)))


def previous_by_group(df: DataFrame, group: str, order: str, out: str = "previous") -> DataFrame:
    """Distinct (group, order) pairs, each with the next smaller ``order`` of its group in ``out``.

    A window per group would hold a whole group in one task. Instead the pairs
    are range-partitioned, so that a large group spans several partitions. A
    pair looks back within its partition; the first of a group there takes the
    last value of the group's partition before, from a table with one row per
    partition and group that meet. Partition ids are pinned by a checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pinned = (df.select(group, order).distinct().repartitionByRange(F.col(group), F.col(order))
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    here = F.lag(order).over(Window.partitionBy("_pid", group).orderBy(order))
    ends = pinned.groupBy("_pid", group).agg(F.max(order).alias("_last"), F.min(order).alias("_first"))
    before = F.lag("_last").over(Window.partitionBy(group).orderBy("_pid"))
    carried = (ends.select(F.col(group).alias("_of"), F.col("_first"), before.alias("_before"))
               .where(F.col("_before").isNotNull()))
    looked = pinned.withColumn("_here", here)
    return (looked.join(carried, looked[group].eqNullSafe(carried["_of"]) & (looked[order] == carried["_first"]),
                        "left")
            .select(group, order, F.coalesce("_here", "_before").alias(out)))
