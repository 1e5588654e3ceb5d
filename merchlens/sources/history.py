"""The purchase history as a store that grows by whole deliveries.

A history is a folder of batches, ``<history>/buckets=<n>/batch=<id>/``. Each
batch is written once, as one job, and counts from the moment its ``_SUCCESS``
marker is there; anything else is ignored and written again by the next run. So
a load can stop at any point and be run again without adding a row twice.

Batches are bucketed by a hash of the row. Looking up which delivered rows are
held already then shuffles the delivery alone: the stored rows stay where they
are, and each bucket is compared with its share of the delivery. Rows that repeat
very often are stored as one row with their number, so that no bucket outgrows
the others.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.sources.delivery import (
    BASE_BATCH,
    committed_batches,
    has_part_files,
    is_committed,
    same_row,
    subfolders,
)
from merchlens.sources.schemas import PURCHASE_COLUMNS, PURCHASES_SCHEMA

#: Buckets of a new history. An existing history keeps its number.
BUCKETS = 64

_HASH, _COPIES = "_row_hash", "_copies"
_STORED = (_HASH, _COPIES)
LOG_SCHEMA = "delivery string, delivered long, added long, already_held long, history_rows long"


def _row_hash() -> Column:
    return F.xxhash64(*PURCHASE_COLUMNS).alias(_HASH)


def batch_root(spark: SparkSession, history_dir: str, buckets: int = BUCKETS) -> str:
    """Folder of the history's batches; ``buckets`` counts only where there is none yet."""
    held = [name for name in subfolders(spark, history_dir) if name.startswith("buckets=")]
    return os.path.join(history_dir, min(held, default=f"buckets={buckets}"))


def _bucket_count(root: str) -> int:
    return int(root.rsplit("=", 1)[1])


def _frequent(rows: DataFrame) -> list[int]:
    """Hashes of the rows that repeat so often that they would fill much of a bucket.

    One pass with a frequent-items sketch, whose size doesn't depend on the rows.
    """
    found = rows.select(_row_hash()).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k({_HASH}, 1000, 10000)").alias("top")).first()
    return [x["item"] for x in found["top"] or [] if x["count"] > max(100, found["rows"] / 1000)]


def _write_batch(rows: DataFrame, root: str, batch: str, frequent: list[int]) -> None:
    """Write ``rows`` whole as one bucketed batch, in place of an unfinished one.

    Rows with a ``frequent`` hash are counted before they are dealt to their
    bucket, and all others go there directly, in one shuffle.
    Bucketed files are written through a table definition, which goes once they are there.
    """
    spark, buckets, table = rows.sparkSession, _bucket_count(root), f"batch_{uuid.uuid4().hex}"
    hashed = rows.select(_row_hash(), *rows.columns)
    stored = hashed.withColumn(_COPIES, F.lit(1).cast("bigint"))
    if frequent:
        often = F.col(_HASH).isin(frequent)
        stored = stored.where(~often).unionByName(
            hashed.where(often).groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias(_COPIES)))
    try:
        (stored.repartition(buckets, _HASH).write.mode("overwrite").format("parquet")
         .bucketBy(buckets, _HASH).sortBy(_HASH)
         .option("path", os.path.join(root, f"batch={batch}")).saveAsTable(table))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def stored_rows(spark: SparkSession, history_dir: str, batches: Iterable[str]) -> Iterator[DataFrame]:
    """Rows of ``batches`` with their hash, known to Spark as bucketed while the context lasts."""
    root, table = batch_root(spark, history_dir), f"history_{uuid.uuid4().hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASES_SCHEMA)
    held = history_batches(spark, history_dir)

    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    spark.sql(f"CREATE TABLE {table} ({_HASH} bigint, {columns}, batch string) USING parquet "
              f"PARTITIONED BY (batch) CLUSTERED BY ({_HASH}) INTO {_bucket_count(root)} BUCKETS "
              f"LOCATION {text(root)}")
    try:
        for name in batches:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION (batch = {text(name)}) LOCATION {text(held[name])}")
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay


def history_batches(spark: SparkSession, history_dir: str) -> dict[str, str]:
    """Batch id to folder for every finished batch."""
    return committed_batches(spark, batch_root(spark, history_dir))


def read_rows(spark: SparkSession, history_dir: str, batches: Iterable[str] | None = None) -> DataFrame:
    """Rows of the finished batches, or of those named, with ``batch`` as the last column.

    Columns that only some deliveries have are NULL in the others.
    """
    held = history_batches(spark, history_dir)
    rows = spark.createDataFrame([], PURCHASES_SCHEMA).withColumn("batch", F.lit(""))
    for name in sorted(held if batches is None else batches):
        if has_part_files(spark, held[name]):
            copies = F.explode(F.array_repeat(F.lit(0), F.col(_COPIES).cast("int")))
            own = spark.read.parquet(held[name]).withColumn("_copy", copies).drop("_copy", *_STORED)
            rows = rows.unionByName(own.withColumn("batch", F.lit(name)), allowMissingColumns=True)
    return rows.select(*(c for c in rows.columns if c != "batch"), "batch")


def missing_rows(delivery: DataFrame, held: DataFrame) -> DataFrame:
    """Delivered rows without an exact copy in ``held``; copies among themselves all stay.

    ``held`` are ``stored_rows``. Those whose hash occurs in the delivery are
    looked up bucket by bucket in a hash table of the delivery's hashes, which
    shuffles these and neither shuffles nor sorts a stored row. Only the few found are compared with the delivery in full: two rows are
    copies if all nine purchase columns are equal, NULL to NULL.
    """
    new = delivery.select(_row_hash(), *delivery.columns)
    found = held.join(new.select(_HASH).distinct().hint("shuffle_hash"), _HASH, "left_semi")
    return new.join(found, (new[_HASH] == found[_HASH]) & same_row(new, found), "left_anti").drop(_HASH)


def load_delivery(spark: SparkSession, history_dir: str, delivery: DataFrame, delivery_id: str,
                  base: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add a delivery to the history and return its line of the log.

    ``base`` is the history's first batch, written if there is none yet. The
    delivery's new rows become ``batch=<delivery_id>``, and a line of the log is
    written beside it: rows delivered, added and held already, and rows of the
    history since. What is finished is never written again, and the line of a
    delivery is the same whether or not a run stopped before it. Deliveries are
    loaded one after another, each under an id of its own.
    """
    if delivery_id == BASE_BATCH:
        raise ValueError(f"delivery id {BASE_BATCH!r} is reserved for the first batch")
    root = batch_root(spark, history_dir, buckets)
    log = os.path.join(history_dir, "log")

    def line(name: str, delivered: int, added: int, rows: int) -> None:
        spark.createDataFrame([(name, delivered, added, delivered - added, rows)], LOG_SCHEMA).coalesce(
            1).write.mode("overwrite").parquet(os.path.join(log, f"batch={name}"))

    def stored(name: str) -> int:
        path = os.path.join(root, f"batch={name}")
        return spark.read.parquet(path).agg(F.sum(_COPIES)).first()[0] if has_part_files(spark, path) else 0

    for name, rows in ((BASE_BATCH, base), (delivery_id, delivery)):
        done = committed_batches(spark, root)
        if name not in done and name == BASE_BATCH:
            _write_batch(rows, root, name, _frequent(rows))
        elif name not in done:
            with stored_rows(spark, history_dir, done) as held:
                _write_batch(missing_rows(rows, held), root, name, _frequent(rows))
        if not is_committed(spark, os.path.join(log, f"batch={name}")):
            # Counts come from the log; only batches without a line, such as this one, are read.
            added = {r["delivery"]: r["added"] for r in read_log(spark, history_dir).collect()}
            added |= {b: stored(b) for b in {*done, name} - {*added}}
            own = added[name]
            line(name, own if name == BASE_BATCH else rows.count(), own,
                 sum(added[b] for b in {*done, name}))
    return read_log(spark, history_dir).where(F.col("delivery") == delivery_id)


def read_log(spark: SparkSession, history_dir: str) -> DataFrame:
    """One line per finished load, the first batch included."""
    lines = list(committed_batches(spark, os.path.join(history_dir, "log")).values())
    if not lines:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*lines)


def load_backlog(spark: SparkSession, history_dir: str, base: DataFrame,
                 deliveries: Iterable[tuple[str, DataFrame]], buckets: int = BUCKETS) -> DataFrame:
    """Load (id, rows) deliveries in their order, and return their lines of the log.

    A delivery is compared with the history as the ones before left it. Each load
    finishes, log included, before the next one starts, so a stopped run goes on
    where it was.
    """
    names = []
    for name, rows in deliveries:
        load_delivery(spark, history_dir, rows, name, base, buckets)
        names.append(name)
    return read_log(spark, history_dir).where(F.col("delivery").isin(names))
