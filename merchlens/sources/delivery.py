"""Loading deliveries: validation with a quarantine, and idempotent appends.

A purchase history is a folder of batches, ``<history>/batch=<id>/``, each a
complete Parquet write with a ``_SUCCESS`` marker. A batch is
written whole once, so rerunning a load, or resuming it after a stop at any
point, never adds a row twice. Batches without a marker
(a write that stopped part-way) are ignored by readers and redone by the next
run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.functions.calendar import parse_wall_clock
from merchlens.functions.risk import INSTALLMENTS_ERROR_CODE
from merchlens.sources.schemas import PURCHASE_COLUMNS, PURCHASES_SCHEMA

# Checks in the order they are applied; a row's reason is the first it fails.
QUARANTINE_REASONS = ["null_merchant", "bad_date", "null_amount", "bad_installments"]

BASE_BATCH = "base"


def rejection_reason(error_code: int = INSTALLMENTS_ERROR_CODE) -> Column:
    """The first failed check of a raw purchase row, or NULL for a clean row."""
    n = F.col("installments")
    return (F.when(F.col("merchant_id").isNull(), F.lit("null_merchant"))
            .when(parse_wall_clock("purchase_date").isNull(), F.lit("bad_date"))
            .when(F.col("purchase_amount").isNull(), F.lit("null_amount"))
            .when(n.isNull() | (n == F.lit(error_code)), F.lit("bad_installments")))


def with_rejection_reason(purchases: DataFrame) -> DataFrame:
    """Raw purchase columns plus ``reason`` (NULL when the row passes every check)."""
    return purchases.select(*PURCHASE_COLUMNS, rejection_reason().alias("reason"))


def rejected_rows(purchases: DataFrame) -> DataFrame:
    """Rows failing a check, unchanged, with the first failing check as ``reason``."""
    return with_rejection_reason(purchases).where(F.col("reason").isNotNull())


def clean_rows(purchases: DataFrame) -> DataFrame:
    """Rows passing every check, unchanged."""
    return with_rejection_reason(purchases).where(F.col("reason").isNull()).drop("reason")


def quarantine(spark: SparkSession, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows, rejected rows and a count per reason under ``out_dir``.

    ``<out>/clean`` holds the clean table, ``<out>/quarantine`` the rejected
    rows with their reason, and ``<out>/report`` one row per reason. Each is
    replaced whole on a rerun. Returns the rejected rows read back from the
    quarantine folder.
    """
    checked = with_rejection_reason(purchases)
    (checked.where(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "clean")))
    (checked.where(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    rejected = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    (rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "report")))
    return rejected


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    p, fs = _fs(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> dict[str, str]:
    """Name to location of the folders directly under ``path``; none if it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()}


def has_part_files(spark: SparkSession, path: str) -> bool:
    """True when a finished write left any rows; without some there may be no file, and no schema."""
    p, fs = _fs(spark, os.path.join(path, "part-*"))
    return bool(fs.globStatus(p))


def committed_batches(spark: SparkSession, history_dir: str) -> dict[str, str]:
    """Batch id to folder for every finished batch of a history."""
    found = {name: path for name, path in subfolders(spark, history_dir).items() if name.startswith("batch=")}
    return {name[len("batch="):]: path for name, path in found.items() if is_committed(spark, path)}


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The rows of every finished batch of a history."""
    paths = [p for _, p in sorted(committed_batches(spark, history_dir).items())]
    if not paths:
        return spark.createDataFrame([], PURCHASES_SCHEMA)
    return spark.read.schema(PURCHASES_SCHEMA).parquet(*paths)


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """All nine purchase columns are equal, NULL to NULL."""
    same = F.lit(True)
    for c in PURCHASE_COLUMNS:
        same &= a[c].eqNullSafe(b[c])
    return same


def _likely_in(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """``rows`` whose ``_hash`` is among ``hashes``, and a few others, without a shuffle of ``rows``.

    Two parts of each hash, of 28 bits, are marked in bitmaps of 32,768 bits, which
    every task gets: 64 MB at most, however many hashes there are. With 28 million,
    about 1% of the other rows find both their parts marked.
    """
    for start in (0, 28):
        block = F.shiftright("_hash", start + 15).bitwiseAND(F.lit(2 ** 13 - 1))
        bit = F.shiftright("_hash", start).bitwiseAND(F.lit(2 ** 15 - 1))
        marks = (hashes.select(block.alias("_marked"), bit.alias("_bit")).groupBy("_marked")
                 .agg(F.bitmap_construct_agg("_bit").alias("_bits")))
        byte = F.ascii(F.decode(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
        marked = F.getbit(byte.cast("bigint"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1
        rows = rows.join(F.broadcast(marks), (block == F.col("_marked")) & marked, "left_semi")
    return rows


def rows_not_in(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """Delivery rows without an exact copy in ``history``; copies among themselves stay.

    Only history rows whose hash occurs in the delivery are compared in full.
    Nearly all others are left out where they are read, so the history is not
    shuffled. The rest are looked up in hash tables of the delivery's hashes, and
    what is found is reduced to distinct rows: map-side partial aggregation
    collapses any group of copies, however large.
    """
    d = delivery.select(*PURCHASE_COLUMNS)
    hashes = d.select(F.xxhash64(*PURCHASE_COLUMNS).alias("_hash"))
    likely = _likely_in(history.select(F.xxhash64(*PURCHASE_COLUMNS).alias("_hash"), *PURCHASE_COLUMNS), hashes)
    held = likely.join(hashes.distinct().hint("shuffle_hash"), "_hash", "left_semi").drop("_hash").distinct()
    return d.join(held, same_row(d, held), "left_anti")


def combined_history(purchases: DataFrame, delivery: DataFrame) -> DataFrame:
    """History plus the delivery rows it does not already hold, computed lazily."""
    return purchases.select(*PURCHASE_COLUMNS).unionByName(rows_not_in(delivery, purchases))


def append_delivery(spark: SparkSession, history_dir: str, base: DataFrame,
                    delivery: DataFrame, delivery_id: str) -> DataFrame:
    """Load ``delivery`` into the history at ``history_dir`` and return the history.

    The first load writes ``base`` as the history's first batch. The delivery's
    new rows are compared with every finished batch and written whole as
    ``batch=<delivery_id>``. A batch that is finished is never written again, so
    a rerun or a restart after a stop leaves exactly the same table, and readers
    see all loaded rows meanwhile. Each delivery needs an id of its own.
    """
    if delivery_id == BASE_BATCH:
        raise ValueError(f"delivery id {BASE_BATCH!r} is reserved for the first batch")
    base_path = os.path.join(history_dir, f"batch={BASE_BATCH}")
    if not is_committed(spark, base_path):
        base.select(*PURCHASE_COLUMNS).write.mode("overwrite").parquet(base_path)
    path = os.path.join(history_dir, f"batch={delivery_id}")
    if not is_committed(spark, path):
        held = read_history(spark, history_dir)
        rows_not_in(delivery, held).write.mode("overwrite").parquet(path)
    return read_history(spark, history_dir)


# DuckDB statement of the rejected rows, over the raw purchases table.
QUARANTINE_BAD_PURCHASES_SQL = """
SELECT * FROM (
  SELECT merchant_id, purchase_date, purchase_amount, city_id, state_id, category, installments,
         merchant_category_id, subsector_id,
         CASE WHEN merchant_id IS NULL THEN 'null_merchant'
              WHEN NOT coalesce(regexp_full_match(trim(purchase_date, ' ' || chr(9)),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'), false)
                   OR coalesce(try_strptime(trim(purchase_date, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S'),
                               try_strptime(trim(purchase_date, ' ' || chr(9)), '%Y-%m-%d')) IS NULL
                THEN 'bad_date'
              WHEN purchase_amount IS NULL THEN 'null_amount'
              WHEN installments IS NULL OR installments = 999 THEN 'bad_installments' END AS reason
  FROM purchases)
WHERE reason IS NOT NULL"""
