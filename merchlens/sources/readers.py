"""Readers for the raw tables.

Each reader checks the stored schema against the declared one before any job
runs, names every missing column in its error, and then reads with the declared
schema so that types never depend on inference. Extra stored columns are left
out of the result unless the caller names them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchlens.sources.checks import MissingColumnsError, require_columns
from merchlens.sources.schemas import MERCHANTS_SCHEMA, PURCHASES_SCHEMA
from merchlens.sources.sinks import read_csv

PURCHASES = "purchases"
NEW_PURCHASES = "new_purchases"
MERCHANTS = "merchants"


def table_path(folder: str, table: str) -> str:
    """Location of a table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")


# Paths whose stored schema was already checked in this application, keyed by
# the path's files, size and modification time so that a changed table is checked again.
_CHECKED: set[tuple[str, str, int, int, int, str]] = set()


def _identity(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    inside = fs.getContentSummary(p)
    return (fs.makeQualified(p).toString(), int(inside.getFileCount()), int(inside.getLength()),
            int(fs.getFileStatus(p).getModificationTime()))


def files_digest(spark: SparkSession, path: str) -> str:
    """A name for the files at ``path``: it changes when any file, at any depth, does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(path).select("path", "modificationTime", "length"))
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*")), F.sum("length")).first()
    return "-".join(f"{(x or 0) & (2**64 - 1):x}" for x in found)


def read_parquet_declared(spark: SparkSession, path: str, declared: StructType,
                          extra: Sequence[str] = ()) -> DataFrame:
    """Read Parquet with ``declared`` as its schema after checking the stored schema.

    The check infers the stored schema (a small job that reads footers) and
    names every missing column. It runs once per table version and
    application; later reads of the same unchanged path skip it. ``extra``
    columns follow the declared ones, with their stored types.
    """
    if extra:
        stored = spark.read.parquet(path).schema
        missing = [c for c in extra if c not in stored.fieldNames()]
        if missing:
            raise MissingColumnsError(f"{path} lacks requested column(s): {', '.join(missing)}")
        declared = StructType(declared.fields + [stored[c] for c in extra])
    key = (spark.sparkContext.applicationId, *_identity(spark, path), declared.json())
    if key not in _CHECKED:
        require_columns(spark.read.parquet(path).schema, declared, path)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_purchases(spark: SparkSession, path: str, extra: Sequence[str] = ()) -> DataFrame:
    """Raw purchases (Parquet file or folder) with the declared schema, then ``extra`` columns."""
    return read_parquet_declared(spark, path, PURCHASES_SCHEMA, extra)


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Raw merchant registry (Parquet) with the declared schema."""
    return read_parquet_declared(spark, path, MERCHANTS_SCHEMA)


def read_merchants_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Merchant registry delivered as a headed CSV folder, read with the declared schema.

    Unquoted empty fields are NULL, quoted empty fields are empty text, white
    space around values is kept, and ``Infinity`` parses as a double. Turn
    ``multi_line`` off for one large file whose names hold no line breaks, so
    that many tasks read it.
    """
    return read_csv(spark, path, MERCHANTS_SCHEMA, multi_line)


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw tables of a data folder, lazily, by name."""
    return {
        PURCHASES: read_purchases(spark, table_path(folder, PURCHASES)),
        NEW_PURCHASES: read_purchases(spark, table_path(folder, NEW_PURCHASES)),
        MERCHANTS: read_merchants(spark, table_path(folder, MERCHANTS)),
    }
