"""Structured Streaming jobs over an arriving purchase feed.

The feed is a folder to which the export adds Parquet files. Each job reads it
with the declared schema, keeps its progress in a checkpoint folder, and writes
to a sink that a restart cannot duplicate: a file sink (whose commit log makes
each micro-batch exactly-once) or ``foreachBatch`` writes that replace the
batch's own folder, ``epoch=<id>``, when a batch is replayed; update sinks also
write periodic snapshots of the newest row per key, so reading them stays cheap.

Every job function returns the started ``StreamingQuery``; ``run_until_caught_up``
drives one to the end of the files present, and the ``read_*`` functions read
the final tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchlens.functions.calendar import (
    parse_wall_clock,
    utc_day,
    present,
    wall_clock_instant,
    with_calendar_columns,
    with_parsed_time,
)
from merchlens.functions.money import cents, cents_to_money
from merchlens.operators.sessions import sessionize
from merchlens.plans.prepare import ENRICHED_COLUMNS, merchant_attributes
from merchlens.sources.delivery import is_committed, with_rejection_reason
from merchlens.sources.schemas import PURCHASE_COLUMNS, PURCHASES_SCHEMA, UNKNOWN_CATEGORY

SESSION_GAP_SECONDS = 30 * 60


def read_feed(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase feed in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*PURCHASE_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _start_files(df: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(out))


# Update sinks write each micro-batch to <out>/updates/epoch=<id>/ and, every
# SNAPSHOT_EVERY batches, the newest row per key so far to <out>/snapshots/upto=<id>/.
SNAPSHOT_EVERY = 50


def _epoch_writer(out: str, keys: list[str], snapshot_every: int):
    """foreachBatch sink: each micro-batch replaces only its own folders when replayed."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "updates", f"epoch={epoch_id}"))
        if snapshot_every and epoch_id % snapshot_every == snapshot_every - 1:
            (latest_per_key(batch.sparkSession, out, keys, upto=epoch_id).write
             .mode("overwrite").parquet(os.path.join(out, "snapshots", f"upto={epoch_id}")))
    return write


def _start_updates(df: DataFrame, out: str, checkpoint: str, keys: list[str],
                   snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    return (df.writeStream.outputMode("update")
            .foreachBatch(_epoch_writer(out, keys, snapshot_every))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newest_snapshot(spark: SparkSession, out: str, before: int | None) -> tuple[int, str] | None:
    """The newest finished snapshot taken before micro-batch ``before`` (any, if None)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(os.path.join(out, "snapshots"))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto="):
            epoch = int(name[len("upto="):])
            path = status.getPath().toString()
            if (before is None or epoch < before) and is_committed(spark, path):
                found.append((epoch, path))
    return max(found) if found else None


def latest_per_key(spark: SparkSession, out: str, keys: list[str],
                   upto: int | None = None) -> DataFrame:
    """The newest row per key of an update sink, through micro-batch ``upto``.

    Reads the newest finished snapshot and only the micro-batches after it, so
    the cost of reading does not grow with the age of the stream.
    """
    updates = spark.read.parquet(os.path.join(out, "updates"))
    if upto is not None:
        updates = updates.where(F.col("epoch") <= upto)
    snapshot = _newest_snapshot(spark, out, upto)
    if snapshot is not None:
        since, path = snapshot
        updates = (updates.where(F.col("epoch") > since)
                   .unionByName(spark.read.parquet(path).withColumn("epoch", F.lit(since))))
    values = [c for c in updates.columns if c not in keys and c != "epoch"]
    newest = F.max_by(F.struct(*values), F.col("epoch"))
    return (updates.groupBy(*keys).agg(newest.alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in values]))


# Enrichment ----------------------------------------------------------------------

def enrich_feed(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich a stream of raw purchases with a static, deduplicated registry table."""
    parsed = with_calendar_columns(feed, "purchase_date")
    joined = parsed.join(merchant_attributes(registry), "merchant_id", "left")
    return joined.select([
        F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category")
        if c == "category" else
        F.coalesce(F.col("merchant_name"), F.col("merchant_id")).alias("merchant_name")
        if c == "merchant_name" else F.col(c)
        for c in ENRICHED_COLUMNS
    ])


def start_enrich(feed: DataFrame, registry: DataFrame, out: str,
                 checkpoint: str) -> StreamingQuery:
    """Append enriched rows to the table at ``out``.

    ``registry`` should be a written table of the deduplicated registry, so the
    stream-static join reads it instead of re-deduplicating every micro-batch.
    """
    return _start_files(enrich_feed(feed, registry), out, checkpoint)


# Quarantine ----------------------------------------------------------------------

def _quarantine_writer(clean_out: str, quarantine_out: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite")
             .parquet(os.path.join(clean_out, f"epoch={epoch_id}")))
            (batch.where(F.col("reason").isNotNull()).write.mode("overwrite")
             .parquet(os.path.join(quarantine_out, f"epoch={epoch_id}")))
        finally:
            batch.unpersist()
    return write


def start_quarantine(feed: DataFrame, clean_out: str, quarantine_out: str,
                     checkpoint: str) -> StreamingQuery:
    """Route clean rows and rejected rows (with their reason) to two sinks."""
    return (with_rejection_reason(feed).writeStream
            .foreachBatch(_quarantine_writer(clean_out, quarantine_out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_epochs(spark: SparkSession, out: str, schema) -> DataFrame:
    """All rows of an ``epoch=<id>`` sink, without the epoch column."""
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


# Deduplication ---------------------------------------------------------------------

def start_dedupe(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct row once, however far apart its copies arrive.

    The seen rows are the streaming state, kept in the checkpoint; no watermark
    bounds them because a copy may arrive at any time. For large feeds use the
    RocksDB state store provider.
    """
    return _start_files(feed.dropDuplicates(PURCHASE_COLUMNS), out, checkpoint)


# Aggregates kept current -----------------------------------------------------------

def hourly_category_revenue(feed: DataFrame) -> DataFrame:
    """Rows and exact cents per (hour window, raw category); NULL times left out."""
    ts = F.col("_ts")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                      F.lit(0), F.lit(0))
    return (with_parsed_time(feed)
            .select(hour_start.alias("window_start"), "category",
                    cents("purchase_amount").alias("_cents"))
            .groupBy("window_start", "category")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("_cents").alias("_c"),
                 present("window_start"))
            .where(F.col("_present").isNotNull()).drop("_present"))


def start_hourly_category_revenue(feed: DataFrame, out: str, checkpoint: str,
                                  snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep per-hour, per-category totals current; late rows update their hour."""
    return _start_updates(hourly_category_revenue(feed), out, checkpoint,
                          ["window_start", "category"], snapshot_every)


def read_hourly_category_revenue(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark, out, ["window_start", "category"])
    return latest.select("window_start", "category", "transactions",
                         cents_to_money("_c").alias("revenue"))


def merchant_running_totals(feed: DataFrame) -> DataFrame:
    """Rows, exact cents and latest parsed time per merchant id (NULL one key)."""
    return (feed.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(cents("purchase_amount")).alias("_c"),
                 F.max(parse_wall_clock("purchase_date")).alias("last_purchase")))


def start_merchant_running_totals(feed: DataFrame, out: str, checkpoint: str,
                                  snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep per-merchant totals current."""
    return _start_updates(merchant_running_totals(feed), out, checkpoint, ["merchant_id"],
                          snapshot_every)


def read_merchant_running_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark, out, ["merchant_id"])
    return latest.select("merchant_id", "transactions", cents_to_money("_c").alias("revenue"),
                         "last_purchase")


# Sessions --------------------------------------------------------------------------

def start_land_for_sessions(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Land rows with a merchant id, with their parsed time, for sessionizing.

    Rows whose time does not parse are dropped when the landed table is read,
    so the stream parses each time once.
    """
    rows = (feed.where(F.col("merchant_id").isNotNull())
            .select("merchant_id", parse_wall_clock("purchase_date").alias("ts"),
                    cents("purchase_amount").alias("cents")))
    return _start_files(rows, out, checkpoint)


def merchant_sessions(landed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per merchant over every landed row with a time, late ones included."""
    timed = landed.where(F.col("merchant_id").isNotNull() & F.col("ts").isNotNull())
    labelled = sessionize(timed, "merchant_id", "ts", gap_seconds)
    return (labelled.groupBy("merchant_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("purchases"),
                 cents_to_money(F.sum("cents")).alias("revenue"))
            .select("merchant_id", "session_start", "session_end", "purchases", "revenue"))


# Watermarked daily revenue -----------------------------------------------------------

def city_daily_revenue(feed: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Rows and revenue per purchase city and day, final once the day is past ``lateness``.

    Rows arriving later than the watermark allows are dropped, which bounds
    the state to the days still open.
    """
    event = wall_clock_instant("_ts")
    timed = (with_parsed_time(feed).select("city_id", event.alias("event_time"),
                         cents("purchase_amount").alias("_cents"))
             .where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness))
    return (timed.groupBy(F.window("event_time", "1 day").alias("w"), "city_id")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("_cents").alias("_c"))
            .select("city_id", utc_day(F.col("w.start")).alias("day"), "transactions",
                    cents_to_money("_c").alias("revenue")))


def start_city_daily_revenue(feed: DataFrame, out: str, checkpoint: str,
                             lateness: str = "2 days") -> StreamingQuery:
    return _start_files(city_daily_revenue(feed, lateness), out, checkpoint)
