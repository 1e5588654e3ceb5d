"""Gap-based sessions per key, computed without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.calendar import wall_clock_seconds


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int,
               bucket_seconds: int = 600) -> DataFrame:
    """Label each row with ``session_start``, the time its session began.

    Rows of one key are ordered by ``ts``; a row more than ``gap_seconds`` after
    the previous row of its key starts a new session. Equal times never split.

    A window over a whole key would put a hot key's history in one task, so
    rows are windowed per (key, time bucket) instead. Per-bucket summaries,
    one row per key and bucket, carry the last time and the last session start
    across bucket edges; they are small (buckets per key) and windowed per key.
    """
    t = F.col(ts)
    seconds = wall_clock_seconds(t)
    rows = df.withColumn("_bucket", F.floor(seconds / F.lit(bucket_seconds)))
    by_key = Window.partitionBy(key).orderBy("_bucket")

    last_in_bucket = rows.groupBy(key, "_bucket").agg(F.max(ts).alias("_bmax"))
    carry_time = last_in_bucket.select(key, "_bucket",
                                       F.lag("_bmax").over(by_key).alias("_prev_bucket_max"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    flagged = (rows.join(carry_time, [key, "_bucket"], "left")
               .withColumn("_prev", F.coalesce(F.lag(ts).over(in_bucket), F.col("_prev_bucket_max")))
               .withColumn("_starts", F.col("_prev").isNull()
                           | (wall_clock_seconds(t) - wall_clock_seconds(F.col("_prev")) > gap_seconds)))
    # By range, so rows with equal times see the same start whatever their order.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_start_so_far", F.max(F.when(F.col("_starts"), t)).over(running))

    last_start = flagged.groupBy(key, "_bucket").agg(
        F.max(F.when(F.col("_starts"), t)).alias("_bstart"))
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    carry_start = last_start.select(key, "_bucket",
                                    F.max("_bstart").over(before).alias("_carry_start"))
    return (flagged.join(carry_start, [key, "_bucket"], "left")
            .withColumn("session_start", F.coalesce("_start_so_far", "_carry_start"))
            .drop("_bucket", "_prev_bucket_max", "_prev", "_starts", "_start_so_far",
                  "_carry_start"))

