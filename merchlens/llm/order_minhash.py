"""Document fingerprints that follow edit distance: Order MinHash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in a k-mer (a power of two), sketches in a signature.
K, SKETCHES = 16, 64
_RNG = np.random.default_rng(20)
_MULTIPLIERS = _RNG.integers(1 << 31, dtype=np.uint32, size=SKETCHES) * np.uint32(2) + np.uint32(1)
_MASKS = _RNG.integers(1 << 32, dtype=np.uint32, size=SKETCHES)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 32-bit numbers over all others, one to one."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def numbered_kmers(text: str) -> np.ndarray:
    """A hash for every k-mer of a text and how often it occurred before, in text order.

    A text shorter than a k-mer is one k-mer; an empty text has none.
    """
    keys = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint32(1)
    if not len(keys):
        return keys
    span, factor = 1, 0x01000193
    while span < K and len(keys) > span:  # from runs of 1, 2, 4, ... characters to the next
        keys = keys[:-span] * np.uint32(factor) + keys[span:]
        span, factor = 2 * span, factor * factor % (1 << 32)
    keys = _mix(keys)
    order = np.sort(keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
    place = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    alike = (order >> np.uint64(32)).astype(np.uint32)
    starts = np.flatnonzero(np.concatenate([[True], alike[1:] != alike[:-1]]))
    if len(starts) == len(keys):
        return keys
    earlier = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    numbered = np.empty_like(keys)
    again = _mix(alike + earlier.astype(np.uint32) * np.uint32(0x9E3779B1))
    numbered[place] = np.where(earlier > 0, again, alike)
    return numbered


def signature(text: str) -> np.ndarray:
    """One 16-bit number per sketch.

    Each sketch orders the numbered k-mers at random, takes the two smallest,
    and hashes them in the order in which they stand in the text.
    """
    kmers = numbered_kmers(text)
    if not len(kmers):
        return np.zeros(SKETCHES, np.uint16)
    chosen = np.zeros((SKETCHES, 2), np.int64)
    step = max(1, (1 << 16) // len(kmers))
    for i in range(0, SKETCHES, step):
        ranks = kmers[None, :] * _MULTIPLIERS[i:i + step, None]
        ranks ^= _MASKS[i:i + step, None]
        rows = np.arange(len(ranks))
        chosen[i:i + step, 0] = first = ranks.argmin(1)
        ranks[rows, first] = 0xFFFFFFFF
        chosen[i:i + step, 1] = ranks.argmin(1)
    chosen.sort(1)
    pair = kmers[chosen]
    return (_mix(pair[:, 0] * np.uint32(0x9E3779B1) ^ _mix(pair[:, 1])) >> np.uint32(16)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of sketches that agree: 1 for equal texts, near 0 for unrelated ones."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def hex_signature(found: np.ndarray) -> str:
    return found.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (256 hexadecimal digits) of every whole text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hex_signature(signature(x or "")) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint string")


def in_order_with_next(docs: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Documents dealt into stretches of ascending doc_id, each with the row that comes after it.

    The smallest id of each stretch is found on the ids alone. That row is
    also sent to the stretch before, with ``follows`` true, where it sorts
    last; the very first row follows the very last. So every document meets
    its successor in one task, texts are shuffled once, and no task holds more
    than a few stretches. There are as many tasks as keep each at about
    ``task_bytes`` of text. Ids are whole numbers; missing ones come first.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // task_bytes))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    firsts = sorted(r["first"] for r in docs.select(key.alias("key")).repartitionByRange(4 * tasks, "key")
                    .groupBy(F.spark_partition_id()).agg(F.min("key").alias("first")).collect())
    known = spark.sparkContext.broadcast(np.array(firsts, np.int64))

    @F.pandas_udf("long")
    def stretch(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(known.value, keys.to_numpy(), "right") - 1
        return pd.Series(2 * at + (known.value[at] == keys.to_numpy()))

    own = F.struct(F.shiftright("place", 1).alias("stretch"), F.lit(False).alias("follows"))
    before = F.struct(F.pmod(F.shiftright("place", 1) - 1, F.lit(max(1, len(firsts)))).alias("stretch"),
                      F.lit(True).alias("follows"))
    places = F.when(F.col("place") % 2 == 1, F.array(own, before)).otherwise(F.array(own))
    return (docs.select("doc_id", "text", key.alias("key")).withColumn("place", stretch("key"))
            .select("doc_id", "text", "key", F.explode(places).alias("at"))
            .select("at.stretch", "at.follows", "key", "doc_id", "text")
            .repartition(tasks, "stretch").sortWithinPartitions("stretch", "follows", "key", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far each document's fingerprint follows an edit, and tells it from the next document.

    The edited text has its last half replaced by the start of the next
    document in ascending doc_id; the last document is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness from 0 to 1), one row per input row.
    A missing text counts as empty; two empty texts are alike.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # stretch, id, text and signature of the row that waits for its successor
        for batch in batches:
            rows = []
            for at, follows, doc, text in zip(
                    *(batch[x].to_pylist() for x in ("stretch", "follows", "doc_id", "text")), strict=True):
                text = text or ""
                if follows and last is None:
                    continue
                own = signature(text)
                if last is not None:
                    _, before, old, found = last
                    new = edited(old, text)
                    changed = signature(new)
                    rows.append((before, len(old), hashlib.sha256(new.encode()).hexdigest(),
                                 hex_signature(found), hex_signature(changed),
                                 likeness(found, changed), likeness(found, own)))
                last = None if follows else (at, doc, text, own)
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_order_with_next(docs).mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
