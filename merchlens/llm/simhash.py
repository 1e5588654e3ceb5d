"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import saved, without_ids
from merchlens.operators.components import components_of_pairs

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(_UPPER, _LOWER)


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    Words are runs without ASCII white space, A-Z in lower case. A shingle is
    ``shingle`` words joined by spaces, or all words of a shorter text, and is
    hashed by XXH64 with seed 42. A bit is set if over half the hashes have it.
    No words give zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().translate(_FOLD).split()
    if not words:
        return 0
    counts, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for i in range(0, n, 20_000):  # bounds the memory for very long texts
        part = words[i:i + 20_000 + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [part]
        hashes = np.array([xxh64_intdigest(b" ".join(x), 42) for x in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, carried: Column | str = "doc_id") -> DataFrame:
    """A column of ``docs`` and the SimHash of the whole text as a signed long, for every row."""
    rows = docs.select(F.col(carried) if isinstance(carried, str) else carried, "text")
    name = rows.columns[0]

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x or "", shingle) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             [name, "fingerprint"])

    return rows.mapInArrow(hash_texts, rows.select(name).schema.add("fingerprint", "long"))


def references(n: int) -> list[int]:
    """``n`` reference fingerprints, far from each other, from multiples of the golden ratio."""
    return [int(np.int64(np.uint64((i * 0x9E3779B97F4A7C15) % 2**64))) for i in range(1, n + 1)]


def near_pairs(prints: DataFrame, max_bits: int, pivots: int = 12, crowd: int = 64) -> DataFrame:
    """Links between the distinct values of ``fingerprint`` that differ in few bits.

    Distances to ``pivots`` reference fingerprints are worked out once for each
    value. Values that differ in d bits differ by at most d in each of these
    coordinates, so pairs with a larger coordinate difference are discarded,
    and the bits of the others are compared.

    To avoid comparing all with all, only values that share a block are paired:
    the 64 bits fall into ``max_bits + 2`` parts, at least two of which are the
    same in any linked pair. Blocks of over ``crowd`` values, such as those of a
    large family of near copies, are not paired but chained, see ``chained``.

    Returns columns a and b. All linked values are connected by the pairs,
    directly or through others, and every pair is linked at ``max_bits``.
    """
    parts = max_bits + 2
    value = F.col("fingerprint")
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) | ((1 << edges[j + 1]) - (1 << edges[j]))
             for i, j in combinations(range(parts), 2)]
    blocks = F.array(*[F.struct(F.lit(k).alias("part"), value.bitwiseAND(F.lit(_signed(m))).alias("bits"))
                       for k, m in enumerate(masks)])
    members = prints.select(value, F.explode(blocks).alias("block")).select("fingerprint", "block.*")
    sizes = members.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = saved(members.join(sizes, ["part", "bits"]), "simhash-blocks")

    table = shared.where(F.col("size") <= crowd).select(
        "part", "bits", "fingerprint",
        *[F.bit_count(value.bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}")
          for i, p in enumerate(references(pivots))])
    left, right = table.alias("l"), table.alias("r")
    near = F.lit(True)
    for i in range(pivots):
        near &= F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) <= max_bits
    pairs = left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.bits") == F.col("r.bits"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint")) & near)
    pairs = pairs.where(F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
                        <= max_bits).select(F.col("l.fingerprint").alias("a"),
                                            F.col("r.fingerprint").alias("b"))
    crowded = shared.where(F.col("size") > crowd).select("fingerprint").distinct()
    return pairs.unionByName(chained(crowded, max_bits)).distinct()


def chained(values: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all values within ``max_bits``, without comparing pairs.

    Two values differ in at most two bits exactly when changing at most one bit
    in each can make them equal. So every value is listed under itself and its
    64 neighbours, and the few values under one entry are linked to the first.
    Each value gives 65 rows, however alike the values are. With ``max_bits``
    of 1 or 0, or above 2, pairs of bits are changed accordingly.
    """
    value = F.col("fingerprint")
    near = [0] + [1 << i for i in range(64)] * (max_bits >= 1)
    if max_bits > 2:
        near += [(1 << i) | (1 << j) for i, j in combinations(range(64), 2)]
    if max_bits > 4:
        raise ValueError("at most 4 differing bits are supported")
    listed = values.select(value, F.explode(F.array(*[F.lit(_signed(x)) for x in near])).alias("change"))
    listed = listed.select(value.bitwiseXOR(F.col("change")).alias("entry"), "fingerprint")
    under = listed.groupBy("entry").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    linked = under.where(F.size("all") > 1).select(
        F.element_at("all", 1).alias("a"), F.explode(F.slice("all", 2, 2**31 - 2)).alias("b"))
    return linked.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def hex_digits(value: Column) -> Column:
    """A signed long as 16 lowercase hexadecimal digits of its 64 bits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Copies with one fingerprint count as one value throughout, so neither the
    number of copies nor the size of a family makes pairs multiply. Returns
    doc_id, fingerprint (hexadecimal) and component_id, the smallest doc_id of
    the group, one row per input row. Missing and empty texts have fingerprint
    zero. Rows without an id follow their fingerprint, and only name no group.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    placed = linked(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_bits)
    names = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def linked(values: DataFrame, max_bits: int) -> DataFrame:
    """``values``, one row per fingerprint, with the ``group`` that each is linked to."""
    groups = components_of_pairs(near_pairs(values, max_bits), "a", "b")
    return values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        *values.columns, F.coalesce("component", "fingerprint").alias("group"))


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One whole row of ``docs`` per group of near duplicates: the one with the smallest id.

    Where ids are unique, the others are left out by id. Where rows repeat an id
    or lack one, an id doesn't name a row; then every row carries its fingerprint
    to its group, and a row without an id stays only if no other there has one.
    """
    unclear = docs.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull())
    if unclear.isEmpty():
        return without_ids(docs, near_duplicates(docs, shingle, max_bits).where("doc_id != component_id"))
    prints = saved(fingerprints(docs, shingle, F.struct(*docs.columns).alias("row")), "simhash-rows")
    placed = linked(prints.select("fingerprint").distinct(), max_bits)
    first = F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row.text"))
    return prints.join(placed, "fingerprint").groupBy("group").agg(first.alias("row")).select("row.*")
