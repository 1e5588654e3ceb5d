"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_TOKEN_BYTES = 4


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, by a byte-level BPE tokenizer.

    ``stored`` is the text of a file of the ``tokenizers`` library, whose ids these are. They are
    worked out with ``tiktoken``, which needs a fifth of the time: in such a
    vocabulary, ids follow the order of the merges. Only texts that its pattern
    can't split, with hundreds of thousands of blanks in a row, go to ``tokenizers``.
    """

    def __init__(self, stored: str) -> None:
        import tiktoken

        self.stored = stored
        parsed = json.loads(stored)
        special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        values = byte_characters()
        ranks = {bytes(values[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items()
                 if piece not in special}
        self.encoding = tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)

    @cached_property
    def original(self) -> Tokenizer:
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.stored)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # too many blanks in a row for the pattern
            ids = self.original_ids(text)
        return np.asarray(ids).astype("<u4").tobytes()

    def original_ids(self, text: str) -> list[int]:
        return self.original.encode(text, add_special_tokens=False).ids


#: Texts that tokenizers with other rules split differently, or give other ids.
PROBES = ["", " a  b\n\n c\t\r\n  ", "I'll we've IT'S they're 's", "x1234567 3.14 1,000 ²½", "¿Qué? ÀÉ éa\u0301 ß",
          "snake_case camelCase --- ...!!", "日本語 текст عربى 🙂🙂", "A a THE the The", "\u00a0\u2003 \u200b end ", "<b> </s> [SEP]"]


def checked_tokenizer(path: str) -> str:
    """The text of a tokenizer file, if ``Encoder`` gives its ids; a ValueError if it has other rules."""
    with open(path, encoding="utf-8") as file:
        stored = file.read()
    try:
        encoder = Encoder(stored)
        same = all(np.array_equal(np.frombuffer(encoder.encode(x), "<u4"), encoder.original_ids(x)) for x in PROBES)
    except (KeyError, TypeError, AttributeError, ValueError):  # no byte-level vocabulary at all
        same = False
    if not same:
        raise ValueError(f"{path} is no byte-level BPE tokenizer with the usual splitting of words")
    return stored


def combinations(units: int, depth: int) -> np.ndarray:
    """Every multiset of at most ``depth`` sizes from 1 to ``units`` that adds up to ``units``.

    One row per combination, one column per size (from 1), holding its repeats.
    """
    found = []

    def extend(sizes: list[int], left: int) -> None:
        if not left:
            found.append(np.bincount(sizes, minlength=units + 1)[1:])
        elif len(sizes) < depth:
            for size in range(sizes[-1] if sizes else 1, left + 1):
                if size == left or (len(sizes) + 1 < depth and left - size >= size):
                    extend([*sizes, size], left - size)

    extend([], units)
    return np.array(found)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by active sets (Lawson and Hanson)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        pull = a.T @ (b - a @ x)
        pull[active] = 0
        if pull.max(initial=0) <= 1e-8 * max(1.0, np.abs(b).max(initial=0)):
            break
        active[pull.argmax()] = True
        while True:
            step = np.zeros_like(x)
            step[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (step[active] > 0).all():
                x = step
                break
            low = active & (step <= 0)
            x += (x[low] / np.maximum(x[low] - step[low], 1e-300)).min() * (step - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class Packer:
    """Packs the document tails of one task.

    Tails are counted by length in ``units`` classes, each rounded up.
    Combinations of up to ``depth`` classes that fill a window exactly are
    enumerated, and non-negative least squares solves how often to use each so
    that together they match the histogram. The rounded-down counts give
    windows of whole tails. The tails left over are cut to fill first the small
    gaps that rounding leaves in those windows, then windows of their own.
    """

    def __init__(self, window: int, units: int = 32, depth: int = 4) -> None:
        self.window, self.units = window, min(units, window)
        self.combinations = combinations(self.units, depth)

    def windows(self, lengths: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """Sequences of (tail, start, length) pieces that hold every tail once.

        All are full but the last few, whose lengths are different powers of two.
        """
        unit = self.window / self.units
        classes = np.ceil(lengths / unit).astype(int)
        waiting: dict[int, list[int]] = defaultdict(list)
        for i in np.argsort(lengths, kind="stable"):
            waiting[classes[i]].append(int(i))
        histogram = np.bincount(classes, minlength=self.units + 1)[1:]
        repeats = nonnegative_least_squares(self.combinations.T.astype(float), histogram.astype(float))
        filled = []
        for k in np.argsort(-repeats, kind="stable"):
            sizes = np.repeat(np.arange(1, self.units + 1), self.combinations[k])
            need = np.bincount(sizes, minlength=self.units + 1)
            there = min((len(waiting[s]) // need[s] for s in set(sizes.tolist())), default=0)
            for _ in range(min(int(repeats[k] + 1e-6), there)):
                filled.append([(i := waiting[s].pop(), 0, int(lengths[i])) for s in sizes.tolist()])
        left = [(i, 0, int(lengths[i])) for s in sorted(waiting) for i in waiting[s]]

        def fill(sequence: list[tuple[int, int, int]], most: int) -> None:
            while most and left:
                i, start, length = left.pop()
                sequence.append((i, start, min(length, most)))
                if length > most:
                    left.append((i, start + most, length - most))
                most -= min(length, most)

        done: list[list[tuple[int, int, int]]] = []
        while filled:
            gap = self.window - sum(x[2] for x in filled[-1])
            if gap > sum(x[2] for x in left[-gap:]):
                left = filled.pop() + left  # nothing is left to fill gaps: this window gives its tails
            else:
                fill(filled[-1], gap)
                done.append(filled.pop())
        rest = sum(x[2] for x in left)
        while rest:
            size = self.window if rest >= self.window else 1 << (rest.bit_length() - 1)
            done.append([])
            fill(done[-1], size)
            rest -= size
        return done


PIECES = ("doc_id {id}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
PIECE_TYPES = [(x.split()[0], pa.binary() if x.endswith("binary") else pa.int64())
               for x in PIECES.split(", ")[1:]]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end_id: int = 1,
                   with_ids: bool = True, most_waiting: int = 16_384) -> DataFrame:
    """Documents as token sequences of ``window`` ids with no padding to speak of.

    Each text becomes its token ids and ``end_id``; a missing text is empty.
    Whole windows are cut from long documents as they come. The tails are
    packed together, ``most_waiting`` at a time, within each task: see
    ``Packer``. So nothing is shuffled, no task holds more than that many
    tails, and a lost task is simply repeated. Only the last few sequences of a
    batch are shorter than the window, with lengths that are powers of two.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. The driver
    reads it once and sends it to the tasks. A file with other rules than
    byte-level BPE is refused.

    Returns per piece: doc_id, start (its document's ids before it), length,
    ids (little-endian 32-bit, null without ``with_ids``), their CRC-32,
    doc_tokens, sequence_id, and the offset there. Every input row is packed
    once, whether or not its id is null or repeated.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = docs.sparkSession.sparkContext.broadcast(checked_tokenizer(path))
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(stored.value), Packer(window)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        tails: list[tuple[object, int, int, bytes]] = []
        rows: list[tuple] = []

        def add(doc: object, start: int, ids: bytes, total: int, offset: int) -> None:
            rows.append((doc, start, len(ids) // _TOKEN_BYTES, ids if with_ids else None,
                         zlib.crc32(ids), total, sequence, offset))

        def pack_tails() -> None:
            nonlocal sequence
            for pieces in packer.windows(np.array([len(x[3]) // _TOKEN_BYTES for x in tails], int)):
                offset = 0
                for i, start, length in pieces:
                    doc, before, total, ids = tails[i]
                    add(doc, before + start,
                        ids[start * _TOKEN_BYTES:(start + length) * _TOKEN_BYTES], total, offset)
                    offset += length
                sequence += 1
            tails.clear()

        def ready() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(rows), 2_000):
                columns = zip(*rows[i:i + 2_000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(columns, fields, strict=True)], schema=fields)
            rows.clear()

        fields = None
        for batch in batches:
            fields = fields or pa.schema([("doc_id", batch.schema.field("doc_id").type), *PIECE_TYPES])
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                total = len(ids) // _TOKEN_BYTES
                whole = total - total % window
                for start in range(0, whole, window):
                    add(doc, start, ids[start * _TOKEN_BYTES:(start + window) * _TOKEN_BYTES], total, 0)
                    sequence += 1
                if total > whole:
                    tails.append((doc, whole, total, ids[whole * _TOKEN_BYTES:]))
                if len(tails) >= most_waiting:
                    pack_tails()
                if len(rows) >= 2_000:
                    yield from ready()
        if tails:
            pack_tails()
        yield from ready()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
