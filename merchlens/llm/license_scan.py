"""Search for license statements: a set-similarity join of text blocks with templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licenses and their labels. A text has one wherever its words stand in this order.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Opening statements of common licenses, which texts also give with small changes.
STATEMENTS = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance "
     "with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the "
     "gnu general public license as published by the free software foundation", "gpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the "
     "gnu lesser general public license as published by the free software foundation", "lgpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]

#: ASCII letters in lower case, digits and all other characters stay; the rest parts words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_WORDS).split()


class Template:
    """A statement as a set of tokens, the rarest in the corpus first."""

    def __init__(self, text: str, label: str, threshold: float, ranks: dict[bytes, int]) -> None:
        self.label = label
        self.words = np.array([ranks[w] for w in words_of(text)], np.int32)
        self.tokens = np.unique(self.words)
        self.needed = math.ceil(threshold * len(self.tokens) - 1e-9)
        #: Any block with enough of the tokens has one of these.
        self.prefix = self.tokens[:len(self.tokens) - self.needed + 1]

    def blocks(self, ranks: np.ndarray, most: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the blocks with enough tokens of the template, and how many each has.

        A block is a run of as many words as the template has, anywhere in the
        text, or the whole of a shorter text. ``ranks`` holds the rank of every
        word of the text, -1 for words of no template.
        """
        n = min(len(self.words), len(ranks))
        hits = np.flatnonzero(np.isin(ranks, self.prefix)) if n >= self.needed else np.zeros(0, int)
        found = [(np.zeros(0, int), np.zeros(0, int))]
        # The rarest shared token of a block comes first in its order. What can still match
        # are its words of that rank and above, so a hit without enough of them near it is out.
        for token in np.unique(ranks[hits]):
            later = np.concatenate([[0], np.cumsum(ranks >= token)])
            own = hits[ranks[hits] == token]
            near = later[np.minimum(own + n, len(ranks))] - later[np.maximum(own - n + 1, 0)]
            hits = np.setdiff1d(hits, own[near < self.needed], assume_unique=True)
        # Blocks around hits that are close together are counted in one go.
        for group in np.split(hits, np.flatnonzero(np.diff(hits) >= n) + 1) if len(hits) else []:
            first, last = max(0, group[0] - n + 1), min(group[-1], len(ranks) - n)
            for start in range(first, last + 1, most):
                stop = min(last + 1, start + most)
                part = ranks[start:stop + n - 1]
                shared = np.zeros(stop - start, int)
                for token in self.tokens:
                    seen = np.concatenate([[0], np.cumsum(part == token)])
                    shared += seen[n:] > seen[:-n]
                keep = np.flatnonzero(shared >= self.needed)
                found.append((keep + start, shared[keep]))
        starts, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        return starts, counts


class Scanner:
    """Finds phrases and statements in texts, given how many documents have each of their words."""

    def __init__(self, documents_with: dict[bytes, int], phrases: Sequence[tuple[str, str]],
                 statements: Sequence[tuple[str, str]], threshold: float) -> None:
        order = sorted({w for text, _ in (*phrases, *statements) for w in words_of(text)},
                       key=lambda w: (documents_with.get(w, 0), w))
        self.ranks = {w: i for i, w in enumerate(order)}
        self.phrases = [Template(text, label, 1.0, self.ranks) for text, label in phrases]
        self.statements = [Template(text, label, threshold, self.ranks) for text, label in statements]
        self.prefixes = {order[i] for t in (*self.phrases, *self.statements) for i in t.prefix.tolist()}

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str, float]]]:
        """Words of a text, its phrases as (start, end, label), and blocks that hold statements.

        Blocks that overlap become one, with the largest share of the statement in any.
        """
        words = words_of(text)
        if self.prefixes.isdisjoint(words):
            return len(words), [], []
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int32, len(words))
        places, blocks = [], []
        for phrase in self.phrases:
            n = len(phrase.words)
            for start in phrase.blocks(ranks)[0].tolist():
                if np.array_equal(ranks[start:start + n], phrase.words):  # the order counts too
                    places.append((start, start + n, phrase.label))
        for statement in self.statements:
            starts, counts = statement.blocks(ranks)
            n = min(len(statement.words), len(words))
            apart = np.flatnonzero(np.diff(starts) >= n) + 1
            for group, shared in zip(np.split(starts, apart), np.split(counts, apart), strict=True):
                if len(group):
                    blocks.append((int(group[0]), int(group[-1]) + n, statement.label,
                                   float(shared.max() / len(statement.tokens))))
        return len(words), sorted(places), sorted(blocks)


def documents_with_words(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How many documents have each of a few words; every task sends one row a word at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(words_of(text or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                          pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, threshold: float = 0.8,
                  phrases: Sequence[tuple[str, str]] = tuple(PHRASES),
                  statements: Sequence[tuple[str, str]] = tuple(STATEMENTS)) -> DataFrame:
    """License phrases and statements in the whole text of every document.

    Phrases and statements are templates, joined with every block of as many
    words, at any place in the text, that contains at least ``threshold`` of the
    distinct tokens of a statement, or all of a phrase in its order. Tokens are
    ordered by the number of documents that have them, counted over all of
    ``docs``. A block can only qualify if it has one of the rarest tokens of the
    template (prefix), if it is long enough, and if enough words of the block
    come after that token in the order (position); all others are left out
    uncounted. So no qualifying block is missed.

    Returns one row per input row: doc_id, n_words, phrases (start, end, label)
    and statements (start, end, label, share), with places in words and ends
    exclusive. Missing and empty texts have no words.
    """
    vocabulary = {w for text, _ in (*phrases, *statements) for w in words_of(text)}
    scanner = Scanner(documents_with_words(docs, vocabulary), phrases, statements, threshold)
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]
    types = [pa.int64(), pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("share", pa.float64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(x or "") for x in batch.column(1).to_pylist()]
            columns = [[x[0] for x in found],
                       [[dict(zip(("start", "end", "label"), p, strict=True)) for p in x[1]] for x in found],
                       [[dict(zip(("start", "end", "label", "share"), b, strict=True)) for b in x[2]]
                        for x in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_words", "phrases", "statements"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, phrases array<struct<start: long, end: long, label: string>>, "
              "statements array<struct<start: long, end: long, label: string, share: double>>")
