"""License phrases and statements against comparing every block of words."""

from __future__ import annotations

import random

import numpy as np

from merchlens.llm.license_scan import PHRASES, STATEMENTS, Scanner, scan_licenses, words_of

DOCS = "doc_id long, text string, n_words string, phrases int"


def test_filters_miss_no_block():
    rng = random.Random(2)
    known = sorted({w for text, _ in PHRASES + STATEMENTS for w in words_of(text)})
    for _ in range(150):
        words: list[bytes] = []
        for text, _ in rng.sample(STATEMENTS, rng.randrange(4)):  # made-up texts with damaged statements
            words += [w for w in words_of(text) if rng.random() < 0.93]
            words += rng.choices([*known, b"other"], k=rng.randrange(30))
        scanner = Scanner({w: rng.randrange(50) for w in known}, PHRASES, STATEMENTS, 0.8)
        ranks = np.array([scanner.ranks.get(w, -1) for w in words], np.int32)
        for template in scanner.phrases + scanner.statements:
            tokens, n = set(template.tokens.tolist()), min(len(template.words), len(words))
            every = [(i, len(tokens & set(ranks[i:i + n].tolist()))) for i in range(len(words) - n + 1)]
            starts, counts = template.blocks(ranks)
            assert list(zip(starts.tolist(), counts.tolist())) == [x for x in every if x[1] >= template.needed]


def test_places_in_whole_texts(spark):
    late = "word " * 30_000 + "Released under the MIT\nLicense."
    odd = [(1, "(C) CC-BY, cc by; éCC BY", "x", 1), (2, late, None, None), (3, None, "", 0), (4, "", "", 0),
           (None, "GNU general PUBLIC license gnu General Public License", "", 0), (2, late, None, None),
           (5, "license apache by cc", "", 0), (6, "gnu general public", "", 0)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(odd, DOCS)).collect()}
    assert [tuple(p) for p in found[1].phrases] == [(1, 3, "cc-by"), (3, 5, "cc-by")]
    assert [tuple(p) for p in found[2].phrases] == [(30_003, 30_005, "mit")]
    assert (found[3].n_words, found[4].n_words, found[5].phrases, found[6].phrases) == (0, 0, [], [])
    assert [p.start for p in found[None].phrases] == [0, 4]


def test_changed_statements_are_found(spark):
    text = ("Notes first. Permission is hereby granted, free of charge, to anyone obtaining a copy of the "
            "software, to use it.")
    docs = [(1, text, "", 0), (2, "Permission is free of charge to any person.", "", 0)]
    found = {r.doc_id: r.statements for r in scan_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert [s.label for s in found[1]] == ["mit"] and 0.8 <= found[1][0].share < 1
    assert found[2] == []


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOCS)).isEmpty()
