"""Effects of filter orders against running every order by hand."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from merchlens.llm.filter_audit import audit_filters, lattice_edges

DOCS = "doc_id long, text string, source string, part string, n int"
LABELS = "doc_id long, quality int, toxic int"


def by_hand(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    marks = defaultdict(lambda: (False, False))
    for i, good, toxic in labels:
        marks[i] = (marks[i][0] or good == 1, marks[i][1] or toxic == 1)
    seen, parts = set(), defaultdict(list)
    for i, text, source, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        own = marks[i] if i is not None else (False, False)
        parts[source or ""].append(("".join(f for f, x in zip("ABCDE", fails) if x), *own))
    rows = []
    for part, all_rows in parts.items():
        total, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = all_rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                failing = sum(f in r[0] for r in all_rows)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), failing - len(gone),
                                  sum(r[0] == f for r in all_rows), sum(r[1] for r in gone),
                                  sum(r[2] for r in gone))))
        rows += [(*row, total[f]) for f, row in steps]
    return sorted(rows)


def test_every_order_matches_running_it(spark):
    # Made-up texts: clean, short, repetitive, shouting, with marks, and copies of each.
    clean = " ".join(f"w{i}" for i in range(60))
    texts = [clean, "short", "same word " * 40, clean.upper(), clean + " $", None, "", clean + " é",
             "SHORT & LOUD", "\t\n", clean.replace(" ", "\x0b")]
    docs = [(i, texts[i * 7 % len(texts)], [None, "", "web", "books"][i % 4], "extra", i) for i in range(60)]
    docs += [(None, clean, "web", None, None), (100, "only here", None, "x", 1)]
    labels = [(i, i % 3 % 2, i % 5 == 0) for i in range(0, 50, 2)] + [(4, 1, 1), (None, 1, 1), (7, None, None)]
    labels = [(i, g, None if t is None else int(t)) for i, g, t in labels]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert sorted(tuple(r) for r in found.collect()) == by_hand(docs, labels)


def test_equal_rows_leave_one_that_is_no_copy(spark):
    docs = spark.createDataFrame([(1, "a", "s", "", 0), (1, "a", "s", "", 0)], DOCS)
    first = audit_filters(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' AND step = 1")
    assert [(r.kept, r.removed) for r in first.collect()] == [(1, 1)]


def test_empty_table_has_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).isEmpty()


def test_every_order_passes_one_edge_a_step():
    edges = lattice_edges(4)
    assert len(edges) == 4 * 2 ** 3
    for size in range(4):
        assert sum(orders for before, _, orders in edges if before.bit_count() == size) == 24
