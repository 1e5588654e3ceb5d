"""Identity groups equal a brute-force union-find over the same records."""

from __future__ import annotations

import os

import pytest

from merchlens.plans import identity, jobs


def _brute_force(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for mid, name in records:
        parent.setdefault(mid, mid)
        if name is not None:
            key = " ".join(name.lower().split())
            by_key.setdefault(key, []).append(mid)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for mid in parent:
        groups.setdefault(find(mid), []).append(mid)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for mid in members:
            out[mid] = (smallest, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    records = [(r[0], r[1]) for r in
               jobs.merchants(spark, data_dir).select("merchant_id", "merchant_name").collect()]
    expected = _brute_force(records)
    got = {r["merchant_id"]: (r["group_id"], r["group_size"])
           for r in jobs.merchant_identity_groups(spark, data_dir).collect()}
    assert got == expected


def test_chain_through_two_names(spark):
    # Made-up registry: c links the names of a and d; e has no name.
    rows = [("d", "Corner Shop"), ("a", "  corner   SHOP"), ("c", "Corner shop"),
            ("c", "Blue Cafe"), ("b", "blue cafe "), ("e", None), ("f", "Elsewhere")]
    df = spark.createDataFrame(rows, "merchant_id string, merchant_name string")
    got = {r["merchant_id"]: (r["group_id"], r["group_size"])
           for r in identity.merchant_identity_groups(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "e": ("e", 1), "f": ("f", 1)}
