"""Registered domains, and shrunken reputations against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from merchlens.llm.host_reputation import host_reputation, judge_urls, registered_domain, site


@pytest.mark.parametrize("host,domain", [
    ("www.a.com", "a.com"), ("a.com", "a.com"), ("x.y.shop.com.au", "shop.com.au"), ("b.co.uk", "b.co.uk"),
    ("co.uk", "co.uk"), ("me.blog.github.io", "blog.github.io"), ("10.0.0.1", "10.0.0.1"), ("localhost", "localhost"),
    ("telecom.de", "telecom.de"), ("www.telecom.de", "telecom.de"), ("[::1]", "[::1]"), ("", "")])
def test_registered_domains(spark, host, domain):
    row = spark.createDataFrame([(host,)], "h string").select(registered_domain(F.col("h"), ["github.io"]).alias("d"))
    assert row.first().d == domain


def test_users_and_ports_share_a_reputation(spark):
    hosts = ["me:pass@a.com:80", "a.com", "a.com:", "[::1]:8080"]  # made-up addresses
    found = spark.createDataFrame([(h,) for h in hosts], "h string").select(site(F.col("h")).alias("s")).collect()
    assert [r.s for r in found] == ["a.com", "a.com", "a.com", "[::1]"]
    pages = spark.createDataFrame([(1, "http://bad.com.au:81/x"), (2, "http://good.com.au/x"), (3, None)],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.com.au", True)] * 60 + [("good.com.au", False)] * 60
                                     + [(f"h{i}.com.au", i % 2 == 0) for i in range(50)], "host string, bad boolean")
    verdicts = {r.page_id: (r.host, r.verdict) for r in judge_urls(pages, [], outcomes).collect()}
    assert verdicts == {1: ("bad.com.au:81", "block"), 2: ("good.com.au", "allow"), 3: ("", "allow")}


def by_hand(outcomes, hosts):
    """Posterior means with the same priors, level by level, over (host, bad) pairs of hosts a.b.c."""
    levels = [lambda h: h.split(".", 1)[1].split(".", 1)[1], lambda h: h.split(".", 1)[1], lambda h: h]
    mean = {h: (sum(b for _, b in outcomes) + 0.5) / (len(outcomes) + 1) for h in {*hosts, *dict(outcomes)}}
    for level in levels:
        groups = {}
        for host, bad in outcomes:
            n, k, _ = groups.get(level(host), (0, 0, 0))
            groups[level(host)] = n + 1, k + bad, mean[host]
        told = [(n, k, p) for n, k, p in groups.values() if n > 1 and 0 < p < 1]
        spread = sum(n * (k / n - p) ** 2 / (p * (1 - p)) for n, k, p in told)
        total = sum(n for n, _, _ in told)
        strength = 10.0
        if told and total > len(told):
            rho = (spread - len(told)) / (total - len(told))
            strength = min(1000.0, max(1.0, 1 / rho - 1)) if rho > 0 else 1000.0
        after = {g: (k + strength * p) / (n + strength) for g, (n, k, p) in groups.items()}
        mean = {h: after.get(level(h), m) for h, m in mean.items()}
    return {h: mean[h] for h in hosts}


def test_reputation_shrinks_level_by_level(spark):
    outcomes = [(f"h{i % 7}.d{i % 5}.s{i % 3}", (i * i) % 11 < 2 + 3 * (i % 3)) for i in range(400)]
    hosts = ["h0.d0.s0", "new.d1.s1", "new.new.s2", "new.new.new"]
    found = host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"),
                            spark.createDataFrame([(h,) for h in hosts], "host string"))
    assert {r.host: r.bad_share for r in found.collect()} == pytest.approx(by_hand(outcomes, hosts))
