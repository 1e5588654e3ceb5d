"""Filtering of web addresses by rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.llm.common import ascii_lower, saved

#: (verdict, host, path): the verdict for the host, its subdomains and every path below.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, of an address; both empty if it has no ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, 2**31 - 1))
    rest = F.substring_index(F.substring_index(F.coalesce(after, F.lit("")), "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return ascii_lower(host), F.substring(rest, F.char_length(host) + 1, 2**31 - 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) \
            & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


#: Names under which many countries register domains, as in co.uk, com.au or ac.jp.
SHARED_NAMES = ("ac co com edu firm gen go gob gouv gov govt gv ind info ltd me mil muni ne net nhs nic nom or org "
                "plc sch school web").split()


def site(host: Column) -> Column:
    """A host without user name and port."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The part of a host that somebody registered: one name more than its public suffix.

    A suffix is the last name, one of ``SHARED_NAMES`` with a country's two
    letters, or one of ``suffixes``, such as ``github.io``. Numeric addresses are
    domains of their own.
    """
    shared = host.rlike(rf"(^|\.)({'|'.join(SHARED_NAMES)})\.[a-z]{{2}}$")
    found = F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    for suffix in sorted(suffixes, key=lambda x: x.count(".")):
        under = (host == suffix) | F.endswith(host, F.lit("." + suffix))
        found = F.when(under, F.substring_index(host, ".", -suffix.count(".") - 2)).otherwise(found)
    return F.when(host.rlike(r"^(\[.*\]|[0-9.]+)$"), host).otherwise(found)


def _strength(groups: DataFrame, prior: str) -> float:
    """Prior observations a group is worth, by the method of moments over its siblings.

    The spread of group shares around their priors beyond what binomial noise
    explains is the variance of a beta prior; little extra spread means a
    strong prior. Between 1 and 1000; 10 where no group tells.
    """
    share, n = F.col("bad") / F.col("n"), F.col("n")
    noise = F.col(prior) * (1 - F.col(prior))
    got = groups.where((n > 1) & (noise > 0)).agg(
        F.sum(n * (share - F.col(prior)) ** 2 / noise).alias("spread"),
        F.sum(n).alias("n"), F.count(F.lit(1)).alias("groups")).first()
    if not got["groups"] or got["n"] <= got["groups"]:
        return 10.0
    # E[spread] = groups + rho * (n - groups) with rho = 1 / (strength + 1).
    rho = (got["spread"] - got["groups"]) / (got["n"] - got["groups"])
    return min(1000.0, max(1.0, 1 / rho - 1)) if rho > 0 else 1000.0


def host_reputation(outcomes: DataFrame, hosts: DataFrame, suffixes: Sequence[str] = (),
                    z: float = 1.64) -> DataFrame:
    """Probability that a page of a host is bad, with a bound, for every host in ``hosts``.

    ``outcomes`` has a host and a boolean ``bad`` per labelled page; ``hosts``
    has one row per host. Shares of bad pages are shrunk level by level: the
    suffix towards the share over all pages, the registered domain towards its
    suffix, the host towards its domain. Each level's beta prior has the
    strength that the spread among its groups supports. A host without
    labelled pages gets what its domain, suffix or the whole table says.

    Returns host, bad_share (posterior mean) and at_least (its lower bound,
    ``z`` posterior deviations below). Without labelled pages every host is at
    one half, and nothing is bounded above zero.

    Outcomes are summed per host before anything else, so a host with a third
    of all pages is one row per task.
    """
    def levels(df: DataFrame) -> DataFrame:
        domain = registered_domain(F.col("host"), suffixes)
        return df.withColumn("domain", domain).withColumn(
            "suffix", F.substring(F.col("domain"), F.instr("domain", ".") + 1, 2**31 - 1))

    counted = saved(levels(outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
                           .groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum(F.col("bad").cast("long")).alias("bad"))),
                    "host-outcomes")
    total = counted.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total["bad"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    found = levels(hosts.select("host").where(F.col("host").isNotNull()).distinct()).withColumn(
        "mean", F.lit(overall)).withColumn("weight", F.lit(1.0))
    prior = counted.select("suffix", "domain", "host", F.lit(overall).alias("prior")).distinct()
    for level in ("suffix", "domain", "host"):
        sums = counted.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = sums.join(prior.select(level, "prior").distinct(), level)
        strength = _strength(groups, "prior")
        shrunk = groups.select(
            level, ((F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).alias("to"),
            (F.col("n") + strength).alias("seen"))
        prior = prior.join(shrunk, level).withColumn("prior", F.col("to")).drop("to", "seen")
        found = found.join(shrunk, level, "left").select(
            "suffix", "domain", "host", F.coalesce("to", "mean").alias("mean"),
            F.coalesce("seen", F.lit(strength)).alias("weight"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.select("host", F.col("mean").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("mean") - z * deviation).alias("at_least"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], outcomes: DataFrame | None = None,
               most_bad: float = 0.5, suffixes: Sequence[str] = ()) -> DataFrame:
    """Verdict (allow or block) for every page address.

    The longest rule that fits decides. Other pages are blocked when the
    reputation of their host is bad with near certainty: when the lower bound
    of its share of bad pages is above ``most_bad``. ``outcomes`` (host, bad)
    are the labelled pages behind the reputation; by default they are the
    pages that a rule decides, blocked ones being bad. User names and ports
    make no difference to it. ``suffixes`` are public suffixes that
    ``registered_domain`` doesn't know.

    Returns page_id, host, path, rule (null if none fits), verdict, and
    bad_share, the posterior mean for the host, one row per input row. A
    missing address, or one without ``://``, has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "by_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("site", site(F.col("host")))
    if outcomes is None:
        outcomes = judged.where(F.col("by_rule").isNotNull()).select(
            "host", (F.col("by_rule.verdict") == "block").alias("bad"))
    outcomes = outcomes.withColumn("host", site(F.col("host")))
    # Written first: the join can then deal a very common host to several tasks.
    reputation = saved(host_reputation(outcomes, judged.select(F.col("site").alias("host")), suffixes),
                       "host-reputation").withColumnRenamed("host", "site")
    verdict = F.when(F.col("at_least") > most_bad, "block").otherwise("allow")
    return judged.join(reputation, "site", "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", verdict).alias("verdict"), "bad_share")
