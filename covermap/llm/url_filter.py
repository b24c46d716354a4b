"""Filtering of URLs by rules and by the reputation of their hosts.

A host's reputation is the share of its pages that turned out well. Hosts with few known
outcomes say little by themselves, so each is shrunk towards its registered domain, the domain
towards its suffix and the suffix towards all pages: the parent's rate is the mean of a beta
prior, whose weight is estimated from how much the children of all parents really differ.
A host is blocked only when even the upper bound of its posterior stays below the wanted share.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import settled

#: Least share of good pages that a host may have.
LEAST_GOOD = 0.5
#: Standard normal quantile of the posterior bound: 95 percent, one-sided.
QUANTILE = 1.645
#: The weight of a prior, in pages, lies within these bounds.
WEIGHTS = (1.0, 10_000.0)
#: Second-level labels under which countries register domains, as in co.uk.
REGISTRIES = ("ac", "co", "com", "edu", "gov", "net", "org")
SUFFIX = rf"(?:{'|'.join(REGISTRIES)})\.[a-z][a-z]|[^.]*"
#: Hosts with more than this part of all pages are joined apart; there can be no more than its inverse.
LARGE_PART = 0.001


class Rule(NamedTuple):
    """A verdict on a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The last label of a host, or the last two under a country's registry (``co.uk``)."""
    return F.regexp_extract(host, rf"(?:^|\.)({SUFFIX})$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?(?:{SUFFIX}))$", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; the longer host wins a tie."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(children: DataFrame, parents: DataFrame, level: str, above: str) -> DataFrame:
    """``children`` with the beta posterior of their rate, whose prior has the parent's ``rate`` as its mean.

    The weight of the prior follows from moments: outcomes of one child agree more often than
    chance by 1 / (weight + 1).
    """
    known = children.join(parents.select(above, F.col("rate").alias("prior")), above)
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread)
    likeness = F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * spread))
    low, high = WEIGHTS
    bounded = F.greatest(F.lit(1 / (high + 1)), F.least(F.lit(1 / (low + 1)), F.coalesce(likeness, F.lit(1.0))))
    weight = known.agg((1 / bounded - 1).alias("weight")).first()["weight"]
    a = F.col("good") + weight * F.col("prior")
    b = F.col("n") - F.col("good") + weight * (1 - F.col("prior"))
    return known.select(*[c for c in children.columns if c != "rate"], a.alias("a"), b.alias("b"), (a / (a + b)).alias("rate"))


def host_reputations(outcomes: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Per host: pages, known outcomes ``n``, ``good`` ones, the expected share ``rate`` and its bound ``at_most``.

    ``outcomes`` has host and good (true, false, or null where not known), one row per page.
    The bound is taken on the scale of log odds, where the posterior is close to normal.
    """
    counts = [F.sum("pages").alias("pages"), F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = outcomes.groupBy("host").agg(F.count("*").alias("pages"), F.count("good").alias("n"), F.count_if("good").alias("good"))
    hosts = settled(hosts.select("*", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), F.lit("").alias("root")))
    domains = hosts.groupBy("domain", "suffix", "root").agg(*counts)
    suffixes = hosts.groupBy("suffix", "root").agg(*counts)
    # One good and one bad page more keep the overall rate off 0 and 1.
    root = hosts.groupBy("root").agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("rate"))
    suffixes = _shrunk(suffixes, root, "suffix", "root")
    domains = _shrunk(domains, suffixes, "domain", "suffix")
    found = _shrunk(hosts, domains, "host", "domain")
    odds = F.ln(F.col("a") / F.col("b")) + quantile * F.sqrt(1 / F.col("a") + 1 / F.col("b"))
    return found.select("host", "pages", "n", "good", "rate", (1 / (1 + F.exp(-odds))).alias("at_most"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), least_good: float = LEAST_GOOD) -> DataFrame:
    """A verdict on every page: the longest fitting rule's, else by the reputation of its host.

    ``pages`` has page_id and url, ``outcomes`` page_id and good (boolean); other columns are
    ignored. Returned are page_id, host, path, rule (null where none fits), verdict
    (``allow`` or ``block``), and the host's ``host_rate`` and ``host_at_most``. Without a rule,
    a host is blocked when ``host_at_most`` is below ``least_good``.

    Null urls and those without ``://`` have an empty host and path and are judged together.
    A repeated page gives as many rows. Of several outcomes of one page, a bad one counts;
    null outcomes and pages without one say nothing. Without any outcome no host is blocked.
    """
    known = outcomes.where("page_id IS NOT NULL").groupBy("page_id").agg(F.bool_and("good").alias("good"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputations = settled(host_reputations(urls.join(known, "page_id", "left").select("host", "good")))
    reputations = reputations.select("host", "pages", F.col("rate").alias("host_rate"), F.col("at_most").alias("host_at_most"))
    limit = LARGE_PART * (reputations.agg(F.sum("pages")).first()[0] or 0)
    large = F.broadcast(reputations.where(F.col("pages") > limit))
    small = reputations.where(F.col("pages") <= limit)
    # Pages of large hosts never reach the shuffle that brings the other hosts' pages together.
    judged = urls.join(large, "host").unionByName(urls.join(large, "host", "left_anti").join(small, "host"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("host_at_most") < least_good, "block").otherwise("allow")
    return judged.withColumn("found", rule).select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "host_rate", "host_at_most")
