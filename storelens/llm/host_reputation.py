"""Judge web pages by the reputation of their host.

Labelled pages say how often a host's pages are good.  Few labels prove little,
so each host is shrunk towards its registered domain, the domain towards its
suffix and the suffix towards all pages, with beta-binomial priors whose
strength is estimated from the labels themselves (empirical Bayes).  A host is
allowed when the lower bound of its posterior good rate reaches ``min_good``.

Explicit rules come first: the longest rule that fits a url decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage

#: Second-level labels that registries sell names under (example.co.uk).
REGISTRY_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


def host_of(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path of a url up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def domain_of(host: Column) -> Column:
    """Registered domain: the last two labels of a host, or three below a registry label."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    n = F.size(labels)
    registry = (n > 2) & (F.length(F.get(labels, n - 1)) == 2) & F.get(labels, n - 2).isin(REGISTRY_LABELS)
    take = F.least(n, F.when(registry, 3).otherwise(2))
    return F.array_join(F.slice(labels, n - take + 1, take), ".")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    A rule is (verdict, host/path).  It fits its host and all subdomains where
    the url's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):  # the longest is tested last, so outermost
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def _prior_strength(groups: DataFrame) -> float:
    """Beta-binomial prior size by moments, from (n, good) of each group."""
    totals = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("between"),
    ).first()
    if not totals["n"] or totals["k"] < 2:
        return 10.0
    n, k, rate = totals["n"], totals["k"], totals["good"] / totals["n"]
    noise = rate * (1 - rate)
    spread = totals["between"] - n * rate * rate - (k - 1) * noise
    room = noise * (n - totals["squares"] / n - (k - 1))
    correlation = min(max(spread / room, 1e-3), 0.5) if room > 0 else 0.1
    return (1 - correlation) / correlation


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """One row per host of ``pages``: host, good_rate (posterior mean) and good_at_least (lower bound).

    ``pages`` has page_id and host, ``outcomes`` has page_id and good (boolean).
    A page with several outcomes is good only if all are.  Hosts without labels
    take the prior of their domain.
    """
    labelled = outcomes.where(F.col("good").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = cut_lineage(
        pages.join(labelled, "page_id", "left")
        .groupBy("host")
        .agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
        .withColumn("domain", domain_of(F.col("host")))
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )

    def pooled(key: str) -> DataFrame:
        return hosts.groupBy(key).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    overall = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    rate = F.lit((overall["good"] or 0) + 1) / F.lit((overall["n"] or 0) + 2)
    for key in ("suffix", "domain"):
        groups = pooled(key)
        strength = _prior_strength(groups.where("n > 0"))
        groups = groups.select(key, F.col("n").alias("_n"), F.col("good").alias("_good"))
        hosts = hosts.join(groups, key).withColumn(
            f"{key}_rate", (F.col("_good") + strength * rate) / (F.col("_n") + strength)
        ).drop("_n", "_good")
        rate = F.col(f"{key}_rate")
    strength = _prior_strength(hosts.where("n > 0"))
    good, total = F.col("good") + strength * rate, F.col("n") + strength
    mean = good / total
    deviation = F.sqrt(mean * (1 - mean) / (total + 1))
    return hosts.select("host", mean.alias("good_rate"), (mean - z * deviation).alias("good_at_least"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), min_good: float = 0.5
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), good_at_least.

    A page with a null url, or one without ``://``, has an empty host, which is
    judged like any other host.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    reputation = cut_lineage(host_reputation(parsed, outcomes))  # a plain side lets a hot host's pages be split
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("good_at_least") >= min_good, "allow").otherwise("block")
    return parsed.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "good_at_least"
    )
