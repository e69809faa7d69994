"""Judge page URLs by given rules, and by the reputation of their host beyond them.

Reputation is learnt from pages with a known outcome. A host with few known
pages says little, so its share of good pages is shrunk towards that of its
registered domain, which is shrunk towards its public suffix, and that towards
the whole table: at each level a beta prior, whose weight is estimated from how
much the groups of that level differ, is updated by the pages seen below it.
A page passes if the lower bound of its host's posterior reaches a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import tables

# Host, start of the path, and verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Standard deviations below the posterior mean, and the share of good pages asked for.
BOUND = 1.0
LEAST_GOOD = 0.3
# Limits of a prior's weight in pages, for levels whose groups look all alike or nothing alike.
PRIOR_PAGES = (2.0, 1000.0)


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.coalesce(tables.ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _levels(hosts: DataFrame) -> DataFrame:
    """Add the registered domain (last two labels) and the suffix (last label) of ``host``."""
    return hosts.select(
        "*",
        F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior ``alpha`` and ``beta`` of groups with ``good`` and ``seen`` pages and a parent's ``mean``.

    The prior has the parent's mean. Its weight is found by moments: groups that
    differ more than chance from their parents' means give a light prior.
    """
    mean = F.col("mean")
    excess = F.pow(F.col("good") - F.col("seen") * mean, 2) - F.col("seen") * mean * (1 - mean)
    room = F.col("seen") * (F.col("seen") - 1) * mean * (1 - mean)
    alike = F.try_divide(F.sum(excess), F.sum(room))
    weight = F.least(F.greatest(F.try_divide(1 - alike, alike), F.lit(PRIOR_PAGES[0])), F.lit(PRIOR_PAGES[1]))
    prior = groups.agg(F.when(alike > 0, weight).otherwise(F.lit(PRIOR_PAGES[1]))).scalar()
    return groups.withColumn("prior_pages", prior).select(
        *groups.columns,
        (mean * F.col("prior_pages") + F.col("good")).alias("alpha"),
        ((1 - mean) * F.col("prior_pages") + F.col("seen") - F.col("good")).alias("beta"),
    )


def host_reputation(pages: DataFrame, bound: float = BOUND) -> DataFrame:
    """Per host: pages ``seen`` and ``good``, the posterior mean ``reputation`` and its lower bound ``at_least``.

    ``pages`` has ``host`` and ``good`` (1, 0, or null where the outcome is not
    known). Hosts without a known page rest on the levels above them; a table
    without any known page gives every host an even prior.
    """
    hosts = _levels(pages.groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"), F.count("good").cast("double").alias("seen")
    ))

    def summed(level: str, *above: str) -> DataFrame:
        return hosts.groupBy(level, *above).agg(F.sum("good").alias("good"), F.sum("seen").alias("seen"))

    posterior = (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean")
    whole = hosts.agg(
        (F.coalesce(F.sum("good"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("seen"), F.lit(0.0)) + 2)
    ).scalar()
    suffixes = _shrunk(summed("suffix").withColumn("mean", whole)).select("suffix", posterior)
    domains = _shrunk(summed("domain", "suffix").join(suffixes, "suffix")).select("domain", posterior)
    found = _shrunk(hosts.join(domains, "domain"))
    total = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / total
    return found.select(
        "host", "seen", "good", mean.alias("reputation"),
        (mean - F.lit(bound) * F.sqrt(mean * (1 - mean) / (total + 1))).alias("at_least"),
    )


def judge(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    url: str = "url",
    bound: float = BOUND,
    least_good: float = LEAST_GOOD,
) -> DataFrame:
    """Return ``page`` (a struct of the input's columns), ``host``, ``path``, ``rule``, ``verdict``, ``at_least``.

    A page that a rule fits takes the rule's verdict, and counts as a known
    outcome of its host. The others pass if their host's bound reaches
    ``least_good``. URLs that are null or have no host share the empty host.
    """
    rows = pages.select(
        F.struct(*[pages[c] for c in pages.columns]).alias("page"),
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
    )
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = rows.select("host", (F.col("match.verdict") == "allow").cast("int").alias("good"))
    reputation = host_reputation(known, bound).select("host", "at_least")
    by_host = F.when(F.col("at_least") >= least_good, "allow").otherwise("block")
    return rows.join(reputation, "host", "left").select(
        "page", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "at_least"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each crawled page, by rule or by its host's reputation."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages).select("page.page_id", "host", "path", "rule", "verdict", "at_least")
