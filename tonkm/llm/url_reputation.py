"""URL filter: a curated rule list, and host reputation where no rule fits.

A list that names a host has looked at it: pages it blocks there are labelled as
blocked, and those it allows or leaves alone as allowed. A host's rate of blocked
pages is shrunk towards its registered domain's, that towards its suffix's, and that
towards the overall rate, each through a beta-binomial prior whose strength is
estimated from the data (empirical Bayes). What is uncertain about a group stays
uncertain for those below it. A host is blocked only when the lower posterior bound
of its blocked rate is above one half: little evidence never blocks a host, and a
suffix without labelled pages gives none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, then the start of a path: ``example.com/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        return self.covers(host) & path.startswith("/" + self.pattern.partition("/")[2])

    def covers(self, host: Column) -> Column:
        rule_host = self.pattern.partition("/")[0]
        return (host == rule_host) | host.endswith("." + rule_host)


@dataclass(frozen=True)
class ReputationConfig:
    z: float = 1.645                  # one-sided 95 % posterior bound
    block_above: float = 0.5
    strengths: tuple[float, float] = (1.0, 1000.0)  # least and most pseudo-pages of a prior
    #: Second-level labels that belong to the suffix of two-letter country domains, as in co.uk.
    second_level: tuple[str, ...] = ("ac", "co", "com", "edu", "gob", "gov", "net", "org")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of the longest fitting rule's pattern and verdict, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))
    return F.coalesce(*[
        F.when(r.fits(host, path), F.struct(F.lit(r.pattern).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered
    ])


def _suffix_and_domain(host: Column, config: ReputationConfig) -> tuple[Column, Column]:
    labels = F.split(F.regexp_replace(host, r":\d*$|\.$", ""), r"\.")
    n = F.size(labels)
    last = F.element_at(labels, -1)
    country = (n >= 3) & (F.length(last) == 2) & F.get(labels, n - 2).isin(*config.second_level)
    of = lambda k: F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), k), ".")
    return F.when(country, of(2)).otherwise(last), F.when(country, of(3)).otherwise(of(2))


def _strength(children: DataFrame, config: ReputationConfig) -> float:
    """Beta-binomial prior strength by the method of moments, from one aggregated row.

    ``children`` has pages ``n``, blocked pages ``bad`` and the parent's rate ``prior``.
    """
    n, p = F.col("n"), F.col("prior")
    row = children.where("n > 0").agg(
        F.sum((F.col("bad") - n * p) ** 2 / (p * (1 - p))).alias("spread"),
        F.sum(n).alias("pages"), F.sum(n.cast("double") * (n - 1)).alias("pairs"),
    ).first()
    least, most = config.strengths
    if not row.pairs:
        return least
    correlation = (row.spread - row.pages) / row.pairs
    return most if correlation <= 1 / (most + 1) else max(least, 1 / correlation - 1)


def _posterior(level: DataFrame, config: ReputationConfig) -> tuple[Column, Column]:
    """Mean and variance of each group's blocked rate.

    ``level`` has pages ``n``, blocked pages ``bad``, and the parent's mean ``prior`` and
    variance ``doubt``, which adds to how much groups differ from their parent.
    """
    mean = F.col("prior")
    spread = mean * (1 - mean)
    strength = F.greatest(spread / (F.col("doubt") + spread / (_strength(level, config) + 1)) - 1, F.lit(config.strengths[0] / 10))
    a, b = F.col("bad") + strength * mean, F.col("n") - F.col("bad") + strength * (1 - mean)
    return a / (a + b), a * b / ((a + b + 1) * (a + b) ** 2)


def host_reputation(outcomes: DataFrame, config: ReputationConfig = ReputationConfig()) -> DataFrame:
    """One row per host of ``outcomes`` (host, blocked boolean; null: not labelled).

    Returns host, labelled pages, posterior ``blocked_rate`` and its lower bound
    ``blocked_at_least``, which is 0 where the suffix has no labelled page. Hosts
    without labelled pages get their domain's rate, and so on upwards. An empty table
    gives no rows.
    """
    suffix, domain = _suffix_and_domain(F.col("host"), config)
    hosts = (outcomes.groupBy("host")
             .agg(F.count("blocked").alias("n"), F.count_if(F.col("blocked")).alias("bad"))
             .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad")
             .checkpoint())
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    pages, overall = (total.n or 0) + 2, ((total.bad or 0) + 1) / ((total.n or 0) + 2)

    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    level = hosts.groupBy("suffix").agg(*sums).select(
        "*", F.lit(overall).alias("prior"), F.lit(overall * (1 - overall) / (pages + 1)).alias("doubt"), (F.col("n") > 0).alias("known"))
    for key, below in (("suffix", hosts.groupBy("domain", "suffix").agg(*sums)), ("domain", hosts)):
        mean, variance = _posterior(level, config)
        level = below.join(level.select(key, mean.alias("prior"), variance.alias("doubt"), "known"), key)
    mean, variance = _posterior(level, config)
    bound = F.when(F.col("known"), mean - config.z * F.sqrt(variance)).otherwise(0.0)
    return level.select("host", F.col("n").alias("labelled"), mean.alias("blocked_rate"), bound.alias("blocked_at_least"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], config: ReputationConfig = ReputationConfig(),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of every row: the longest fitting rule's, else its host's reputation's.

    Returns the id, host, path, rule (null where none fits), verdict ``allow`` or
    ``block`` and ``blocked_at_least``. Repeated rows each get their row; null and
    malformed urls share the empty host. Other columns of ``pages`` are not read,
    so their names cannot clash. A host with many pages sends one partial count per
    task, and its pages meet its one reputation row in a join that Spark may split.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules) if rules else
                              F.lit(None).cast("struct<rule:string,verdict:string>"))
    looked_at = reduce(or_, [rule.covers(F.col("host")) for rule in rules], F.lit(False))
    outcomes = judged.select("host", F.when(looked_at, F.coalesce(F.col("_rule.verdict") == "block", F.lit(False))).alias("blocked"))
    own = F.when(F.col("blocked_at_least") > config.block_above, "block").otherwise("allow")
    return judged.join(host_reputation(outcomes, config), "host", "left").select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "blocked_at_least")
