"""URL filter: written rules first, then each host's reputation.

A host's reputation is the share of its labelled pages that turned out well,
shrunk by empirical Bayes: a few labels on a host count for little against
what is known of its registered domain, a domain against its suffix, and a
suffix against all pages.  Each step is a beta-binomial model whose prior
strength is estimated from how much the groups really differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored
from parcelscope.operators.sizing import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Labels under which a country's domains are registered, as in example.co.uk.
SECOND_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "ltd", "mil", "ne", "net",
                 "nom", "or", "org", "plc", "sch")
# Services that give each of their users a name of their own.
SHARED_DOMAINS = ("blogspot.com", "github.io", "gitlab.io", "netlify.app", "substack.com", "tumblr.com",
                  "wordpress.com")
# A host's suffix: one of these, or its last label; and the same with the
# label before it.
SUFFIX = (f"(?:(?:{'|'.join(SECOND_LABELS)})\\.[a-z]{{2}}"
          f"|{'|'.join(SHARED_DOMAINS).replace('.', chr(92) + '.')}|[^.]*)$")
DOMAIN = "(?:[^.]+\\.)?" + SUFFIX
LABEL_START = "(?<![^.])"
# Numeric addresses are no names: they have no domain in common.
ADDRESS = "^(?:[0-9]+(?:\\.[0-9]+){3}|\\[.*\\])$"
# A host passes if its share of good pages lies above this with a certainty of
# about 95 % (this many standard deviations below the mean).
GOOD_SHARE = 0.5
DEVIATIONS = 1.645


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    after = F.expr(f"CASE WHEN locate('://', `{url}`) > 0 "
                   f"THEN substring(`{url}`, locate('://', `{url}`) + 3) ELSE '' END")
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    return (pages.withColumn("path", F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1))
            .withColumn("host", F.translate(host, UPPER, LOWER)))


def site() -> Column:
    """What the reputation of ``host`` is kept for: the host without user name
    and port."""
    return F.regexp_replace("host", "^.*@|:[0-9]*$", "")


def written_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, rule)`` that fits ``host`` and ``path``.

    A rule such as ``example.org/es/`` fits its host, all subdomains, and the
    paths that begin with its own.  Null where none fits.
    """
    fitting = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"),
                                             F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast(
        "struct<length: int, rule: string, verdict: string>")


def _strength(groups: DataFrame) -> float:
    """How many labels the prior of a level is worth.

    From the variance between groups beyond what chance gives (the method of
    moments); groups that do not differ make the prior strong.
    """
    k, n, squares, good, within, between = groups.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n") / 1.0), F.sum("good"),
        F.sum(F.col("good") * (1 - F.col("good") / F.col("n"))),
        F.sum(F.col("good") * F.col("good") / F.col("n"))).first()
    if k < 2 or n <= k:
        return 10.0
    each = (n - squares / n) / (k - 1)
    between = (between - good * good / n) / (k - 1)
    within = within / (n - k)
    alike = (between - within) / max(between + (each - 1) * within, 1e-9)
    return min(max(1 / max(alike, 1e-3) - 1, 2.0), 1000.0)


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior of the share of good pages for every host.

    ``pages`` has ``host`` and ``good`` (1, 0 or null for an unlabelled
    page).  Returns ``host``, ``labelled``, ``mean`` and ``bound``, the lower
    end of the posterior.  Hosts without labels get their domain's values.
    """
    hosts = stored(
        pages.groupBy("host").agg(F.count("good").alias("n"),
                                  F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"))
        .withColumn("numeric", F.col("host").rlike(ADDRESS))
        .withColumn("suffix", F.when(F.col("numeric"), "").otherwise(
            F.regexp_extract("host", LABEL_START + SUFFIX, 0)))
        .withColumn("domain", F.when(F.col("numeric"), F.col("host")).otherwise(
            F.regexp_extract("host", LABEL_START + DOMAIN, 0))), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = suffixes.agg(F.sum("n"), F.sum("good")).first()
    share = ((good or 0) + 1) / ((total or 0) + 2)

    def shrink(groups: DataFrame, prior: Column | float, name: str) -> tuple[DataFrame, float]:
        weight = _strength(groups.where("n > 0"))
        return groups.withColumn(name, (F.col("good") + prior * weight) / (F.col("n") + weight)), weight

    suffixes, _ = shrink(suffixes, F.lit(share), "of_suffix")
    domains, _ = shrink(domains.join(suffixes.select("suffix", "of_suffix"), "suffix"),
                        F.col("of_suffix"), "of_domain")
    hosts, weight = shrink(hosts.join(domains.select("suffix", "domain", "of_domain"),
                                      ["suffix", "domain"]), F.col("of_domain"), "mean")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + weight + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "mean",
                        (F.col("mean") - DEVIATIONS * spread).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
               good_share: float = GOOD_SHARE) -> DataFrame:
    """Allow or block every page by its URL.

    ``outcomes`` has ``page_id`` and ``good`` (1 or 0) for the labelled
    pages.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``mean`` and ``bound`` for each row of ``pages``; a null URL is judged
    as a page of an unknown host.  Repeated rows stay.
    """
    good = (outcomes.where("page_id IS NOT NULL").groupBy("page_id")
            .agg(F.min("good").alias("good")))
    pages = with_host_and_path(pages.select("page_id", "url")).withColumn("site", site())
    labelled = pages.select("page_id", F.col("site").alias("host")).join(good, "page_id", "left")
    hosts, _ = bounded_broadcast(stored(host_reputation(labelled), "reputation"))
    return (pages.withColumn("written", written_rule(rules))
            .join(hosts.withColumnRenamed("host", "site"), "site", "left")
            .select("page_id", "host", "path", F.col("written.rule").alias("rule"),
                    F.coalesce("written.verdict", F.when(F.col("bound") >= good_share, "allow")
                               .otherwise("block")).alias("verdict"), "mean", "bound"))
