"""URL filtering by host reputation, shrunk from host to domain to suffix.

Few hosts have enough judged pages to be trusted on their own. Each host's
share of bad pages is therefore estimated with a beta-binomial model whose
prior is the estimate of its registered domain, whose prior is the estimate of
its suffix, whose prior is the rate over all judged pages. How strongly each
level leans on the one above is learned from how much its rates really differ.
Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEVELS = ("suffix", "domain", "host")
# Suffixes of two labels under which names are registered. Others have one label. Pass a longer list
# where sites of more countries matter.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "ltd.uk", "me.uk", "net.uk", "org.uk", "plc.uk", "sch.uk",
    "com.au", "edu.au", "gov.au", "id.au", "net.au", "org.au", "ac.nz", "co.nz", "govt.nz", "net.nz", "org.nz",
    "ac.jp", "co.jp", "go.jp", "ne.jp", "or.jp", "ac.kr", "co.kr", "go.kr", "or.kr", "com.cn", "edu.cn", "gov.cn",
    "net.cn", "org.cn", "com.hk", "com.sg", "com.tw", "com.my", "co.id", "co.th", "com.ph", "com.vn",
    "ac.in", "co.in", "gov.in", "net.in", "org.in", "ac.il", "co.il", "org.il", "com.tr", "gov.tr", "org.tr",
    "com.sa", "com.eg", "ac.za", "co.za", "gov.za", "org.za", "co.ke", "com.ng", "com.ar", "gob.ar", "com.br", "gov.br",
    "net.br", "org.br", "com.co", "com.mx", "gob.mx", "org.mx", "com.pe", "com.ua", "com.pl", "net.pl", "org.pl",
    "com.es", "org.es", "gob.es", "com.pt", "co.at", "or.at", "asso.fr", "gouv.fr",
)


class Rule(NamedTuple):
    """A hand-made decision on a host, its subdomains and all paths with a prefix."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def with_levels(pages: DataFrame, host: str = "host", two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add ``suffix``, under which names are registered, and ``domain``, the registered name with its suffix.

    Ports do not count.
    """
    name = F.regexp_replace(host, ":[0-9]*$", "")
    last_two = F.substring_index(name, ".", -2)
    long_suffix = last_two.isin(*two_label_suffixes)
    return pages.withColumns({
        "domain": F.when(long_suffix, F.substring_index(name, ".", -3)).otherwise(last_two),
        "suffix": F.when(long_suffix, last_two).otherwise(F.substring_index(name, ".", -1))})


def _prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall bad rate, and how many judged pages the prior of a level is worth.

    Compares the spread of the groups' rates with the spread that chance alone
    gives (one-way analysis of variance): equal spreads mean that groups do
    not differ, so the prior counts much. One row of sums reaches the driver.
    """
    rate = F.col("bad") / F.col("judged")
    s = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("judged").alias("n"), F.sum("bad").alias("bad"),
                   F.sum(F.col("judged") * F.col("judged")).alias("squares"),
                   F.sum(F.col("judged") * rate * rate).alias("spread"),
                   F.sum(F.col("judged") * rate * (1 - rate)).alias("chance")).first()
    n, k = float(s["n"] or 0), int(s["groups"])
    overall = (float(s["bad"] or 0) + 1) / (n + 2)
    if k < 2 or n <= k:
        return overall, 10.0
    mean = float(s["bad"]) / n
    between = max(0.0, float(s["spread"]) - n * mean * mean) / (k - 1)
    within = float(s["chance"]) / (n - k)
    typical = (n - float(s["squares"]) / n) / (k - 1)
    alike = (between - within) / max(between + (typical - 1) * within, 1e-12)
    return overall, min(1000.0, max(1.0, 1 / max(alike, 1e-6) - 1))


def host_reputation(judged: DataFrame) -> tuple[dict[str, DataFrame], float, float]:
    """Posterior beta parameters for every host, domain and suffix with judged pages.

    ``judged`` has host, domain, suffix and ``bad`` (0 or 1; null rows are
    ignored). Pages are counted per host first, so a host with most of the
    pages costs one row per task. Returns a table (name, alpha, beta) for each
    level, then alpha and beta for names that no level knows.
    """
    ensure_checkpoint_dir(judged.sparkSession)
    hosts = (judged.where(F.col("bad").isNotNull()).groupBy("suffix", "domain", "host")
             .agg(F.count(F.lit(1)).alias("judged"), F.sum("bad").alias("bad")).checkpoint())
    above, key, unknown = None, None, (1.0, 1.0)
    tables: dict[str, DataFrame] = {}
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[:depth + 1])
        groups = hosts.groupBy(*keys).agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad"))
        overall, strength = _prior_strength(groups)
        if above is None:
            unknown = overall * strength, (1 - overall) * strength
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(above.select(F.col("name").alias(key),
                                              (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior")), key)
        tables[level] = above = groups.select(
            F.col(level).alias("name"), (F.col("bad") + strength * F.col("prior")).alias("alpha"),
            (F.col("judged") - F.col("bad") + strength * (1 - F.col("prior"))).alias("beta"))
        key = level
    return tables, *unknown


def filter_urls(pages: DataFrame, rules: Sequence[Rule], max_bad: float = 0.5, certainty: float = 1.645) -> DataFrame:
    """Judge every page by rule, else by the reputation of its host.

    Adds host, path, rule, verdict (``allow`` or ``block``), level (what the
    reputation rests on: host, domain, suffix or empty for the overall rate),
    bad_share (posterior mean) and bad_bound to ``pages``, replacing columns of
    those names. Pages that a rule decides are the labelled outcomes. A page
    without a rule is blocked only if the lower posterior bound of its share of
    bad pages, ``certainty`` standard deviations under the mean, reaches
    ``max_bad``; hosts never judged use their domain, then their suffix, then
    the overall rate. Null urls and urls without ``://`` have an empty host and
    path and are judged by the overall rate. Each input row gives one row.
    """
    added = ("host", "path", "rule", "verdict", "level", "bad_share", "bad_bound", "domain", "suffix")
    kept = [c for c in pages.columns if c.lower() not in added]
    hosted = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    split = with_levels(hosted.withColumn("rule", rule).withColumn("ruled", ruled))
    outcomes = split.where(F.col("host") != "").select(
        *LEVELS, F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0).alias("bad"))
    tables, unknown_alpha, unknown_beta = host_reputation(outcomes)
    found = split
    for level in LEVELS:
        found = found.join(tables[level].select(F.col("name").alias(f"__{level}"), F.struct("alpha", "beta").alias(
            f"__{level}_beta")), F.col(level) == F.col(f"__{level}"), "left")
    known = [F.col(f"__{level}_beta") for level in reversed(LEVELS)]
    overall = F.struct(F.lit(unknown_alpha).alias("alpha"), F.lit(unknown_beta).alias("beta"))
    level = F.lit("")
    for name in LEVELS:
        level = F.when(F.col(f"__{name}_beta").isNotNull(), name).otherwise(level)
    alpha, beta = F.col("__post.alpha"), F.col("__post.beta")
    mean = alpha / (alpha + beta)
    deviation = F.sqrt(mean * (1 - mean) / (alpha + beta + 1))
    return (found.withColumn("__post", F.coalesce(*known, overall)).withColumn("level", level)
            .withColumn("bad_share", mean)
            .withColumn("bad_bound", F.greatest(F.lit(0.0), mean - certainty * deviation))
            .withColumn("verdict", F.coalesce(
                "ruled", F.when(F.col("bad_bound") >= max_bad, "block").otherwise("allow")))
            .select(*[F.col(f"`{c}`") for c in kept], "host", "path", "rule", "verdict", "level",
                    "bad_share", "bad_bound"))
