"""Judge URLs by a rule list and, where no rule fits, by their host's reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.text import UPPER

# (verdict, host, path prefix): a rule covers its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A host is blocked when its share of bad pages exceeds this beyond doubt.
BAD_SHARE = 0.5
# Standard deviations from the posterior mean down to its lower bound.
DOUBT = 1.645

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, PARTS, 1), UPPER, UPPER.lower()),
            F.regexp_extract(url, PARTS, 2))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, such as ``com/fr/``, and its verdict; null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule = F.when(fits, name + prefix).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _strength(counts: DataFrame) -> float:
    """Pseudo-observations of the beta prior that the groups (n, bad) are drawn from.

    The method of moments compares how much the groups' shares vary with how
    much chance alone would make them vary.
    """
    sums = counts.where(F.col("n") > 0).agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("n_squared"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("explained")).first()
    if not sums["n"] or sums["groups"] < 2:
        return 1.0
    share = sums["bad"] / sums["n"]
    chance = share * (1 - share)
    spread = sums["n"] - sums["n_squared"] / sums["n"]
    if chance == 0 or spread <= 0:
        return 1.0
    between = sums["explained"] - sums["n"] * share * share
    correlation = (between - (sums["groups"] - 1) * chance) / spread / chance
    return 1 / min(max(correlation, 1e-3), 0.99) - 1


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Lower bound of every host's share of bad pages: (host, labelled, bad_share, bad_share_bound).

    ``outcomes`` has host and bad (boolean; null for a page without a label).
    Shares are shrunk step by step: suffixes towards the overall share,
    registered domains (last two labels) towards their suffix, hosts towards
    their domain.  Each step's beta prior has the parent's posterior mean and a
    strength fitted to that level, so a host with few labelled pages stays near
    its domain and one without any has its domain's share.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.count(F.when(F.col("bad"), 1)).alias("bad")).withColumns({
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1)})
    total = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total)
    overall = suffixes.agg(*total).first()
    share = F.lit((overall["bad"] or 0) / overall["n"] if overall["n"] else 0.0)

    def mean(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    suffix_shares = suffixes.select("suffix", mean(share, _strength(suffixes)).alias("parent"))
    domain_shares = domains.join(suffix_shares, "suffix").select(
        "domain", mean(F.col("parent"), _strength(domains)).alias("parent"))
    strength = _strength(hosts)
    posterior = mean(F.col("parent"), strength)
    deviation = F.sqrt(posterior * (1 - posterior) / (F.col("n") + strength + 1))
    return hosts.join(domain_shares, "domain").select(
        "host", F.col("n").alias("labelled"), posterior.alias("bad_share"),
        (posterior - DOUBT * deviation).alias("bad_share_bound"))


def judge_urls(pages: DataFrame, rules=RULES, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One verdict per page: page_id, host, path, rule, verdict, bad_share_bound.

    The longest rule that fits decides.  The pages that rules decide are also
    the labelled outcomes from which hosts get their reputation; a page without
    a rule is blocked if the lower bound of its host's share of bad pages
    exceeds ``BAD_SHARE``, and allowed otherwise; a host without any labelled
    page is allowed.  A null URL, or one without
    ``://``, has an empty host, fits no rule and is judged with the others of
    the empty host.  Repeated rows are judged alike; an empty table stays empty.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "ruled": verdict})
    reputations = host_reputations(ruled.select(
        "host", (F.col("ruled") == "block").alias("bad")))
    judged = F.when((F.col("labelled") > 0) & (F.col("bad_share_bound") > BAD_SHARE), "block").otherwise("allow")
    return ruled.join(reputations, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", judged).alias("verdict"), "bad_share_bound")
