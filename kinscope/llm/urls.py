"""Filter pages by URL, applying explicit rules first and host reputation second.

Most hosts have few or no labelled pages, so a host's good-page ratio is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's towards the global
ratio. Each step is a beta-binomial update. The prior is centred on the parent's other children to
avoid double-counting pages, and its strength is estimated from the variance between siblings.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from kinscope.llm.tables import stage_with_metrics
from kinscope.operators.joins import join_many_to_one

# Common multi-label public suffixes. Pass the full Public Suffix List for complete coverage.
MULTI_LABEL_SUFFIXES = (
    *("ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za"),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "gov.uk",
        "org.au",
        "org.uk",
    ),
)
# A host is blocked if its good-page ratio is below MIN_GOOD_RATIO at the CONFIDENCE level.
MIN_GOOD_RATIO = 0.6
CONFIDENCE = 0.95
# Bounds on the prior strength of a well-estimated parent, as a pseudo-count of pages. The lower
# bound is used when there is no data to estimate it from.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_ratio: float = MIN_GOOD_RATIO,
    confidence: float = CONFIDENCE,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict, reputation, reputation_bound) per page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when the upper bound on its host's reputation, estimated from `outcomes` (url, is_good),
    is below `min_good_ratio`. A URL that is null or has no '://' gets an empty host and path, and
    the empty host is scored like any other. Duplicate rows get the same verdict.
    """
    df = pages.select("page_id", col("url").cast("string"))
    df = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    df = df.withColumns(
        {"site": _normalize_host(col("host")), "fit": _longest_matching_rule(rules)}
    )
    unlabelled = df.select("url", lit(None).cast("boolean").alias("is_good"))
    labelled = outcomes.select("url", col("is_good").cast("boolean"))
    hosts = compute_host_reputations(
        labelled.union(unlabelled), confidence, multi_label_suffixes
    )
    hosts = hosts.selectExpr(
        "xxhash64(host) AS site", "pages", "reputation", "reputation_bound"
    )
    hosts, metrics = stage_with_metrics(hosts, largest="max(pages)")
    df = df.withColumn("site", xxhash64("site"))
    scored_df = join_many_to_one(
        df, hosts, "site", "inner", metrics["largest"], metrics["rows"]
    )
    reputation_verdict = when(
        col("reputation_bound") < min_good_ratio, "block"
    ).otherwise("allow")
    verdict = coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "url",
        "host",
        "path",
        "fit.rule",
        verdict,
        "reputation",
        "reputation_bound",
    )


def compute_host_reputations(
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return (host, domain, suffix, pages, labelled, good, reputation, reputation_bound) per host.

    `outcomes` has `url` and `is_good`, which is null for unlabelled pages. Hosts are stripped of
    user info, port and trailing dot. `reputation` is the posterior mean of the good-page ratio, and
    `reputation_bound` is its upper bound at the given confidence (Wilson score approximation).
    """
    counts = outcomes.groupBy(_normalize_host(url_host("url")).alias("host")).agg(
        count("*").alias("pages"),
        count("is_good").alias("labelled"),
        count_if("is_good").alias("good"),
    )
    hosts, totals = stage_with_metrics(
        _with_domain_and_suffix(counts, multi_label_suffixes),
        labelled="sum(labelled)",
        good="sum(good)",
    )
    sums = [F.sum(name).alias(name) for name in ("labelled", "good")]
    # Use the Jeffreys prior at the root of the hierarchy.
    root = f"struct({totals['labelled']}L labelled, {totals['good']}L good, 0.5D alpha, 0.5D beta)"
    level_df = _with_priors(
        hosts.groupBy("suffix").agg(*sums).withColumn("parent", expr(root))
    )
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    for children, join_key in ((domains, "suffix"), (hosts, "domain")):
        parents = level_df.selectExpr(
            join_key, "struct(labelled, good, alpha, beta) AS parent"
        )
        level_df = _with_priors(
            join_many_to_one(children, parents, join_key, "inner", totals["rows"])
        )

    z = NormalDist().inv_cdf(confidence)
    effective_n = col("alpha") + col("beta") + col("labelled")
    mean = (col("alpha") + col("good")) / effective_n
    margin = z * sqrt(effective_n * mean * (1 - mean) + z**2 / 4)
    upper_bound = (effective_n * mean + z**2 / 2 + margin) / (effective_n + z**2)
    scores = {"reputation": mean, "reputation_bound": upper_bound}
    host_cols = ("host", "domain", "suffix", "pages", "labelled", "good")
    return level_df.withColumns(scores).select(*host_cols, *scores)


def url_host(url_col: str) -> Column:
    """Extract the host between the first '://' and the next '/', '?' or '#', lowercasing A-Z."""
    host = regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url_col, lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_domain_and_suffix(
    hosts: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add each host's public suffix and registered domain. An IP address is its own domain."""
    depth = lit(1)
    for num_labels in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        is_listed = substring_index("host", ".", -num_labels).isin(
            list(multi_label_suffixes)
        )
        depth = when(is_listed, num_labels).otherwise(depth)
    is_ip_address = col("host").rlike(r"^(\[.*\]|[0-9.]+)\z")
    return hosts.withColumns({"depth": depth, "is_address": is_ip_address}).selectExpr(
        *hosts.columns,
        "if(is_address, host, substring_index(host, '.', -depth - 1)) AS domain",
        "if(is_address, '', substring_index(host, '.', -depth)) AS suffix",
    )


def _with_priors(children: DataFrame) -> DataFrame:
    """Replace the `parent` column with each row's Beta(alpha, beta) prior.

    The variance of a child's ratio around the prior mean m is
    m * (1 - m) * (doubt + (1 - doubt) * dispersion), where `doubt` is the uncertainty about the
    parent and `dispersion` is the variation between siblings. Dispersion is estimated by the method
    of moments, weighting children equally regardless of page count.
    """
    leave_one_out_n = "(parent.alpha + parent.beta + parent.labelled - labelled)"
    prior_exprs = [
        f"(parent.alpha + parent.good - good) / {leave_one_out_n} m",
        f"1 / ({leave_one_out_n} + 1) doubt",
    ]
    ratio = "(good / labelled)"
    excess_variance = f"pow({ratio} - m, 2) - {ratio} * (1 - {ratio}) / (labelled - 1)"
    children, metrics = stage_with_metrics(
        children.selectExpr("*", *prior_exprs).drop("parent"),
        seen=f"sum(if(labelled > 1, {excess_variance} - m * (1 - m) * doubt, 0))",
        possible="sum(if(labelled > 1, m * (1 - m) * (1 - doubt), 0))",
    )
    max_dispersion, min_dispersion = (
        1 / (strength + 1) for strength in PRIOR_STRENGTH_BOUNDS
    )
    dispersion = (
        metrics["seen"] / metrics["possible"] if metrics["possible"] else max_dispersion
    )
    dispersion = min(max(dispersion, min_dispersion), max_dispersion)
    prior_strength = 1 / (col("doubt") + (1 - col("doubt")) * dispersion) - 1
    prior = {
        "alpha": prior_strength * col("m"),
        "beta": prior_strength * (1 - col("m")),
    }
    return children.withColumns(prior).drop("m", "doubt")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return (rule, verdict) for the longest match on the `host` and `path` columns, or null."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
