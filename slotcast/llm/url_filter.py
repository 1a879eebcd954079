"""URL filtering with allow/block rules, falling back to host reputation in the link graph when no rule matches.

Trust propagates from trusted hosts along outgoing links (TrustRank, Gyöngyi et al. 2004). Distrust propagates from
blocked hosts along incoming links (Krishnan and Raj 2006). Both are personalized PageRank over the host graph.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.amounts import total
from slotcast.llm.corpus import lower_ascii, null_to_empty
from slotcast.llm.joins import Salting, salted_join, materialize
from slotcast.llm.urls import extract_host, extract_linked_hosts, extract_path

RULES_SCHEMA = "verdict string, host string, path string"


@dataclass(frozen=True)
class PropagationConfig:
    """Parameters for trust and distrust propagation.

    Each seed has a restart mass of 1, so scores are comparable across graph sizes. A host is blocked if its distrust
    is at least `min_distrust` and exceeds its trust. Scores underestimate the exact values by at most `tolerance`
    in total.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Scores converge only with a damping in [0, 1) and a positive tolerance."
            )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page's URL using `rules` (`verdict, host, path`), falling back to link graph scores.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest match wins, and
    block rules win ties. A host is a trusted seed if rules allow over half its pages, and a blocked seed if they
    block over half. `seeds` (`host, verdict`) supplies additional seeds.

    Returns one row of `page_id, host, path, rule, verdict, trust, distrust` per input row, including null and
    duplicate ids; empty input gives empty output. A null or malformed URL has an empty host and path and is allowed.
    Null HTML has no links, and links between hosts are deduplicated. Rules without a host or verdict are ignored, as
    are extra columns.
    """
    rule_results = materialize(apply_rules(pages, rules))
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in ["allow", "block"]
    ]
    hosts = materialize(
        rule_results.groupBy("host").agg(F.count("*").alias("pages"), *verdict_counts)
    )
    majority_verdict = "CASE WHEN 2 * allow > pages THEN 'allow' WHEN 2 * block > pages THEN 'block' END"
    all_seeds = hosts.selectExpr("host", f"{majority_verdict} AS verdict")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(lower_ascii(F.col("host")), "verdict"))
    scores = propagate_trust(extract_host_links(pages), all_seeds, config)
    host_scores = materialize(
        hosts.select("host", "pages")
        .join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    graph_verdict = F.when(
        (F.col("distrust") >= config.min_distrust)
        & (F.col("distrust") > F.col("trust")),
        "block",
    )
    verdict = F.coalesce("verdict", graph_verdict, F.lit("allow")).alias("verdict")
    scored_pages = salted_join(
        rule_results, host_scores, ["host"], "pages", F.struct("page_id", "path")
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `page_id, host, path, rule, verdict`, with a null rule and verdict where no rule matches.

    Rules are joined on the suffixes of distinct hosts, which scales to millions of rules.
    """
    rules = rules.select(
        "verdict",
        lower_ascii(F.col("host")).alias("suffix"),
        null_to_empty("path").alias("path"),
    )
    rules = rules.filter("verdict IN ('allow', 'block') AND suffix != ''")
    max_depth = rules.selectExpr("max(size(split(suffix, '[.]')))").first()[0] or 1
    urls = materialize(
        pages.select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
    )
    suffixes = F.explode(
        F.array_distinct(
            F.array(
                *(F.substring_index("host", ".", -k) for k in range(1, max_depth + 1))
            )
        )
    )
    hosts = (
        urls.groupBy("host")
        .agg(F.count("*").alias("pages"))
        .withColumn("suffix", suffixes)
    )
    ranked_rule = F.expr(
        "struct(length(suffix || path), verdict, suffix || path AS rule, path) AS ranked"
    )
    candidates = hosts.join(rules.select("suffix", ranked_rule), "suffix", "left")
    rules_by_host = materialize(
        candidates.groupBy("host", "pages").agg(F.collect_set("ranked").alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    ).alias("best")
    urls_with_rules = salted_join(
        urls, rules_by_host, ["host"], "pages", F.struct("page_id", "path")
    )
    return urls_with_rules.select(*urls.columns, best_match).select(
        *urls.columns, "best.rule", "best.verdict"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-to-host links (`source, target`), excluding self-links."""
    links = pages.select(
        extract_host(F.col("url")).alias("source"),
        F.explode(extract_linked_hosts(F.col("html"))).alias("target"),
    )
    return links.filter("source != '' AND source != target").distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return `host, trust, distrust` for the hosts reached from the seeds (`host, verdict`).

    PageRank is computed as a power series: each iteration propagates only the previous iteration's mass, handling
    trust and distrust in one join, until the residual is within the tolerance. Mass decays by at least the damping
    factor per iteration, which bounds the residual. Mass at dangling nodes is not redistributed.
    """
    key = ["verdict", "host"]
    bidirectional_expr = "inline(array(struct('allow', source, target), struct('block', target AS source, source AS target)))"
    edges = materialize(links.selectExpr(bidirectional_expr).toDF(*key, "next"))
    degrees = materialize(edges.groupBy(*key).agg(F.count("*").alias("degree")))
    salting = Salting.of(degrees, key, "degree")
    edges = materialize(salting.join(edges, degrees, "next"))
    valid_seeds = (
        seeds.filter("verdict IN ('allow', 'block') AND host != ''")
        .select(*key)
        .distinct()
    )
    deltas = [materialize(valid_seeds.withColumn("mass", F.lit(1 - config.damping)))]
    propagated_mass = F.sum(config.damping * F.col("mass") / F.col("degree")).alias(
        "mass"
    )
    residual_bound = total("mass") * (config.damping / (1 - config.damping))
    while deltas[-1].agg(residual_bound).first()[0] > config.tolerance:
        contributions = salting.join(edges, deltas[-1], "next").groupBy(
            "verdict", F.col("next").alias("host")
        )
        deltas.append(materialize(contributions.agg(propagated_mass)))
    trust, distrust = (
        total(F.when(F.col("verdict") == verdict, F.col("mass")))
        for verdict in ["allow", "block"]
    )
    return (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )
