"""Rule-based URL classification, falling back to the host's link graph scores when no rule matches.

A host's trust and distrust seed scores are the fractions of its pages that the rules allow and block.
Trust propagates along links by personalised PageRank, since good hosts link to good hosts (TrustRank: Gyongyi,
Garcia-Molina and Pedersen, VLDB 2004). Distrust propagates in reverse, since hosts that link to bad hosts are
bad (Krishnan and Raj, AIRWeb 2006). Everything runs as DataFrame operations on one row per host or host pair.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm.frames import temporary_tables
from spintally.operators.joins import join_lookup, broadcast_join_if_small
from spintally.sources.scratch import IterationCheckpointer, materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

_CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and the thresholds for blocking a host.

    Scores propagate for at most `steps` hops and are scaled by `damping` at each. Besides its page links, a host
    has a bidirectional edge to its parent domain, weighted as `domain_links` linking pages. A fully blocked
    seed has mass 1. A host is blocked if its distrust reaches both `min_distrust` and `min_ratio` times its trust.
    """

    damping: float = 0.85
    steps: int = 20
    domain_links: float = 1.0
    min_distrust: float = 0.01
    min_ratio: float = 2.0


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of rules (host, path, verdict) from pairs such as ("block", "example.org/ads/")."""
    rows = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(verdict))
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    rule_array = F.array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for each row of `pages` (page_id, url, html).

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path continues to
    `?` or `#`. A rule (host, path, verdict) matches its host and all subdomains by path prefix.
    The longest matching rule takes precedence. Ties are broken by the longer host, then 'block' over 'allow'.

    A null URL, or one without `://`, has an empty host and path, is excluded from the graph and is allowed.
    Null HTML has no links. Duplicate rows are each classified and counted. Rules with a null field are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _ascii_lower
        )
    )
    with temporary_tables(pages.sparkSession, "links") as store:
        parsed_pages = store(
            pages.select(
                "page_id",
                _ascii_lower(host).alias("host"),
                path.alias("path"),
                linked_hosts.alias("linked"),
            )
        )
        host_rules = store(
            _match_rules_to_hosts(parsed_pages.select("host").distinct(), rules)
        )
        best_rule = F.get(
            F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
        )
        pages_with_rules = broadcast_join_if_small(
            parsed_pages, host_rules, ["host"], "left", F.size("rules")
        ).withColumn("best", best_rule)
        rule_verdicts = materialize(
            pages_with_rules.select(
                "page_id", "host", "path", "best.rule", "best.verdict"
            ),
            "ruled",
        )
        edges = store(
            _normalize_edge_weights(
                store(_build_host_graph(parsed_pages, config.domain_links))
            )
        )
        scores = materialize(
            _propagate_trust(store(_compute_seed_scores(rule_verdicts)), edges, config),
            "trust",
        )
    scored_pages = broadcast_join_if_small(
        rule_verdicts, scores, ["host"], "left"
    ).fillna(0.0, ["trust", "distrust"])
    block_threshold = F.greatest(
        F.lit(config.min_distrust), F.col("trust") * config.min_ratio
    )
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("distrust") >= block_threshold, "block").otherwise("allow"),
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules of each host and its parent domains in precedence order, omitting hosts with none."""
    valid_rules = rules.filter(
        "host != '' AND path IS NOT NULL AND verdict IN ('allow', 'block')"
    )
    rules = valid_rules.select(
        _ascii_lower(F.col("host")).alias("domain"), "path", "verdict"
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    rule = F.expr(
        "struct(length(domain || path), length(domain), verdict, domain || path AS rule, path)"
    )
    matches = hosts.withColumn("domain", F.explode(domains)).join(rules, "domain")
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set(rule), asc=False).alias("rules")
    )


def _compute_seed_scores(rule_verdicts: DataFrame) -> DataFrame:
    """Return (trusting, host, mass) rows with the fractions of each host's pages that the rules allow and block."""
    fractions = rule_verdicts.groupBy("host").agg(
        *[
            F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
            for verdict in ("allow", "block")
        ]
    )
    unpivoted = fractions.selectExpr(
        "host", "stack(2, true, allow, false, block) AS (trusting, mass)"
    )
    return unpivoted.select("trusting", "host", "mass").filter("mass > 0")


def _build_host_graph(parsed_pages: DataFrame, domain_link_weight: float) -> DataFrame:
    """Return (host, target, weight) edges, weighted by the number of linking pages plus any parent domain link."""
    page_links = parsed_pages.select(
        "host", F.explode("linked").alias("target"), F.lit(1.0).alias("weight")
    )
    parent = F.regexp_extract("host", r"^[^.]*\.([^.]*\..*)", 1)
    parent_links = (
        parsed_pages.select("host")
        .distinct()
        .withColumns({"target": parent, "weight": F.lit(domain_link_weight)})
    )
    links = page_links.union(parent_links).union(
        parent_links.select("target", "host", "weight")
    )
    cross_host_links = links.filter(
        "host != target AND host != '' AND target != '' AND weight > 0"
    )
    return cross_host_links.groupBy("host", "target").agg(
        F.sum("weight").alias("weight")
    )


def _normalize_edge_weights(links: DataFrame) -> DataFrame:
    """Return forward and reverse edges (trusting, host, target, share). A host's shares sum to 1 per direction."""
    edges = links.selectExpr(
        "stack(2, true, host, target, false, target, host) AS (trusting, host, target)",
        "weight",
    )
    totals = edges.groupBy("trusting", "host").agg(F.sum("weight").alias("total"))
    edges_with_totals = join_lookup(edges, totals, ["trusting", "host"])
    return edges_with_totals.selectExpr(
        "trusting", "host", "target", "weight / total AS share"
    )


def _propagate_trust(
    seeds: DataFrame, edges: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute (host, trust, distrust) by power iteration on the forward and reverse graphs together."""
    checkpointer = IterationCheckpointer(seeds.sparkSession, "ranks")
    ranks = restart = seeds.withColumn("mass", F.col("mass") * (1 - config.damping))
    edge_mass = (F.col("mass") * F.col("share") * config.damping).alias("mass")
    for step in range(1, config.steps + 1):
        contributions = join_lookup(edges, ranks, ["trusting", "host"]).select(
            "trusting", "target", edge_mass
        )
        ranks = (
            restart.union(contributions)
            .groupBy("trusting", "host")
            .agg(F.sum("mass").alias("mass"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 and step < config.steps:
            ranks = checkpointer.store(ranks)
    # Summation order is nondeterministic, so round to stop floating-point error from changing a verdict.
    return ranks.groupBy("host").agg(
        F.expr("round(sum(IF(trusting, mass, 0)), 9) AS trust"),
        F.expr("round(sum(IF(trusting, 0, mass)), 9) AS distrust"),
    )
