"""Allow or block web pages by rules and by trust that spreads along links between hosts.

A rule names a host suffix and a path prefix; the longest fitting rule decides a
page. For pages without a rule the verdict comes from the link graph of hosts:

* trust starts at hosts whose pages the rules allow and flows along links
  (personalised PageRank);
* distrust starts at hosts whose pages they block and flows against the links,
  since a host that links to a bad one is itself suspect.

A host is blocked when its distrust is more than ``THRESHOLD`` of its trust and
distrust together. Hosts that neither reaches are allowed.

A URL is a host (after the first ``://``) and a path, both without query and
fragment; a NULL URL or one without ``://`` has neither and fits no rule. Only
absolute links in ``href`` attributes count, repeated links between two hosts
add weight, and links of a host to itself change nothing. Rules of equal length
cannot both fit one page unless they are equal; then block wins. Only page_id,
url and html are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.operators.joins import checked_broadcast
from pawledger.session import checkpointed

DAMPING = 0.85
THRESHOLD = 0.5
TOLERANCE = 1e-4
LEAST_RANK = 1e-300

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host suffix, a slash and the rest of a path prefix; ``verdict`` is allow or block."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def host_of(url: F.Column) -> F.Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: F.Column) -> F.Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: F.Column, path: F.Column, rules: list[UrlRule]) -> F.Column:
    """The longest rule that fits, as a struct of verdict and rule, or NULL."""
    chosen = F.lit(None)
    # The last match wins, so rules go from long to short and each wraps the shorter ones.
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & (
            path.startswith(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("rule"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links (source, target, links) between different hosts."""
    targets = F.explode(F.regexp_extract_all(F.col("html"), F.lit(r"(?i)\bhref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"), F.lit(1)))
    return (pages.select(host_of(F.col("url")).alias("source"), targets.alias("target"))
            .withColumn("target", F.translate("target", UPPER, LOWER))
            .filter("source != '' AND target != '' AND source != target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank (host, rank): ``seeds`` (host, seed) flow along ``links`` until the ranks settle.

    Every round moves on what arrived in the last one. The ranks are settled when no host's rank grew by more than
    ``tolerance`` of itself; a host reached for the first time has grown by all of it, so the flow always gets to the end
    of a chain. Seeds are not scaled: what a host gets does not depend on seeds that have no path to it. Rank that
    reaches a host without links ends there.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all_links"))
    shares = checkpointed(links.join(out, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("share")))
    start = F.col("seed") * (1 - damping)
    ranks = checkpointed(seeds.select("host", start.alias("rank"), start.alias("flow")))
    growth = 0.0 if shares.isEmpty() else 1.0
    # A newly reached host gets at least LEAST_RANK, since a long chain would otherwise round its rank to nothing.
    arrived = F.when(F.col("rank").isNull(), F.greatest("moved", F.lit(LEAST_RANK))).otherwise(F.coalesce("moved", F.lit(0.0)))
    while growth > tolerance:
        moved = (ranks.filter("flow > 0").join(shares, ranks.host == shares.source).groupBy(F.col("target").alias("host"))
                 .agg(F.sum(F.col("flow") * F.col("share") * damping).alias("moved")))
        ranks = checkpointed(ranks.select("host", "rank").join(moved, "host", "full")
                             .select("host", (F.coalesce("rank", F.lit(0.0)) + arrived).alias("rank"), arrived.alias("flow")))
        growth = ranks.agg(F.max(F.col("flow") / F.col("rank"))).first()[0] or 0.0
    return ranks.select("host", "rank")


def judge_pages(pages: DataFrame, rules: list[UrlRule], threshold: float = THRESHOLD) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's distrust share of every page."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
              .withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    hosts = checkpointed(judged.filter("host != '' AND by_rule IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("by_rule.verdict") == "allow").cast("double").alias("allowed"),
        F.count_if(F.col("by_rule.verdict") == "block").cast("double").alias("blocked")))
    links = checkpointed(host_links(pages))
    # A host's pages seed it once in all, so that large hosts do not outweigh the others.
    share = F.col("allowed") + F.col("blocked")
    trust = propagate(links, hosts.filter("allowed > 0").select("host", (F.col("allowed") / share).alias("seed")))
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = propagate(against, hosts.filter("blocked > 0").select("host", (F.col("blocked") / share).alias("seed")))
    scores = (trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
              .select("host", (F.coalesce("distrust", F.lit(0.0)) / (F.coalesce("trust", F.lit(0.0)) + F.coalesce("distrust", F.lit(0.0))))
                      .alias("distrust_share")))
    by_host = F.when(F.coalesce("distrust_share", F.lit(0.0)) > threshold, "block").otherwise("allow")
    return (judged.join(checked_broadcast(scores, materialize=True), "host", "left")
            .select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce(F.col("by_rule.verdict"), by_host).alias("verdict"), "distrust_share"))
