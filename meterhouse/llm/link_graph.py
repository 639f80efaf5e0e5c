"""Build the host link graph and propagate trust and distrust over it, using only built-in Spark functions.

Trust uses TrustRank (Gyöngyi, Garcia-Molina and Pedersen, 2004) and propagates along links, since reputable hosts
rarely link to spam. Distrust uses Anti-TrustRank (Krishnan and Raj, 2006) and propagates in reverse, since hosts that
link to spam are suspect.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from meterhouse.llm.urls import url_host
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.sources.scratch import IntermediateTables, materialize

# Consume comments and scripts so that anchors inside them are skipped.
_ANCHOR_PATTERN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script|$)|(<a\s[^<>]*)"
_ABSOLUTE_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?(//[^\s"'<>]*)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""

# Number of iterations to run as one query before materializing the scores and checking for convergence.
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Damping factor and stopping criteria for score propagation. The default damping follows the TrustRank paper.

    Iteration stops when a full checkpoint interval reaches no new host and no score's relative change exceeds
    `tolerance`, so tiny scores far from the seeds also converge. `iterations`, if set, caps the number of iterations.
    """

    damping: float = 0.85
    iterations: int | None = None
    tolerance: float = 1e-6


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the `source` and `target` host of each absolute link, excluding nofollow, ugc and sponsored links."""
    anchors = pages.select(
        url_host("url").alias("source"),
        explode(regexp_extract_all("html", lit(_ANCHOR_PATTERN))),
    )
    href = regexp_extract("col", _ABSOLUTE_HREF_PATTERN, 1)
    followed_links = anchors.where((href != "") & ~col("col").rlike(_NOFOLLOW_PATTERN))
    return followed_links.select(
        "source", url_host(concat(lit(":"), href)).alias("target")
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` together as personalised PageRanks, for each `host` reachable from a seed.

    `seeds` has a `host` and an `is_trusted` flag, which is false for blocked hosts. Each seed type splits an initial
    score of 1 evenly among its hosts. Edges are weighted by the number of `links`, and dangling hosts propagate
    nothing. Null or empty hosts, self-links and duplicate seeds are ignored.
    """
    with IntermediateTables() as tables:
        weights = tables.store("shares", _compute_edge_weights(links, tables))
        seeds = (
            seeds.select("host", "is_trusted").dropna().where("host != ''").distinct()
        )
        seeds = tables.store("seeds", seeds)
        # Safe to broadcast: there are only two seed types.
        seeds_with_counts = seeds.join(
            broadcast(seeds.groupBy("is_trusted").count()), "is_trusted"
        )
        scores = tables.store(
            "start",
            seeds_with_counts.selectExpr("is_trusted", "host", "1 / count AS score"),
        )
        restarts = scores.withColumn("score", col("score") * (1 - config.damping))
        exceeds_tolerance = (
            expr("abs(score - before)") > col("score") * config.tolerance
        )
        remaining = math.inf if config.iterations is None else config.iterations
        while remaining > 0:
            updated = _iterate_pagerank(
                scores,
                weights,
                restarts,
                config.damping,
                min(remaining, _CHECKPOINT_INTERVAL),
            )
            joined = full_outer_join_all(
                ["is_trusted", "host"],
                updated,
                scores.withColumnRenamed("score", "before"),
            )
            state = tables.store("scores", joined.fillna(0, ["before"]))
            scores, remaining = state.drop("before"), remaining - _CHECKPOINT_INTERVAL
            if state.where(exceeds_tolerance).isEmpty():
                break
        trust = expr("sum(IF(is_trusted, score, 0))")
        distrust = expr("sum(IF(is_trusted, 0, score))")
        return materialize(
            scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
        )


def _iterate_pagerank(
    scores: DataFrame,
    weights: DataFrame,
    restarts: DataFrame,
    damping: float,
    iterations: int,
) -> DataFrame:
    # Clamp to avoid underflow to 0, which would make a distant host look unreachable from the seeds.
    contribution = (
        greatest(col("score") * col("share"), lit(sys.float_info.min)) * damping
    )
    for _ in range(iterations):
        contributions = weights.join(scores, ["is_trusted", "host"]).select(
            "is_trusted", "receiver", contribution
        )
        scores = (
            restarts.union(contributions)
            .groupBy("is_trusted", "host")
            .agg(F.sum("score").alias("score"))
        )
    return scores


def _compute_edge_weights(links: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Compute the normalized edge weight (`share`) from each `host` to each `receiver`, for trust and distrust."""
    edges = (
        links.where("source != target AND source != '' AND target != ''")
        .groupBy("source", "target")
        .count()
    )
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (is_trusted, host, receiver)"
    edges = tables.store("edges", edges.selectExpr(bidirectional_expr, "count"))
    totals = tables.store(
        "totals", edges.groupBy("is_trusted", "host").agg(F.sum("count").alias("total"))
    )
    edges_with_totals = edges.join(totals, ["is_trusted", "host"])
    return edges_with_totals.selectExpr(
        "is_trusted", "host", "receiver", "count / total AS share"
    )
