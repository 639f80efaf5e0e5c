"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from meterhouse.operators.joins import full_outer_join_all
from meterhouse.sources.scratch import IntermediateTables

# Number of iterations chained into one query before the scores are materialized and checked for convergence.
_CHAINED_ITERATIONS = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the `score` of each `node` from (`source`, `target`, `weight`) edges. Scores sum to 1.

    Dangling nodes distribute their score uniformly. Iteration stops when the L1 change in scores over a full
    chain of iterations is below `tolerance`; the remaining error is several times smaller.
    """
    with IntermediateTables() as intermediates:
        endpoints = edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (node, weight)"
        )
        nodes = intermediates.store(
            "nodes", endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
        )
        out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
        transitions = out_edges.selectExpr(
            "node", "target", "weight / out_weight AS share"
        )
        # Add zero-weight self-loops so nodes without incoming edges still get a score.
        transitions = intermediates.store(
            "shares", transitions.union(nodes.selectExpr("node", "node", "0D"))
        )

        node_count = max(nodes.count(), 1)
        scores = nodes.select("node", lit(1 / node_count).alias("score"))
        teleport, delta = (1 - damping) / node_count, 1.0
        while delta >= tolerance:
            next_scores = _run_iterations(scores, transitions, teleport, damping)
            state = intermediates.store(
                "scores",
                full_outer_join_all(
                    ["node"], next_scores, scores.toDF("node", "before"), nodes
                ),
            )
            sums = state.selectExpr(
                "sum(score)",
                "sum(score * sign(out_weight))",
                "sum(abs(score - before))",
            )
            total_mass, non_dangling_mass, delta = (
                value or 0.0 for value in sums.first()
            )
            scores = state.select(
                "node", try_divide("score", lit(total_mass)).alias("score")
            )
            # Any teleport term converges to a multiple of the true scores. This one keeps their sum at 1.
            teleport = (
                1 - damping * non_dangling_mass / (total_mass or 1)
            ) / node_count
        intermediates.keep("scores")
        return scores


def _run_iterations(
    scores: DataFrame, transitions: DataFrame, teleport: float, damping: float
) -> DataFrame:
    for _ in range(_CHAINED_ITERATIONS):
        contributions = transitions.join(scores, "node").groupBy("target")
        scores = contributions.agg(
            expr(f"sum(score * share) * {damping}D + {teleport}D")
        ).toDF("node", "score")
    return scores
