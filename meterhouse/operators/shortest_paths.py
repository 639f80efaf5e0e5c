"""All-pairs shortest paths in a directed graph with positive edge costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from meterhouse.sources.scratch import IntermediateTables


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Given (`source`, `target`, `cost`) edges, return the minimum `cost` from each node to every other reachable node.

    Each iteration extends the newly improved paths with all known paths. This doubles the maximum number of edges
    per path, so the iteration count is logarithmic in the length of the longest path.
    """
    with IntermediateTables() as intermediates:
        paths = intermediates.store(
            "paths", edges.selectExpr("source", "target", "cost", "true AS improved")
        )
        while not (frontier := paths.where("improved")).isEmpty():
            next_paths = paths.drop("improved").toDF("target", "next_node", "next_cost")
            extended_paths = frontier.join(next_paths, "target").selectExpr(
                "source", "next_node", "cost + next_cost", "improved"
            )
            candidates = paths.withColumn("improved", lit(False)).union(extended_paths)
            best_paths = candidates.groupBy("source", "target").agg(
                F.min("cost").alias("cost"),
                expr("NOT min(cost) <=> min(IF(improved, NULL, cost))").alias(
                    "improved"
                ),
            )
            paths = intermediates.store("paths", best_paths)
        intermediates.keep("paths")
        return paths.where("source != target").drop("improved")
