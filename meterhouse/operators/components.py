"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from meterhouse.operators.joins import join_dimension
from meterhouse.sources.scratch import IntermediateTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (`source`, `target`) edges with the smallest node in its `component`.

    In each iteration, every node takes its smallest neighbour as its parent. Its edge to that parent is redirected
    to the grandparent, and every other edge is redirected to the parents of its endpoints. This halves path lengths
    until each component is a star centred on its smallest node. Edges of high-degree nodes are pre-aggregated
    before the shuffle and split in the joins.
    """
    with IntermediateTables() as intermediates:
        while True:
            oriented_edges = edges.selectExpr(
                "greatest(source, target) AS higher", "least(source, target) AS lower"
            )
            oriented_edges = intermediates.store("edges", oriented_edges.distinct())
            parents = intermediates.store("parents", _find_parents(oriented_edges))
            if parents.where("NOT in_star").isEmpty():
                intermediates.keep("parents")
                return parents.select("node", col("parent").alias("component"))
            edges_with_parent = join_dimension(
                oriented_edges, "higher", parents, "node", above_higher="parent"
            )
            edges = join_dimension(
                edges_with_parent, "lower", parents, "node", above_lower="parent"
            ).selectExpr(
                "IF(lower = above_higher, higher, above_higher) AS source",
                "above_lower AS target",
            )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's `parent` and an `in_star` flag, true for leaves and for centres with no smaller neighbour."""
    adjacency = edges.selectExpr(
        "stack(2, higher, lower, lower, higher) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("parent"),
        expr("count_if(neighbour < node) = 0 OR count_if(neighbour != node) = 1").alias(
            "in_star"
        ),
    )
