"""Cluster nearly identical wall-clock intervals without pairwise comparison.

Each interval is a point on a (start, end) grid whose cell size equals the tolerance. All points in a cell match
each other, and matches can only occur in the same or an adjacent cell, so it is enough to link cells.
The number of rows sorted together is bounded, regardless of skew in keys, cells or timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lead,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from meterhouse.functions.columns import all_not_null
from meterhouse.functions.times import time_bucket
from meterhouse.operators.bloom import filter_possible_matches
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_dimension
from meterhouse.sources.scratch import IntermediateTables

# (start, end) offsets to half of a cell's neighbours. The other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_CELLS_PER_BLOCK = 256
_STRIPS_PER_SECOND = 500


def cluster_near_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tolerance_seconds: int
) -> DataFrame:
    """Return clusters of two or more rows that are transitively connected by near matches.

    Two rows match when their keys are equal and non-null, and both their starts and their ends are within
    `tolerance_seconds`. Each cluster has its keys, `first_start`, `first_end` (the earliest end at that start),
    `last_start` and its row count in `members`.
    """
    tolerance = make_dt_interval(secs=lit(tolerance_seconds))
    cell_key = [*keys, "start_cell", "end_cell"]
    non_null = df.where(all_not_null([*keys, start, end]))
    bucketed = non_null.select(
        *keys,
        time_bucket(start, tolerance_seconds),
        time_bucket(end, tolerance_seconds),
        start,
        end,
    )
    bucketed = bucketed.toDF(*cell_key, "start", "end")
    cells = bucketed.groupBy(*cell_key).agg(
        count("*").alias("members"),
        *(F.min(name).alias(f"min_{name}") for name in ("start", "end")),
        *(F.max(name).alias(f"max_{name}") for name in ("start", "end")),
    )
    with IntermediateTables() as intermediates:
        # Materialize the generated IDs before using them, so a task retry can't change them.
        cells = _drop_isolated_cells(cells, keys, tolerance).withColumn(
            "cell", monotonically_increasing_id()
        )
        cells = intermediates.store("cells", cells)
        points = filter_possible_matches(bucketed, cells, cell_key).join(
            cells.select(*cell_key, "cell"), cell_key
        )
        points = intermediates.store("points", points.select("cell", "start", "end"))
        pairs = intermediates.store(
            "pairs", _find_candidate_cell_pairs(cells, cell_key, tolerance)
        )

        orthogonal_edges = pairs.where("slope = 0").select("source", "target")
        components = connected_components(
            orthogonal_edges.union(
                _find_diagonal_edges(
                    pairs.where("slope != 0"), points, tolerance_seconds
                )
            )
        )
        intermediates.keep("cells", "points")

    first_points = points.groupBy("cell").agg(
        F.min(struct("start", "end")).alias("first")
    )
    return (
        join_dimension(
            cells.join(first_points, "cell"),
            "cell",
            components,
            "node",
            component="component",
        )
        .groupBy(*keys, coalesce("component", "cell").alias("chain"))
        .agg(
            F.min("min_start").alias("first_start"),
            F.min("first")["end"].alias("first_end"),
            F.max("max_start").alias("last_start"),
            F.sum("members").alias("members"),
        )
        .where("members > 1")
        .drop("chain")
    )


def _drop_isolated_cells(
    cells: DataFrame, keys: Sequence[str], tolerance: Column
) -> DataFrame:
    """Drop single-row cells with no other row starting within `tolerance`.

    The window is partitioned by square blocks of the grid to spread a hot key over many tasks. Cells on a block
    boundary are always kept, since they may have a neighbour in the adjacent block.
    """
    start = col("min_start")
    start_cell = col("start_cell")
    end_cell = col("end_cell")
    block_window = Window.partitionBy(
        *(floor(axis / _CELLS_PER_BLOCK) for axis in (start_cell, end_cell)), *keys
    )
    ordered_window = block_window.orderBy(start)
    previous_start = F.max("max_start").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_neighbour = (previous_start + tolerance >= start) | (
        lead(start).over(ordered_window) - tolerance <= start
    )
    on_start_boundary, on_end_boundary = (
        pmod(axis + 1, _CELLS_PER_BLOCK) <= 1 for axis in (start_cell, end_cell)
    )
    flagged = cells.withColumn(
        "stays",
        (col("members") > 1) | on_start_boundary | on_end_boundary | has_neighbour,
    )
    return flagged.where("stays").drop("stays")


def _find_candidate_cell_pairs(
    cells: DataFrame, cell_key: Sequence[str], tolerance: Column
) -> DataFrame:
    """Return adjacent cells whose time bounds are within `tolerance`, with the `slope` from `source` to `target`.

    Cells that share a side (slope 0) already match on one axis, so for them this check guarantees a match.
    """
    offsets = array(
        *(
            struct(lit(start_offset), lit(end_offset))
            for start_offset, end_offset in _NEIGHBOUR_OFFSETS
        )
    )
    sources = cells.select(
        "*", inline(offsets).alias("start_step", "end_step")
    ).withColumns(
        {
            f"{axis}_cell": col(f"{axis}_cell") + col(f"{axis}_step")
            for axis in ("start", "end")
        }
    )
    targets = cells.select(
        *cell_key, struct("cell", "min_start", "min_end", "max_end").alias("other")
    )
    gap = expr(
        "greatest(other.min_start - max_start, other.min_end - max_end, min_end - other.max_end)"
    )
    pairs = sources.join(targets, list(cell_key)).where(gap <= tolerance)
    return pairs.selectExpr(
        "cell AS source",
        "other.cell AS target",
        "start_step * end_step AS slope",
        "min_start",
    )


def _find_diagonal_edges(
    pairs: DataFrame, points: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the diagonally adjacent cell pairs that contain a matching pair of points.

    After translating the target cell onto the source and mirroring ends for a negative slope, a match is a target
    point whose `x` and `y` don't exceed a source point's. One sweep runs within narrow strips of `x`, another across them.
    """

    def offset_seconds(time_column: str) -> Column:
        return (col(time_column) - col("min_start")).cast("decimal(18, 6)")

    pair_points = pairs.select(
        "*", posexplode(array("source", "target")).alias("side", "cell")
    ).join(points, "cell")
    side = col("side")
    x = offset_seconds("start") - side * tolerance_seconds
    y = offset_seconds("end") * col("slope") - side * tolerance_seconds
    strip = floor(x * _STRIPS_PER_SECOND)
    within_strips = pair_points.select(
        "source", "target", side, y.alias("y"), strip.alias("strip"), x.alias("x")
    )
    # Across strips, a target point is only compared with source points in later strips.
    across_strips = pair_points.select(
        "source", "target", side, y, lit(None), strip + side
    )
    by_position = within_strips.union(across_strips).groupBy(
        "source", "target", "strip", "x"
    )
    y_bounds = by_position.agg(
        expr("max(IF(side = 0, y, NULL)) AS highest"),
        expr("min(IF(side = 1, y, NULL)) AS low"),
    )
    running_min = F.min("low").over(
        Window.partitionBy("source", "target", "strip").orderBy("x")
    )
    return (
        y_bounds.withColumn("lowest", running_min)
        .where("lowest <= highest")
        .select("source", "target")
    )
