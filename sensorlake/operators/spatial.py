"""Spatial searches implemented as equi-joins on a grid.

Points have integer ``x`` and ``y`` coordinates, so every comparison is exact. None of the
searches needs an all-pairs comparison in dense areas.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, shiftright

from sensorlake.operators.components import connected_components
from sensorlake.operators.joins import join_lookup
from sensorlake.session import checkpoint

POINTS_PER_LEAF = 64

# Each level of the nearest-neighbour search splits a cell into 4 x 4 child cells.
_BITS_PER_LEVEL = 2


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, cell_size: int
) -> DataFrame:
    """Join each point to the bounding boxes that contain it, boundaries included.

    Boxes have ``min_x``, ``max_x``, ``min_y`` and ``max_y``, and are replicated to every grid cell
    they overlap. A point belongs to exactly one cell, so the join produces no duplicate pairs.
    ``cell_size`` should be close to the box size.
    """
    for axis in "xy":
        first_cell = _cell_index_sql(f"min_{axis}", cell_size)
        last_cell = _cell_index_sql(f"max_{axis}", cell_size)
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS _cell_{axis}"
        )
        points = points.selectExpr(
            "*", f"{_cell_index_sql(axis, cell_size)} AS _cell_{axis}"
        )
    return (
        points.join(boxes, ["_cell_x", "_cell_y"])
        .filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .drop("_cell_x", "_cell_y")
    )


def find_nearest_points(
    query_points: DataFrame,
    targets: DataFrame,
    reach: int,
    points_per_leaf: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Add the ``nearest_id`` and ``squared_distance`` of each query point's nearest target.

    Only targets within ``reach`` on both axes are considered, and the lowest ``id`` breaks ties.
    The search goes from coarse to fine grid levels for all query points at once, pruning cells
    that are farther away than the best match so far. Dense areas add levels rather than
    candidate pairs.
    """
    unique_targets = checkpoint(targets.groupBy("x", "y").agg(F.min("id").alias("id")))
    coarsest_level, *finer_levels = _choose_grid_levels(
        unique_targets, reach.bit_length(), points_per_leaf
    )

    candidate_cells = query_points.select("x", "y").distinct()
    for axis in "xy":
        first_cell, last_cell = (
            f"shiftright({axis} {sign} {reach}, {coarsest_level})" for sign in "-+"
        )
        candidate_cells = candidate_cells.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )

    parent_level = coarsest_level
    for level in finer_levels:
        min_squared_distance = F.min("squared_distance").over(
            Window.partitionBy("x", "y")
        )
        candidate_cells = (
            _expand_child_cells(
                candidate_cells, unique_targets, parent_level, level, reach
            )
            .withColumn("closest_met", min_squared_distance)
            .filter(
                "closest_met IS NULL OR gap_x * gap_x + gap_y * gap_y <= closest_met"
            )
            .selectExpr("x", "y", "child_x AS cell_x", "child_y AS cell_y")
        )
        parent_level = level

    nearest = (
        _expand_child_cells(candidate_cells, unique_targets, parent_level, 0, reach)
        .groupBy("x", "y")
        .agg(expr("min(struct(squared_distance, id AS nearest_id)) AS nearest"))
        .select("x", "y", "nearest.*")
    )
    return join_lookup(query_points, nearest, ["x", "y"], "left")


def cluster_by_proximity(points: DataFrame, reach: int) -> DataFrame:
    """Add a cluster id, ``group``, by transitively linking points within ``reach`` on both axes.

    All points in a grid cell of side ``reach`` are already linked, so connected components runs on
    a graph with one node and at most four edges per cell.
    """
    gridded_points = points.selectExpr(
        "*",
        f"shiftleft({_cell_index_sql('x', reach)}, 32) + {_cell_index_sql('y', reach)} AS node",
        f"pmod(x, {reach}) AS _inside_x",
        f"pmod(y, {reach}) AS _inside_y",
    )
    components = connected_components(_find_linked_cells(gridded_points))
    return join_lookup(gridded_points, components, ["node"], "left").selectExpr(
        *points.columns, "coalesce(component, node) AS group"
    )


def _cell_index_sql(coordinate: str, cell_size: int) -> str:
    return f"floor({coordinate} / {cell_size})"


def _choose_grid_levels(
    targets: DataFrame, coarsest_level: int, points_per_leaf: int
) -> list[int]:
    """Return the grid levels to search, as cell sizes in bits.

    Levels run from ``coarsest_level`` down to the first where no cell exceeds ``points_per_leaf``.
    """
    levels = list(range(coarsest_level, 0, -_BITS_PER_LEVEL))
    dense_cells = (
        targets.select("x", "y", explode(lit(levels)).alias("level"))
        .groupBy("level", expr("shiftright(x, level)"), expr("shiftright(y, level)"))
        .count()
        .filter(col("count") > points_per_leaf)
    )
    finest_dense_level = dense_cells.agg(F.min("level")).first()[0]
    return levels[
        : 1 if finest_dense_level is None else levels.index(finest_dense_level) + 2
    ]


def _expand_child_cells(
    candidate_cells: DataFrame,
    targets: DataFrame,
    parent_level: int,
    level: int,
    reach: int,
) -> DataFrame:
    """Expand each query point's candidate cells into their child cells within ``reach``.

    ``gap_x`` and ``gap_y`` are the per-axis distances from the query point to the child's bounding
    box. ``squared_distance`` is measured to the child's target with the lowest ``id``, and is null
    if that target is beyond ``reach``.
    """
    child_cells = (
        targets.groupBy(
            *(shiftright(axis, level).alias(f"child_{axis}") for axis in "xy")
        )
        .agg(
            F.min("id").alias("id"),
            *(
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in "xy"
                for bound in ("min", "max")
            ),
            *(expr(f"min_by({axis}, id) AS target_{axis}") for axis in "xy"),
        )
        .withColumns(
            {
                f"cell_{axis}": shiftright(f"child_{axis}", parent_level - level)
                for axis in "xy"
            }
        )
    )
    return (
        candidate_cells.join(child_cells, ["cell_x", "cell_y"])
        .selectExpr(
            "*",
            "greatest(min_x - x, x - max_x, 0) AS gap_x",
            "greatest(min_y - y, y - max_y, 0) AS gap_y",
            f"""IF(
                greatest(abs(target_x - x), abs(target_y - y)) <= {reach},
                (target_x - x) * (target_x - x) + (target_y - y) * (target_y - y),
                NULL
            ) AS squared_distance""",
        )
        .filter(f"greatest(gap_x, gap_y) <= {reach}")
    )


def _find_linked_cells(gridded_points: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between adjacent cells with a pair of points within linking distance.

    Let ``(u, v)`` be a point's offset within its cell, measured in the direction from ``a`` to
    ``b``. A point in ``a`` links to a point in ``b`` if and only if both of its offsets are at
    least as large. A single sweep over ``u`` checks this, and the number of rows swept per cell
    pair is bounded by the cell width.
    """
    offset_bounds = (
        gridded_points.selectExpr(
            "*", "stack(4, 1, 0, 0, 1, 1, 1, 1, -1) AS (_east, _north)"
        )
        .selectExpr("*", "explode(array(true, false)) AS in_a")
        .selectExpr(
            "shiftleft(bigint(_east), 32) + _north AS step",
            "IF(in_a, node, node - step) AS a",
            "_east * _inside_x AS u",
            "_north * _inside_y AS v",
            "in_a",
        )
        .groupBy("a", "step", "u")
        .agg(
            expr("max(IF(in_a, v, NULL)) AS a_v"), expr("min(IF(in_a, NULL, v)) AS b_v")
        )
    )
    sweep_window = Window.partitionBy("a", "step").orderBy("u")
    return (
        offset_bounds.withColumn("b_v", F.min("b_v").over(sweep_window))
        .filter("b_v <= a_v")
        .select("a", "step")
        .distinct()
        .selectExpr("a", "a + step AS b")
    )
