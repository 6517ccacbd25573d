"""Exact geospatial radius counts and nearest-neighbour search without a cross join.

Points are indexed in a hierarchical grid of cubic cells, each with the bounding box of its points.
Each origin traverses the grid with one equi-join per level, pruning cells whose bounding box is
too far away. A cell entirely within the radius is counted without visiting its children, so in a
dense area only the cells on the radius boundary are expanded.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from martkit.operators.joins import join
from martkit.operators.sizes import spread
from martkit.sources.scratch import materialize

# Level 0 holds the eight octants; individual points are the leaves below the last cell level.
CELL_SIDES_KM = (8192, 1024, 128, 16, 4)
PLACE_LEVEL = len(CELL_SIDES_KM)
AXES = ("x", "y", "z")
AXIS_BITS = 16
# Tolerance for rounding errors in bounding box checks. Final point distances use no tolerance.
MARGIN_KM = 1e-6


def neighbourhoods(
    origins_df: DataFrame, points_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return each origin's `members_within` the radius, `nearest_member` and `nearest_km`.

    `origins_df` has one (`origin`, `lat`, `lng`) row per origin. `points_df` has (`member`, `lat`,
    `lng`) rows; a member with multiple points is counted once. Ties go to the smallest `member`.
    """
    points_df = points_df.distinct()
    member_flags_df = points_df.groupBy("member").agg(
        (F.count("*") == 1).alias("has_one_place")
    )
    indexed_df = _assign_grid_cells(
        materialize(join(points_df, member_flags_df, "member"))
    )
    cells_df = materialize(
        indexed_df.groupBy("level", "parent", "node").agg(
            *[F.min(axis).alias(f"{axis}_min") for axis in AXES],
            *[F.max(axis).alias(f"{axis}_max") for axis in AXES],
            F.min(F.struct(*AXES)).alias("witness"),
            F.count_if("has_one_place").alias("residents"),
            F.min("member").alias("member"),
        )
    )
    octants = [_cell_id(0, *corner) for corner in product((0, 1), repeat=len(AXES))]
    origins_df = materialize(origins_df)
    start_df = (
        spread(origins_df.select("origin", "lat", "lng"), "origin")
        .withColumns(cartesian_km("lat", "lng"))
        .withColumn("parent", F.explode(F.lit(octants)))
    )

    # Counts of single-point members can be summed. Only multi-point members need a distinct count.
    multi_point_df = (
        indexed_df.where("NOT has_one_place").select("node", "member").distinct()
    )
    single_point_counts_df = cells_df.select("node", "residents")
    node_members_df = single_point_counts_df.unionByName(
        multi_point_df, allowMissingColumns=True
    )
    counts_df = (
        join(_nodes_within(start_df, cells_df, radius_km), node_members_df, "node")
        .groupBy("origin")
        .agg((F.sum("residents") + F.count_distinct("member")).alias("members_within"))
    )
    return (
        origins_df.join(counts_df, "origin", "left")
        .join(_nearest(start_df, cells_df), "origin", "left")
        .fillna({"members_within": 0})
    )


def _cell_id(
    level: int, x: Column | int, y: Column | int, z: Column | int
) -> Column | int:
    """Pack a cell's level and grid coordinates into a single integer ID."""
    axis_size = 2**AXIS_BITS
    return ((level * axis_size + x) * axis_size + y) * axis_size + z


def _assign_grid_cells(points_df: DataFrame) -> DataFrame:
    """Return one row per point and level, with its containing `node` and that node's `parent`."""
    cell_path = [
        _cell_id(
            level,
            *[F.floor((F.col(axis) + CELL_SIDES_KM[0]) / side_km) for axis in AXES],
        )
        for level, side_km in enumerate(CELL_SIDES_KM)
    ]
    level = F.col("depth") + 1
    node = F.struct(
        F.get("path", level).alias("cell"),
        *[
            F.when(level == PLACE_LEVEL, F.col(name)).alias(name)
            for name in ("lat", "lng")
        ],
    )
    return (
        points_df.withColumns(cartesian_km("lat", "lng"))
        .withColumn("path", F.array(*cell_path))
        .select("*", F.posexplode("path").alias("depth", "parent"))
        .withColumns({"level": level, "node": node})
    )


def _box_distances() -> tuple[Column, Column]:
    """Return the min and max Euclidean distance from the origin to a node's bounding box."""
    min_deltas = [f"greatest({a}_min - {a}, {a} - {a}_max, 0)" for a in AXES]
    max_deltas = [f"greatest({a} - {a}_min, {a}_max - {a})" for a in AXES]
    min_dist, max_dist = (
        F.sqrt(F.expr(" + ".join(f"pow({d}, 2)" for d in deltas)))
        for deltas in (min_deltas, max_deltas)
    )
    return min_dist - MARGIN_KM, max_dist + MARGIN_KM


def _place_distance_km() -> Column:
    return great_circle_km("lat", "lng", "node.lat", "node.lng")


def _nodes_within(
    start_df: DataFrame, cells_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return disjoint nodes that cover exactly the points within the radius of each origin."""
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    min_dist, max_dist = _box_distances()
    origin_cols = [name for name in start_df.columns if name != "parent"]
    frontier_df = start_df.withColumn(
        "taken", F.lit(None).cast(cells_df.schema["node"].dataType)
    )
    for level in range(1, PLACE_LEVEL + 1):
        is_within_radius = (
            _place_distance_km() <= radius_km
            if level == PLACE_LEVEL
            else max_dist <= chord_km
        )
        frontier_df = (
            join(frontier_df, cells_df.where(F.col("level") == level), "parent", "left")
            .where(
                F.col("taken").isNotNull()
                | (F.col("node").isNotNull() & (min_dist <= chord_km))
            )
            .select(
                *origin_cols,
                F.coalesce("taken", F.when(is_within_radius, F.col("node"))).alias(
                    "taken"
                ),
                F.when(~is_within_radius, F.col("node.cell")).alias("parent"),
            )
        )
    return frontier_df.where("taken IS NOT NULL").select(
        "origin", F.col("taken").alias("node")
    )


def _nearest(start_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Find each origin's nearest member with a branch-and-bound search.

    Prunes cells beyond `bound`, the shortest distance to a cell's representative point (`witness`).
    """
    min_dist, _ = _box_distances()
    upper_bound = (
        F.sqrt(sum((F.col(f"witness.{a}") - F.col(a)) ** 2 for a in AXES)) + MARGIN_KM
    )
    origin_cols = [name for name in start_df.columns if name != "parent"]
    frontier_df = start_df.withColumn("bound", F.lit(math.inf))
    for level in range(1, PLACE_LEVEL):
        frontier_df = (
            join(frontier_df, cells_df.where(F.col("level") == level), "parent")
            .where(min_dist <= F.col("bound"))
            .select(
                *origin_cols,
                "node.cell",
                min_dist.alias("near"),
                upper_bound.alias("bound"),
            )
            .withColumn("bound", F.min("bound").over(Window.partitionBy("origin")))
            .where("near <= bound")
            .select(*origin_cols, F.col("cell").alias("parent"), "bound")
        )
    candidate = F.struct(
        _place_distance_km().alias("nearest_km"),
        F.col("member").alias("nearest_member"),
    )
    return (
        join(frontier_df, cells_df.where(F.col("level") == PLACE_LEVEL), "parent")
        .where(min_dist <= F.col("bound"))
        .groupBy("origin")
        .agg(F.min(candidate).alias("closest"))
        .select("origin", "closest.*")
    )
