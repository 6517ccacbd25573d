"""Weighted geometric median (the point minimizing mean distance) with a guaranteed error bound.

Spark aggregates each group to the cell centroids of a polar grid around the current estimate.
The size of this summary is independent of the group size, so it is solved in a single task.
Replacing points with centroids can only reduce mean distances, so the summary's optimum is a lower
bound on the true optimum. Spark then evaluates the solution on all points. If the gap to the bound
exceeds the tolerance, the grid is recentered on the solution and refined. This usually converges
in one or two iterations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.operators.joins import join
from martkit.session import register_module_by_value
from martkit.sources.scratch import materialize

register_module_by_value(__name__)

INITIAL_SECTORS = 256
MAX_CUTS = 400


def geometric_medians(
    points: DataFrame,
    key: str,
    relative_error: float = 5e-4,
    absolute_error: float = 1e-6,
) -> DataFrame:
    """Compute the weighted geometric median per key from (`key`, `x`, `y`, `weight`) rows.

    Returns each key's total `weight`, median (`hub_x`, `hub_y`) and `mean_distance`.
    """
    points = materialize(points)
    total_weight = F.sum("weight")
    centroid = [
        (F.sum(F.col(axis) * F.col("weight")) / total_weight).alias(axis)
        for axis in "xy"
    ]
    dx = F.col("x") - F.col("hub_x")
    dy = F.col("y") - F.col("hub_y")
    mean_distance = F.sum(F.hypot(dx, dy) * F.col("weight")) / total_weight
    max_mean_distance = F.col("lower_bound") * (1 + relative_error) + absolute_error
    solution_schema = StructType([points.schema[key]])
    for name in ("hub_x", "hub_y", "lower_bound"):
        solution_schema.add(name, "double")

    def solve_group(cells: pa.Table) -> pa.Table:
        return _solve_geometric_median(key, absolute_error / 100, cells)

    estimates = points.groupBy(key).agg(*centroid).toDF(key, "hub_x", "hub_y")
    grid_step = 2 * math.pi / INITIAL_SECTORS
    while True:
        ring = F.floor(F.log(F.hypot(dx, dy) + absolute_error) / grid_step).alias(
            "ring"
        )
        sector = F.floor(F.atan2(dy, dx) / grid_step).alias("sector")
        cells = join(points, estimates, key).groupBy(key, ring, sector)
        cell_centroids = cells.agg(*centroid, total_weight.alias("weight"))
        solutions = cell_centroids.groupBy(key).applyInArrow(
            solve_group, solution_schema
        )
        solution_aggs = [F.min(name).alias(name) for name in solution_schema.names[1:]]
        evaluated = materialize(
            join(points, solutions, key)
            .groupBy(key)
            .agg(
                *solution_aggs,
                total_weight.alias("weight"),
                mean_distance.alias("mean_distance")
            )
        )
        if evaluated.where(F.col("mean_distance") > max_mean_distance).isEmpty():
            return evaluated.select(key, "weight", "hub_x", "hub_y", "mean_distance")
        estimates = evaluated.select(key, "hub_x", "hub_y")
        grid_step = grid_step / 2


def _solve_geometric_median(key: str, tolerance: float, cells: pa.Table) -> pa.Table:
    """Compute one group's geometric median using the ellipsoid method.

    Unlike Weiszfeld's reweighted averaging, this doesn't stall near a heavily weighted point.
    """
    points = np.column_stack([cells["x"].to_numpy(), cells["y"].to_numpy()])
    weights = cells["weight"].to_numpy() / cells["weight"].to_numpy().sum()
    center = weights @ points
    axes = np.eye(2) * np.hypot(*(points - center).T).max()
    best_distance = math.inf
    best_center = center
    lower_bound = 0.0
    for _ in range(MAX_CUTS):
        offsets = center - points
        distances = np.hypot(*offsets.T)
        mean_distance = weights @ distances
        scaled_gradient = axes.T @ (
            weights / np.where(distances > 0, distances, 1) @ offsets
        )
        max_improvement = np.hypot(*scaled_gradient)
        lower_bound = max(lower_bound, mean_distance - max_improvement)
        if mean_distance < best_distance:
            best_distance, best_center = mean_distance, center
        if best_distance - lower_bound <= tolerance:
            break
        direction = scaled_gradient / max_improvement
        center = center - axes @ direction / 3
        axes = (
            axes
            @ (np.eye(2) - (1 - 3**-0.5) * np.outer(direction, direction))
            * (4 / 3) ** 0.5
        )
    x, y = best_center
    return pa.table(
        {key: cells[key][:1], "hub_x": [x], "hub_y": [y], "lower_bound": [lower_bound]}
    )
