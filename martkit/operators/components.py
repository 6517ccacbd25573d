"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join
from martkit.sources.scratch import materialize


def with_group_min_node(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Add each group's minimum node as `leader`.

    This connects the group as a star graph without generating all pairwise edges.
    """
    return join(
        df, df.groupBy(group_col).agg(F.min(node_col).alias("leader")), group_col
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to `component`, its minimum reachable node.

    The minimum node of each component has no row in the result.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(directed_edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join(edges, min_neighbors, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    child = F.when(F.col("low") == F.col("leader"), F.col("high")).otherwise(
        F.col("low")
    )
    stars = with_group_min_node(edges, "high", "low")
    return stars.select(child.alias("high"), F.col("leader").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("points_down"),
    )
    return degrees.where("points_down AND degree > 1").isEmpty()
