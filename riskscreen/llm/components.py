"""Connected components by alternating large-star and small-star steps.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long chains converge in a logarithmic number of iterations, and high-degree nodes are salted to reduce skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.frames import Materializer, with_group_aggregates


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        ["centre"],
        "neighbour",
        F.min("neighbour").alias("least"),
    )
    return neighbours_df.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(least, centre) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours_df = with_group_aggregates(
        edges_df, ["node"], "parent", F.min("parent").alias("least")
    )
    return smaller_neighbours_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent has exactly one edge."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees_df.filter("least < centre AND degree > 1").isEmpty()


def connected_components(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``(node, parent)`` rows that map each node to the minimum node of its component.

    Input edges have the same schema and must satisfy ``node > parent``. The minimum node has no output row.
    """
    while not _is_star_forest(edges_df):
        edges_df = materializer(_small_star(_large_star(edges_df)))
    return edges_df
