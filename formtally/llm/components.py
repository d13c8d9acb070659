"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from formtally.llm.frames import prepare_for_skew_join, stored


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node ``id`` in a two-column edge list to its ``component``, the minimum id reachable from it.

    Component roots are omitted from the output. Adjacency lists are never collected: each node's minimum neighbour
    is computed by aggregation and joined back to the edges with a skew join to handle high-degree nodes.
    """
    src, dst = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = stored(oriented_edges.where("low < high").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower-id neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") & (count("*") > 1)).alias("inner"))
        .where("inner")
        .isEmpty()
    )
