"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and the number of steps grows with the logarithm of a component's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.groups import with_group_aggregates
from tripflow.sources.storage import materialize


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, as ``doc_id`` and ``neighbour``."""
    directed_edges = (
        F.struct(F.col(from_col).alias("doc_id"), F.col(to_col).alias("neighbour"))
        for from_col, to_col in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(F.inline(F.array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        symmetrize_edges(edges, "high", "low"),
        "doc_id",
        F.min("neighbour").alias("smallest"),
        spread_by=["neighbour"],
    )
    return adjacency.filter("neighbour > doc_id").select(
        F.col("neighbour").alias("high"), F.least("smallest", "doc_id").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = with_group_aggregates(
        edges, "high", F.min("low").alias("smallest"), spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return adjacency.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        symmetrize_edges(edges, "high", "low")
        .groupBy("doc_id")
        .agg(F.count("*").alias("edges"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter("smallest < doc_id AND edges > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the edges (``src``, ``dst``) to its ``component_id``.

    ``component_id`` is the minimum id in the component, and that root node has no output row.
    Direction, duplicate edges, self-loops and edges with a null endpoint are ignored. Each step is
    materialized to truncate the lineage.
    """
    edges = input_edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges).distinct(), "large-star")
        edges = materialize(_small_star(edges).distinct(), "small-star")
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )
