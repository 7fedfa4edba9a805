"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from herdstats.operators.distribution import join_splittable
from herdstats.sources.workspace import checkpointed


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_splittable(
        edges, edges.groupBy("node").agg(F.min("other").alias("least")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID among the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("least", "node").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return nodes.filter("degree > 1 AND least < node").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum ID in its component.

    The edge count never grows, the iteration count is logarithmic in practice, and nodes may have any degree.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = checkpointed(
        pairs.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("other")
        ).distinct()
    )
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
