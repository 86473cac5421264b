"""Connected components of a graph represented as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in a chain's
length, and no iteration increases the edge count. Adjacency lists are never collected: a partial
aggregation finds the minimum neighbour, and a join that can be split on high-degree nodes
propagates it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from patronage.operators.skew import null_safe_join
from patronage.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node id in their component.

    Args:
        edges: two columns of non-null node ids, treated as undirected edges.

    Returns:
        `node` and `root` for every node except the roots themselves.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    while True:
        directed_edges = materialize(
            directed_edges.filter(col("node") != col("root")).distinct()
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(materialize(_large_star(directed_edges)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("node", col("root").alias("neighbour")),
        struct(col("root").alias("node"), col("node").alias("neighbour")),
    )
    return edges.select(inline(both_directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_smaller_neighbour = bool_or(col("neighbour") < col("node")).alias("led")
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), has_smaller_neighbour)
    )
    return degrees.filter(col("led") & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("root")
    )
    rewired = null_safe_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return rewired.select("node", coalesce("root", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("root"))
    rewired = null_safe_join(
        edges.withColumnRenamed("root", "neighbour"), min_neighbours, ["node"]
    )
    return rewired.select(col("neighbour").alias("node"), "root").union(min_neighbours)
