"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the length of a chain, and the edge count never grows.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from lodgelake.operators.joins import skewed_left_join
from lodgelake.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edge_list.columns
    edges = _canonicalize_edges(
        edge_list.select(col(src_col).alias("node"), col(dst_col).alias("root"))
    )
    edges = materialize(edges, "components")
    while True:
        observation = Observation()
        node_stats = _neighbour_stats(_symmetrize_edges(edges))
        # A component has converged when each node is either the smallest or has exactly one neighbour.
        unconverged = count_if(
            (col("least") < col("node")) & (col("degree") > 1)
        ).alias("unsettled")
        node_stats = materialize(
            node_stats.observe(observation, unconverged), "components"
        )
        if not observation.get["unsettled"]:
            return edges
        edges = materialize(_small_star(_large_star(edges, node_stats)), "components")


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    reversed_edges = edges.select(
        col("root").alias("node"), col("node").alias("greater")
    )
    joined = skewed_left_join(reversed_edges, node_stats, ["node"], weight="degree")
    return joined.select(
        col("greater").alias("node"), least("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    joined = skewed_left_join(edges, _neighbour_stats(edges), ["node"], weight="degree")
    return _canonicalize_edges(
        joined.select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
    )


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("degree")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger id to the smaller, and deduplicate."""
    without_loops = edges.where(col("node") != col("root"))
    return without_loops.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    ).distinct()
