"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own.
    """
    src, dst = edges.columns
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    graph = materialize(graph.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph):
        prev_graph = graph
        graph = materialize(_small_star(_large_star(graph)))
        release(prev_graph)
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return skew_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.count_if(F.col("side") == 0).alias("n_roots"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("n_roots") > 0) & (F.col("n_links") > 1)).isEmpty()
