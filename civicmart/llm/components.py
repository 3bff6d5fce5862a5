"""Connected components in a logarithmic number of iterations, regardless of diameter or density.

Uses the large-star and small-star operations of Kiveris et al., "Connected components in MapReduce
and beyond". Each consists of a min aggregation, which is partially aggregated before the shuffle,
and a join, whose skewed keys Spark can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.execution import checkpoint_and_cleanup
from civicmart.operators.joins import join_lookup


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = F.greatest(*node_pairs.columns).alias("node"), F.least(
        *node_pairs.columns
    ).alias("root")
    edges = checkpoint_and_cleanup(
        node_pairs.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. every non-root node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("edges") > 1)).count() == 0
