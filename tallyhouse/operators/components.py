"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of a chain. No step collects a node's neighbours: only their
minimum is needed, and it is partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum id in its component as ``root``.

    Roots and isolated nodes are omitted.
    """
    id_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node != root")
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(
        edges, _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    rewired_edges = (
        lookup(edges, min_neighbours, "node", "inner")
        .where("root != lowest")
        .select("root", "lowest")
    )
    return rewired_edges.union(min_neighbours).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to a root."""
    endpoints = edges.select("node", F.lit(True).alias("as_node")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("as_node").alias("has_root"), F.count("*").alias("links")
    )
    return degrees.where("has_root AND links > 1").isEmpty()
