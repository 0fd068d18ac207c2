"""Connected components of a graph represented as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). A chain of n nodes converges in about log n iterations,
compared with n for label propagation, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchebook.operators.joins import lookup
from tranchebook.scratch import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of the same type. Each iteration is staged to truncate the
    lineage and to survive executor loss without restarting. Neighbours are never collected into a
    list, so there is no limit on node degree.
    """
    endpoint_cols = edges_df.columns
    links = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = stage(links.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = stage(_small_star(stage(_large_star(links))))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _find_min_neighbours(links).withColumnRenamed("node", "root")
    new_root = F.coalesce("lowest", "root")
    return lookup(links, min_neighbours_df, ["root"]).select(
        "node", new_root.alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(links, _find_min_neighbours(links), ["node"])
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a root has degree 1."""
    endpoints_df = links.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("is_leaf") == 1) & (F.col("links") > 1)).isEmpty()
