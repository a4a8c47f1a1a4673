"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from threadtone.operators.skew import salted_lookup_join
from threadtone.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. These root nodes get no row of their own.

    ``edges`` has two node columns. The number of iterations is logarithmic in the component size. Each iteration is
    materialized to shared storage, and none collects all of a node's neighbours in a single task.
    """
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    current_edges = materialize(
        oriented.filter(col("node") != col("component")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _large_star_step(materialize(_small_star_step(current_edges)))
        )
    return current_edges


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``components`` connected by new ``edges`` between component IDs, iterating over the new edges only."""
    merged = connected_components(edges)
    joined = salted_lookup_join(
        components, merged.toDF("component", "into"), ["component"], "node"
    )
    return materialize(
        merged.union(joined.select("node", coalesce("into", "component")))
    )


def _min_neighbour(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component")).toDF(key_col, "lowest")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, _min_neighbour(edges, "node"), ["node"], "component", "inner"
    )
    node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    return joined.select(
        node.alias("node"), col("lowest").alias("component")
    ).distinct()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_lookup_join(
        edges, _min_neighbour(edges, "component"), ["component"], "node"
    )
    return joined.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return not degrees.filter((col("is_leaf") == 1) & (col("links") > 1)).count()
