"""Connected components of a graph represented as an edge list.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log2(n) iterations.
"""

from collections.abc import Sequence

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

from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import IterationCheckpointer, materialize


def build_edges_by_key(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Return rows whose key is shared by multiple nodes, with the minimum node as ``lowest``.

    These edges give the same connectivity as linking every pair of nodes that share a key.
    """
    shared_keys_df = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("lowest"), F.max(node_col).alias("highest"))
        .filter(col("lowest") != col("highest"))
        .drop("highest")
    )
    return lookup(df, materialize(shared_keys_df), keys, "inner")


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its minimum node."""
    high = greatest(src_col, dst_col)
    low = least(src_col, dst_col)
    edges_df = edges_df.filter(high != low).select(high.alias("high"), low.alias("low"))
    checkpointer = IterationCheckpointer()
    edges_df = checkpointer.advance(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges_df)))
        )
    leaves_df = edges_df.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots_df = leaves_df.select(col("component").alias("node"), "component").distinct()
    return leaves_df.unionByName(roots_df)


def _find_min_neighbour(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined_df = lookup(edges_df, _find_min_neighbour(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined_df = lookup(
        edges_df, _find_min_neighbour(edges_df, "high"), ["high"], "inner"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
