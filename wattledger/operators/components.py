"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and the number of iterations is logarithmic rather than linear in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import lookup_join
from wattledger.operators.staging import stage


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``. The roots themselves are omitted."""
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = stage(edges.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = lookup_join(
        edges, stage(min_neighbours, "least"), ["low"], spread_by=["high"], how="left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup_join(
        edges, stage(min_neighbours, "least"), ["high"], spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("has_lesser")
    )
    return degrees.filter((F.col("has_lesser") == 1) & (F.col("links") > 1)).isEmpty()
