"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task holds a node's full adjacency list, and even a
long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.llm.staging import write_staging_table
from certkeep.operators.skew import skew_join


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges, min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its minimum neighbour, if it has a smaller one."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with a single edge to its root."""
    endpoints = edges.select(
        F.posexplode(F.array("high", "low")).alias("is_low", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - F.col("is_low")) + F.max("is_low")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of the graph with edges (``a``, ``b``).

    Returns ``doc_id`` and ``component_id``, the minimum id in the component. Isolated nodes and the
    minimum node of each component are omitted.
    """
    ordered_pairs = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = write_staging_table(ordered_pairs.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = write_staging_table(_large_star(_small_star(edges)))
    return edges.toDF("doc_id", "component_id")
