"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows,
and a chain of n nodes converges in about log2(n) iterations. Adjacency lists are never collected:
each step computes a minimum per node and joins it back to the edges.
"""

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

from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, identified by the smallest reachable node.

    `input_edges` has two non-null columns, the endpoints of an undirected edge. Self-loops are ignored.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), edges))
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return skew_safe_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(edges, min_neighbours, "high", probe=probe)
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
