"""Connected components using the alternating large-star and small-star algorithm of Kiveris et al. (2014).

Each step is an aggregation and a join, and never increases the edge count. Path lengths shrink
geometrically, and no node's adjacency list is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from tillhouse.operators.joins import lookup_join, matched
from tillhouse.sources.scratch import materialize


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges that connect nodes sharing a value, linking each to the smallest node with that value."""
    min_nodes = (
        df.groupBy(value_col)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("_last"))
        .where("low < _last")
    )
    return (
        matched(df, min_nodes, value_col)
        .select(col(node_col).alias("high"), "low")
        .where("high > low")
    )


def components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Edges must satisfy `high` > `low`.

    Root nodes have no row of their own in the result.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("hangs") & (count("*") > 1)).alias("loose"))
        .where("loose")
        .isEmpty()
    )
