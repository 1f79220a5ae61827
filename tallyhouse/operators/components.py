"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and a path shrinks geometrically rather than by one edge per step. Each step needs
only a node's minimum neighbour, which is an aggregate, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import unpivot_exprs
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable node id.

    Self-loops and edges with a null endpoint are dropped, so nodes with no other edges are omitted.
    """
    oriented = (
        edge_list.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented.distinct(), "components")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return unpivot_exprs(
        edges, ["node", "component"], [("high", "low"), ("low", "low")]
    ).distinct()


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(*alias_columns(lowest="min(low)"))
        .withColumnRenamed("high", node_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "low"), "low")
    return materialize(
        joined.selectExpr("high", "coalesce(lowest, low) AS low"), "components"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), "high")
    updated_edges = joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return materialize(updated_edges.distinct(), "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a star centre or a leaf of exactly one centre."""
    endpoints = unpivot_exprs(
        edges, ["node", "is_high"], [("high", "true"), ("low", "false")]
    )
    node_status = endpoints.groupBy("node").agg(
        *alias_columns(is_unsettled="bool_or(is_high) AND count(*) > 1")
    )
    return node_status.where("is_unsettled").isEmpty()
