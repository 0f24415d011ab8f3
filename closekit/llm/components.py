"""Connected components of a graph held as a table of links, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.plans.workspace import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of (a, b) links with the smallest node it can reach.

    Alternating large-star and small-star steps: each step points a node's neighbours at the
    smallest of them, so long chains collapse in a logarithmic number of rounds and the end state
    is one star per component.  Each round is written to the shared folder, and only counts come
    to the driver.  Returns (node, component) for nodes with at least one link; an empty table of
    links gives an empty result.  Nulls and links of a node to itself are ignored.
    """
    edges = stage_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = _signature(edges)
    while state[0]:
        edges = stage_table(_small_star(_large_star(edges)), "links")
        before, state = state, _signature(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of the links; equal signatures mean that a round changed nothing."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest member of the node's neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
