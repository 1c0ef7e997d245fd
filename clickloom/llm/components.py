"""Connected components of a large set of links.

Each round points every node at the smallest node it can see: first larger
neighbours are hung below the smallest neighbour, then smaller ones.  Long
chains shrink by a constant factor per round, and all work is joins and
grouped minima over links, so neither the driver nor a task ever holds a
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has integer columns ``a`` and ``b``; null ends, loops and
    repeats are ignored.  Returns ``node`` and ``component``; a component's
    smallest node is not listed (it is its own component), nor is a node
    without links.
    """
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    before = _digest(edges)
    while before[0]:
        edges = cut_lineage(_hang_smaller(_hang_larger(edges)))
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("to").alias("component"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.join(least, "node").where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = (edges.join(least, "node").where(F.col("to") != F.col("least"))
             .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return moved.unionByName(least.withColumnRenamed("least", "to")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
