"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxcell.llm.worktables import write_table


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("v").agg(F.min("u").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    return (both.join(_lowest_neighbour(both), "v").where("u > v")
            .select(F.col("u").alias("v"), F.least("low", "v").alias("u")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _lowest_neighbour(edges)
    return (edges.join(low, "v").where("u <> low").select(F.col("u").alias("v"), F.col("low").alias("u"))
            .union(low.select("v", F.col("low").alias("u"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    ``edges`` has two integer columns of any name. Loops, repeated edges and
    edges with a null end add nothing; a node without another edge is not
    in the result. The method alternates large and small stars until no edge
    changes, which takes a number of rounds logarithmic in the number of nodes.
    Each round aggregates before it joins, so a node with very many
    neighbours is spread over tasks.
    """
    a, b = edges.columns
    start = (edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    table, seen = write_table(start, "edges"), None
    while True:
        state = table.rows.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return table.rows.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                table.rows.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
        seen, previous = state, table
        table = write_table(_small_star(_large_star(previous.rows)), "edges")
        previous.drop()
