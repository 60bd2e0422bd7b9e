"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node, by alternating large-star and small-star.

    ``edges`` holds two columns of integer nodes, in any direction and with
    repeats, loops or NULL ends, which are dropped. Returns ``(node,
    component)`` for every node that can reach a smaller one; a node without a
    row is its own component. An empty graph gives an empty table.

    A large star ties each node's larger neighbours to its smallest neighbour,
    a small star does so with its smaller neighbours. Both are a grouped
    minimum joined back on the node, so a node with very many neighbours is
    one small row on one side and can be split on the other.
    """
    a, b = edges.columns
    stars = written(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "edges",
    )
    before = None
    while (now := _fingerprint(stars)) != before and now[0] > 0:
        before = now
        stars = written(_small_star(_large_star(stars)), "edges")
    return stars.select("node", F.col("low").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free hash: equal before and after a round once nothing moves."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    either = edges.union(edges.select("low", "node"))
    centre = either.groupBy("node").agg(F.min("low").alias("low"))
    centre = centre.select(F.col("node").alias("low"), F.least("node", "low").alias("smallest"))
    return edges.join(centre, "low").select("node", F.col("smallest").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("smallest"))
    others = edges.join(smallest, "node").where("low != smallest").select(F.col("low").alias("node"), "smallest")
    return others.union(smallest).distinct().withColumnRenamed("smallest", "low")
