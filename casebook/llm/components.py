"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.store import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node``, ``root``.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself don't matter. Nodes without another node are
    absent. The links are rewired towards smaller nodes until every component
    is a star around its smallest node. A round hangs the larger neighbours of
    each node on its smallest one, then the smaller neighbours likewise, which
    takes a number of rounds that grows with the logarithm of the graph's
    size, however long its chains. Rounds only take minima and joins, so no
    task holds all neighbours of a node, and each round is stored, so a lost
    executor costs one round at most. The joins shuffle both sides, so no
    round sends nodes through the driver.
    """
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    edges, before = write_table(edges.distinct(), "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = write_table(_small_star(_large_star(edges)), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least.hint("merge"), "node")
        .filter(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest one."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least.hint("merge"), "node").filter(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()
