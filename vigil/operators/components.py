"""Connected components of a graph given as an edge table, in a logarithmic number
of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import storage_root


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
    return (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())


def _below_to_least(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least"))
    moved = edges.join(least, "a").where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.select("a", F.col("_least").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its least node.

    Alternates two star contractions until every node hangs directly on its least
    node, which takes a logarithmic number of rounds however long a chain is, so
    there is no limit on rounds.  Minimums combine before the shuffle and the joins
    may split, so a node with a third of all edges is no bottleneck.  Each round is
    checkpointed to the shared folder.  Edges with a null end are ignored; an edge
    from a node to itself only names the node.
    """
    storage_root(edges.sparkSession)
    known = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    known = known.checkpoint()
    links = (known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct().checkpoint())
    state = None
    while True:
        links = _below_to_least(_towards_least(links)).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    nodes = known.select(F.col("a").alias("node")).union(known.select("b")).distinct()
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
                 .select("node", F.coalesce("b", "node").alias("component")))
