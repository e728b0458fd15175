"""Connected components of a graph of any size, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.sinks.fs import remove, stage_at


def _lowest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with its lowest neighbour, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the higher neighbours of every node to its lowest one."""
    both = edges.union(edges.select("b", "a"))
    return both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    low = _lowest(down)
    moved = down.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the lowest node reachable) for every node of ``edges`` that isn't the lowest itself.

    ``edges`` has two columns of one orderable type, in any direction; repeated
    edges, loops and nulls do no harm.  Each round writes its links to the shared checkpoint
    folder and halves the depth of the trees, so long chains take few rounds.  No
    step holds a node's neighbours together, so hubs of any degree are fine.
    """
    spark = edges.sparkSession
    first, second = edges.columns
    links = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    old, old_path = None, None
    while True:
        links, path = stage_at(_small_star(_large_star(links)).distinct(), "components")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if old_path:
            remove(spark, old_path)
        if state == old:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        old, old_path = state, path
