"""Graph analytics over the daily origin-destination matrix.

All days are worked on together, keyed by ``day``, with joins and aggregates of
any size.  The matrix is written to the shared checkpoint folder first, so the
pings behind it are read once, however many rounds follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.components import connected_components
from tideflow.sinks import fs

DAMPING = 0.85
#: Largest change of a score at which the random walk has settled.
TOLERANCE = 1e-12
#: Steps of the random walk between two writes.
STEPS = 8


def flow_nodes(matrix: DataFrame) -> DataFrame:
    """(day, id): the non-null district ids of a daily OD matrix."""
    ids = matrix.select("day", F.explode(F.array("o_id", "d_id")).alias("id"))
    return ids.filter(F.col("id").isNotNull()).distinct()


def district_flow_components(matrix: DataFrame) -> DataFrame:
    """Per day, the smallest id that each district is linked to by any movement, and the size of its group."""
    matrix = fs.stage(matrix.select("day", "o_id", "d_id"), "od_matrix")
    node = lambda end: F.when(F.col(end).isNotNull(), F.struct("day", F.col(end).alias("id")))
    found = connected_components(matrix.select(node("o_id").alias("a"), node("d_id").alias("b")).filter("a IS NOT NULL AND b IS NOT NULL"))
    labels = (
        flow_nodes(matrix)
        .join(found.select("node.day", "node.id", F.col("component.id").alias("component")), ["day", "id"], "left")
        .select("day", "id", F.coalesce("component", "id").alias("component"))
    )
    sizes = labels.groupBy("day", "component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, ["day", "component"]).select("day", F.col("id").alias("district_id"), "component", "size")


def district_flow_rank(matrix: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Per day, the damped random-walk (PageRank) score of each district id.

    Transition probabilities are trips(u, v) / trips out of u over non-null
    ids, O = D pairs included; districts with no outgoing trips spread their mass
    uniformly.  As walkers also restart uniformly, that is the same as letting this mass
    go and scaling each day's scores to a sum of 1.  Every step shrinks the distance to the
    solution at least by the damping factor, so the walk always settles.
    """
    spark = matrix.sparkSession
    matrix = fs.stage(matrix.select("day", "o_id", "d_id", "trips"), "od_matrix")
    links = matrix.filter(F.col("o_id").isNotNull() & F.col("d_id").isNotNull())
    out = links.groupBy("day", "o_id").agg(F.sum("trips").alias("out"))
    moves = fs.stage(
        links.join(out, ["day", "o_id"]).select("day", "o_id", "d_id", (damping * F.col("trips") / F.col("out")).alias("p")), "moves"
    )
    starts = fs.stage(flow_nodes(matrix).select("day", "id", F.lit(1.0).alias("r")), "nodes")

    scores, rank, path = starts, None, None
    while True:
        for _ in range(STEPS):
            moved = scores.withColumnRenamed("id", "o_id").join(moves, ["day", "o_id"])
            moved = moved.select("day", F.col("d_id").alias("id"), (F.col("r") * F.col("p")).alias("r"))
            scores = starts.union(moved).groupBy("day", "id").agg(F.sum("r").alias("r"))
        old_rank, old_path = rank, path
        scores, path = fs.stage_at(scores, "scores")
        total = scores.groupBy("day").agg(F.sum("r").alias("total"))
        rank = scores.join(total, "day").select("day", F.col("id").alias("district_id"), (F.col("r") / F.col("total")).alias("rank"))
        if old_rank is not None:
            both = rank.join(old_rank.withColumnRenamed("rank", "old"), ["day", "district_id"])
            change = both.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            fs.remove(spark, old_path)
            if change is None or change < tolerance:
                return rank
