"""Day-level rollups and rankings built on the half-hour products.

Every input here is already aggregated per slot, so these are small
aggregates.  Top-k rankings use ``row_number() <= k`` over a window, which
Spark plans with a per-partition group limit before the shuffle, so only the
local top k of each partition travels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def daily_od_matrix(od_by_id: DataFrame) -> DataFrame:
    """Per day and id pair: trips summed over slots and the number of slots with the pair."""
    return od_by_id.groupBy("day", "o_id", "d_id").agg(
        F.sum("count").alias("trips"), F.count(F.lit(1)).cast("int").alias("slots")
    )


def daily_district_ping_totals(by_id: DataFrame) -> DataFrame:
    """Per day and objectid: pings over the day, the busiest slot (ties: smallest label) and its count."""
    # min over (-c, slot) picks the largest c and, among equal c, the smallest slot.
    best = F.min(F.struct((-F.col("c")).alias("neg_c"), F.col("slot").alias("slot")))
    return by_id.groupBy("day", "i").agg(F.sum("c").alias("pings"), best.alias("best")).select(
        "day", "i", "pings", F.col("best.slot").alias("peak_slot"), (-F.col("best.neg_c")).alias("peak_c")
    )


def daily_district_tide_by_id(tide_by_id: DataFrame) -> DataFrame:
    """Per day and objectid: net outflow over the day, slots with a row, slots with positive outflow."""
    per_slot = tide_by_id.groupBy("day", "i", "slot").agg(
        F.sum("c").alias("net"), F.max(F.col("c") > 0).alias("out")
    )
    return per_slot.groupBy("day", "i").agg(
        F.sum("net").alias("net"),
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.count(F.when(F.col("out"), 1)).cast("int").alias("out_slots"),
    )


def slot_profile_across_days(slot_counts: DataFrame) -> DataFrame:
    """Per slot label: number of days, mean, min and max tagged pings."""
    return slot_counts.groupBy("slot").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("c").alias("mean_c"),
        F.min("c").alias("min_c"),
        F.max("c").alias("max_c"),
    )


def top_tide_districts(tide_by_id: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the largest net outflow per slot (ties by id)."""
    best = tide_by_id.groupBy("day", "slot", "i").agg(F.max("c").alias("c"))
    order = Window.partitionBy("day", "slot").orderBy(F.col("c").desc(), F.col("i").asc())
    return (
        best.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("day", "slot", F.col("rank").cast("int").alias("rank"), "i", "c")
    )


def busiest_grid_cells(grid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest cells of each day, by pings summed over the day's slots."""
    per_day = grid.groupBy("day", "xmin", "ymin").agg(F.sum("c").alias("pings"))
    order = Window.partitionBy("day").orderBy(F.col("pings").desc(), F.col("xmin").asc(), F.col("ymin").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "xmin", "ymin", "pings")
    )


def approx_distinct_cars(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxis per (day, slot, district id).

    ``rsd`` 0.01 keeps the estimate within a few percent for large counts and
    near-exact for small ones, at a fixed few kilobytes of state per group.
    """
    return (
        tagged.filter(F.col("car_id").isNotNull() & F.col("district_id").isNotNull())
        .groupBy("day", "slot", "district_id")
        .agg(F.approx_count_distinct("car_id", rsd).cast("long").alias("cars_est"))
    )


def approx_count_quantiles(by_id: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-district counts in each slot."""
    q = F.percentile_approx("c", [0.5, 0.9], accuracy)
    return by_id.groupBy("day", "slot").agg(q.alias("q")).select(
        "day", "slot", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )
