"""Traffic speed per grid cell and half-hour, compared with the cell's free flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.functions import geo, times
from tideflow.operators import quality, trips
from tideflow.sinks import fs

CELL = 0.01
#: Percentage of a cell's rows that don't exceed its free-flow speed.
FREE_FLOW_PERCENT = 85

_CELL = ["gx", "gy"]


def _least_reaching(counts: DataFrame, value: str, rows: str, wanted: str) -> DataFrame:
    """Per cell the smallest ``value`` up to which at least ``wanted`` rows are counted, and the rows below it (``below``)."""
    up_to = Window.partitionBy(*_CELL).orderBy(value)
    summed = counts.withColumn("_up_to", F.sum(rows).over(up_to)).where(F.col("_up_to") >= F.col(wanted))
    return summed.groupBy(*_CELL).agg(F.min(F.struct(value, (F.col("_up_to") - F.col(rows)).alias("below"))).alias("_least")).select(*_CELL, f"_least.{value}", "_least.below")


def free_flow(counts: DataFrame) -> DataFrame:
    """``gx, gy, free_speed``: the exact percentile of each cell's speeds, from rows that count equal speeds (``n``).

    A busy cell may hold any share of all rows.  So its whole km/h are counted first; only the speeds within
    the one km/h that holds the percentile are then put in order.
    """
    # Values that aren't numbers are the largest, as in any ordering of Spark's.
    step = F.when(F.isnan("speed"), F.lit((1 << 63) - 1)).otherwise(F.floor("speed"))
    counts = counts.groupBy(*_CELL, "speed").agg(F.sum("n").alias("n")).withColumn("step", step)
    steps = counts.groupBy(*_CELL, "step").agg(F.sum("n").alias("n"))
    total = steps.groupBy(*_CELL).agg(F.ceil(F.sum("n") * FREE_FLOW_PERCENT / 100).alias("wanted"))
    holding = _least_reaching(steps.join(total, _CELL), "step", "n", "wanted").join(total, _CELL)
    inside = counts.join(holding, [*_CELL, "step"]).withColumn("wanted", F.col("wanted") - F.col("below")).drop("below")
    return _least_reaching(inside, "speed", "n", "wanted").select(*_CELL, F.col("speed").alias("free_speed"))


def traffic_speed_map(pings: DataFrame) -> DataFrame:
    """``day, slot, xmin, ymin, pings, speed, free_speed, ratio`` of taxis with passengers.

    ``speed`` is the mean in the half-hour, ``free_speed`` the speed that the cell's rows of all days rarely exceed.
    """
    rows = trips.occupied(quality.usable(pings)).where(F.col("speed").isNotNull())
    ts = F.col("receive_time")
    gx, gy = (geo.cell_index(F.col(c), CELL).alias(n) for c, n in (("longitude", "gx"), ("latitude", "gy")))
    slotted = rows.select(times.day_of(ts).alias("day"), times.slot_label(ts).alias("slot"), gx, gy, "speed")
    # Read three times below; the pings are scanned once.
    counts = fs.stage(slotted.groupBy("day", "slot", *_CELL, "speed").agg(F.count(F.lit(1)).alias("n")), "speed_counts")
    now = counts.groupBy("day", "slot", *_CELL).agg(F.sum("n").alias("pings"), (F.sum(F.col("speed") * F.col("n")) / F.sum("n")).alias("speed"))
    return now.join(free_flow(counts), _CELL).select(
        "day", "slot", (F.col("gx") * F.lit(CELL)).alias("xmin"), (F.col("gy") * F.lit(CELL)).alias("ymin"), "pings", "speed", "free_speed",
        F.when(F.col("free_speed") != 0, F.col("speed") / F.col("free_speed")).alias("ratio"),
    )
