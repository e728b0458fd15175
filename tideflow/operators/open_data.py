"""Trips as open data: groups in which no single taxi or passenger can be told from others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.functions import geo, times
from tideflow.sinks import fs

#: Different taxis that a released group must have at least.
MIN_TAXIS = 5
FINE, COARSE = 0.01, 0.02
_ENDS = ("o_x", "o_y", "d_x", "d_y")


def open_trips(trips: DataFrame) -> DataFrame:
    """``level, day, slot, o_xmin, o_ymin, d_xmin, d_ymin, trips, minutes, km``: trips in the finest groups that hide everyone.

    Level 1 groups trips by half-hour and fine cells of both ends, level 2 by half-hour and coarse cells, level 3 by
    day and coarse cells.  A level releases its groups with ``MIN_TAXIS`` taxis or more; only the trips of others go on to the next.  What is
    left in the end is only counted: one row a day, with level 4.
    """
    spark = trips.sparkSession
    cells = {size: [f"{end}_{round(100 * size)}" for end in _ENDS] for size in (FINE, COARSE)}
    places = [geo.cell_index(F.col(end), size).alias(name) for size, names in cells.items() for end, name in zip(_ENDS, names)]
    start = F.col("start_time")
    placed = trips.select("car_id", times.day_of(start).alias("day"), times.slot_label(start).alias("slot"), *places, "minutes", "km")
    # One row per taxi and group: a busy route is as small as its number of taxis before it is judged.
    every = ["day", "slot", *cells[FINE], *cells[COARSE]]
    sums = [F.sum("trips").alias("trips"), F.sum("minutes").alias("minutes"), F.sum("km").alias("km")]
    rest, folder = fs.stage_at(placed.withColumn("trips", F.lit(1)).groupBy(*every, "car_id").agg(*sums), "open_trips")

    levels = []
    for level, size, when in ((1, FINE, ["day", "slot"]), (2, COARSE, ["day", "slot"]), (3, COARSE, ["day"])):
        keys = [*when, *cells[size]]
        groups = rest.groupBy(*keys).agg(F.count_distinct("car_id").alias("taxis"), *sums).where(F.col("taxis") >= MIN_TAXIS)
        corners = [(F.col(name) * F.lit(size)).alias(f"{end[0]}_{end[2]}min") for end, name in zip(_ENDS, cells[size])]
        slot = F.col("slot") if "slot" in when else F.lit(None).cast("string").alias("slot")
        means = [(F.col(c) / F.col("trips")).alias(c) for c in ("minutes", "km")]
        levels.append(groups.select(F.lit(level).alias("level"), "day", slot, *corners, "trips", *means))
        rest = rest.join(groups.select(*keys), keys, "left_anti")
    levels.append(rest.groupBy("day").agg(F.sum("trips").alias("trips")).withColumn("level", F.lit(4)))
    released = levels[0]
    for rows in levels[1:]:
        released = released.unionByName(rows, allowMissingColumns=True)
    released = fs.stage(released, "open_trips_released")
    fs.remove(spark, folder)  # it holds taxi ids
    return released
