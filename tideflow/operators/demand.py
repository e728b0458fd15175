"""Where and when passengers board: hot spots and forecasts of pick-ups.

Both work on counts per place and half-hour.  Their size follows the map and the calendar, not the number of trips.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.functions import geo, times
from tideflow.sinks import fs

CELL = 0.01
_SLOT_SECONDS = 60 * times.SLOT_MINUTES


def _around(*columns: str) -> Column:
    """One row for each combination of the columns' values with their neighbours, one step to either side."""
    steps = product((-1, 0, 1), repeat=len(columns))
    return F.explode(F.array(*[F.struct(*[(F.col(c) + i).alias(c) for c, i in zip(columns, own)]) for own in steps]))


def pickup_hotspots(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of every grid cell and half-hour with pick-ups: ``day, slot, xmin, ymin, pickups, z``.

    The scores are those of a cube with a cell for every place between the outermost pick-ups and every half-hour of the calendar.
    The cube is never built.  Empty cells add nothing to the sums, so their number is enough, and each
    cell with pick-ups adds these to the sums of its 27 neighbours.  ``z`` is NULL where all cells are alike.
    """
    spark = trips.sparkSession
    start = F.col("start_time")
    step = F.floor(times.epoch_second(start) / _SLOT_SECONDS).alias("step")
    gx, gy = (geo.cell_index(F.col(c), CELL).alias(n) for c, n in (("o_x", "gx"), ("o_y", "gy")))
    placed = trips.where(F.col("o_id").isNotNull()).select(times.day_of(start).alias("day"), times.slot_label(start).alias("slot"), step, gx, gy)
    cells, folder = fs.stage_at(placed.groupBy("day", "slot", "step", "gx", "gy").agg(F.count(F.lit(1)).alias("x")), "pickup_cells")

    slots = calendar.select(F.floor(times.epoch_second(F.col("slot_start")) / _SLOT_SECONDS).alias("step"))
    box = cells.agg(F.min("gx").alias("x0"), F.max("gx").alias("x1"), F.min("gy").alias("y0"), F.max("gy").alias("y1"), F.sum("x").alias("x"), F.sum(F.col("x") ** 2).alias("xx")).first()
    if box["x"] is None:
        return cells.select("day", "slot", *[F.lit(0.0).alias(c) for c in ("xmin", "ymin")], F.col("x").alias("pickups"), F.lit(0.0).alias("z"))
    n = (box["x1"] - box["x0"] + 1) * (box["y1"] - box["y0"] + 1) * slots.count()
    mean = box["x"] / n
    deviation = max(box["xx"] / n - mean**2, 0.0) ** 0.5

    near = cells.select(_around("step", "gx", "gy").alias("at"), "x").groupBy("at.step", "at.gx", "at.gy").agg(F.sum("x").alias("t"))
    # Half-hours at the edge of the calendar, or beside a day without pings, have fewer neighbours.
    beside = slots.select(_around("step").alias("at")).groupBy("at.step").agg(F.count(F.lit(1)).alias("steps"))
    columns = lambda c, low, high: F.lit(1) + (F.col(c) > low).cast("int") + (F.col(c) < high).cast("int")
    w = F.col("steps") * columns("gx", box["x0"], box["x1"]) * columns("gy", box["y0"], box["y1"])
    scored = cells.join(near, ["step", "gx", "gy"]).join(beside, "step").withColumn("w", w.cast("double"))
    divisor = F.lit(deviation) * F.sqrt((n * F.col("w") - F.col("w") ** 2) / max(n - 1, 1))
    result = scored.select(
        "day", "slot", (F.col("gx") * F.lit(CELL)).alias("xmin"), (F.col("gy") * F.lit(CELL)).alias("ymin"), F.col("x").alias("pickups"),
        F.when(divisor > 0, (F.col("t") - mean * F.col("w")) / divisor).alias("z"),
    )
    result = fs.stage(result, "pickup_hotspots")
    fs.remove(spark, folder)
    return result


def pickup_forecast(trips: DataFrame, calendar: DataFrame, district_ids: DataFrame) -> DataFrame:
    """``day, slot, district_id, pickups, forecast`` for every day but the first, half-hour and district.

    A district's mean of earlier days in the same half-hour is noisy where few passengers board.  It
    is drawn towards what the district's own total and the city's daily course let expect.  How far depends on
    how much of the differences between both is more than chance, which the earlier days tell.
    """
    start = F.col("start_time")
    counts = trips.where(F.col("o_id").isNotNull()).groupBy(times.day_of(start).alias("day"), times.slot_label(start).alias("slot"), F.col("o_id").alias("district_id"))
    counts = counts.agg(F.count(F.lit(1)).alias("pickups"))
    ids = district_ids.agg(F.collect_set("district_id").alias("ids"), F.lit(0).alias("all"))
    grid = calendar.select("day", "slot", F.lit(0).alias("all")).join(ids, "all").select("day", "slot", F.explode("ids").alias("district_id"))
    grid = grid.join(counts, ["day", "slot", "district_id"], "left").fillna(0, ["pickups"])

    earlier = Window.partitionBy("slot", "district_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = grid.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("days"),
        F.avg("pickups").over(earlier).alias("mean"),
        F.var_samp("pickups").over(earlier).alias("spread"),
    ).where("days > 0")
    total = lambda column, *keys: F.sum(column).over(Window.partitionBy("day", *keys))
    expected = F.coalesce(F.try_divide(total("mean", "district_id") * total("mean", "slot"), total("mean")), F.lit(0.0))
    past = past.withColumn("expected", expected)
    # Variance of a single day: that of rare events, unless several earlier days show another.
    past = past.withColumn("noise", F.when(F.col("days") > 1, F.coalesce(F.try_divide(total("spread"), total("mean")), F.lit(0.0))).otherwise(1.0))
    chance = F.col("noise") * F.col("expected") / F.col("days")
    real = F.greatest(total((F.col("mean") - F.col("expected")) ** 2 - chance), F.lit(0.0)) / total(F.col("expected") ** 2)
    own = F.col("real") * F.col("expected") ** 2
    weight = F.when(F.col("noise") == 0, 1.0).otherwise(F.coalesce(F.try_divide(own, own + chance), F.lit(0.0)))
    past = past.withColumn("real", F.when(total("expected") > 0, real).otherwise(0.0))
    return past.select("day", "slot", "district_id", "pickups", (F.col("expected") + weight * (F.col("mean") - F.col("expected"))).alias("forecast"))
