"""How long a trip will take, told when the passenger boards and learned from the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators import tracks

#: The hours of a day borrow from each other: the whole day counts as this many trips in each.
SHARED_TRIPS = 200

_SUMS = ("n", "x", "y", "xx", "xy")


def _with_distance(trips: DataFrame) -> DataFrame:
    """Add ``day``, ``hour`` and ``metres``, the straight way from the first position to the destination."""
    place = lambda end: F.struct(F.col(f"{end}_x").alias("longitude"), F.col(f"{end}_y").alias("latitude"))
    metres = F.round(1000 * tracks.distance_km(place("o"), place("d"))).cast("long")
    return trips.withColumns({"day": F.to_date("start_time"), "hour": F.hour("start_time"), "metres": metres})


def daily_models(trips: DataFrame) -> DataFrame:
    """``day, hour, trips, at_start, per_km``: for every day what all trips that ended before it teach about each hour.

    A trip is expected to take ``at_start`` minutes and ``per_km`` more for each km of the straight way.  Both are the least-squares line of the hour's own
    trips and ``SHARED_TRIPS`` that stand for all hours.  Days follow from the trips, and the day after the last is included.
    The sums are whole numbers, so later trips and the order of rows change nothing, and each day only adds to those before.
    """
    x, y = F.col("metres").cast("decimal(18,0)"), F.timestamp_diff("MILLISECOND", F.col("start_time"), F.col("end_time")).cast("decimal(18,0)")
    ended = _with_distance(trips).withColumn("ended", F.to_date("end_time"))
    sums = ended.groupBy(F.col("ended").alias("day"), "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")
    )
    days = trips.select(F.explode(F.array(F.to_date("start_time"), F.to_date("end_time"), F.date_add(F.to_date("end_time"), 1))).alias("day")).distinct()
    grid = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).join(sums, ["day", "hour"], "left")
    # Both windows hold a few rows for each day of the calendar.
    earlier = Window.partitionBy("hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = grid.select("day", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in _SUMS])
    whole = {f"all_{c}": F.sum(c).over(Window.partitionBy("day")).cast("double") for c in _SUMS}
    past = past.withColumns(whole).where("all_n > 0")
    n, x, y, xx, xy = (F.col(c).cast("double") + SHARED_TRIPS * F.col(f"all_{c}") / F.col("all_n") for c in _SUMS)
    spread = xx - x * x / n
    # Trips of one length only (or nearly so) tell nothing about others.
    slope = F.when(spread > 1e-9 * xx, (xy - x * y / n) / spread).otherwise(0.0)
    return past.select("day", "hour", F.col("n").cast("long").alias("trips"), ((y - slope * x) / n / 60_000).alias("at_start"), (slope * 1000 / 60_000).alias("per_km"))


def estimate(trips: DataFrame, models: DataFrame) -> DataFrame:
    """``trips`` with the ``estimate`` in minutes, never below 0, from the saved models of their days.

    Only ``start_time`` and the positions ``o_x, o_y, d_x, d_y`` are used.  Trips of days without a model are left out.
    """
    expected = F.col("at_start") + F.col("per_km") * F.col("metres") / 1000
    models = models.select("day", "hour", "at_start", "per_km")
    return _with_distance(trips).join(models, ["day", "hour"]).select(*trips.columns, F.greatest(expected, F.lit(0.0)).alias("estimate"))
