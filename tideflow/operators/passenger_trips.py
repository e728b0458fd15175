"""Passenger trips: the stretches of clean tracks that taxis drive with a passenger aboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators import spatial, tracks


def with_trips(points: DataFrame) -> DataFrame:
    """The occupied points of ``tracks.clean_tracks``, each with the start of its trip (``trip_start``).

    A trip begins at an occupied point whose track has no occupied point just before it.  Like all
    ordered steps on tracks, the search for that start works on an hour of a taxi and takes what came before
    from one summary row an hour, so neither long trips nor faulty devices end up in one task.
    """
    rows = tracks.with_neighbours(points, "track_start", "occupied")
    goes_on = F.col("before.occupied") & (F.col("before.track_start") == F.col("track_start"))
    begins = F.col("occupied") & ~F.coalesce(goes_on, F.lit(False))
    rows = tracks.with_latest(rows.drop("after"), trip=F.when(begins, F.struct("receive_time")))
    return rows.where("occupied").withColumn("trip_start", F.col("trip.receive_time")).drop("trip", "before")


def taxi_trips(points: DataFrame, index: spatial.DistrictIndex) -> DataFrame:
    """One row per trip of at least two points: when and where it began and ended, its points, minutes and km.

    ``o_id`` and ``d_id`` are the smallest ids of the districts that contain its ends, NULL outside all.
    """
    place = F.struct("receive_time", "longitude", "latitude")
    first = F.col("receive_time") == F.col("trip_start")
    ends = (
        with_trips(points)
        .groupBy("car_id", "trip_start")
        .agg(
            F.min(place).alias("o"),
            F.max(place).alias("d"),
            F.count(F.lit(1)).alias("points"),
            F.sum(F.when(first, 0.0).otherwise(F.col("km"))).alias("km"),
        )
        .where("points > 1")
        .select(
            "car_id", F.col("o.receive_time").alias("start_time"), F.col("d.receive_time").alias("end_time"),
            F.col("o.longitude").alias("o_x"), F.col("o.latitude").alias("o_y"), F.col("d.longitude").alias("d_x"), F.col("d.latitude").alias("d_y"),
            "points", "km",
        )
    )
    located = spatial.with_districts(spatial.with_districts(ends, index, "o_in", "o_x", "o_y"), index, "d_in", "d_x", "d_y")
    return located.select(
        "car_id", "start_time", "end_time", "o_x", "o_y", "d_x", "d_y",
        spatial.smallest_id("o_in").alias("o_id"), spatial.smallest_id("d_in").alias("d_id"),
        "points", (tracks.seconds_between(F.col("start_time"), F.col("end_time")) / 60).alias("minutes"), "km",
    )
