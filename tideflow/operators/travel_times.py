"""Minutes by taxi from each district to every other, also where no trip went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators import passenger_trips, spatial, tracks
from tideflow.sinks import fs

#: Rounds in which routes are joined with each other, so that few rounds follow even on large maps.
DOUBLINGS = 4


def passages(points: DataFrame, index: spatial.DistrictIndex) -> DataFrame:
    """``o_id, d_id, minutes, passages``: mean minutes from entering a district to entering the one driven to next, on passenger trips.

    Time outside all districts belongs to neither, so a drive over a gap in the map is no passage.
    """
    located = spatial.with_districts(passenger_trips.with_trips(points), index, "own")
    located = located.select("car_id", "hour", "receive_time", "trip_start", spatial.smallest_id("own").alias("id"))
    same_trip = lambda near: F.coalesce(F.col(near).trip_start == F.col("trip_start"), F.lit(False))
    rows = tracks.with_neighbours(located, "trip_start", "id")
    entered = rows.where(~(same_trip("before") & F.col("before.id").eqNullSafe(F.col("id")))).drop("before", "after")
    visits = tracks.with_neighbours(entered, "trip_start", "id").where(same_trip("after") & F.col("id").isNotNull() & F.col("after.id").isNotNull())
    minutes = tracks.seconds_between(F.col("receive_time"), F.col("after.receive_time")) / 60
    return visits.groupBy(F.col("id").alias("o_id"), F.col("after.id").alias("d_id")).agg(F.avg(minutes).alias("minutes"), F.count(F.lit(1)).alias("passages"))


def quickest_routes(hops: DataFrame) -> DataFrame:
    """``o_id, d_id, minutes`` of the quickest chain of hops between all different places that one joins.

    ``hops`` has the same columns, with minutes above 0.  The first ``DOUBLINGS`` rounds join routes with each other, which doubles
    their hops.  Further rounds add the routes that the last of these joined to those that the round before found or made quicker,
    until none gets quicker.  No round holds more rows than there are pairs of places and ways to go on from them.
    """
    spark = hops.sparkSession
    routes, folder = fs.stage_at(hops.select("o_id", "d_id", "minutes", F.lit(True).alias("quicker")).where("o_id <> d_id"), "hops")
    folders = [folder]
    while True:
        if len(folders) <= DOUBLINGS:
            steps = routes.select(F.col("o_id").alias("via"), F.col("d_id").alias("to"), F.col("minutes").alias("more"))
        longer = routes.where("quicker").join(steps, F.col("d_id") == F.col("via")).where("o_id <> to")
        longer = longer.select("o_id", F.col("to").alias("d_id"), (F.col("minutes") + F.col("more")).alias("new"))
        known = routes.select("o_id", "d_id", F.col("minutes").alias("old"))
        best = known.unionByName(longer, allowMissingColumns=True).groupBy("o_id", "d_id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
        # The same hops added in another order may differ in the last digit.
        quicker = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") < F.col("old") * (1 - 1e-12)))
        routes, folder = fs.stage_at(best.select("o_id", "d_id", F.least("old", "new").alias("minutes"), quicker.alias("quicker")), "routes")
        folders.append(folder)
        if routes.where("quicker").isEmpty():
            for done in folders[:-1]:
                fs.remove(spark, done)
            return routes.drop("quicker")


def travel_time_map(points: DataFrame, index: spatial.DistrictIndex) -> DataFrame:
    """``o_id, d_id, minutes, passages``: the quickest way between districts by mean times, and how often taxis went directly."""
    direct = fs.stage(passages(points, index), "passages")
    counts = direct.select("o_id", "d_id", "passages")
    return quickest_routes(direct).join(counts, ["o_id", "d_id"], "left").fillna(0, ["passages"])
