"""Trip-level views of the taxi movement: occupied trips, dwell time, OD durations and hub share.

These complement the half-hour OD products.  ``district_dwell`` tells
through-traffic from stops by crediting each district with the time a taxi
stays in it between consecutive pings; ``od_durations`` pairs each OD flow
with how long its taxis took from first to last sighting; ``hub_share``
follows how much of each slot's movement starts or ends in the day's busiest
districts.

Scale note: the dwell view never orders raw pings.  Pings are first reduced to
one row per (day, slot, car, whole second) with the set of districts seen then
(a map-side-combined aggregate), so a taxi contributes at most 1,800 rows per
slot to the ordering window however many pings it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tideflow.functions import times
from tideflow.operators import spatial

_SLOT = ["day", "slot"]
_CAR = ["day", "slot", "car_id"]

# Number of districts that count as the day's hubs.
DEFAULT_HUBS = 5


def occupied(pings: DataFrame) -> DataFrame:
    """Pings sent while the taxi carried a passenger (``is_empty`` exactly 0).

    A plain comparison on a raw column, so it reaches the parquet scan.
    """
    return pings.filter(F.col("is_empty") == 0)


def seconds_in_districts(located: DataFrame) -> DataFrame:
    """One row per (day, slot, car, whole second) with a position: ``districts`` seen then.

    ``located`` holds slotted pings with the array ``inside`` of their districts (``spatial.with_districts``).
    ``districts`` is the set of non-null district ids containing any of the
    car's pings in that second; empty when every such ping lies in no district.
    Pings without a car or a position carry no location and are left out.
    """
    known = F.col("car_id").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    seen = located.filter(known).select(*_CAR, times.epoch_second(F.col("receive_time")).alias("sec"), spatial.known_ids("inside").alias("ids"))
    return seen.groupBy(*_CAR, "sec").agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("districts"))


def district_dwell(located: DataFrame) -> DataFrame:
    """Per (day, slot, district id): taxis that stayed in it and the minutes they stayed.

    For each car and slot, its located seconds are taken in order; between two
    consecutive ones, every district seen at both gets the gap.  A car leaving
    the map (a second in no district) breaks its stay.  ``cars`` counts the
    cars credited with some time, ``dwell_minutes`` the credited seconds / 60.
    """
    per_second = seconds_in_districts(located)
    order = Window.partitionBy(*_CAR).orderBy("sec")
    steps = per_second.select(
        *_CAR,
        (F.col("sec") - F.lag("sec").over(order)).alias("gap"),
        F.array_intersect("districts", F.lag("districts").over(order)).alias("stayed"),
    ).filter(F.col("gap").isNotNull())
    per_car = (
        steps.select(*_CAR, "gap", F.explode("stayed").alias("district_id"))
        .groupBy(*_SLOT, "district_id", "car_id")
        .agg(F.sum("gap").alias("seconds"))
    )
    return per_car.groupBy(*_SLOT, "district_id").agg(
        F.count(F.lit(1)).alias("cars"),
        (F.sum("seconds") / F.lit(60.0)).alias("dwell_minutes"),
    )


def od_durations(endpoints: DataFrame) -> DataFrame:
    """Per (day, slot, origin id, destination id): cars, mean and longest minutes.

    ``endpoints`` comes from ``flows.per_car_endpoints``.  A car's time is from
    its first to its last whole second in the slot; a car with tied districts
    counts once for each pair it forms, as in the OD counts.  O = D included,
    NULL ids are values.
    """
    minutes = ((F.col("last_sec") - F.col("first_sec")) / F.lit(60.0)).alias("minutes")
    origins = endpoints.select(*_CAR, minutes, F.explode("origins").alias("o"), "destinations")
    pairs = origins.select(
        *_CAR, "minutes", F.col("o.district_id").alias("o_id"), F.explode("destinations").alias("d")
    ).select(*_CAR, "minutes", "o_id", F.col("d.district_id").alias("d_id"))
    return (
        pairs.dropDuplicates([*_CAR, "o_id", "d_id"])
        .groupBy(*_SLOT, "o_id", "d_id")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def day_hubs(od_by_id: DataFrame, hubs: int = DEFAULT_HUBS) -> DataFrame:
    """The ``hubs`` busiest district ids of each day: (day, rank, id, trips).

    A district's trips are the OD counts of the day's rows that start or end
    in it (a row with O = D counts once).  Ties go to the smaller id.  Each
    day's ranking window holds one row per district of the map.
    """
    ends = od_by_id.select(
        "day", "count", F.explode(F.array_distinct(F.array("o_id", "d_id"))).alias("id")
    ).filter(F.col("id").isNotNull())
    per_id = ends.groupBy("day", "id").agg(F.sum("count").alias("trips"))
    order = Window.partitionBy("day").orderBy(F.col("trips").desc(), F.col("id").asc())
    return (
        per_id.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= hubs)
        .select("day", F.col("rank").cast("int").alias("rank"), "id", "trips")
    )


def hub_share(od_by_id: DataFrame, calendar: DataFrame, hubs: int = DEFAULT_HUBS) -> DataFrame:
    """Per calendar slot: trips, trips starting or ending in a hub of the day, and their share.

    ``share`` is NULL for a slot without trips.
    """
    hub_ids = day_hubs(od_by_id, hubs).groupBy("day").agg(F.collect_list("id").alias("hubs"))
    touches = F.coalesce(F.array_contains("hubs", F.col("o_id")), F.lit(False)) | F.coalesce(
        F.array_contains("hubs", F.col("d_id")), F.lit(False)
    )
    per_slot = (
        od_by_id.join(hub_ids, "day", "left")
        .groupBy(*_SLOT)
        .agg(
            F.sum("count").alias("trips"),
            F.sum(F.when(touches, F.col("count")).otherwise(0.0)).alias("hub_trips"),
        )
    )
    out = calendar.select(*_SLOT).join(per_slot, _SLOT, "left")
    trips = F.coalesce(F.col("trips"), F.lit(0.0))
    hub_trips = F.coalesce(F.col("hub_trips"), F.lit(0.0))
    return out.select(
        *_SLOT,
        trips.alias("trips"),
        hub_trips.alias("hub_trips"),
        F.when(trips > 0, hub_trips / trips).alias("share"),
    )
