"""Hand-built cases for occupied OD counts, district dwell time and hub share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tideflow.operators import trips
from tideflow.plans.cityflow import CityFlow
from tideflow.sources.tables import PING_SCHEMA

from test_semantics import AB, IN_A, IN_B, make_districts, make_pings, square, ts

OUTSIDE = (50.0, 50.0)
# A third district C = [12,13]x[10,11], next to B.
ABC = AB + [("3", "C", 12.5, 10.5, [square(12.0, 10.0, 1.0)])]
IN_C = (12.5, 10.5)


def test_dwell_credits_gaps_inside_one_district(spark):
    pings = [
        (1.0, ts(10, 0, 1, 500000), *IN_A),
        (1.0, ts(10, 0, 1, 700000), *IN_A),  # same whole second: one step only
        (1.0, ts(10, 0, 11), *IN_A),  # A for 10 s
        (1.0, ts(10, 0, 11), *IN_B),  # runaway device: two places in one second
        (1.0, ts(10, 0, 21), *IN_B),  # B for 10 s (from second 11)
        (1.0, ts(10, 0, 25), None, None),  # no position: ignored, does not break the stay
        (1.0, ts(10, 0, 31), *OUTSIDE),  # leaves the map: breaks the stay
        (1.0, ts(10, 0, 41), *IN_B),  # 31 -> 41 gives nothing
        (1.0, ts(10, 0, 51), *IN_B),  # B for another 10 s
        (None, ts(10, 0, 1), *IN_A),  # no car
        (None, ts(10, 0, 9), *IN_A),
        (2.0, ts(10, 0, 5), *IN_A),  # a single ping stays nowhere
        (2.0, ts(10, 30, 5), *IN_A),  # next slot: no stay across slots
    ]
    c = CityFlow(make_pings(spark, pings), make_districts(spark, AB))
    got = sorted((r.slot, r.district_id, r.cars, r.dwell_minutes) for r in trips.district_dwell(c.located).collect())
    assert got == [("100", 1, 1, 10 / 60), ("100", 2, 1, 20 / 60)]


def test_dwell_counts_each_car_once_per_district(spark):
    pings = [(1.0, ts(8, 0, s), *IN_A) for s in (1, 2, 4)] + [(2.0, ts(8, 0, s), *IN_A) for s in (10, 20)]
    c = CityFlow(make_pings(spark, pings), make_districts(spark, AB))
    got = [(r.district_id, r.cars, r.dwell_minutes) for r in trips.district_dwell(c.located).collect()]
    assert got == [(1, 2, 13 / 60)]


def _pings_with_empty_flag(spark, rows):
    """rows: (car_id, is_empty, receive_time, longitude, latitude)."""
    full = [(car, None, empty, None, None, None, t, None, x, y, None, None, None) for car, empty, t, x, y in rows]
    return spark.createDataFrame(full, PING_SCHEMA)


def test_occupied_od_uses_only_pings_with_a_passenger(spark):
    pings = _pings_with_empty_flag(
        spark,
        [
            (1.0, 1.0, ts(9, 0, 1), *IN_C),  # empty, cruising
            (1.0, 0.0, ts(9, 0, 10), *IN_A),  # passenger picked up in A
            (1.0, 0.0, ts(9, 5, 0), *IN_B),  # dropped off in B
            (1.0, 1.0, ts(9, 10, 0), *IN_C),  # empty again
            (2.0, None, ts(9, 1, 0), *IN_A),  # unknown flag: not occupied
            (2.0, 0.0, ts(9, 2, 0), *IN_C),
        ],
    )
    occupied = CityFlow(trips.occupied(pings), make_districts(spark, ABC)).od_counts_by_id
    got = sorted((r.o_id, r.d_id, r["count"]) for r in occupied.collect())
    assert got == [(1, 2, 1.0), (3, 3, 1.0)]


OD_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("slot", T.StringType()),
        T.StructField("o_id", T.IntegerType()),
        T.StructField("d_id", T.IntegerType()),
        T.StructField("count", T.DoubleType()),
    ]
)
CAL_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("slot", T.StringType())])
D1 = dt.date(2015, 4, 1)
D2 = dt.date(2015, 4, 2)


def test_hubs_rank_by_trips_touching_the_district(spark):
    od = spark.createDataFrame(
        [
            (D1, "080", 1, 2, 3.0),
            (D1, "080", 3, 3, 4.0),  # O = D counts once for district 3
            (D1, "085", 2, None, 1.0),  # null ids are no hub
            (D1, "085", 4, 1, 1.0),
            (D2, "080", 7, 8, 2.0),
        ],
        OD_SCHEMA,
    )
    got = sorted(tuple(r) for r in trips.day_hubs(od, hubs=2).collect())
    # Day 1: 2 -> 4 trips, 1 -> 4 trips, 3 -> 4 trips, 4 -> 1; ties go to the smaller id.
    assert got == [(D1, 1, 1, 4.0), (D1, 2, 2, 4.0), (D2, 1, 7, 2.0), (D2, 2, 8, 2.0)]


def test_hub_share_per_slot_with_empty_slots(spark):
    od = spark.createDataFrame(
        [(D1, "080", 1, 2, 3.0), (D1, "080", 5, 6, 1.0), (D1, "085", 5, 5, 2.0), (D1, "085", None, None, 2.0)],
        OD_SCHEMA,
    )
    cal = spark.createDataFrame([(D1, "080"), (D1, "085"), (D1, "090")], CAL_SCHEMA)
    got = sorted(tuple(r) for r in trips.hub_share(od, cal, hubs=1).collect())
    # Districts 1, 2 and 5 tie at 3 trips; the smallest id, 1, is the day's one hub.
    assert got == [(D1, "080", 4.0, 3.0, 0.75), (D1, "085", 4.0, 0.0, 0.0), (D1, "090", 0.0, 0.0, None)]


def test_od_durations_from_first_to_last_second(spark):
    pings = [
        (1.0, ts(7, 0, 0, 400000), *IN_A),  # first second 07:00:00
        (1.0, ts(7, 6, 0), *IN_B),  # last second 07:06:00: 6 minutes A -> B
        (2.0, ts(7, 1, 0), *IN_A),
        (2.0, ts(7, 1, 0), *IN_B),  # tie at the first second: A and B are both origins
        (2.0, ts(7, 4, 0), *IN_B),  # 3 minutes
        (3.0, ts(7, 2, 0), *IN_A),  # a single sighting: 0 minutes, A -> A
    ]
    c = CityFlow(make_pings(spark, pings), make_districts(spark, AB))
    got = sorted(tuple(r) for r in trips.od_durations(c.endpoints).select("o_id", "d_id", "cars", "mean_minutes", "max_minutes").collect())
    assert got == [(1, 1, 1, 0.0, 0.0), (1, 2, 2, 4.5, 6.0), (2, 2, 1, 3.0, 3.0)]
