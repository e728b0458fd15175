"""Trips, hot spots, forecasts and speeds against plain computations over the same points."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideflow.operators import demand, slots, spatial, speeds
from tideflow.plans.cityflow import CityFlow
from tideflow.sources.tables import PING_SCHEMA, read_pings

HALF_HOUR = dt.timedelta(minutes=30)


def slot_start(time):
    return time.replace(minute=time.minute // 30 * 30, second=0, microsecond=0)


def label(start):
    return f"{start.hour:02d}{'5' if start.minute else '0'}"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_districts_of_each_point_are_those_of_the_spatial_join(spark, folder):
    city = CityFlow.from_folder(spark, folder)
    points = read_pings(spark, folder).select("longitude", "latitude").distinct()
    got = spatial.with_districts(points, city.index, "own")
    assert got.count() == points.count()  # points in no district and NULL positions stay
    pairs = got.select("longitude", "latitude", F.explode("own.drow").alias("drow"))
    want = spatial.tag(points, city.index).select("longitude", "latitude", "drow")
    assert want.count() > 1000
    assert pairs.exceptAll(want).count() == want.exceptAll(pairs).count() == 0


def pings(spark, rows):
    """Pings of one taxi per (minutes after 23:50, longitude, is_empty), made up for the test."""
    start = dt.datetime(2015, 4, 1, 23, 50)
    names = PING_SCHEMA.names
    full = [{"car_id": 1.0, "receive_time": start + dt.timedelta(minutes=m), "longitude": x, "latitude": 31.0, "is_empty": e} for m, x, e in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], PING_SCHEMA)


def test_days_that_repeat_exactly_are_forecast_exactly(spark):
    day = dt.datetime(2015, 4, 1, 8)
    boarded = [(i, j) for i in range(3) for j, n in ((1, 5), (2, 1), (3, 0)) for _ in range(n)]
    trips = spark.createDataFrame([(day + dt.timedelta(days=i, hours=j), j) for i, j in boarded], "start_time timestamp_ntz, o_id int")
    calendar = slots.calendar_of(trips.select(F.to_date("start_time").alias("day")).distinct())
    rows = demand.pickup_forecast(trips, calendar, spark.createDataFrame([(1,), (2,), (3,), (None,)], "district_id int")).where("day = '2015-04-03'").collect()
    assert len(rows) == 3 * 48 and all(r.forecast == pytest.approx(r.pickups) for r in rows)


def test_speeds_match_a_plain_computation(spark, folder):
    cells, slotted = defaultdict(list), defaultdict(list)
    for p in read_pings(spark, folder).collect():
        if None in (p.car_id, p.receive_time, p.longitude, p.latitude, p.speed) or p.is_empty != 0 or (p.longitude, p.latitude) == (0, 0):
            continue
        if abs(p.longitude) <= 180 and abs(p.latitude) <= 90:
            cell, start = (math.floor(p.longitude / 0.01), math.floor(p.latitude / 0.01)), slot_start(p.receive_time)
            cells[cell].append(p.speed)
            slotted[start.date(), label(start), cell].append(p.speed)
    got = {(r.day, r.slot, (round(r.xmin / 0.01), round(r.ymin / 0.01))): r for r in speeds.traffic_speed_map(read_pings(spark, folder)).collect()}
    assert set(got) == set(slotted)
    for key, own in slotted.items():
        ordered = sorted(cells[key[2]])
        free = ordered[-(-len(ordered) * 85 // 100) - 1]
        assert (got[key].pings, got[key].free_speed) == (len(own), free)
        assert got[key].speed == pytest.approx(sum(own) / len(own))
        assert got[key].ratio == (pytest.approx(sum(own) / len(own) / free) if free else None)
