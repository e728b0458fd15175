"""Open trip data, travel times and arrival estimates against plain computations over the same trips and points."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tideflow.operators import arrivals, open_data, travel_times


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def slot_of(time):
    return f"{time.hour:02d}{'5' if time.minute >= 30 else '0'}"


def released(trips):
    """The release by a plain walk: level and key of each group, with its trips."""
    cells = lambda t, size: tuple(math.floor(v / size) for v in (t.o_x, t.o_y, t.d_x, t.d_y))
    keys = (
        lambda t: (1, t.start_time.date(), slot_of(t.start_time), *cells(t, 0.01)),
        lambda t: (2, t.start_time.date(), slot_of(t.start_time), *cells(t, 0.02)),
        lambda t: (3, t.start_time.date(), None, *cells(t, 0.02)),
    )
    found, rest = {}, list(trips)
    for key in keys:
        groups = defaultdict(list)
        for t in rest:
            groups[key(t)].append(t)
        found |= {k: own for k, own in groups.items() if len({t.car_id for t in own}) >= 5}
        rest = [t for own in groups.values() if len({t.car_id for t in own}) < 5 for t in own]
    for t in rest:
        found.setdefault((4, t.start_time.date(), None, None, None, None, None), []).append(t)
    return found


def check_release(rows, trips):
    size = {1: 0.01, 2: 0.02, 3: 0.02}
    cell = lambda r, v: None if v is None else round(v / size[r.level])
    got = {(r.level, r.day, r.slot, *(cell(r, v) for v in (r.o_xmin, r.o_ymin, r.d_xmin, r.d_ymin))): r for r in rows}
    want = released(trips)
    assert set(got) == set(want) and len(rows) == len(want)
    for key, own in want.items():
        assert got[key].trips == len(own)
        for c in ("minutes", "km"):
            assert got[key][c] is None if key[0] == 4 else got[key][c] == pytest.approx(sum(t[c] for t in own) / len(own))
    return {key[0] for key in got}


def test_open_data_of_crowded_routes(spark):
    chance, start = random.Random(3), dt.datetime(2015, 4, 1, 7, 50)
    spot = lambda v: v + 0.01 * min(4, int(chance.expovariate(0.9))) + chance.uniform(0, 0.01)
    trips = [  # made-up trips between a few crowded places
        (float(chance.randrange(12)), start + dt.timedelta(minutes=chance.randrange(90)), spot(121.4), spot(31.2), spot(121.4), spot(31.2), chance.uniform(1, 60), chance.uniform(0, 30))
        for _ in range(3000)
    ]
    trips = spark.createDataFrame(trips, "car_id double, start_time timestamp_ntz, o_x double, o_y double, d_x double, d_y double, minutes double, km double")
    assert check_release(open_data.open_trips(trips).collect(), trips.collect()) == {1, 2, 3, 4}
    assert open_data.open_trips(trips.limit(0)).count() == 0


def test_routes_take_the_quickest_of_many_hops(spark):
    hops = [(i, i + 1, 1.0) for i in range(12)] + [(0, 12, 50.0), (12, 0, 3.0), (20, 21, 2.0), (5, 5, 1.0)]
    got = {(r.o_id, r.d_id): r.minutes for r in travel_times.quickest_routes(spark.createDataFrame(hops, "o_id int, d_id int, minutes double")).collect()}
    assert got[0, 12] == 12 and got[12, 11] == 14 and got[20, 21] == 2 and len(got) == 13 * 12 + 1
    assert travel_times.quickest_routes(spark.createDataFrame([], "o_id int, d_id int, minutes double")).count() == 0


def test_arrival_models_follow_the_line_of_past_trips(spark):
    start, rows = dt.datetime(2015, 4, 1, 8), []
    for i in range(1, 40):  # made-up trips north: 2 minutes and 3 more for each km
        km = i / 4
        rows.append((start, start + dt.timedelta(minutes=2 + 3 * km), 121.4, 31.0, 121.4, 31.0 + km / (math.pi * 6371 / 180)))
    columns = "start_time timestamp_ntz, end_time timestamp_ntz, o_x double, o_y double, d_x double, d_y double"
    models = arrivals.daily_models(spark.createDataFrame(rows, columns)).collect()
    assert {m.day for m in models} == {dt.date(2015, 4, 2)} and len(models) == 24
    assert all((m.at_start, m.per_km) == pytest.approx((2, 3), abs=0.01) for m in models)
    alone = arrivals.daily_models(spark.createDataFrame(rows[:1], columns)).first()
    assert (alone.at_start, alone.per_km) == (pytest.approx(2.75), 0)
    assert arrivals.daily_models(spark.createDataFrame([], columns)).count() == 0
